"""Randomized synthetic extract with a high density of edge cases that are rare in real data.

Timestamps fall on or just off a coarse grid, so ties and exact boundary values are common. It also includes
nulls in every optional column, inconsistent case and padding, orphaned foreign keys and duplicate feed rows.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.extracts import APP, BASIC, ELITE, KIT, PRO, Extract

MISSING_ID = 999
START_DATE = datetime(2026, 6, 25)
RUN_TIMES = (datetime(2026, 9, 1), datetime(2026, 9, 24), datetime(2026, 10, 1))
ORDER_FLAGS = (
    "turbo",
    "promo_coupon",
    "permanent_promo_coupon",
    "free_commission",
    "dag_customer",
    "promo_price",
)
PRODUCT_CHOICES = (
    PRO,
    PRO,
    ELITE,
    ELITE,
    BASIC,
    APP,
    APP,
    KIT,
    4,
    25,
    26,
    27,
    28,
    MISSING_ID,
)
CHARGES = (
    *(("Enrollment Elite", amount) for amount in (249, 99, 200)),
    *(("Membership™ Elite", amount) for amount in ("119.97", 100, 200)),
    *(("Refund", amount) for amount in (-249, "-119.97", -110, -100)),
    *(("Member Enrollment", amount) for amount in ("19.97", 50)),
    *(
        (name, 249)
        for name in ("Plan Change", "Token Purchase", "Terms Accepted", None)
    ),
    *(
        (name, 10)
        for name in (
            "Business Centre Fee",
            "Turbo Boost",
            "Starter Kit",
            "Membership™ Pro",
            "Monthly Fee",
        )
    ),
)
EXTERNAL_IDS = (
    "ab12345",
    "AB12345  ",
    "token: ab12345",
    "Token: zzTOKEN: z",
    "x - code: y",
    " ab1234",
    "",
    None,
)


class EdgeCaseExtract(Extract):
    """Edge-case extract generated deterministically from a seed."""

    def __init__(self, seed: int, sponsors: int = 70):
        super().__init__()
        self.random = Random(seed)
        self._catalogues()
        for _ in range(sponsors):
            self._team()
        self._tangle_sponsors()
        for order in list(self.rows["member_orders"]):
            self._billing(order)
        for rows in self.rows.values():
            self.random.shuffle(rows)

    def one_of(self, *options):
        return self.random.choice(options)

    def mostly(self, default, *alternatives, odds: float = 0.9):
        return default if self.random.random() < odds else self.one_of(*alternatives)

    def any_id(self, table: str, column: str) -> int:
        return self.mostly(
            self.one_of(*self.rows[table][-40:])[column], MISSING_ID, odds=0.95
        )

    def spelt(self, text: str | None) -> str | None:
        return text and self.mostly(
            text, text.upper(), text.lower(), f"{text}  ", f" {text}", None, odds=0.85
        )

    def near(self, time: datetime, *day_offsets: float) -> datetime:
        jitter = self.mostly(0, -1, 1, 500_000, 500_001, -500_000, odds=0.75)
        return time + timedelta(days=self.one_of(*day_offsets), microseconds=jitter)

    def _catalogues(self) -> None:
        for code, name in (
            (25, "MEMBERSHIP PRO  "),
            (26, "Membership Sénior"),
            (27, "membership basic"),
        ):
            self.add("products", product_code=code, name=name, price=Decimal("19.97"))
        self[105][self.one_of("elite_amount", "mixed_amount")] = self.one_of(
            None, 0, 55
        )
        self.add(
            "ledger_types",
            type_code=41,
            type_name="old ADMIN fix",
            active=False,
            kind=0,
        )
        self.add(
            "ledger_types",
            type_code=96,
            type_name="Launch Bonus 1 - 2nd Half (retired)",
            active=False,
            kind=0,
        )
        settings = [(27, True), (27, False), (26, None), (None, True)]
        edge_case_settings = [
            {"product_code": code, "is_excluded": excluded}
            for code, excluded in settings
        ]
        self[self.campaign_id]["product_settings"] += [None, *edge_case_settings]
        july = {"start_ts": datetime(2026, 7, 1), "end_ts": datetime(2026, 8, 1)}
        self.campaign("launch_25b ", (4,), promo_type="Bonus ", **july)
        self.campaign(
            "TRIAL",
            start_ts=datetime(2026, 7, 1),
            end_ts=datetime(2026, 7, 15),
            product_settings=None,
        )
        self.campaign(
            "BACKWARDS", start_ts=datetime(2026, 9, 1), end_ts=datetime(2026, 7, 1)
        )
        for code, promo_type in (
            ("GIFT", "token "),
            ("EVENT", "TOKEN"),
            ("WELCOME", "Coupon"),
            ("RETURN", "COUPON"),
        ):
            vouchers = self.random.sample(
                [None, "AB12345", "ab12345 ", "zzz", "SAVE99", "save99 ", "Half"], 4
            )
            self.campaign(code, promo_type=promo_type, voucher_codes=vouchers)

    def _person(self) -> int:
        names = (None, "", " ", " Zoë ", "李", "Pat")
        return self.user(
            user_name=self.spelt(f"login{self.random.randrange(2500)}"),
            email=self.spelt(
                self.mostly(
                    f"é{self.random.randrange(900)}@mail.example",
                    "none@mail.example",
                    "",
                    odds=0.8,
                )
            ),
            first_name=self.one_of(*names),
            last_name=self.one_of(*names),
            special_code=self.mostly(None, "", "STAFF", odds=0.96),
            tenant=self.mostly("main", "Main ", "MAIN", "partner", None),
        )

    def _team(self) -> None:
        start = START_DATE + timedelta(
            days=self.random.randrange(102), hours=self.one_of(0, 0, 12)
        )
        is_second_position = self.rows["promoters"] and self.random.random() < 0.1
        user = (
            self.any_id("promoters", "user_id")
            if is_second_position
            else self._person()
        )
        status_fields = {
            "active": self.mostly(1, 0, 2, 3, None, odds=0.7),
            "agent_status": self.mostly(1, 0, None),
        }
        sponsor = self.sponsor(
            start,
            user_id=user,
            enroll_ts=self.near(start, 0, 0, 0, -20, -60),
            **status_fields,
        )
        for bound in (
            "tier1_start",
            "tier1_end",
            "tier2_start",
            "tier2_end",
            "tier3_start",
            "tier3_end",
        ):
            self[sponsor][bound] = self.mostly(
                self[sponsor][bound], None, self.near(self[sponsor][bound], -3, 3)
            )
        day_offsets = self.one_of(
            (0, 1, 2, 3, 7), (0, 2, 7, 7, 9, 14, 14, 16, 21), (-1, 7, 8, 14, 15, 21, 22)
        )
        for _ in range(self.one_of(1, 2, 4, 6, 9, 12, 16)):
            self._member(sponsor, self.near(start, *day_offsets))
        self._ledger(sponsor, start)

    def _member(self, sponsor: int, time: datetime) -> None:
        user = self.mostly(
            self._person(), self.any_id("user_profiles", "user_id"), odds=0.93
        )
        recruits = [
            self.promoter(
                sponsor,
                user_id=user,
                enroll_ts=self.near(time, 0, 0, 0, 1),
                active=self.mostly(1, 0, 2, None),
                agent_status=self.one_of(1, 0, None),
                free_type=self.mostly(0, None, None, 1),
                rank_level=self.one_of(3, 3, 1, None),
                previous_sponsor_id=self.mostly(
                    None, self.any_id("promoters", "sponsor_id"), odds=0.5
                ),
                moved_ts=self.mostly(None, *RUN_TIMES, self.near(time, 20, 40)),
            )
            for _ in range(self.one_of(0, 0, 0, 1, 1, 1, 1, 1, 1, 2, 3))
        ]
        referrer = self.mostly(
            self[sponsor]["user_id"], user, None, odds=0.3 if recruits else 1
        )
        account = self.account(
            user, sponsor_user_id=referrer, enroll_ts=self.mostly(time, None)
        )
        for order_index in range(self.one_of(0, 1, 1, 1, 1, 1, 2, 2, 4)):
            placed_at = self.near(time, 0, 1, 30) if order_index else time
            status = self.spelt(
                self.mostly(
                    "Active", "Cancelled", "Cancelled", "Suspended", "", odds=0.8
                )
            )
            ended_at = self.one_of(
                None, *RUN_TIMES, self.near(placed_at, -1, 10, 40, 60)
            )
            order = self.order(
                account,
                self.near(placed_at, 0, 0, 0, 0, 0, 0, 0, 25),
                order_ts=self.mostly(placed_at, None, odds=0.96),
                product_code=self.mostly(
                    PRO, *PRODUCT_CHOICES, odds=0 if order_index else 0.85
                ),
                is_elite=self.mostly(
                    True, False, None, odds=0.5 if order_index else 0.9
                ),
                status=status,
                schedules=self.mostly(
                    [
                        self._billing_plan()
                        for _ in range(self.one_of(0, 1, 1, 1, 2, 3))
                    ],
                    None,
                ),
                status_ts=None if status == "Active" else ended_at,
                coupon_code=self.mostly(
                    None, "save99", "SAVE99 ", "half", "", odds=0.7
                ),
                **{
                    flag: self.mostly(
                        False, None, None, True, odds=0.4 if flag == "turbo" else 0.9
                    )
                    for flag in ORDER_FLAGS
                },
            )
            self._payments_and_old_trackings(sponsor, recruits, order)

    def _billing_plan(self) -> dict | None:
        due_at = self.one_of(None, self.near(RUN_TIMES[-1], -1, 0, 0, 9))
        return self.mostly(
            {"next_payment_ts": due_at, "payment_count": self.one_of(None, 0, 1)}, None
        )

    def _payments_and_old_trackings(
        self, sponsor: int, recruits: list[int], order: int
    ) -> None:
        payments = []
        for _ in range(self.one_of(0, 1, 1, 2, 2, 3, 6)):
            payment = self.payment(
                order,
                self.one_of(-1, 0, 0, 0.5, 1, 29, 30, 30, 30, 44, 45, 60),
                order_id=self.mostly(order, MISSING_ID, odds=0.98),
                status=self.spelt(
                    self.mostly("SUCCESS", "FAILED", "UNSUCCESSFUL", odds=0.8)
                ),
                reverted=self.mostly(False, None, True, odds=0.75),
            )
            created_at = self[payment]["created_ts"]
            self[payment]["received_ts"] = self.mostly(
                self.near(created_at, 0, 0, 0, 0, 30), *RUN_TIMES, odds=0.96
            )
            if self[payment]["reverted"]:
                self[payment]["reverted_ts"] = self.mostly(
                    self.near(created_at, 5, 35), None, *RUN_TIMES, odds=0.4
                )
            if self.random.random() < 0.15:
                self.redeliver("recurring_payments", payment)
            payments.append(payment)
        for _ in range(self.one_of(1, 1, 2, 3)):
            audit_columns = (
                "first_seen_at",
                "last_seen_at",
                "inactivated_at",
                "transition_logged_at",
            )
            self.add(
                "stored_trackings",
                created_at=self[order]["created_ts"],
                promotion_id=self.mostly(self.campaign_id, MISSING_ID),
                sponsor_id=sponsor,
                cycle_start=START_DATE,
                promoter_id=(
                    self.mostly(recruits[0], None, MISSING_ID) if recruits else None
                ),
                customer_id=self.mostly(self[order]["customer_id"], None, odds=0.8),
                user_id=self.mostly(self[self[order]["customer_id"]]["user_id"], None),
                candidate_type=self.spelt(
                    self.one_of("PROMOTER", "CUSTOMER", "CUSTOMER", "")
                ),
                order_id=self.mostly(order, MISSING_ID),
                tier=self.spelt(
                    self.one_of(
                        "TIER1", "TIER1", "TIER1_EXT", "TIER2", "TIER3", "NO_TIER"
                    )
                )
                or "",
                first_payment_id=self.one_of(*payments, None),
                second_payment_id=self.one_of(*payments, MISSING_ID),
                is_current=self.one_of(True, True, None, False),
                **{
                    name: self.one_of(None, self.near(START_DATE, 1, 2, 3))
                    for name in audit_columns
                },
            )

    def _billing(self, order: dict) -> None:
        time = order["created_ts"]
        order_id = order["order_id"]
        user = self[order["customer_id"]]["user_id"]
        owners = [
            row["promoter_id"]
            for row in self.rows["promoters"]
            if row["user_id"] == user
        ] or [None, MISSING_ID]
        for _ in range(self.one_of(0, 0, 0, 0, 0, 1, 1, 2, 4)):
            products = self.one_of(*PRODUCT_CHOICES), self.one_of(*PRODUCT_CHOICES)
            changed_order_id = self.mostly(order_id, MISSING_ID, odds=0.97)
            changed_at = self.near(time, -1, 0, 0, 10, 30)
            self.change(
                changed_order_id,
                changed_at,
                *products,
                is_elite_upgrade=self.one_of(True, False, None),
            )
        random_promoter_id = self.random.choice(self.rows["promoters"])["promoter_id"]
        signup_at = self.near(time, 0, 0, 0, -1)
        charges = [
            (*self.mostly(CHARGES[0], *CHARGES, odds=0.7), signup_at)
            for _ in range(self.one_of(1, 1, 1, 2))
        ]
        charges.append(
            (
                self.mostly("Terms Accepted", "Enrollment Terms Accepted"),
                0,
                self.near(signup_at, 0),
            )
        )
        charges.append(
            (
                "Membership™ Elite",
                "119.97",
                self.near(time, 20, 28, 30, 30, 30, 30, 45, 46),
            )
        )
        for _ in range(self.one_of(0, 1, 2)):
            offset = timedelta(seconds=self.one_of(0, 0, 0, 60, -60, 30, -30))
            charges.append(
                (
                    *self.one_of(*CHARGES),
                    self.near(time, -1, 0, 1, 10, 30, 31, 60, 61) + offset,
                )
            )
        for type_name, amount, charged_at in charges:
            charge = self.charge(
                self.spelt(type_name),
                charged_at,
                amount,
                order_id=self.mostly(
                    order_id,
                    None,
                    None,
                    None,
                    MISSING_ID,
                    odds=0.65 if owners[0] else 0.95,
                ),
                promoter_id=self.mostly(self.one_of(*owners), random_promoter_id),
                description=self.mostly(
                    None,
                    "Moved TO ELITE",
                    "moved to elite ",
                    'a "note"\non two lines',
                    "",
                    odds=0.6,
                ),
                gateway=self.spelt(self.one_of("alphapay", "betabank")),
                external_id=self.one_of(*EXTERNAL_IDS),
                success=self.mostly(True, False, None, odds=0.94),
            )
            if self.random.random() < 0.1:
                self.redeliver("card_transactions", charge)

    def _ledger(self, sponsor: int, start: datetime) -> None:
        descriptions = (
            "Second Half",
            "part 2 of LNB1",
            "2nd for lnb2 and Launch Bonus 3",
            "Launch tokens",
            "lnb error",
            None,
        )
        for type_code in self.one_of(
            (), (), (105,), (105,), (105, 107), (105, 107, 109), (105, 105), (107,)
        ):
            earned_at = self.near(start, 1, 2, 3, 7, 8, 21, 22)
            entry = self.entry(
                self.mostly(sponsor, MISSING_ID, odds=0.97),
                type_code,
                earned_at,
                80,
                description=self.mostly("First Half", *descriptions),
                created_ts=self.mostly(
                    earned_at,
                    self.near(start, 0, -1),
                    self.near(datetime(2026, 9, 30, 23, 58), 0),
                ),
                paid=self.one_of(True, False, None),
            )
            for _ in range(self.one_of(0, 0, 1, 1, 2)):
                followup_type = self.one_of(
                    type_code + 1,
                    type_code + 1,
                    114,
                    111,
                    111,
                    40,
                    41,
                    96,
                    10,
                    MISSING_ID,
                )
                entry = self.entry(
                    self.mostly(sponsor, self.any_id("promoters", "promoter_id")),
                    followup_type,
                    self.near(earned_at, -1, 0, 29, 30, 50, 51),
                    self.mostly(-50, 0, 80) if followup_type in (111, 40, 41) else 80,
                    description=self.one_of(*descriptions),
                    reverses_id=self.one_of(entry, entry, 0, None),
                    kind=self.one_of(0, 1, None),
                )

    def _tangle_sponsors(self) -> None:
        promoters = self.rows["promoters"]
        for row in promoters:
            if row["sponsor_id"] is None:
                random_promoter_id = self.one_of(*promoters)["promoter_id"]
                row["sponsor_id"] = self.mostly(
                    random_promoter_id, None, MISSING_ID, row["promoter_id"]
                )
