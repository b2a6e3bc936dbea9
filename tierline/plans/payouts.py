"""Read-only queries for the payout list and its intermediate stages, which are exposed for auditing entries."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import first_match
from tierline.functions.money import total
from tierline.functions.text import full_name
from tierline.functions.times import calendar_days_between
from tierline.operators import fees, payouts
from tierline.operators.joins import create_id_df
from tierline.operators.ledger import get_net_bonuses
from tierline.rules import PAIR_SIZE, PAYOUT_RULES, PayoutRules
from tierline.sources.scratch import materialize
from tierline.sources.tables import Sources

# Aging buckets for open first halves, keyed by inclusive upper bound in days.
AGE_BANDS = {60: "up to 60", 90: "61-90", 180: "91-180"}
OLDEST_BAND = "over 180"


class SecondHalves:
    """Second halves owed on `as_of_date` for first halves earned since the start of `year`, for all users or one."""

    def __init__(
        self,
        sources: Sources,
        as_of_date: date,
        year: int,
        user_id: int | None = None,
        rules: PayoutRules = PAYOUT_RULES,
    ):
        if user_id is not None:
            sources = sources.around(create_id_df(sources.spark, "user_id", [user_id]))
        self._sources = sources
        self._today = as_of_date
        self._year = year
        self._user_id = user_id
        self._rules = rules

    @cached_property
    def first_halves(self) -> DataFrame:
        """Open first halves, meaning those with no second half yet."""
        bonuses = get_net_bonuses(self._sources)
        if self._user_id is not None:
            bonuses = bonuses.filter(F.col("user_id") == self._user_id)
        promoters = self._sources.promoters
        return materialize(
            payouts.get_open_first_halves(
                bonuses, promoters, self._today, self._year, self._rules
            )
        )

    def enrollments(self) -> DataFrame:
        """Return each first half joined to the membership orders of the users enrolled in its window."""
        return payouts.join_first_halves(
            payouts.get_window_enrollments(self.first_halves, self._sources),
            self.first_halves,
        )

    @cached_property
    def _paying_members(self) -> DataFrame:
        """Paying members. Fee attribution is per user, so only the enrolled users' orders and charges are needed."""
        enrollments = materialize(
            payouts.get_window_enrollments(self.first_halves, self._sources)
        )
        enrolled_users = enrollments.select(F.col("member_user_id").alias("user_id"))
        net_fees = fees.get_net_fees(self._sources, self._rules, enrolled_users)
        return payouts.get_paying_members(
            enrollments, fees.match_enrollment_renewals(net_fees, self._rules)
        )

    def members(self) -> DataFrame:
        """Return each first half joined to its members' enrollment fees, sequence numbers and renewals."""
        return payouts.join_first_halves(
            payouts.with_member_seq(self._paying_members), self.first_halves
        )

    @cached_property
    def _pairs(self) -> DataFrame:
        return materialize(
            payouts.build_member_pairs(self._paying_members, self.first_halves)
        )

    def pairs(self) -> DataFrame:
        """Return each first half's member pairs, flattened to one row per pair."""
        return payouts.flatten_member_pairs(self._pairs, self._sources.users)

    @cached_property
    def claims(self) -> DataFrame:
        """First halves whose own-tier pair has renewed, before the hold checks are applied."""
        return materialize(
            payouts.claims(self._pairs, self._sources.ledger_types, self._rules)
        )

    def duplicates(self) -> DataFrame:
        """Return the sponsors and tiers on hold because of duplicate claims."""
        user_names = self._sources.users.select("user_id", "user_name")
        return payouts.find_duplicate_claims(self.claims).join(user_names, "user_id")

    @cached_property
    def _guarded_claims(self) -> DataFrame:
        return payouts.with_hold_reason(self.claims, self._sources, self._rules)

    def held(self) -> DataFrame:
        """Return the claims on hold, each with its hold reason and a link to the sponsor's payment page."""
        payment_link = F.concat(
            F.lit(self._rules.payment_page), F.coalesce("user_name", F.lit(""))
        )
        return (
            self._guarded_claims.filter(F.isnotnull("hold_reason"))
            .join(self._sources.users, "user_id")
            .select(
                "entry_id",
                "user_id",
                "user_name",
                "tier",
                "amount",
                "hold_reason",
                payment_link.alias("payment_link"),
            )
        )

    def payable(self) -> DataFrame:
        """Return the claims that pass all hold checks."""
        return self._guarded_claims.filter(F.isnull("hold_reason"))

    def payout_list(self) -> DataFrame:
        """Return the payable claims, newest first."""
        bonus_rule = F.when(F.col("is_standard"), "Normal").otherwise(
            f"Promotion / Outside {self._rules.standard_window_days} days"
        )
        return (
            self.payable()
            .join(self._sources.users, "user_id")
            .select(
                "entry_id",
                "user_id",
                full_name("first_name", "last_name").alias("sponsor_name"),
                "user_name",
                "payout_type",
                "earned_date",
                F.date_format("earned_date", "MM/dd/yyyy").alias("earned_text"),
                "amount",
                F.lit("Second Half").alias("description"),
                "claim_count",
                "claim_seq",
                bonus_rule.alias("bonus_rule"),
                "promo_start",
                "promo_end",
            )
            .orderBy(F.desc("earned_date"), "payout_type", F.desc("amount"), "entry_id")
        )

    def liability(self) -> DataFrame:
        """Aggregate the potential liability of open first halves by tier, stage and age band."""
        pairs = payouts.filter_own_tier_pairs(self._pairs).select("entry_id", "members")
        claims = self._guarded_claims.select(
            "entry_id", F.isnull("hold_reason").alias("is_payable")
        )
        stage = first_match(
            [
                (F.col("is_payable"), "PAYABLE"),
                (~F.col("is_payable"), "HELD"),
                (F.col("members") == PAIR_SIZE, "NOT_RENEWED"),
            ]
        ).otherwise("NO_PAIR")
        age_days = calendar_days_between("earned_ts", F.lit(self._today))
        age_band = first_match(
            (age_days <= max_days, band) for max_days, band in AGE_BANDS.items()
        ).otherwise(OLDEST_BAND)
        return (
            self.first_halves.join(pairs, "entry_id", "left")
            .join(claims, "entry_id", "left")
            .groupBy("tier", stage.alias("stage"), age_band.alias("age_band"))
            .agg(
                F.count("*").alias("entries"),
                F.count_distinct("user_id").alias("sponsors"),
                total("amount").alias("amount"),
            )
        )
