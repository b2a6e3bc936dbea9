"""Builder for small test extracts. All people, names, addresses and codes are synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tierline.sources.schemas import SCHEMAS

START = datetime(2026, 3, 2, 9)
CAMPAIGN = "LAUNCH_26"
PRO, ELITE, BASIC, APP, KIT = 20, 23, 12, 19, 7

PRODUCTS = {
    4: ("Guest Pass", "0"),
    KIT: ("Starter Kit", "35"),
    BASIC: ("Membership Basic", "19.97"),
    APP: ("App Subscription", "14.5"),
    PRO: ("Membership Pro", "89.95"),
    ELITE: ("Membership Elite", "129.95"),
    28: (None, "74.5"),
}
# type_code -> (type_name, kind, elite_amount, mixed_amount)
LEDGER_TYPES = {
    10: ("Monthly Residual", 0, None, None),
    40: ("Admin Adjustment", 0, None, None),
    105: ("Launch Bonus 1", 0, 80, 30),
    106: ("Launch Bonus 1 - 2nd Half", 0, None, None),
    107: ("Launch Bonus 2", 0, 160, 60),
    108: ("Launch Bonus 2 - 2nd Half", 0, None, None),
    109: ("Launch Bonus 3", 0, 240, 90),
    110: ("LAUNCH BONUS 3 (2nd half)", 0, None, None),
    111: ("Launch Bonus 1 Reversal", 1, None, None),
    112: ("Launch Bonus 2 Reversal", 1, None, None),
    113: ("Launch Bonus 3 Reversal", 1, None, None),
    114: ("Launch Bonus Manual Entry", 0, None, None),
}


def at(days: float = 0, **kwargs: float) -> datetime:
    """Return a timestamp offset from the default cycle start."""
    return START + timedelta(days=days, **kwargs)


class Extract:
    """Build source tables row by row, with reference tables prepopulated. Generated IDs are unique across tables."""

    def __init__(self):
        self.rows: dict[str, list[dict]] = {name: [] for name in SCHEMAS}
        self._by_id: dict[int, dict] = {}
        self._last_id = 2**33
        for code, (name, price) in PRODUCTS.items():
            self.add("products", product_code=code, name=name, price=Decimal(price))
        for code, (name, kind, elite_amount, mixed_amount) in LEDGER_TYPES.items():
            rates = {"elite_amount": elite_amount, "mixed_amount": mixed_amount}
            self.add(
                "ledger_types",
                type_code=code,
                type_name=name,
                active=True,
                kind=kind,
                **rates,
            )
        self.campaign_id = self.campaign(CAMPAIGN, excluded=(4, 19, 22))

    def __getitem__(self, row_id: int) -> dict:
        return self._by_id[row_id]

    def add(self, table: str, **values) -> int:
        """Add a row and return its ID, generating one if none is given."""
        id_column = SCHEMAS[table].names[0]
        self._last_id += 1
        row = dict.fromkeys(SCHEMAS[table].names) | {id_column: self._last_id} | values
        assert row.keys() == set(SCHEMAS[table].names)
        self.rows[table].append(row)
        self._by_id[row[id_column]] = row
        return row[id_column]

    def campaign(self, code: str, excluded=(), **values) -> int:
        settings = [
            {"product_code": product, "is_excluded": True} for product in excluded
        ]
        dates = {
            "start_ts": datetime(2026, 1, 1),
            "end_ts": datetime(2026, 12, 31),
            "created_at": at(-90),
        }
        defaults = {
            "code": code,
            "promo_type": "BONUS",
            "name": code.title(),
            "product_settings": settings,
        }
        return self.add("promotions", **defaults | dates | values)

    def user(self, **values) -> int:
        return self.add("user_profiles", **{"tenant": "main"} | values)

    def promoter(self, sponsor: int | None = None, **values) -> int:
        defaults = {
            "sponsor_id": sponsor,
            "enroll_ts": START,
            "active": 1,
            "agent_status": 1,
        }
        return self.add(
            "promoters",
            **defaults | {"user_id": values.get("user_id") or self.user()} | values,
        )

    def sponsor(self, start: datetime = START, **values) -> int:
        """Add a promoter whose cycle has three stored one-week tier windows."""
        windows = {
            f"tier{level}_{bound}": start + timedelta(weeks=level - 1 + offset)
            for level in (1, 2, 3)
            for offset, bound in enumerate(("start", "end"))
        }
        return self.promoter(**{"enroll_ts": start} | windows | values)

    def account(self, user: int | None = None, **values) -> int:
        return self.add("customer_accounts", user_id=user or self.user(), **values)

    def order(self, customer: int, time: datetime, **values) -> int:
        defaults = {
            "product_code": PRO,
            "is_elite": True,
            "status": "Active",
            "order_ts": time,
            "created_ts": time,
        }
        return self.add("member_orders", customer_id=customer, **defaults | values)

    def recruit_order(
        self, sponsor: int, time: datetime, recruit: dict | None = None, **values
    ) -> int:
        """Add an order for a new promoter under `sponsor`."""
        promoter = self.promoter(sponsor, **{"enroll_ts": time} | (recruit or {}))
        return self.order(self.account(self[promoter]["user_id"]), time, **values)

    def customer_order(self, sponsor: int, time: datetime, **values) -> int:
        """Add an order for a new customer referred by `sponsor`."""
        return self.order(
            self.account(sponsor_user_id=self[sponsor]["user_id"], enroll_ts=time),
            time,
            **values,
        )

    def payment(self, order: int, days: float, **values) -> int:
        """Add a successful payment `days` days after the order was created."""
        time = self[order]["created_ts"] + timedelta(days=days)
        defaults = {
            "order_id": order,
            "created_ts": time,
            "received_ts": time,
            "status": "SUCCESS",
        }
        return self.add("recurring_payments", **defaults | values)

    def change(
        self,
        order: int,
        time: datetime,
        previous_product: int,
        new_product: int,
        **values,
    ) -> int:
        codes = {
            "previous_product_code": previous_product,
            "new_product_code": new_product,
        }
        return self.add(
            "product_changes", order_id=order, created_ts=time, **codes, **values
        )

    def charge(
        self, type_name: str | None, time: datetime, amount: str | int, **values
    ) -> int:
        defaults = {
            "type_name": type_name,
            "created_ts": time,
            "amount": Decimal(amount),
            "success": True,
        }
        return self.add("card_transactions", **defaults | values)

    def entry(
        self, promoter: int, type_code: int, time: datetime, amount: str | int, **values
    ) -> int:
        defaults = {
            "promoter_id": promoter,
            "type_code": type_code,
            "earned_ts": time,
            "created_ts": time,
        }
        return self.add(
            "commission_ledger", amount=Decimal(amount), **defaults | values
        )

    def redeliver(self, table: str, row_id: int) -> None:
        """Append a duplicate row to simulate redelivery by a feed."""
        self.rows[table].append(self[row_id])

    def write(self, folder: Path) -> str:
        """Write all tables as Parquet and return the extract's path."""
        for name, rows in self.rows.items():
            write_rows(name, rows, folder / f"{name}.parquet")
        return str(folder)


def write_rows(table: str, rows: list[dict], path: Path) -> None:
    """Write the rows of a source table to a single Parquet file."""
    schema = pa.schema(
        field.with_nullable(True) for field in to_arrow_schema(SCHEMAS[table])
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
