"""Source table schemas. The first column of each table is its primary key."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampNTZType()
MONEY = DecimalType(19, 4)


def _required_fields(**columns: DataType) -> list[StructField]:
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in columns.items()
    ]


def _optional_fields(**columns: DataType) -> list[StructField]:
    return [
        StructField(name, data_type, nullable=True)
        for name, data_type in columns.items()
    ]


SCHEMAS = {
    "user_profiles": StructType(
        _required_fields(user_id=LONG)
        + _optional_fields(user_name=TEXT, first_name=TEXT, last_name=TEXT, email=TEXT)
        + _optional_fields(special_code=TEXT, tenant=TEXT, is_promoter=FLAG)
    ),
    "promoters": StructType(
        _required_fields(promoter_id=LONG, user_id=LONG)
        + _optional_fields(sponsor_id=LONG, previous_sponsor_id=LONG, moved_ts=TIME)
        + _required_fields(enroll_ts=TIME)
        + _optional_fields(active=INT, agent_status=INT, free_type=INT, rank_level=INT)
        + _optional_fields(
            tier1_start=TIME, tier1_end=TIME, tier2_start=TIME, tier2_end=TIME
        )
        + _optional_fields(tier3_start=TIME, tier3_end=TIME)
    ),
    "customer_accounts": StructType(
        _required_fields(customer_id=LONG, user_id=LONG)
        + _optional_fields(sponsor_user_id=LONG, enroll_ts=TIME)
    ),
    "member_orders": StructType(
        _required_fields(order_id=LONG, customer_id=LONG, product_code=LONG)
        + _optional_fields(order_ts=TIME)
        + _required_fields(created_ts=TIME)
        + _optional_fields(
            status=TEXT,
            status_ts=TIME,
            coupon_code=TEXT,
            turbo=FLAG,
            is_elite=FLAG,
            promo_coupon=FLAG,
        )
        + _optional_fields(
            permanent_promo_coupon=FLAG,
            free_commission=FLAG,
            dag_customer=FLAG,
            promo_price=FLAG,
        )
        + _optional_fields(
            schedules=ArrayType(
                StructType(_optional_fields(next_payment_ts=TIME, payment_count=INT))
            )
        )
    ),
    "recurring_payments": StructType(
        _required_fields(payment_id=LONG, order_id=LONG, created_ts=TIME)
        + _optional_fields(status=TEXT, reverted=FLAG, reverted_ts=TIME)
        + _required_fields(received_ts=TIME)
    ),
    "product_changes": StructType(
        _required_fields(
            change_id=LONG,
            order_id=LONG,
            previous_product_code=LONG,
            new_product_code=LONG,
        )
        + _optional_fields(is_elite_upgrade=FLAG)
        + _required_fields(created_ts=TIME)
    ),
    "card_transactions": StructType(
        _required_fields(transaction_id=LONG)
        + _optional_fields(type_name=TEXT, order_id=LONG, promoter_id=LONG)
        + _required_fields(created_ts=TIME, amount=MONEY)
        + _optional_fields(
            description=TEXT, gateway=TEXT, external_id=TEXT, success=FLAG
        )
    ),
    "commission_ledger": StructType(
        _required_fields(entry_id=LONG, type_code=LONG, promoter_id=LONG, amount=MONEY)
        + _optional_fields(description=TEXT)
        + _required_fields(earned_ts=TIME)
        + _optional_fields(payment_ts=TIME, paid=FLAG, kind=INT)
        + _required_fields(created_ts=TIME)
        + _optional_fields(reverses_id=LONG)
    ),
    "stored_trackings": StructType(
        _required_fields(
            tracking_id=LONG,
            created_at=TIME,
            promotion_id=LONG,
            sponsor_id=LONG,
            cycle_start=TIME,
        )
        + _optional_fields(
            promoter_id=LONG, customer_id=LONG, user_id=LONG, candidate_type=TEXT
        )
        + _required_fields(order_id=LONG, tier=TEXT)
        + _optional_fields(
            first_payment_id=LONG, second_payment_id=LONG, is_current=FLAG
        )
        + _optional_fields(
            first_seen_at=TIME,
            last_seen_at=TIME,
            inactivated_at=TIME,
            transition_logged_at=TIME,
        )
    ),
    "products": StructType(
        _required_fields(product_code=LONG) + _optional_fields(name=TEXT, price=MONEY)
    ),
    "ledger_types": StructType(
        _required_fields(type_code=LONG, type_name=TEXT, active=FLAG, kind=INT)
        + _optional_fields(elite_amount=MONEY, mixed_amount=MONEY)
    ),
    "promotions": StructType(
        _required_fields(promotion_id=LONG, code=TEXT, promo_type=TEXT, name=TEXT)
        + _optional_fields(description=TEXT)
        + _required_fields(start_ts=TIME, end_ts=TIME, created_at=TIME)
        + _optional_fields(
            product_settings=ArrayType(
                StructType(_optional_fields(product_code=LONG, is_excluded=FLAG))
            )
        )
        + _optional_fields(voucher_codes=ArrayType(TEXT))
    ),
}

# Referenced table for each foreign key column name. Does not apply to a table's own primary key.
_FOREIGN_KEY_TARGETS = {
    "user_id": "user_profiles",
    "sponsor_user_id": "user_profiles",
    "promoter_id": "promoters",
    "sponsor_id": "promoters",
    "previous_sponsor_id": "promoters",
    "customer_id": "customer_accounts",
    "order_id": "member_orders",
    "product_code": "products",
    "previous_product_code": "products",
    "new_product_code": "products",
    "type_code": "ledger_types",
}


def id_column(table: str) -> str:
    """Return the name of the table's primary key column."""
    return SCHEMAS[table].names[0]


def foreign_keys(table: str) -> dict[str, tuple[str, str]]:
    """Map each of the table's foreign key columns to the referenced table and its primary key column."""
    fk_columns = [
        name for name in SCHEMAS[table].names[1:] if name in _FOREIGN_KEY_TARGETS
    ]
    return {
        name: (_FOREIGN_KEY_TARGETS[name], id_column(_FOREIGN_KEY_TARGETS[name]))
        for name in fk_columns
    }
