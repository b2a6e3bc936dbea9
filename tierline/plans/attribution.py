"""Job that attributes each member card transaction to the order and service it paid for."""

from pyspark.sql import DataFrame

from tierline.operators.attribution import (
    ORDER_FLAGS,
    attribute_transactions,
    with_order_flags,
)
from tierline.operators.vouchers import with_coupons, with_passes_and_tokens
from tierline.sizing import bounded_tasks
from tierline.sources.store import publishing
from tierline.sources.tables import Sources

ATTRIBUTED_TABLE = "attributed_transactions"
PUBLISHED_COLUMNS = (
    "transaction_id",
    "user_id",
    "customer_id",
    "type_name",
    "created_ts",
    "amount",
    "order_id",
    "service",
    *ORDER_FLAGS,
    "guest_pass",
    "token",
    "token_type",
    "coupon_used",
    "coupon_type",
)


def build_attributed_transactions(sources: Sources) -> DataFrame:
    """Return member transactions with their order, service and order flags."""
    return with_order_flags(attribute_transactions(sources), sources)


def publish_attribution(sources: Sources, location: str) -> DataFrame:
    """Overwrite and return the attributed table. Transactions with no matching order or service are kept."""
    with publishing(sources.spark, location) as staged, bounded_tasks(
        sources.transactions
    ):
        attributed_df = with_passes_and_tokens(
            build_attributed_transactions(sources), sources.promotions
        )
        return staged.replace(
            ATTRIBUTED_TABLE,
            with_coupons(attributed_df, sources.promotions).select(*PUBLISHED_COLUMNS),
        )
