"""Streaming job that maintains each order's renewal status from the payment feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierline.functions.columns import is_true, explode_structs, named_struct
from tierline.operators.joins import filter_by_keys
from tierline.operators.renewals import (
    get_first_two_payments,
    filter_valid_payments,
    with_renewal,
)
from tierline.rules import BONUS_RULES, BonusRules
from tierline.sources.store import StagedSnapshot
from tierline.streaming.feeds import publish_batches, deduplicate_stream

GOOD_PAYMENTS_TABLE = "good_payments"
RENEWAL_STATUS_TABLE = "renewal_status"


def start_renewal_status_stream(
    payments: DataFrame,
    orders: DataFrame,
    location: str,
    trigger_interval: str | None = None,
    rules: BonusRules = BONUS_RULES,
) -> StreamingQuery:
    """Maintain `RENEWAL_STATUS_TABLE` with each paid order's valid payment count, first two payments and renewal.

    New payments are ranked only against the two stored ones, so a late payment can replace the renewal
    without rescanning the order's history. Orders missing from `orders` are kept with `is_known` set to false.
    """
    known_orders = orders.select("order_id", "order_ts", F.lit(True).alias("is_known"))

    def process_batch(staged: StagedSnapshot, batch_df: DataFrame) -> None:
        candidates = staged.append(GOOD_PAYMENTS_TABLE, batch_df).withColumn(
            "payments", F.lit(1).cast("long")
        )
        if (existing_status := staged.get(RENEWAL_STATUS_TABLE)) is not None:
            candidates = candidates.unionByName(
                _unpivot_stored_payments(
                    filter_by_keys(existing_status, candidates, "order_id")
                )
            )
        counts = candidates.groupBy("order_id").agg(
            F.sum("payments").alias("good_payments")
        )
        payment_summary = counts.join(
            get_first_two_payments(candidates), "order_id"
        ).join(known_orders, "order_id", "left")
        renewal_status = with_renewal(payment_summary, rules).withColumn(
            "is_known", is_true("is_known")
        )
        staged.upsert(RENEWAL_STATUS_TABLE, renewal_status, key=["order_id"])

    return publish_batches(
        deduplicate_stream(filter_valid_payments(payments), "payment_id"),
        location,
        process_batch,
        trigger_interval,
    )


def _unpivot_stored_payments(renewal_status: DataFrame) -> DataFrame:
    """Unpivot each order's stored payments into rows. The first payment's row carries the running payment count."""
    first = named_struct(
        payment_id="first_payment_id",
        payment_ts="first_payment_ts",
        payments="good_payments",
    )
    second = named_struct(
        payment_id="second_payment_id",
        payment_ts="second_payment_ts",
        payments=F.lit(0).cast("long"),
    )
    return renewal_status.select(
        "order_id",
        explode_structs([first, F.when(F.isnotnull("second_payment_id"), second)]),
    )
