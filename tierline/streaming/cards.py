"""Streaming jobs for card transactions: daily revenue and fully refunded charges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierline.errors import StaleRunError
from tierline.functions.money import AMOUNT_TYPE, sum_inflows, sum_outflows, total
from tierline.functions.text import normalize_text
from tierline.functions.times import date_of, start_of_month, plus_months
from tierline.rules import PAYOUT_RULES, PayoutRules
from tierline.sources.store import StagedSnapshot
from tierline.streaming.feeds import publish_batches, start, deduplicate_stream

CARD_TRANSACTIONS_TABLE = "card_transactions"
DAILY_REVENUE_TABLE = "daily_takings"
REFUND_MATCHES_TABLE = "refund_matches"
DEFAULT_STATE_PARTITIONS = 8
REFUND_MATCH_SCHEMA = f"charge_id long, refund_id long, order_id long, charge_ts timestamp_ntz, refund_ts timestamp_ntz, amount {AMOUNT_TYPE}"


def start_daily_revenue_stream(
    transactions: DataFrame, location: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated transactions to `CARD_TRANSACTIONS_TABLE` and update `DAILY_REVENUE_TABLE` by day and gateway."""
    key = ["charge_date", "gateway"]

    def process_batch(staged: StagedSnapshot, batch_df: DataFrame) -> None:
        totals = aggregate_daily_revenue(
            staged.append(CARD_TRANSACTIONS_TABLE, batch_df)
        )
        if (existing_totals := staged.get(DAILY_REVENUE_TABLE)) is not None:
            totals = (
                totals.unionByName(existing_totals.join(totals, key, "left_semi"))
                .groupBy(*key)
                .agg(
                    *(F.sum(name).alias(name) for name in ("attempts", "declined")),
                    *(total(name).alias(name) for name in ("charged", "refunded")),
                )
            )
        staged.upsert(DAILY_REVENUE_TABLE, totals, key)

    return publish_batches(
        deduplicate_stream(transactions, "transaction_id"),
        location,
        process_batch,
        trigger_interval,
    )


def aggregate_daily_revenue(transactions: DataFrame) -> DataFrame:
    """Aggregate attempts, declines and successful amounts by day and gateway. The input must be deduplicated."""
    settled_amount = F.when(F.col("success"), F.col("amount"))
    gateway = F.coalesce(normalize_text("gateway"), F.lit("unknown"))
    return transactions.groupBy(
        date_of("created_ts").alias("charge_date"), gateway.alias("gateway")
    ).agg(
        F.count("*").alias("attempts"),
        F.count_if(~F.col("success")).alias("declined"),
        sum_inflows(settled_amount).alias("charged"),
        sum_outflows(settled_amount).alias("refunded"),
    )


def start_refund_matching_stream(
    transactions: DataFrame,
    location: str,
    trigger_interval: str | None = None,
    rules: PayoutRules = PAYOUT_RULES,
    lanes: int | None = None,
) -> StreamingQuery:
    """Match charges above the renewal fee threshold to full refunds on the same order within one month.

    This is a stream-stream join that buffers both sides in state and appends a match once both have
    arrived. The join key is salted to handle skew: each charge is keyed by order, month and one of `lanes`
    salt buckets. Refunds are far less common, so each is replicated to every bucket of the two months it
    can match. This spreads a hot order's charges over `lanes` tasks per month, at the cost of `lanes` copies
    of each refund per month. The state depends on the bucket count, so it is fixed when the stream first starts.
    """
    lanes = _pin_state_partitions(transactions.sparkSession, location, lanes)
    settled_df = transactions.filter(F.col("success") & F.isnotnull("order_id"))

    def prepare_join_side(df: DataFrame, prefix: str) -> DataFrame:
        deduplicated_df = deduplicate_stream(
            df.select("order_id", "transaction_id", "created_ts", "amount"),
            "transaction_id",
        )
        return deduplicated_df.toDF(
            "order_id", f"{prefix}_id", f"{prefix}_ts", f"{prefix}_amount"
        )

    charges = prepare_join_side(
        settled_df.filter(F.col("amount") > rules.renewal_fee_above), "charge"
    )
    refunds = prepare_join_side(
        settled_df.filter(F.col("amount") < rules.refund_below), "refund"
    )
    charge_join_keys = {
        "month": start_of_month("charge_ts"),
        "lane": F.pmod(F.hash("charge_id"), F.lit(lanes)),
    }
    months = F.explode(
        F.array(
            start_of_month("refund_ts"), F.add_months(start_of_month("refund_ts"), -1)
        )
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))
    matches = (
        charges.withColumns(charge_join_keys)
        .join(
            refunds.withColumn("month", months).withColumn("lane", all_salts),
            ["order_id", "month", "lane"],
        )
        .filter(
            F.col("refund_ts").between(F.col("charge_ts"), plus_months("charge_ts", 1))
        )
        .filter(F.col("charge_amount") + F.col("refund_amount") <= 0)
        .select(
            "charge_id",
            "refund_id",
            "order_id",
            "charge_ts",
            "refund_ts",
            F.col("charge_amount").alias("amount"),
        )
    )
    return start(
        matches.writeStream.format("parquet").option(
            "path", f"{location}/{REFUND_MATCHES_TABLE}"
        ),
        location,
        trigger_interval,
    )


def _pin_state_partitions(
    spark: SparkSession, location: str, requested_buckets: int | None
) -> int:
    staged = StagedSnapshot(spark, location)
    if "lanes" not in staged.notes:
        staged.notes["lanes"] = requested_buckets or DEFAULT_STATE_PARTITIONS
        staged.publish()
    if requested_buckets not in (None, staged.notes["lanes"]):
        raise StaleRunError(
            f"the stream at {location} was started with {staged.notes['lanes']} lanes"
        )
    return staged.notes["lanes"]


def read_refund_matches(spark: SparkSession, location: str) -> DataFrame:
    """Read the matches committed so far by `start_refund_matching_stream`."""
    return spark.read.schema(REFUND_MATCH_SCHEMA).parquet(
        f"{location}/{REFUND_MATCHES_TABLE}"
    )
