"""Queries that replay the extract's feeds through the streaming jobs and return the final results."""

from pyspark.sql import DataFrame, SparkSession

from tierline.operators.candidates import CYCLE_KEY
from tierline.operators.renewals import PAYMENT_ID_COLUMNS
from tierline.operators.tiers import BOUNDARY_COLUMNS
from tierline.plans.state import TRACKINGS
from tierline.queries.period import CAMPAIGN
from tierline.sources.scratch import scratch_location
from tierline.sources.store import Snapshot
from tierline.sources.tables import Sources
from tierline.streaming import bonus, cards, payments
from tierline.streaming.feeds import replay


def stream_bonus_refresh(spark: SparkSession, extract: str) -> DataFrame:
    """Replay orders and payments in micro-batches and return the current trackings."""
    sources = Sources.from_folder(spark, extract)
    location = scratch_location(spark, "stream")
    with replay(sources, "member_orders") as order_feed, replay(
        sources, "recurring_payments"
    ) as payment_feed:
        query = bonus.start_order_payment_stream(
            order_feed, payment_feed, sources, location, CAMPAIGN
        )
    query.awaitTermination()
    current_df = Snapshot(spark, location).table(TRACKINGS).filter("is_current")
    return current_df.select(
        *CYCLE_KEY,
        "candidate_key",
        "order_id",
        "tier",
        *BOUNDARY_COLUMNS,
        *PAYMENT_ID_COLUMNS
    )


def stream_order_renewals(spark: SparkSession, extract: str) -> DataFrame:
    """Replay payments in micro-batches and return the renewal status of each paid order."""
    sources = Sources.from_folder(spark, extract)
    location = scratch_location(spark, "stream")
    with replay(sources, "recurring_payments") as feed:
        query = payments.start_renewal_status_stream(feed, sources.orders, location)
    query.awaitTermination()
    renewals_df = (
        Snapshot(spark, location)
        .table(payments.RENEWAL_STATUS_TABLE)
        .filter("is_known")
    )
    return renewals_df.select(
        "order_id", "good_payments", *PAYMENT_ID_COLUMNS, "renewal_payment_id"
    )


def stream_net_bonuses(spark: SparkSession, extract: str) -> DataFrame:
    """Replay the ledger in micro-batches and return each user's unreversed and reversed bonus totals."""
    sources = Sources.from_folder(spark, extract)
    location = scratch_location(spark, "stream")
    with replay(sources, "commission_ledger") as feed:
        query = bonus.start_ledger_stream(feed, sources, location)
    query.awaitTermination()
    return Snapshot(spark, location).table(bonus.NET_BONUSES)


def stream_refund_matching(spark: SparkSession, extract: str) -> DataFrame:
    """Replay card transactions in micro-batches and return charges matched to the refunds that cover them."""
    sources = Sources.from_folder(spark, extract)
    location = scratch_location(spark, "stream")
    with replay(sources, "card_transactions") as feed:
        query = cards.start_refund_matching_stream(feed, location)
    query.awaitTermination()
    return cards.read_refund_matches(spark, location)


def stream_daily_takings(spark: SparkSession, extract: str) -> DataFrame:
    """Replay card transactions in micro-batches and return daily revenue totals per gateway."""
    sources = Sources.from_folder(spark, extract)
    location = scratch_location(spark, "stream")
    with replay(sources, "card_transactions") as feed:
        query = cards.start_daily_revenue_stream(feed, location)
    query.awaitTermination()
    return Snapshot(spark, location).table(cards.DAILY_REVENUE_TABLE)
