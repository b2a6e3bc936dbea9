"""Test that streams handle late, duplicate and out-of-order rows, with exactly-once results across restarts."""

import os
import shutil
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.extracts import CAMPAIGN, Extract, at, write_rows
from tests.support import Crash, rows
from tests.work import measured
from tierline.errors import StaleRunError
from tierline.plans.state import AWARDS, TRACKINGS, TRANSITIONS
from tierline.session import configured
from tierline.sources.store import StagedSnapshot, Snapshot
from tierline.streaming import bonus, cards, payments
from tierline.streaming.feeds import publish_batches, read_source_stream, replay
from tierline.streaming.orders import track_order_changes


class FileFeed:
    """A streaming file source backed by a directory that receives extract rows as Parquet files."""

    def __init__(self, spark, extract: Extract, table: str, parent: Path):
        self.spark = spark
        self.extract = extract
        self.table = table
        self.folder = parent / table
        self.files = count()
        self.folder.mkdir()

    def deliver(self, *row_ids: int) -> None:
        """Write the rows to a new file dated 30 days before the previous one, like a late copy that kept its mtime."""
        file_index = next(self.files)
        path = self.folder / f"{file_index}.parquet"
        mtime = at(-30 * file_index).timestamp()
        write_rows(self.table, [self.extract[row_id] for row_id in row_ids], path)
        os.utime(path, (mtime, mtime))

    def stream(self):
        return read_source_stream(self.spark, self.table, str(self.folder))


def interrupt_and_resume(start_query, after_publishing: bool) -> None:
    """Crash a stream just before or just after it publishes its next micro-batch, then restart it."""
    original_publish = StagedSnapshot.publish

    def crash_on_publish(staged):
        if after_publishing:
            original_publish(staged)
        raise Crash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        patch.setattr(StagedSnapshot, "publish", crash_on_publish)
        start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.mark.parametrize("after_publishing", [False, True])
def test_daily_revenue_counts_each_transaction_once(
    spark, tmp_path, location, after_publishing
):
    extract = Extract()
    feed = FileFeed(spark, extract, "card_transactions", tmp_path)
    first_charge = extract.charge("Fee", at(0), 10, gateway="Alpha ")
    feed.deliver(
        first_charge, first_charge, extract.charge("Fee", at(300), 7, success=False)
    )
    interrupt_and_resume(
        lambda: cards.start_daily_revenue_stream(feed.stream(), location),
        after_publishing,
    )
    feed.deliver(first_charge, extract.charge("Refund", at(0), -4, gateway="alpha"))
    cards.start_daily_revenue_stream(feed.stream(), location).awaitTermination()

    snapshot = Snapshot(spark, location)
    assert snapshot.table(cards.CARD_TRANSACTIONS_TABLE).count() == 3
    assert rows(snapshot.table(cards.DAILY_REVENUE_TABLE)) == {
        (at(0).date(), "alpha", 2, 0, 10, 4): 1,
        (at(300).date(), "unknown", 1, 1, 0, 0): 1,
    }


def test_refund_is_matched_once_regardless_of_arrival_order(spark, tmp_path, location):
    extract = Extract()
    feed = FileFeed(spark, extract, "card_transactions", tmp_path)
    charges = [extract.charge("Fee", at(0), 150, order_id=order) for order in (1, 2, 3)]
    refund_times = (at(31), at(0), at(31, microseconds=1))
    refunds = [
        extract.charge("Refund", ts, -150, order_id=order)
        for order, ts in enumerate(refund_times, start=1)
    ]
    for batch in ([charges[0], refunds[1], charges[2]], charges + refunds):
        feed.deliver(*batch)
        cards.start_refund_matching_stream(
            feed.stream(), location, lanes=3
        ).awaitTermination()
    with pytest.raises(StaleRunError, match="3 lanes"):
        cards.start_refund_matching_stream(feed.stream(), location, lanes=4)
    feed.deliver(*charges, *refunds)
    cards.start_refund_matching_stream(feed.stream(), location).awaitTermination()
    matches = rows(cards.read_refund_matches(spark, location), "charge_id", "refund_id")
    assert matches == {(charges[0], refunds[0]): 1, (charges[1], refunds[1]): 1}


def test_late_arriving_payments_retract_renewal(spark, sources_of, tmp_path, location):
    extract = Extract()
    order, other_order = (extract.order(extract.account(), at(0)) for _ in range(2))
    orders_df = sources_of(extract).orders
    feed = FileFeed(spark, extract, "recurring_payments", tmp_path)

    def read_renewal_status():
        status_df = Snapshot(spark, location).table(payments.RENEWAL_STATUS_TABLE)
        return set(rows(status_df, "order_id", "good_payments", "renewal_payment_id"))

    renewal = extract.payment(order, 30)
    other_renewal = extract.payment(other_order, 30)
    feed.deliver(
        renewal, other_renewal, extract.payment(order, 60), extract.payment(order, 90)
    )
    payments.start_renewal_status_stream(
        feed.stream(), orders_df, location
    ).awaitTermination()
    assert read_renewal_status() == {
        (order, 3, renewal),
        (other_order, 1, other_renewal),
    }

    feed.deliver(renewal, extract.payment(order, 0), extract.payment(order, 0))
    interrupt_and_resume(
        lambda: payments.start_renewal_status_stream(
            feed.stream(), orders_df, location
        ),
        after_publishing=True,
    )
    assert read_renewal_status() == {(order, 5, None), (other_order, 1, other_renewal)}


def test_reversal_applies_when_arriving_before_bonus_or_under_another_promoter(
    spark, sources_of, tmp_path, location
):
    extract = Extract()
    early_payee, late_payee, other_promoter = (extract.promoter() for _ in range(3))
    sources = sources_of(extract)
    feed = FileFeed(spark, extract, "commission_ledger", tmp_path)
    reversed_entry = extract.entry(early_payee, 105, at(1), 80)
    feed.deliver(
        reversed_entry,
        extract.entry(early_payee, 107, at(2), 160),
        extract.entry(late_payee, 111, at(9), -1, reverses_id=0),
    )
    bonus.start_ledger_stream(feed.stream(), sources, location).awaitTermination()
    feed.deliver(
        reversed_entry,
        extract.entry(other_promoter, 111, at(3), -80, reverses_id=reversed_entry),
        extract.entry(late_payee, 105, at(9), 30),
    )
    interrupt_and_resume(
        lambda: bonus.start_ledger_stream(feed.stream(), sources, location),
        after_publishing=False,
    )
    assert rows(Snapshot(spark, location).table(bonus.NET_BONUSES)) == {
        (extract[early_payee]["user_id"], 1, 160, 1, 80): 1,
        (extract[late_payee]["user_id"], 0, 0, 1, 30): 1,
    }


def test_bonus_state_updates_only_sponsors_affected_by_batch(
    spark, sources_of, tmp_path, location
):
    extract = Extract()
    growing_sponsor, idle_sponsor, shrinking_sponsor = (
        extract.sponsor() for _ in range(3)
    )
    first, second = (extract.customer_order(growing_sponsor, at(day)) for day in (1, 2))
    idle_order, cancelled_order = (
        extract.customer_order(sponsor, at(1))
        for sponsor in (idle_sponsor, shrinking_sponsor)
    )
    sources = sources_of(extract)
    order_feed, payment_feed = (
        FileFeed(spark, extract, table, tmp_path)
        for table in ("member_orders", "recurring_payments")
    )

    def start_query(run_ts):
        streams = order_feed.stream(), payment_feed.stream()
        return bonus.start_order_payment_stream(
            *streams, sources, location, CAMPAIGN, clock=lambda: run_ts
        )

    order_feed.deliver(first, idle_order, cancelled_order)
    payment_feed.deliver(extract.payment(first, 30), extract.payment(second, 30))
    start_query(at(40)).awaitTermination()
    extract[cancelled_order].update(status="Cancelled", status_ts=at(41))
    order_feed.deliver(second, cancelled_order)
    interrupt_and_resume(lambda: start_query(at(41)), after_publishing=True)

    snapshot = Snapshot(spark, location)
    current = rows(
        snapshot.table(TRACKINGS).filter("is_current"),
        "order_id",
        "tier",
        "last_seen_at",
    )
    assert current == {
        (first, "TIER1", at(41)): 1,
        (second, "TIER1", at(41)): 1,
        (idle_order, "TIER1_EXT", at(40)): 1,
    }
    transitions = rows(snapshot.table(TRANSITIONS), "order_id", "change_type")
    assert transitions == {(first, "REPLACED"): 1, (cancelled_order, "INACTIVATED"): 1}
    assert rows(snapshot.table(AWARDS), "sponsor_id", "half") == {
        (growing_sponsor, "FIRST"): 1,
        (growing_sponsor, "SECOND"): 1,
    }


def test_order_state_changes_only_with_new_version_or_first_two_payments(
    spark, tmp_path, location
):
    extract = Extract()
    order = extract.order(
        extract.account(), at(0, microseconds=7), schedules=[None], coupon_code='"é\n'
    )
    order_feed, payment_feed = (
        FileFeed(spark, extract, table, tmp_path)
        for table in ("member_orders", "recurring_payments")
    )
    early, first, second, third = (
        extract.payment(order, days) for days in (1, 30, 60, 90)
    )

    def collect_changes():
        emitted = []
        stream_df = track_order_changes(order_feed.stream(), payment_feed.stream())
        publish_batches(
            stream_df, location, lambda _, batch_df: emitted.extend(batch_df.collect())
        ).awaitTermination()
        return [
            (row.latest.asDict(), [payment.payment_id for payment in row.payments])
            for row in emitted
        ]

    payment_feed.deliver(
        third, first, first, first, second, extract.payment(order, 0, reverted=True)
    )
    assert collect_changes() == []
    order_feed.deliver(order)
    assert collect_changes() == [(extract[order], [first, second])]
    order_feed.deliver(order)
    payment_feed.deliver(second, third)
    assert collect_changes() == []
    payment_feed.deliver(early)
    assert collect_changes() == [(extract[order], [early, first, second])]


def test_order_reassigned_and_moved_back_is_tracked_without_python_state_operator(
    spark, tmp_path, location
):
    extract = Extract()
    old_account = extract.account()
    new_account = extract.account()
    order = extract.order(old_account, at(0))
    order_feed, payment_feed = (
        FileFeed(spark, extract, table, tmp_path)
        for table in ("member_orders", "recurring_payments")
    )
    emitted = []
    for account in (old_account, new_account, new_account, old_account):
        extract[order]["customer_id"] = account
        order_feed.deliver(order)
        stream_df = track_order_changes(order_feed.stream(), payment_feed.stream())
        query = publish_batches(
            stream_df, location, lambda _, batch_df: emitted.extend(batch_df.collect())
        )
        query.awaitTermination()
    accounts = [
        (
            row.latest.customer_id,
            [placement.customer_id for placement in row.placements],
        )
        for row in emitted
    ]
    assert accounts == [
        (old_account, [old_account]),
        (new_account, [old_account, new_account]),
        (old_account, [old_account, new_account]),
    ]
    assert emitted[0].revision < emitted[1].revision < emitted[2].revision
    assert [
        operator.operatorName for operator in query.lastProgress.stateOperators
    ] == ["stateStoreSave"]


def test_batch_reads_do_not_grow_with_history_and_restart_detects_sponsor_change(
    spark, sources_of, tmp_path, location
):
    extract = Extract()
    sponsors = [extract.sponsor() for _ in range(3000)]
    order_ids = [
        extract.customer_order(sponsor, at(day))
        for sponsor in sponsors
        for day in (1, 2)
    ]
    payment_history = [
        [extract.payment(order, 30 * month) for month in range(1, 9)]
        for order in order_ids
    ]
    sources, days = sources_of(extract), count(400)
    order_feed, payment_feed = (
        FileFeed(spark, extract, table, tmp_path)
        for table in ("member_orders", "recurring_payments")
    )

    def measure_rows_read(start, end):
        order_feed.deliver(*order_ids[start:end])
        payment_feed.deliver(
            *(
                payment
                for order_payments in payment_history[start:end]
                for payment in order_payments
            )
        )
        streams = (order_feed.stream(), payment_feed.stream())
        clock = lambda: at(next(days))
        with measured(spark) as metrics:
            bonus.start_order_payment_stream(
                *streams, sources, location, CAMPAIGN, clock=clock
            ).awaitTermination()
        return metrics.read_from(location)

    measure_rows_read(1, 1001)
    baseline_rows_read = measure_rows_read(0, 1)
    measure_rows_read(1002, 5999)
    assert measure_rows_read(1001, 1002) < 1.2 * baseline_rows_read

    extract[extract[order_ids[0]]["customer_id"]]["sponsor_user_id"] = extract[
        sponsors[1]
    ]["user_id"]
    sources = sources_of(extract)
    measure_rows_read(5999, 6000)
    reassigned_df = (
        Snapshot(spark, location)
        .table(TRACKINGS)
        .filter(f"order_id = {order_ids[0]} AND is_current")
    )
    assert rows(reassigned_df, "sponsor_id", "first_payment_id") == {
        (sponsors[1], payment_history[0][0]): 1
    }


def test_stream_fails_when_published_state_has_no_checkpoint(spark, tmp_path, location):
    extract = Extract()
    feed = FileFeed(spark, extract, "card_transactions", tmp_path)
    feed.deliver(extract.charge("Fee", at(0), 10))
    publish_batches(
        feed.stream(), location, lambda staged, batch_df: None
    ).awaitTermination()
    copy_dir = shutil.copytree(
        location, tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(StreamingQueryException, match="checkpoint is gone"):
        publish_batches(
            feed.stream(), str(copy_dir), lambda staged, batch_df: None
        ).awaitTermination()


def test_replay_sets_state_partitions_and_delivers_all_rows_in_multiple_batches(
    spark, sources_of, location
):
    extract = Extract()
    charges = {(extract.charge("Fee", at(day), 10),): 1 for day in range(30)}
    with configured(spark, {"spark.sql.shuffle.partitions": "500"}):
        with replay(sources_of(extract), "card_transactions") as stream_df:
            query = cards.start_daily_revenue_stream(stream_df, location)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
        query.awaitTermination()
    assert [
        progress.stateOperators[0].numShufflePartitions
        for progress in query.recentProgress
    ] == [8, 8, 8]
    assert (
        rows(
            Snapshot(spark, location).table(cards.CARD_TRANSACTIONS_TABLE),
            "transaction_id",
        )
        == charges
    )
