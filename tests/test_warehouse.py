"""Tests for bucketed source tables in the session catalog."""

import pytest

from tests.awkward import EdgeCaseExtract
from tests.extracts import CAMPAIGN, at
from tests.support import contents, get_physical_plan, rows
from tests.work import measured
from tierline.operators.renewals import build_order_renewals
from tierline.plans.load import load
from tierline.plans.warehouse import store_in_catalog
from tierline.session import configured


@pytest.fixture(scope="module")
def stored(sources_of):
    """Return the ID of a skewed order with a third of all payments, plus the unbucketed and bucketed sources."""
    extract = EdgeCaseExtract(seed=3)
    skewed_order_id = extract.rows["member_orders"][0]["order_id"]
    for i in range(len(extract.rows["recurring_payments"]) // 2):
        extract.payment(skewed_order_id, i / 10)
    unbucketed = sources_of(extract)
    return (
        skewed_order_id,
        unbucketed,
        store_in_catalog(unbucketed, "bucketed_sources", buckets=4),
    )


def renewals(sources):
    return build_order_renewals(sources.orders, sources.payments)


def test_bucketed_join_avoids_shuffle_and_isolates_skewed_order(stored, spark):
    skewed_order_id, unbucketed, bucketed = stored
    non_skewed, skewed = bucketed.as_of(at(400)).order_pieces()
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "SortMergeJoin" in get_physical_plan(
            renewals(non_skewed)
        ) and "Exchange" not in get_physical_plan(renewals(non_skewed))
    assert (
        set(rows(skewed.payments, "order_id"))
        == set(rows(skewed.orders, "order_id"))
        == {(skewed_order_id,)}
    )
    assert (
        rows(bucketed.per_order(renewals))
        == rows(renewals(bucketed))
        == rows(renewals(unbucketed))
    )


def test_bucketed_load_produces_same_state_and_shuffles_fewer_payments(
    stored, spark, tmp_path
):
    def run_load(sources, name):
        with measured(spark) as metrics:
            state = load(sources, tmp_path / name, CAMPAIGN, at(400))
        return contents(state), metrics.shuffled_by("payment_ts")

    _, unbucketed, bucketed = stored
    (expected, baseline_shuffled), (actual, bucketed_shuffled) = run_load(
        unbucketed, "plain"
    ), run_load(bucketed, "bucketed")
    assert actual == expected
    assert (
        bucketed_shuffled
        <= bucketed.order_pieces()[1].payments.count()
        < baseline_shuffled
    )
