"""Test that per-task data volume in charge attribution stays bounded as the input grows."""

import pytest

from tests.extracts import BASIC, ELITE, PRO, Extract, at
from tests.support import assert_same_rows, run_sql
from tests.work import measured
from tierline import sizing
from tierline.queries import attribution, attribution_sql, programme, programme_sql
from tierline.session import configured

CHARGES, ROWS_PER_TASK = 12_000, 1000
CHARGE_TYPES = (
    "Enrollment",
    "Terms Accepted",
    "Membership™ Pro",
    "Business Centre Fee",
    None,
)
SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a skewed extract: every third charge is billed to the first promoter, and some charges are duplicated."""
    extract = Extract()
    promoters = [extract.promoter() for _ in range(499)]
    accounts = [extract.account(extract[promoter]["user_id"]) for promoter in promoters]
    orders = [
        extract.order(account, at(0), product_code=code)
        for account in accounts
        for code in (ELITE, BASIC)
    ]
    for order in orders[::4]:
        extract.change(order, at(5), PRO, ELITE)
    for i in range(CHARGES):
        billing_key = (
            {"order_id": orders[i % len(orders)]}
            if i % 3
            else {"promoter_id": promoters[0]}
        )
        charge = extract.charge(
            CHARGE_TYPES[i % len(CHARGE_TYPES)], at(minutes=i), 5, **billing_key
        )
        if i % 100 == 0:
            extract.redeliver("card_transactions", charge)
    return extract.write(tmp_path_factory.mktemp("feed"))


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


def test_lookup_task_count_scales_with_row_width(spark, folder, monkeypatch):
    monkeypatch.setattr(sizing, "VALUES_PER_TASK", 10 * ROWS_PER_TASK, raising=False)
    with configured(spark, SETTINGS):
        result_df = attribution.link_charges_by_history(spark, folder)
        with measured(spark) as metrics:
            actual = result_df.collect()
    assert_same_rows(
        actual, run_sql(folder, attribution_sql.CHARGES_LINKED_BY_HISTORY)[1]
    )
    lookup_task_reads = max(metrics.task_reads.values(), key=sum)
    assert sum(lookup_task_reads) > CHARGES and max(lookup_task_reads) < ROWS_PER_TASK


def test_skewed_billing_key_is_split_across_tasks_regardless_of_compression(
    spark, folder
):
    with configured(spark, SETTINGS), measured(spark) as metrics:
        actual = attribution.link_enrollment_charges(spark, folder).collect()
    assert_same_rows(
        actual, run_sql(folder, attribution_sql.LINKED_ENROLLMENT_CHARGES)[1]
    )
    assert max(map(max, metrics.task_reads.values())) < 2 * ROWS_PER_TASK


def test_lazily_evaluated_result_has_bounded_shuffle_writes_per_task(spark, folder):
    with configured(spark, SETTINGS | {"spark.sql.files.minPartitionNum": "1"}):
        result_df = programme.moved_charges(spark, folder)
        with measured(spark) as metrics:
            actual = result_df.collect()
    assert actual
    assert_same_rows(actual, run_sql(folder, programme_sql.MOVED_CHARGES)[1])
    assert (
        sum(metrics.task_writes) > CHARGES
        and max(metrics.task_writes) < 4 * ROWS_PER_TASK
    )
