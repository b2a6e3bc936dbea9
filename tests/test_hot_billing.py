"""Attribution must not overload a single task when one billing record holds a third of all charges."""

import pytest

from tests.extracts import BASIC, ELITE, PRO, Extract, at, write_rows
from tests.support import assert_same_rows, run_sql
from tests.work import measured
from tierline import sizing
from tierline.queries import attribution, attribution_sql, programme, programme_sql
from tierline.session import configured

CHARGES, ROWS_PER_TASK, FILES = 24_000, 2000, 8
CHARGE_TYPES = (
    "Enrollment",
    "Terms Accepted",
    "Membership™ Pro",
    "Business Centre Fee",
    None,
)
SKEW_THRESHOLD_KEY = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
SKEW_FACTOR_KEY = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
SETTINGS = {
    SKEW_THRESHOLD_KEY: "256m",
    SKEW_FACTOR_KEY: "5",
    "spark.sql.autoBroadcastJoinThreshold": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a skewed extract: every third charge goes to the first member, the rest round-robin to all orders."""
    extract = Extract()
    extract_dir = tmp_path_factory.mktemp("hot_billing")
    promoters = [extract.promoter() for _ in range(199)]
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
        extract.charge(
            CHARGE_TYPES[i % len(CHARGE_TYPES)], at(minutes=i), 5, **billing_key
        )
    for name, rows in extract.rows.items():
        num_files = FILES if name == "card_transactions" else 1
        for part in range(num_files):
            write_rows(
                name,
                rows[part::num_files],
                extract_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(extract_dir)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 32 * 2**10)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (attribution.link_charges_by_type, attribution_sql.CHARGES_LINKED_BY_TYPE),
        (
            attribution.link_charges_by_history,
            attribution_sql.CHARGES_LINKED_BY_HISTORY,
        ),
        (
            attribution.link_enrollment_charges,
            attribution_sql.LINKED_ENROLLMENT_CHARGES,
        ),
        (programme.moved_charges, programme_sql.MOVED_CHARGES),
    ],
    ids=lambda param: getattr(param, "__name__", "sql"),
)
def test_skewed_billing_record_is_split_across_tasks(spark, folder, query, statement):
    with configured(spark, SETTINGS), measured(spark) as metrics:
        actual = query(spark, folder).collect()
    assert actual
    assert_same_rows(actual, run_sql(folder, statement)[1])
    assert max(map(max, metrics.task_reads.values())) < 2 * ROWS_PER_TASK


def test_bounded_tasks_keeps_stricter_skew_settings_and_restores_looser_ones(spark):
    with configured(spark, {SKEW_THRESHOLD_KEY: "1k", SKEW_FACTOR_KEY: "5"}):
        with sizing.bounded_tasks(spark.range(CHARGES)):
            assert (
                spark.conf.get(SKEW_THRESHOLD_KEY),
                spark.conf.get(SKEW_FACTOR_KEY),
            ) == ("1024", "2")
        assert (
            spark.conf.get(SKEW_THRESHOLD_KEY),
            spark.conf.get(SKEW_FACTOR_KEY),
        ) == ("1k", "5")
