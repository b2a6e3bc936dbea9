"""Tests that approximate aggregations stay within their documented error bounds."""

from collections import defaultdict

import pytest

from tests.support import index_by, run_sql
from tierline.queries import billing
from tierline.queries.bonus_sql import SUCCESSFUL_PAYMENTS


@pytest.fixture(scope="module")
def extract(sample_extracts) -> str:
    return str(sample_extracts / "sf0.1")


def test_paying_customer_estimates_are_within_five_percent(spark, extract):
    _, exact_rows = run_sql(
        extract,
        f"""SELECT date_trunc('month', p.created_ts)::DATE AS paid_month, product_code, count(DISTINCT customer_id)
        FROM ({SUCCESSFUL_PAYMENTS}) p JOIN member_orders USING (order_id) GROUP BY CUBE (paid_month, product_code)""",
    )
    estimates = index_by(
        billing.approx_paying_customers(spark, extract), "paid_month", "product_code"
    )
    assert estimates.keys() == {(month, product) for month, product, _ in exact_rows}
    for month, product, customer_count in exact_rows:
        assert estimates[month, product].customers == pytest.approx(
            customer_count, rel=0.05, abs=2
        )


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, extract):
    _, exact_rows = run_sql(
        extract,
        f"""SELECT product_code, min(p.created_ts::DATE - order_ts::DATE)
        FROM ({SUCCESSFUL_PAYMENTS}) p JOIN member_orders USING (order_id)
        WHERE p.created_ts::DATE > order_ts::DATE GROUP BY order_id, product_code""",
    )
    delays_by_product = defaultdict(list)
    for product, delay in exact_rows:
        delays_by_product[product].append(delay)
    estimates = index_by(
        billing.approx_renewal_delay_quantiles(spark, extract), "product_code"
    )
    assert estimates.keys() == delays_by_product.keys()
    for product, delays in delays_by_product.items():
        row = estimates[product]
        assert (row.orders, row.late_orders) == (
            len(delays),
            sum(days > 44 for days in delays),
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in delays
            assert sum(days < estimate for days in delays) <= (quantile + 0.005) * len(
                delays
            )
            assert sum(days <= estimate for days in delays) >= (quantile - 0.005) * len(
                delays
            )


def test_finds_all_heavy_payers_and_excludes_low_volume_payers(spark, extract):
    _, exact_rows = run_sql(
        extract,
        """SELECT *, sum(n) OVER (PARTITION BY charge_month)
        FROM (SELECT date_trunc('month', created_ts)::DATE AS charge_month, promoter_id,
                     count(DISTINCT transaction_id) AS n
              FROM card_transactions WHERE promoter_id IS NOT NULL GROUP BY ALL)""",
    )
    heavy_payers = index_by(
        billing.approx_heavy_payers(spark, extract), "charge_month", "promoter_id"
    )
    assert heavy_payers
    for month, promoter, count, month_total in exact_rows:
        row = heavy_payers.pop((month, promoter), None)
        if row is None:
            assert count < 0.01 * month_total
        else:
            assert (
                count >= 0.005 * month_total and row.month_transactions == month_total
            )
            assert row.transactions == pytest.approx(count, abs=0.005 * month_total)
    assert not heavy_payers
