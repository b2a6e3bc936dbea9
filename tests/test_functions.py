"""Edge-case tests for text, time and money column expressions."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tierline.functions import times
from tierline.functions.columns import stable_id
from tierline.functions.money import AMOUNT_TYPE, sum_inflows, sum_outflows, total
from tierline.functions.text import contains, equals_any, full_name
from tierline.functions.times import timestamp_ntz_lit
from tierline.session import configured

# Falls 30 minutes into the DST gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2026, 9, 6, 0, 30)


def values(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_equals_any_ignores_only_case_and_trailing_spaces(spark):
    expected_by_text = {
        "SÉNIOR  ": True,
        " sénior": False,
        "senior": False,
        "sénior\t": False,
        "": False,
        None: False,
    }
    assert values(
        spark, *(equals_any(F.lit(text), "Sénior ") for text in expected_by_text)
    ) == tuple(expected_by_text.values())


def test_contains_matches_literally_and_returns_false_for_null(spark):
    cases = [
        ("100% LNB", "0% l", True),
        ("100 LNB", "0% l", False),
        ("Token:", "Token: ", False),
        (None, "", False),
    ]
    actual = values(
        spark, *(contains(F.lit(text), substring) for text, substring, _ in cases)
    )
    assert actual == tuple(expected for *_, expected in cases)


def test_full_name_keeps_separator_when_first_name_is_null(spark):
    assert values(spark, full_name(F.lit(None), F.lit("Doe"))) == (" Doe",)


def test_plus_months_clamps_to_month_end_and_preserves_time(spark):
    next_month_ts = times.plus_months(
        timestamp_ntz_lit(datetime(2026, 1, 31, 8, 0, 0, 1)), 1
    )
    assert values(spark, next_month_ts, times.start_of_month(next_month_ts)) == (
        datetime(2026, 2, 28, 8, 0, 0, 1),
        date(2026, 2, 1),
    )


def test_time_arithmetic_is_unaffected_by_dst(spark):
    before_gap_ts = timestamp_ntz_lit(datetime(2026, 9, 5, 23, 30))
    in_gap_ts = timestamp_ntz_lit(DST_GAP_TIMESTAMP)
    assert values(
        spark,
        times.plus_days(timestamp_ntz_lit(datetime(2026, 9, 5, 0, 30)), 1),
        times.start_of_day(times.date_of(in_gap_ts)),
        times.calendar_days_between(before_gap_ts, in_gap_ts),
        times.time_bucket(in_gap_ts, times.HOUR)
        - times.time_bucket(before_gap_ts, times.HOUR),
        times.to_micros(in_gap_ts) - times.to_micros(before_gap_ts),
    ) == (DST_GAP_TIMESTAMP, datetime(2026, 9, 6), 1, 1, 3_600_000_000)


def test_stable_id_is_time_zone_independent_and_avoids_concatenation_collisions(spark):
    id_columns = stable_id(
        F.lit(1), F.lit(23), timestamp_ntz_lit(DST_GAP_TIMESTAMP)
    ), stable_id(F.lit(12), F.lit(3), timestamp_ntz_lit(DST_GAP_TIMESTAMP))
    baseline_ids = values(spark, *id_columns)
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert values(spark, *id_columns) == baseline_ids
    assert baseline_ids[0] != baseline_ids[1]


def test_sums_are_exact_and_never_null(spark):
    amount = F.lit("-0.0001").cast(AMOUNT_TYPE)
    sums = total(amount, where=F.lit(False)), sum_inflows(amount), sum_outflows(amount)
    assert values(spark, *sums) == (0, 0, Decimal("0.0001"))
