"""Assign participants to tiers, where each tier's window opens when the previous tier closes.

A tier closes at its second participant. Tier 1 starts with the cycle. A sponsor who does not complete
it gets an extension of twice the length, which does not open further tiers. Tiers 1 and 2 are limited
to two participants; the extension and tier 3 include everyone in their window.

A cycle's closing points depend only on its first few orders. Those are selected before the shuffle,
and every participant is then labeled by comparison with the closing points. This avoids sorting all
of a large sponsor's participants in a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import first_match, named_struct
from tierline.functions.times import plus_days
from tierline.operators.candidates import CYCLE_KEY
from tierline.operators.joins import skew_join
from tierline.operators.ordered import top_n_per_group
from tierline.rules import (
    AWARD_TIERS,
    BONUS_RULES,
    NO_TIER,
    PAIR_SIZE,
    TIER1,
    TIER1_EXT,
    TIER2,
    TIER3,
)

BOUNDARY_COLUMNS = (
    "tier1_end",
    "ext_end",
    "tier2_start",
    "tier2_end",
    "tier3_start",
    "tier3_end",
)


def assign_tiers(
    participants: DataFrame,
    window_days: int | Column = BONUS_RULES.window_days,
    cycle_key: Sequence[str] = CYCLE_KEY,
) -> DataFrame:
    """Add each participant's `tier` and the `BOUNDARY_COLUMNS` of their cycle.

    To compare scenarios in one pass, add the scenario column to `cycle_key`; `window_days` may depend on it.
    """
    sort_key = _place()
    close1 = F.col("close1")
    close2 = F.col("close2")
    close3 = F.col("close3")
    extension_end = plus_days("cycle_start", window_days * 2)
    tier = first_match(
        [
            (sort_key <= close1, TIER1),
            (close1.isNull() & (F.col("order_ts") <= extension_end), TIER1_EXT),
            (
                _in_window_after(close1, sort_key, window_days)
                & (close2.isNull() | (sort_key <= close2)),
                TIER2,
            ),
            (_in_window_after(close2, sort_key, window_days), TIER3),
        ]
    ).otherwise(NO_TIER)
    extension_close = F.when(
        (tier == TIER1_EXT) & (F.col("second_ts") <= extension_end), F.col("second_ts")
    )
    return skew_join(
        participants,
        _find_closing_points(participants, window_days, cycle_key),
        cycle_key,
    ).select(
        *participants.columns,
        tier.alias("tier"),
        F.coalesce(
            close1["ts"], extension_close, plus_days("cycle_start", window_days)
        ).alias("tier1_end"),
        extension_end.alias("ext_end"),
        close1["ts"].alias("tier2_start"),
        close2["ts"].alias("tier2_end"),
        close2["ts"].alias("tier3_start"),
        close3["ts"].alias("tier3_end"),
    )


def _place() -> Column:
    """Return a participant's sort key within the cycle. When two share an order, the promoter sorts first."""
    return named_struct(
        ts="order_ts", order_id="order_id", twin=-F.col("candidate_key")
    )


def _in_window_after(
    closing_point: Column, sort_key: Column, window_days: int | Column
) -> Column:
    """Return whether `sort_key` is in the window opened by `closing_point`, excluding rows of the closing order."""
    is_later = named_struct(ts=sort_key["ts"], id=sort_key["order_id"]) > named_struct(
        ts=closing_point["ts"], id=closing_point["order_id"]
    )
    return is_later & (sort_key["ts"] <= plus_days(closing_point["ts"], window_days))


def _find_closing_points(
    participants: DataFrame, window_days: int | Column, cycle_key: Sequence[str]
) -> DataFrame:
    """Return, per cycle, the sort keys at which the three tiers close and the second participant's timestamp.

    A tier closes within two orders, and by the second row of an order, so at most twelve rows per cycle are needed.
    """
    top_per_order = top_n_per_group(
        participants, [*cycle_key, "order_id"], [F.desc("candidate_key")], PAIR_SIZE
    )
    sort_order = ["order_ts", "order_id", F.desc("candidate_key")]
    top_per_cycle = top_n_per_group(
        top_per_order, cycle_key, sort_order, PAIR_SIZE * PAIR_SIZE * len(AWARD_TIERS)
    )

    def find_next_close(previous_close: str) -> Column:
        return F.get(
            F.filter(
                "places",
                lambda sort_key: _in_window_after(
                    F.col(previous_close), sort_key, window_days
                ),
            ),
            PAIR_SIZE - 1,
        )

    second_participant = F.get("places", PAIR_SIZE - 1)
    return (
        top_per_cycle.groupBy(*cycle_key)
        .agg(F.sort_array(F.collect_list(_place())).alias("places"))
        .withColumn(
            "close1",
            F.when(
                second_participant["ts"] <= plus_days("cycle_start", window_days),
                second_participant,
            ),
        )
        .withColumn("close2", find_next_close("close1"))
        .select(
            *cycle_key,
            second_participant["ts"].alias("second_ts"),
            "close1",
            "close2",
            find_next_close("close2").alias("close3"),
        )
    )
