"""Track rows across runs: upsert the rows a run finds and inactivate (soft-delete) the rows it does not."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import is_true, stable_id
from tierline.functions.times import timestamp_ntz_lit
from tierline.operators.awards import CAMPAIGN_CYCLE
from tierline.operators.bloom import prefilter_if_large
from tierline.operators.candidates import CYCLE_KEY
from tierline.operators.joins import skew_join
from tierline.rules import INACTIVATED, REPLACED
from tierline.sizing import materialize_if_large

CANDIDATE_KEY = (*CAMPAIGN_CYCLE, "candidate_key", "order_id")
TRACKING_KEY = (*CANDIDATE_KEY, "tier")
AUDIT_COLUMNS = ("is_current", "first_seen_at", "last_seen_at", "inactivated_at")


def merge_run(
    stored: DataFrame | None,
    found: DataFrame,
    cycles: DataFrame,
    row_id: str,
    key: Sequence[str],
    run_time: datetime,
    archived: DataFrame | None = None,
) -> DataFrame:
    """Upsert the rows that a run found in `cycles` into one campaign's stored rows.

    A row in `found` becomes current, even if it was inactive, and retains only its stored ID and
    `first_seen_at`. A current row missing from `found` is inactivated only if the run processed its
    cycle, so when a sponsor's start date changes, the rows of the old cycle are left unchanged.

    Inactive rows may be passed separately as `archived`, with a `folder` column. Only those that reappear
    in `found` are included in the result, where `folder` identifies their source folder.

    Each row is shuffled once, by its natural `key`. `row_id` is derived from the key after the join, and is
    included in the shuffle only when the stored ID differs from the derived one.
    """
    run_ts = timestamp_ntz_lit(run_time)
    derived_id = stable_id(*key)
    if stored is None:
        audit_values = dict(
            zip(
                AUDIT_COLUMNS,
                (F.lit(True), run_ts, run_ts, timestamp_ntz_lit(None)),
                strict=True,
            )
        )
        return found.select(derived_id.alias(row_id), "*").withColumns(audit_values)

    # Put `order_id` first: Spark compares the leading sort key column without fetching the rows.
    join_keys = sorted(key, key=lambda name: name != "order_id")
    value_columns = [name for name in found.columns if name not in key]
    unprocessed_cycles = (
        stored.select(*CYCLE_KEY).distinct().join(cycles, list(CYCLE_KEY), "left_anti")
    )
    flagged_rows = skew_join(
        stored,
        materialize_if_large(unprocessed_cycles.withColumn("left_alone", F.lit(True))),
        CYCLE_KEY,
        "left",
    )
    id_override = F.when(F.col(row_id) != derived_id, F.col(row_id)).alias("own_id")
    existing = flagged_rows.select(
        *join_keys,
        id_override,
        F.struct(*value_columns).alias("old"),
        "left_alone",
        *AUDIT_COLUMNS,
    )
    incoming = found.select(*join_keys, F.struct(*value_columns).alias("new"))
    first_seen_columns = ["first_seen_at"]
    archive_columns = []
    if archived is not None:
        archived_metadata = archived.select(
            *join_keys,
            id_override.alias("former_id"),
            F.col("first_seen_at").alias("seen_before"),
            "folder",
        )
        incoming = incoming.join(archived_metadata, join_keys, "left")
        derived_id = F.coalesce("former_id", derived_id)
        first_seen_columns = ["first_seen_at", "seen_before"]
        archive_columns = ["folder"]
    is_found = F.isnotnull("new")
    can_inactivate = is_true("is_current") & ~is_true("left_alone")
    return (
        existing.join(incoming, join_keys, "full")
        .withColumn("payload", F.coalesce("new", "old"))
        .select(
            F.coalesce("own_id", derived_id).alias(row_id),
            *(name if name in key else f"payload.{name}" for name in found.columns),
            (is_found | (F.col("is_current") & ~can_inactivate)).alias("is_current"),
            F.coalesce(*first_seen_columns, run_ts).alias("first_seen_at"),
            F.when(is_found, run_ts)
            .otherwise(F.col("last_seen_at"))
            .alias("last_seen_at"),
            F.when(
                ~is_found,
                F.when(can_inactivate, run_ts).otherwise(F.col("inactivated_at")),
            ).alias("inactivated_at"),
            *archive_columns,
        )
    )


def change_type() -> Column:
    """Return REPLACED if an inactivated row has a `replacement_tracking_id`, otherwise INACTIVATED."""
    return F.when(F.isnull("replacement_tracking_id"), INACTIVATED).otherwise(REPLACED)


def build_transition_log(trackings: DataFrame, run_time: datetime) -> DataFrame:
    """Build a log row for each tracking inactivated at `run_time`, with the same order's current tracking, if any."""

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *CANDIDATE_KEY,
            *(
                F.col(name).alias(f"{prefix}_{name}")
                for name in ("tracking_id", "tier")
            ),
        )

    run_ts = timestamp_ntz_lit(run_time)
    inactivated = select_with_prefix(
        trackings.filter(F.col("inactivated_at") == run_ts), "previous"
    )
    current = prefilter_if_large(
        trackings.filter("is_current"), inactivated, "order_id"
    )
    return inactivated.join(
        select_with_prefix(current, "replacement"), list(CANDIDATE_KEY), "left"
    ).select(
        stable_id("previous_tracking_id", run_ts).alias("transition_id"),
        "*",
        change_type().alias("change_type"),
        run_ts.alias("created_at"),
    )
