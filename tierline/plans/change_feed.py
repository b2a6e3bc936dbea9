"""Derive a change feed and the affected sponsors by diffing two full extracts, without needing change timestamps."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import explode_structs, named_struct
from tierline.operators.candidates import get_candidate_orders, get_sponsor_cycles
from tierline.operators.differences import diff_table_versions
from tierline.operators.joins import skew_join, union_all
from tierline.rules import BONUS_RULES, PROMOTER, BonusRules
from tierline.session import run_in_parallel
from tierline.sources.store import Snapshot, publishing
from tierline.sources.tables import Sources

USERS, PROMOTERS, ACCOUNTS, ORDERS, PAYMENTS = COMPARED_TABLES = (
    "user_profiles",
    "promoters",
    "customer_accounts",
    "member_orders",
    "recurring_payments",
)
CHANGE_FEED = "change_feed"
AFFECTED_SPONSORS = "touched_sponsors"

_CHANGE = ["row_id", "table_name"]
_SUBJECT = ["subject_id", "subject_table"]


def change_table_name(table: str) -> str:
    """Return the name of the output table that holds a source table's changed rows."""
    return f"{table}_changes"


def publish_changes(
    old_sources: Sources,
    new_sources: Sources,
    location: str,
    rules: BonusRules = BONUS_RULES,
) -> Snapshot:
    """Diff every column of the tables that a load reads, and overwrite the output at `location`.

    Each table's `diff_table_versions` result is published with old and new values. `CHANGE_FEED` has one
    row per change and affected `sponsor_id`, which is null if no sponsor is affected. A change affects a
    sponsor if one of their candidate orders, in either extract, references the changed user, position,
    account or order, or the changed payment's order. All other sponsors have the same trackings in both
    extracts, so a load only needs to process `AFFECTED_SPONSORS`.
    """
    with publishing(old_sources.spark, location) as staged:

        def write_table_diff(table_name: str) -> DataFrame:
            changes = staged.replace(
                change_table_name(table_name),
                diff_table_versions(
                    old_sources.table(table_name), new_sources.table(table_name)
                ),
            )
            subject_ids = (
                F.array("old.order_id", "new.order_id")
                if table_name == PAYMENTS
                else F.array("row_id")
            )
            return changes.select(
                F.lit(table_name).alias("table_name"),
                "row_id",
                "change_type",
                "changed_columns",
                F.lit(ORDERS if table_name == PAYMENTS else table_name).alias(
                    "subject_table"
                ),
                subject_ids.alias("subject_ids"),
            )

        changes = union_all(
            run_in_parallel(
                old_sources.spark,
                [
                    partial(write_table_diff, table_name)
                    for table_name in COMPARED_TABLES
                ],
            )
        )
        sponsor_references = (
            _sponsor_source_references(old_sources, rules)
            .union(_sponsor_source_references(new_sources, rules))
            .distinct()
        )
        exploded_changes = changes.withColumn("subject_id", F.explode("subject_ids"))
        change_sponsors = (
            skew_join(exploded_changes, sponsor_references, _SUBJECT)
            .select(*_CHANGE, "sponsor_id")
            .distinct()
        )
        enriched_changes = skew_join(change_sponsors, changes, _CHANGE).unionByName(
            changes.join(
                change_sponsors.select(*_CHANGE).distinct(), _CHANGE, "left_anti"
            ),
            allowMissingColumns=True,
        )
        columns = (
            "table_name",
            "row_id",
            "sponsor_id",
            "change_type",
            "changed_columns",
        )
        feed = staged.replace(CHANGE_FEED, enriched_changes.select(*columns))
        staged.replace(AFFECTED_SPONSORS, feed.select("sponsor_id").dropna().distinct())
    return staged


def _sponsor_source_references(sources: Sources, rules: BonusRules) -> DataFrame:
    """Map each sponsor to the source rows that their candidate orders reference."""
    foreign_keys = [
        (USERS, "user_id"),
        (PROMOTERS, "sponsor_id"),
        (ACCOUNTS, "customer_id"),
        (ORDERS, "order_id"),
    ]
    *common_refs, recruit_ref = (
        named_struct(subject_table=F.lit(table), subject_id=column)
        for table, column in [*foreign_keys, (PROMOTERS, "candidate_key")]
    )
    candidates = get_candidate_orders(
        sources, get_sponsor_cycles(sources.promoters), rules
    )
    is_recruit = F.col("candidate_type") == PROMOTER
    return candidates.select(
        "sponsor_id", explode_structs([*common_refs, F.when(is_recruit, recruit_ref)])
    )
