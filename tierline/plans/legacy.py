"""Jobs for the two legacy rule sets. Their results differ from the main load's and are stored separately."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.columns import stable_id
from tierline.functions.times import timestamp_ntz_lit
from tierline.operators import legacy
from tierline.operators.campaigns import find_campaign
from tierline.operators.candidates import (
    CYCLE_KEY,
    get_all_sponsors,
    get_referred_orders,
)
from tierline.operators.joins import absent_from, skew_join, union_all
from tierline.operators.ordered import top_n_per_group
from tierline.operators.static_windows import assign_static_tiers, with_static_payments
from tierline.plans.books import LedgerTransaction, bookkeeping
from tierline.rules import LEGACY_RULES, PAIR_SIZE, LegacyRules
from tierline.session import background
from tierline.sources.scratch import materialize
from tierline.sources.store import publishing
from tierline.sources.tables import Sources

STATIC_TRACKINGS = "static_trackings"
LEGACY_POSTINGS = "legacy_postings"
HELD_POSTINGS = "held_legacy_postings"
PROMOTERS = "promoters"


def rebuild_static_trackings(
    sources: Sources,
    location: str,
    campaign: int | str | None = None,
    rules: LegacyRules = LEGACY_RULES,
) -> DataFrame:
    """Overwrite and return all static-window trackings. `campaign` only sets `promotion_id`; it does not filter."""
    promotion_id = (
        None
        if campaign is None
        else find_campaign(sources.promotions, campaign).promotion_id
    )
    trackings = with_static_payments(
        assign_static_tiers(sources, rules), sources, rules
    ).select(
        stable_id(*CYCLE_KEY, "candidate_key", "order_id", "tier").alias("tracking_id"),
        F.lit(promotion_id).cast("long").alias("promotion_id"),
        "*",
    )
    with publishing(sources.spark, location) as staged:
        staged.replace(STATIC_TRACKINGS, trackings)
    return staged.table(STATIC_TRACKINGS)


def post_first_halves(
    sources: Sources,
    location: str,
    run_time: datetime,
    changed_promoters: DataFrame | None = None,
    rules: LegacyRules = LEGACY_RULES,
) -> DataFrame:
    """Post the first halves due to all promoters, or to each `promoter_id` in `changed_promoters` and their sponsors.

    The new ledger entries and the promoters' advanced windows are published atomically, so a restart
    creates no duplicates. An entry with no rate in the ledger types counts as posted, but is written
    to `HELD_POSTINGS` instead of the ledger. Returns the entries created by this run.
    """
    with bookkeeping(sources, location) as txn:
        current_sources = _apply_previous_runs(txn, rules)
        sponsors = legacy.with_direct_sponsors(
            current_sources.promoters, changed_promoters
        )
        counts = legacy.compute_window_counts(
            current_sources, sponsors, rules
        ).withColumn("run_ts", timestamp_ntz_lit(run_time))
        return _post_and_advance_windows(
            txn,
            legacy.compute_due_entries(counts, sponsors, current_sources, rules),
            rules,
        )


def backfill_first_halves(
    sources: Sources, location: str, rules: LegacyRules = LEGACY_RULES
) -> DataFrame:
    """Backfill the first halves missing from the ledger by replaying the job at every sign-up.

    Each sign-up triggers a run for the new promoter and their sponsor. That run uses the current state
    of the qualifiers who had joined by then, and the windows as advanced by earlier runs. Entries are
    timestamped with their run. Sponsors are independent, so each iteration computes the next posting for
    all of them at once. A sponsor earns only a few postings, which keeps the iteration count low.
    """
    with bookkeeping(sources, location) as txn:
        current_sources = _apply_previous_runs(txn, rules)
        candidates = materialize(
            legacy.get_qualifiers(
                get_referred_orders(
                    current_sources, get_all_sponsors(current_sources.promoters)
                ),
                rules,
            )
        )
        triggered_sponsor_id = F.explode(F.array("promoter_id", "sponsor_id")).alias(
            "sponsor_id"
        )
        replay_runs = current_sources.promoters.select(
            triggered_sponsor_id, F.col("enroll_ts").alias("run_ts")
        )

        sponsors = _with_last_posting_ts(current_sources.promoters, _read_postings(txn))
        batches = [
            materialize(
                _compute_next_postings(
                    current_sources, sponsors, candidates, replay_runs, rules
                )
            )
        ]
        while not batches[-1].isEmpty():
            postings = union_all(batches)
            updated_promoters = legacy.advance_windows(
                current_sources.promoters, postings, rules
            )
            sponsors = materialize(
                _with_last_posting_ts(updated_promoters, batches[-1]).filter(
                    F.isnotnull("last_posting_ts")
                )
            )
            ledger = union_all(
                [
                    current_sources.ledger,
                    postings.withColumn("created_ts", F.col("earned_ts")),
                ]
            )
            next_batch = _compute_next_postings(
                current_sources.replacing(commission_ledger=ledger),
                sponsors,
                candidates,
                replay_runs,
                rules,
            )
            batches.append(materialize(next_batch))
        return _post_and_advance_windows(txn, union_all(batches), rules)


def _read_postings(txn: LedgerTransaction) -> DataFrame | None:
    """Return the entries created by this rule set, including held ones, or None before the first run."""
    if LEGACY_POSTINGS not in txn.draft:
        return None
    return union_all(map(txn.draft.table, (LEGACY_POSTINGS, HELD_POSTINGS)))


def _apply_previous_runs(txn: LedgerTransaction, rules: LegacyRules) -> Sources:
    """Return the sources with the entries and window updates from previous runs applied."""
    sources = txn.sources()
    previous_postings = _read_postings(txn)
    if previous_postings is None:
        return sources
    held_postings = txn.draft.table(HELD_POSTINGS).withColumn(
        "created_ts", F.col("earned_ts")
    )
    updated_promoters = legacy.advance_windows(
        sources.promoters, previous_postings, rules
    ).drop("advanced")
    return sources.replacing(
        promoters=materialize(updated_promoters),
        commission_ledger=union_all([sources.ledger, held_postings]),
    )


def _post_and_advance_windows(
    txn: LedgerTransaction, due_entries: DataFrame, rules: LegacyRules
) -> DataFrame:
    key = ["promoter_id", "type_code", "earned_ts"]
    new_entries = materialize(
        absent_from(due_entries, _read_postings(txn), key).select(*due_entries.columns)
    )
    with background(txn.draft.spark) as submit:
        held_future = submit(
            txn.draft.append, HELD_POSTINGS, new_entries.filter(F.isnull("amount"))
        )
        posted_entries = txn.post(
            LEGACY_POSTINGS, new_entries.filter(F.isnotnull("amount")), key
        )
    updated_promoters = legacy.advance_windows(
        txn.sources().promoters, _read_postings(txn), rules
    )
    txn.draft.replace(PROMOTERS, updated_promoters.drop("advanced"))
    return union_all([posted_entries, held_future.result()])


def _with_last_posting_ts(
    promoters: DataFrame, postings: DataFrame | None
) -> DataFrame:
    if postings is None:
        return promoters.withColumn("last_posting_ts", timestamp_ntz_lit(None))
    last_postings = postings.groupBy("promoter_id").agg(
        F.max("earned_ts").alias("last_posting_ts")
    )
    return promoters.join(last_postings, "promoter_id", "left")


def _compute_next_postings(
    sources: Sources,
    sponsors: DataFrame,
    candidates: DataFrame,
    replay_runs: DataFrame,
    rules: LegacyRules,
) -> DataFrame:
    """Return each sponsor's entries from the first run after `last_posting_ts` that produces any.

    At most two members of a window are excluded from its count, so the first five are enough to
    determine when the count is exactly two.
    """
    members = legacy.get_window_members(sponsors, candidates, rules)
    sort_columns = ["joined_ts", "is_recruit", "qualifier_id"]
    earliest_members = top_n_per_group(
        members, ["sponsor_id", "window_name"], sort_columns, 2 * PAIR_SIZE + 1
    )
    last_postings = sponsors.select(
        F.col("promoter_id").alias("sponsor_id"), "last_posting_ts"
    )
    is_pending = F.isnull("last_posting_ts") | (
        F.col("run_ts") > F.col("last_posting_ts")
    )
    pending_runs = skew_join(
        replay_runs, last_postings, "sponsor_id", "left_semi", is_pending
    ).distinct()
    members_as_of_run = skew_join(
        pending_runs,
        earliest_members,
        "sponsor_id",
        where=F.col("joined_ts") <= F.col("run_ts"),
    )
    due_entries = legacy.compute_due_entries(
        legacy.count_members(members_as_of_run, "run_ts"),
        sponsors,
        sources,
        rules,
        replaying=True,
    )
    run_rank = F.rank().over(Window.partitionBy("promoter_id").orderBy("earned_ts"))
    return (
        due_entries.withColumn("call_number", run_rank)
        .filter(F.col("call_number") == 1)
        .drop("call_number")
    )
