"""Main load job: build a campaign's candidates, trackings, transitions, awards and evidence from the source tables.

Each step reads the files written by the previous step, so losing an executor recomputes at most part
of one step. All tables are validated and then published atomically.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tierline.errors import StaleRunError
from tierline.functions.times import date_of, timestamp_ntz_lit
from tierline.operators.bloom import prefilter_if_large
from tierline.operators.campaigns import Campaign, find_campaign
from tierline.operators.candidates import (
    get_candidate_orders,
    evaluate_candidates,
    participants,
    get_sponsor_cycles,
)
from tierline.operators.history import merge_run, build_transition_log
from tierline.operators.joins import absent_from, filter_by_keys, skew_join
from tierline.operators.renewals import good_payments, get_payment_links
from tierline.operators.tiers import assign_tiers
from tierline.plans.generate import grant_awards
from tierline.plans.state import (
    BY_SPONSOR,
    CANDIDATES,
    CONSTRAINTS,
    TRACKINGS,
    TRANSITIONS,
    Scope,
    Sponsors,
    ValidatedWrite,
    append_state_rows,
    campaign_partition_name,
    require_consistent,
)
from tierline.rules import BONUS_RULES, BonusRules
from tierline.session import background
from tierline.sizing import bounded_tasks
from tierline.sources.scratch import materialize
from tierline.sources.store import StagedSnapshot, Snapshot, publishing
from tierline.sources.tables import Sources

# Snapshot metadata keys, each holding one timestamp per campaign: the latest run, and the latest run
# that brought every sponsor up to date (the watermark for incremental loads).
LAST_RUN = "last_run"
COMPLETE_THROUGH = "complete_through"

# Partition label for a campaign's current rows. Retired rows are partitioned by the quarter of their cycle start.
_CURRENT = "current"


def load(
    sources: Sources,
    state_location: str,
    campaign: int | str,
    run_time: datetime,
    sponsors: Sponsors = None,
    rules: BonusRules = BONUS_RULES,
) -> Snapshot:
    """Refresh a campaign's state for all sponsors or a subset. Other campaigns' files are not modified.

    A failed run publishes nothing and is safe to retry. Rerunning on the same inputs changes only
    `last_seen_at`.
    """
    resolved_campaign = find_campaign(sources.promotions, campaign)
    with publishing(sources.spark, state_location) as staged:
        LoadRun(staged, sources, resolved_campaign, run_time, sponsors, rules).write()
    return staged


def load_changed_sponsors(
    sources: Sources,
    state_location: str,
    campaign: int | str,
    run_time: datetime,
    rules: BonusRules = BONUS_RULES,
) -> Snapshot:
    """Refresh the sponsors whose inputs changed since the `COMPLETE_THROUGH` watermark, or all if it is unset.

    Only changes timestamped in the sources are detected; see `find_changed_sponsors`. A change to a
    recruit's standing or to the campaign's products requires a full `load`.
    """
    resolved_campaign = find_campaign(sources.promotions, campaign)
    with publishing(sources.spark, state_location) as staged:
        watermark = _get_metadata_timestamp(staged, COMPLETE_THROUGH, resolved_campaign)
        sponsors = (
            None
            if watermark is None
            else find_changed_sponsors(sources, watermark, run_time, rules)
        )
        LoadRun(staged, sources, resolved_campaign, run_time, sponsors, rules).write()
        _set_metadata_timestamp(staged, COMPLETE_THROUGH, resolved_campaign, run_time)
    return staged


def find_changed_sponsors(
    sources: Sources, since: datetime, until: datetime, rules: BonusRules = BONUS_RULES
) -> DataFrame:
    """Return sponsors who gained or lost a recruit, or had candidate order or payment activity, in (`since`, `until`]."""

    def is_in_period(name: str) -> Column:
        return (F.col(name) > timestamp_ntz_lit(since)) & (
            F.col(name) <= timestamp_ntz_lit(until)
        )

    moved_promoters = sources.promoters.filter(is_in_period("moved_ts"))
    affected_sponsors = moved_promoters.select(
        F.explode(F.array("sponsor_id", "previous_sponsor_id")).alias("sponsor_id")
    ).dropna()
    order_changes = sources.orders.filter(
        is_in_period("created_ts") | is_in_period("status_ts")
    ).select("order_id")
    payment_changes = sources.payments.filter(
        is_in_period("received_ts") | is_in_period("reverted_ts")
    ).select("order_id")
    return (
        find_sponsors_for_orders(sources, order_changes.union(payment_changes), rules)
        .union(affected_sponsors)
        .distinct()
    )


def find_sponsors_for_orders(
    sources: Sources, orders: DataFrame, rules: BonusRules = BONUS_RULES
) -> DataFrame:
    """Return the sponsors for whom any `order_id` in `orders` is a candidate, whether or not it qualifies."""
    filtered_sources = sources.replacing(
        member_orders=filter_by_keys(sources.orders, orders, "order_id")
    )
    return (
        get_candidate_orders(
            filtered_sources, get_sponsor_cycles(sources.promoters), rules
        )
        .select("sponsor_id")
        .distinct()
    )


def build_trackings(
    candidates: DataFrame, links: DataFrame, rules: BonusRules = BONUS_RULES
) -> DataFrame:
    """Build one tracking per participant, with its tier, boundaries and `links` from `get_payment_links`."""
    return skew_join(
        assign_tiers(participants(candidates), rules.window_days),
        links,
        "order_id",
        "left",
    ).drop("order_ts")


class LoadRun:
    """A single load of one campaign into a staged snapshot, limited to `sponsors` unless that is None."""

    def __init__(
        self,
        staged: StagedSnapshot,
        sources: Sources,
        campaign: Campaign,
        run_time: datetime,
        sponsors: Sponsors,
        rules: BonusRules,
    ):
        last_run = _get_metadata_timestamp(staged, LAST_RUN, campaign)
        if last_run is not None and last_run > run_time:
            raise StaleRunError(
                f"{campaign.code} has been loaded at {last_run}, which is after {run_time}"
            )
        if isinstance(sponsors, DataFrame):
            sponsors = materialize(sponsors.select("sponsor_id").distinct())
        self.draft = staged
        self.campaign = campaign
        self.run_time = run_time
        self.rules = rules
        self.is_partial = sponsors is not None
        self.scope = Scope(campaign, sponsors)
        self.sources = self.scope.sources(sources, staged)
        self.cycles = self.scope.of_sponsors(get_sponsor_cycles(self.sources.promoters))

    def write(self) -> None:
        """Write the run's changes to all five tables, validating each in the background while the next is built."""
        with bounded_tasks(self.sources.orders), background(self.draft.spark) as submit:
            recruiting_sources = self.scope.recruiting(self.sources)
            evaluated_candidates = evaluate_candidates(
                recruiting_sources,
                self.cycles,
                self.campaign.excluded_products,
                self.rules,
            )
            candidates, write_result = self._merge(CANDIDATES, evaluated_candidates)
            submit(self._check, write_result)
            trackings, write_result = self._merge(TRACKINGS, self._track(candidates))
            submit(self._check, write_result)
            submit(self._log_transitions, trackings)
            for write_result in grant_awards(
                self.draft,
                self.scope,
                trackings,
                self.sources,
                self.run_time,
                self.rules,
            ):
                submit(self._check, write_result)
        _set_metadata_timestamp(self.draft, LAST_RUN, self.campaign, self.run_time)
        if not self.is_partial:
            _set_metadata_timestamp(
                self.draft, COMPLETE_THROUGH, self.campaign, self.run_time
            )

    def _merge(self, name: str, found: DataFrame) -> tuple[DataFrame, ValidatedWrite]:
        """Merge `found` into the campaign's partition of a table. Return all in-scope rows and the write result."""
        row_id = CONSTRAINTS[name].row_id
        key = CONSTRAINTS[name].natural_key
        promotion_id = F.lit(self.campaign.promotion_id).cast("long")
        found = found.select(promotion_id.alias("promotion_id"), "*")
        merge_fn = partial(
            merge_run,
            found=found,
            cycles=self.cycles,
            row_id=row_id,
            key=key,
            run_time=self.run_time,
        )
        partition_name = campaign_partition_name(name, self.campaign.promotion_id)
        if partition_name in self.draft:
            return (self._merge_some if self.is_partial else self._merge_all)(
                name, partition_name, merge_fn
            )
        write_result = ValidatedWrite(
            name,
            merge_fn(None),
            partial(self.draft.replace, partition_name, sorted_by=BY_SPONSOR),
        )
        return write_result.rows, write_result

    def _merge_some(
        self, name: str, partition_name: str, merge_fn: Callable[..., DataFrame]
    ) -> tuple[DataFrame, ValidatedWrite]:
        """Upsert only the rows seen or retired in this run."""
        merged = materialize(merge_fn(self.scope.table(self.draft, name)))
        run_ts = timestamp_ntz_lit(self.run_time)
        upsert = partial(
            self.draft.upsert,
            partition_name,
            key=[CONSTRAINTS[name].row_id],
            sorted_by=BY_SPONSOR,
        )
        return merged, ValidatedWrite(
            name,
            merged.filter(run_ts.isin(F.col("last_seen_at"), F.col("inactivated_at"))),
            upsert,
        )

    def _merge_all(
        self, name: str, partition_name: str, merge_fn: Callable[..., DataFrame]
    ) -> tuple[DataFrame, ValidatedWrite]:
        """Write current and newly retired rows. An archived folder is rewritten only if one of its rows is reactivated."""
        staged = self.draft
        reactivation_observation = Observation()
        cycle_date = date_of("cycle_start")
        retired_label = F.format_string(
            "retired-%dQ%d", F.year(cycle_date), F.quarter(cycle_date)
        )
        partition_label = F.when(F.col("is_current"), _CURRENT).otherwise(retired_label)
        write_partitions = partial(
            staged.replace_partitions,
            partition_name,
            label=partition_label,
            sorted_by=BY_SPONSOR,
        )

        archived_folders = [
            folder
            for folder, label in staged.partitions(partition_name).items()
            if label != _CURRENT
        ]
        merged = merge_fn(
            staged.table(partition_name, without=archived_folders),
            archived=staged.rows_in(partition_name, archived_folders),
        )
        observed = merged.observe(
            reactivation_observation, F.collect_set("folder").alias("folders")
        ).drop("folder")
        write_result = ValidatedWrite(
            name, observed, partial(write_partitions, kept=archived_folders)
        )
        if stale_folders := reactivation_observation.get["folders"]:
            still_retired = absent_from(
                staged.rows_in(partition_name, stale_folders).drop("folder"),
                write_result.rows,
                CONSTRAINTS[name].row_id,
            )
            write_partitions(
                still_retired,
                kept=[
                    folder
                    for folder in staged.folders()[partition_name]
                    if folder not in stale_folders
                ],
            )
        return staged.table(partition_name), write_result

    def _track(self, candidates: DataFrame) -> DataFrame:
        """Build trackings for the candidates seen in this run. Only payments for eligible orders need to be ranked."""
        run_candidates = candidates.filter(
            F.col("is_current")
            & (F.col("last_seen_at") == timestamp_ntz_lit(self.run_time))
        )
        eligible_candidates = run_candidates.filter("is_eligible")

        def build_links(batch_sources: Sources) -> DataFrame:
            payments = prefilter_if_large(
                batch_sources.payments, eligible_candidates, "order_id"
            )
            return get_payment_links(
                self.scope.good_payments(payments, eligible_candidates)
            )

        return build_trackings(
            run_candidates,
            (
                build_links(self.sources)
                if self.is_partial
                else self.sources.per_order(build_links)
            ),
            self.rules,
        )

    def _log_transitions(self, trackings: DataFrame) -> None:
        transition_log = self.scope.get(self.draft, TRANSITIONS)
        already_logged = (
            None
            if transition_log is None
            else transition_log.filter(
                F.col("created_at") == timestamp_ntz_lit(self.run_time)
            )
        )
        new_transitions = absent_from(
            build_transition_log(trackings, self.run_time),
            already_logged,
            "transition_id",
        )
        self._check(append_state_rows(self.draft, TRANSITIONS, new_transitions))

    def _check(self, write_result: ValidatedWrite) -> None:
        require_consistent(write_result, self.draft, self.sources, self.scope)


def _get_metadata_timestamp(
    state: Snapshot, note: str, campaign: Campaign
) -> datetime | None:
    iso_timestamp = state.notes.get(note, {}).get(str(campaign.promotion_id))
    return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None


def _set_metadata_timestamp(
    staged: StagedSnapshot, note: str, campaign: Campaign, time: datetime
) -> None:
    staged.notes.setdefault(note, {})[str(campaign.promotion_id)] = time.isoformat()
