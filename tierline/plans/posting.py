"""Ledger posting jobs: post stored awards and reverse bonuses whose members have cancelled."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import first_match
from tierline.functions.times import timestamp_ntz_lit
from tierline.operators import ledger, posting
from tierline.operators.awards import AWARD_KEY
from tierline.operators.campaigns import Campaign, find_campaign
from tierline.operators.candidates import CYCLE_KEY
from tierline.operators.joins import skew_join
from tierline.plans.books import LEDGER, LedgerTransaction, bookkeeping
from tierline.plans.reports import get_award_evidence
from tierline.plans.state import AWARDS, Scope, ValidatedWrite, require_consistent
from tierline.rules import FORFEIT_RULES, LEGACY_RULES, ForfeitRules, LegacyRules
from tierline.sources.scratch import materialize
from tierline.sources.store import Snapshot, publishing
from tierline.sources.tables import Sources

AWARD_POSTINGS = "award_postings"
AWARD_LINKS = "award_links"
BROKEN_LINKS = "broken_links"
LAST_OUTCOMES = "last_posting_outcomes"
REVERSAL_POSTINGS = "reversal_postings"


def post_awards(
    sources: Sources,
    state_location: str,
    campaign: int | str,
    run_time: datetime,
    rules: LegacyRules = LEGACY_RULES,
) -> DataFrame:
    """Link each of a campaign's stored awards to one ledger entry, and return the previously unlinked awards.

    `outcome` is POSTED for a new entry. It is LINKED if the ledger already has an entry for the award,
    posted manually, by legacy software, or for the same cycle under another campaign. It is REVERSED if
    that entry was reversed; the award is linked to it and not paid again. In both cases `matched_entry_id`
    equals `entry_id`. It is NO_RATE if the ledger types provide no type or amount; the award is retried in
    a later run. Entries and links are validated and published atomically, so no award is paid twice.
    """
    resolved_campaign = find_campaign(sources.promotions, campaign)
    due_time = run_time + timedelta(days=rules.payment_delay_days)
    with bookkeeping(sources, state_location) as txn:
        return post_stored_awards(txn, resolved_campaign, run_time, due_time, rules)


def post_stored_awards(
    txn: LedgerTransaction,
    campaign: Campaign,
    run_time: datetime,
    due_time: datetime,
    rules: LegacyRules = LEGACY_RULES,
) -> DataFrame:
    """Post awards, payable at `due_time`, within a transaction opened on the state location. See `post_awards`."""
    staged, scope = txn.draft, Scope(campaign)
    unlinked_awards = materialize(
        _find_unlinked_awards(staged, txn.sources(), scope, rules)
    )
    posted_entries = txn.post(
        AWARD_POSTINGS,
        _build_award_entries(unlinked_awards, run_time, due_time),
        ["commission_id"],
    )
    outcomes = staged.replace(
        LAST_OUTCOMES, _build_posting_outcomes(unlinked_awards, posted_entries)
    )
    links = staged.append(AWARD_LINKS, outcomes.filter(F.isnotnull("entry_id")))
    linked_awards = links.withColumnRenamed("entry_id", "ledger_entry_id").select(
        *staged.table(AWARDS).columns
    )
    write_result = ValidatedWrite(
        AWARDS, linked_awards, partial(staged.upsert, AWARDS, key=["commission_id"])
    )
    sources = txn.sources()
    require_consistent(write_result, staged, sources, scope, **{LEDGER: sources.ledger})
    return outcomes.drop("created_at")


@dataclass(frozen=True)
class LinkAudit:
    """Published result of a ledger link audit. `passed` is True if `broken` is empty."""

    passed: bool
    broken: DataFrame


def audit_links(
    state_location: str, target_ledger: DataFrame, report_location: str
) -> LinkAudit:
    """Publish a report of stored awards whose linked entry is missing from `target_ledger`, such as a restored backup.

    Each row includes its original link details so that the entry can be recreated. Only the report is written.
    """
    state = Snapshot(target_ledger.sparkSession, state_location)
    orphaned_awards = find_broken_links(state, target_ledger)
    if AWARD_LINKS in state:
        link_details = state.table(AWARD_LINKS).select(
            "commission_id", "outcome", "matched_entry_id", "type_code", "amount"
        )
        orphaned_awards = orphaned_awards.join(link_details, "commission_id", "left")
    with publishing(state.spark, report_location) as report:
        broken_links = report.replace(BROKEN_LINKS, orphaned_awards)
        report.notes["passed"] = broken_links.isEmpty()
    return LinkAudit(report.notes["passed"], broken_links)


def find_broken_links(state: Snapshot, target_ledger: DataFrame) -> DataFrame:
    """Return the stored awards whose linked `entry_id` is missing from `target_ledger`."""
    awards = state.table(AWARDS).select(
        "commission_id", *AWARD_KEY, F.col("ledger_entry_id").alias("entry_id")
    )
    return skew_join(
        awards.filter(F.isnotnull("entry_id")),
        target_ledger.select("entry_id"),
        "entry_id",
        "left_anti",
    )


def _find_unlinked_awards(
    state: Snapshot, sources: Sources, scope: Scope, rules: LegacyRules
) -> DataFrame:
    stored_awards = state.table(AWARDS)
    bonus_key = [*CYCLE_KEY, "award_tier", "half"]
    linked_awards = stored_awards.filter(F.isnotnull("ledger_entry_id"))
    linked_entries = linked_awards.groupBy(*bonus_key).agg(
        F.min("ledger_entry_id").alias("entry_id")
    )
    awards = (
        posting.with_earlier_entries(
            scope.narrow(stored_awards), linked_entries, sources
        )
        .join(
            posting.flag_elite_awards(get_award_evidence(state, scope), sources, rules),
            "commission_id",
            "left",
        )
        .join(linked_entries, bonus_key, "left")
        .withColumn("paid_by", F.coalesce("entry_id", "earlier.entry_id"))
        .withColumn("was_reversed", F.isnull("entry_id") & F.col("earlier.is_reversed"))
        .drop("entry_id", "earlier")
    )
    return posting.with_amounts(awards, sources).filter(F.isnull("ledger_entry_id"))


def _build_award_entries(
    awards: DataFrame, run_time: datetime, due_time: datetime
) -> DataFrame:
    payable_awards = awards.filter(F.isnull("paid_by")).dropna(
        subset=["type_code", "amount"]
    )
    return payable_awards.select(
        "commission_id",
        F.col("sponsor_id").alias("promoter_id"),
        "type_code",
        "amount",
        F.concat(F.initcap("half"), F.lit(" Half")).alias("description"),
        timestamp_ntz_lit(run_time).alias("earned_ts"),
        timestamp_ntz_lit(due_time).alias("payment_ts"),
    )


def _build_posting_outcomes(awards: DataFrame, posted_entries: DataFrame) -> DataFrame:
    outcome = first_match(
        [
            (F.isnotnull("entry_id"), "POSTED"),
            (F.col("was_reversed"), "REVERSED"),
            (F.isnotnull("paid_by"), "LINKED"),
        ]
    )
    return awards.join(
        posted_entries.select("commission_id", "entry_id"), "commission_id", "left"
    ).select(
        "commission_id",
        *AWARD_KEY,
        "created_at",
        outcome.otherwise("NO_RATE").alias("outcome"),
        F.col("paid_by").alias("matched_entry_id"),
        F.coalesce("paid_by", "entry_id").alias("entry_id"),
        "type_code",
        "amount",
    )


def reverse_cancelled(
    sources: Sources,
    location: str,
    run_time: datetime,
    rules: LegacyRules = LEGACY_RULES,
    forfeit_rules: ForfeitRules = FORFEIT_RULES,
) -> DataFrame:
    """Post a linked reversal for each bonus forfeited through cancellations, and return the reversals.

    Bonuses that are already reversed are excluded, so the job is idempotent. Tiers without an active
    reversal type are skipped.
    """
    with bookkeeping(sources, location) as txn:
        return post_reversals(txn, run_time, run_time, rules, forfeit_rules)


def post_reversals(
    txn: LedgerTransaction,
    run_time: datetime,
    due_time: datetime,
    rules: LegacyRules = LEGACY_RULES,
    forfeit_rules: ForfeitRules = FORFEIT_RULES,
) -> DataFrame:
    """Post reversals, due at `due_time`, within an open transaction. See `reverse_cancelled`."""
    sources = txn.sources()
    reversal_types = ledger.get_ledger_type_per_tier(
        sources.ledger_types, ledger.REVERSAL
    ).select("tier", "type_code")
    forfeited_bonuses = posting.find_forfeited_bonuses(
        sources, run_time, rules, forfeit_rules
    )
    reversals = (
        forfeited_bonuses.drop("type_code")
        .join(reversal_types, "tier")
        .select(
            "promoter_id",
            "tier",
            "type_code",
            (-F.col("amount")).alias("amount"),
            F.col("entry_id").alias("reverses_id"),
            F.lit(ledger.REVERSAL).alias("kind"),
            F.lit("Member cancelled").alias("description"),
            timestamp_ntz_lit(run_time).alias("earned_ts"),
            timestamp_ntz_lit(due_time).alias("payment_ts"),
            "qualifiers_before",
            "qualifiers_left",
        )
    )
    return txn.post(REVERSAL_POSTINGS, reversals, ["reverses_id"]).select(
        "entry_id", *reversals.columns
    )
