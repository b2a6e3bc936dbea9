"""Audit checks that flag awards, reversals and charges for review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import first_match, is_true
from tierline.functions.money import TOTAL_TYPE, total
from tierline.operators.attribution import attribute_transactions
from tierline.operators.awards import compute_earned_awards, tier_to_level
from tierline.operators.candidates import CYCLE_KEY
from tierline.operators.joins import skew_join, union_all
from tierline.operators.ledger import (
    UNLINKED,
    get_bonuses_and_reversals,
    half_of_entry,
    flag_reversed_bonuses,
    get_net_bonuses,
)
from tierline.operators.ordered import top_n_per_group, number_rows
from tierline.operators.renewals import good_payments
from tierline.operators.tiers import assign_tiers
from tierline.plans.reports import get_award_evidence
from tierline.plans.standings import Standings
from tierline.plans.state import AWARDS, Scope
from tierline.sources.scratch import materialize
from tierline.sources.store import Snapshot
from tierline.sources.tables import Sources

# Number of leading hex digits of the sampling hash (`ticket`) used to bucket rows for ranking.
TICKET_PREFIX = 4


def reconcile_with_ledger(standings: Standings) -> DataFrame:
    """Reconcile awards under the current rules with unreversed ledger bonuses, per sponsor, tier and half."""
    awards = standings.awards.withColumn("tier", tier_to_level("award_tier"))
    entries = (
        get_net_bonuses(standings.sources)
        .filter(F.isnotnull("tier"))
        .select(
            F.col("promoter_id").alias("sponsor_id"),
            "tier",
            half_of_entry().alias("half"),
            "entry_id",
            "amount",
        )
    )
    entry_count = F.count("entry_id")
    outcome = first_match(
        [
            (F.count("award_tier") == 0, "POSTED_WITHOUT_AWARD"),
            (entry_count == 0, "NOT_POSTED"),
            (entry_count == 1, "MATCHED"),
        ]
    ).otherwise("POSTED_REPEATEDLY")
    return (
        union_all([awards, entries])
        .groupBy("sponsor_id", "tier", "half")
        .agg(
            entry_count.alias("entries"),
            total("amount").alias("amount"),
            outcome.alias("outcome"),
        )
    )


def find_unsupported_awards(standings: Standings, state: Snapshot) -> DataFrame:
    """Return stored awards that the source data no longer supports, with retired evidence counts and the cause."""
    join_keys = [*CYCLE_KEY, "award_tier"]
    scope = Scope(standings.campaign)
    earned_awards = standings.awards.groupBy(*join_keys).agg(
        F.collect_set("half").alias("earned_halves")
    )
    evidence_counts = (
        get_award_evidence(state, scope)
        .groupBy("commission_id")
        .agg(
            F.count("*").alias("details"),
            F.count_if(~F.col("is_current")).alias("retired_details"),
        )
    )
    return (
        scope.table(state, AWARDS)
        .join(earned_awards, join_keys, "left")
        .filter(~is_true(F.array_contains("earned_halves", F.col("half"))))
        .join(evidence_counts, "commission_id")
        .select(
            "sponsor_id",
            "award_tier",
            "half",
            F.col("created_at").alias("award_created_at"),
            "details",
            "retired_details",
            F.when(F.isnull("earned_halves"), "TIER_LOST")
            .otherwise("RENEWALS_LOST")
            .alias("cause"),
        )
    )


def find_double_counted_awards(standings: Standings) -> DataFrame:
    """Return awards that would be LOST or GAINED if participants were deduplicated by sponsor and user.

    Only sponsors with duplicate participants are evaluated, with both scenarios computed in a single pass.
    """
    participants = standings.participants
    rules = standings.rules
    duplicates = (
        participants.groupBy("sponsor_id", "user_id").count().filter(F.col("count") > 1)
    )
    duplicate_counts = duplicates.groupBy("sponsor_id").agg(
        F.sum(F.col("count") - 1).alias("surplus_rows")
    )
    with_duplicates = skew_join(participants, duplicate_counts, "sponsor_id")
    deduplicated = top_n_per_group(
        with_duplicates,
        ["sponsor_id", "user_id"],
        ["order_ts", "order_id", F.desc("candidate_key")],
        1,
    )
    scenarios = {"LOST": with_duplicates, "GAINED": deduplicated}
    combined = materialize(
        union_all(
            df.withColumn("effect", F.lit(effect)) for effect, df in scenarios.items()
        )
    )
    group_keys = [*CYCLE_KEY, "effect", "surplus_rows"]
    valid_payments = good_payments(standings.sources.payments)
    return (
        compute_earned_awards(
            assign_tiers(combined, rules.window_days, group_keys),
            valid_payments,
            rules,
            group_keys,
        )
        .groupBy("sponsor_id", "award_tier", "half")
        .agg(
            F.when(F.count("*") == 1, F.max("effect")).alias("effect"),
            F.max("surplus_rows").alias("surplus_rows"),
        )
        .filter(F.isnotnull("effect"))
    )


def sample_awards_for_audit(
    awards: DataFrame, sampling_interval: int = 20
) -> DataFrame:
    """Return a stratified sample of one in every `sampling_interval` awards per tier and half, rounded up.

    The awards with the smallest SHA-256 of `sponsor|tier|half` are selected, so the sample is reproducible.
    """
    strata_cols = ["award_tier", "half"]
    hashed_awards = materialize(
        awards.select(
            "sponsor_id",
            *strata_cols,
            F.sha2(F.concat_ws("|", "sponsor_id", *strata_cols), 256).alias("ticket")
        )
    )
    hash_prefix = F.substring("ticket", 1, TICKET_PREFIX)
    return (
        number_rows(
            hashed_awards,
            strata_cols,
            ["ticket"],
            hash_prefix,
            "draw_number",
            size="stratum_size",
        )
        .filter((F.col("draw_number") - 1) * sampling_interval < F.col("stratum_size"))
        .select(
            "sponsor_id",
            *strata_cols,
            "stratum_size",
            F.col("draw_number").cast("int"),
            "ticket"
        )
    )


def sweeping_reversals(sources: Sources) -> DataFrame:
    """Users whose unlinked reversals void more bonus money than they took back.

    Such a reversal undoes all of its user's earlier bonuses whatever its amount, and with them any
    claim to their second halves. `excess` is the difference, which was never really withdrawn.
    """
    entries = materialize(get_bonuses_and_reversals(sources))
    unlinked_reversals = entries.filter(
        F.col("is_reversal") & (F.col("reverses_id") == UNLINKED)
    )
    voided_bonuses = flag_reversed_bonuses(entries).filter(
        F.col("is_reversed") & ~F.col("is_named")
    )
    return (
        union_all(
            [
                unlinked_reversals.select("user_id", (-F.col("amount")).alias("taken")),
                voided_bonuses.select("user_id", "amount"),
            ]
        )
        .groupBy("user_id")
        .agg(
            F.count("taken").alias("reversals"),
            total("taken").alias("taken_back"),
            F.count("amount").alias("voided_entries"),
            total("amount").alias("voided_amount"),
        )
        .withColumn(
            "excess", (F.col("voided_amount") - F.col("taken_back")).cast(TOTAL_TYPE)
        )
        .filter(F.col("excess") > 0)
    )


def moved_charges(sources: Sources) -> DataFrame:
    """Return subscription charges attributed to a different order than the one they were charged for.

    A reattributed fee can no longer count as the enrolment or renewal of its original order.
    """
    transactions = sources.transactions.withColumn(
        "charged_order_id", F.col("order_id")
    )
    return (
        attribute_transactions(sources.replacing(card_transactions=transactions))
        .filter(
            (F.col("link_path") == "SUBSCRIPTION")
            & (F.col("order_id") != F.col("charged_order_id"))
        )
        .select(
            "transaction_id",
            "user_id",
            "created_ts",
            "amount",
            "charged_order_id",
            "order_id",
            "service",
        )
    )
