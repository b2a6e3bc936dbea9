"""Queries for programme performance, what-if analysis of alternative rules, and award audits."""

from pyspark.sql import DataFrame, SparkSession

from tierline.analytics import audits, programme
from tierline.queries.period import CAMPAIGN, NOW, build_standings
from tierline.sources.tables import Sources


def bonus_funnel(spark: SparkSession, extract: str) -> DataFrame:
    """Count the sponsors that reach each tier and half, grouped by cycle start month."""
    return programme.build_funnel(build_standings(spark, extract))


def rejection_reasons(spark: SparkSession, extract: str) -> DataFrame:
    """Count ineligible candidate orders by type, reason and product, with subtotals."""
    return programme.summarize_rejections(build_standings(spark, extract).candidates)


def sponsors_near_next_tier(spark: SparkSession, extract: str) -> DataFrame:
    """Return sponsors with an open tier window, the number of participants they still need and the deadline."""
    return programme.find_sponsors_near_next_tier(
        Sources.from_folder(spark, extract), CAMPAIGN, NOW
    )


def renewals_to_chase(spark: SparkSession, extract: str) -> DataFrame:
    """Return participants whose renewal is still needed for a second-half award, with their renewal deadlines."""
    return programme.renewals_to_chase(build_standings(spark, extract), NOW.date())


def window_length_sensitivity(spark: SparkSession, extract: str) -> DataFrame:
    """Compare award counts for tier windows of 5, 7, 10 and 14 days."""
    return programme.analyze_window_sensitivity(
        Sources.from_folder(spark, extract), CAMPAIGN, lengths=(5, 7, 10, 14)
    )


def rule_set_comparison(spark: SparkSession, extract: str) -> DataFrame:
    """Count each sponsor's first-half awards under the current, static-window and legacy rules."""
    return programme.compare_rule_sets(build_standings(spark, extract))


def award_ledger_reconciliation(spark: SparkSession, extract: str) -> DataFrame:
    """Reconcile awards computed under the current rules against unreversed bonus entries in the ledger."""
    return audits.reconcile_with_ledger(build_standings(spark, extract))


def double_counted_awards(spark: SparkSession, extract: str) -> DataFrame:
    """Return awards affected by counting the same person more than once."""
    return audits.find_double_counted_awards(build_standings(spark, extract))


def award_audit_sample(spark: SparkSession, extract: str) -> DataFrame:
    """Return a deterministic 5 percent sample of awards, stratified by tier and half."""
    return audits.sample_awards_for_audit(build_standings(spark, extract).awards)


def sweeping_reversals(spark: SparkSession, extract: str) -> DataFrame:
    """Users whose unlinked reversals void more bonus money than they took back."""
    return audits.sweeping_reversals(Sources.from_folder(spark, extract))


def moved_charges(spark: SparkSession, extract: str) -> DataFrame:
    """Return subscription charges attributed to a different order than the one originally charged."""
    return audits.moved_charges(Sources.from_folder(spark, extract))
