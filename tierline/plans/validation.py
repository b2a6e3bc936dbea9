"""Validate a load by recomputing candidates and trackings from the sources and comparing them with the stored state."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.campaigns import find_campaign
from tierline.operators.candidates import (
    CYCLE_KEY,
    evaluate_candidates,
    get_sponsor_cycles,
)
from tierline.operators.differences import compare_row_counts, diff_by_key
from tierline.operators.joins import union_all
from tierline.operators.renewals import PAYMENT_ID_COLUMNS, get_payment_links
from tierline.operators.tiers import BOUNDARY_COLUMNS
from tierline.plans.load import build_trackings
from tierline.plans.state import CANDIDATES, TRACKINGS, Scope, Sponsors
from tierline.rules import BONUS_RULES, BonusRules
from tierline.session import run_in_parallel
from tierline.sources.scratch import materialize
from tierline.sources.store import Snapshot, publishing
from tierline.sources.tables import Sources

TRACKING_JOIN_KEY = (*CYCLE_KEY, "candidate_key", "order_id")
TRACKING_PAYLOAD = (
    "customer_id",
    "user_id",
    "candidate_type",
    *BOUNDARY_COLUMNS,
    *PAYMENT_ID_COLUMNS,
)


@dataclass(frozen=True)
class ValidationResult:
    """The published result of a validation. `passed` is True if there are no findings and all row counts match."""

    passed: bool
    findings: DataFrame
    summary: DataFrame
    mismatches: DataFrame


@dataclass(frozen=True)
class Side:
    """The current candidates and trackings on one side of the comparison (expected or stored)."""

    candidates: DataFrame
    trackings: DataFrame

    def categories(self) -> DataFrame:
        """Return each row's grouping columns for the row count comparison."""
        eligibility = F.when(F.col("is_eligible"), "ELIGIBLE").otherwise("REJECTED")
        candidates = self.candidates.select(
            F.lit("CANDIDATES"), "candidate_type", eligibility
        )
        trackings = self.trackings.select(F.lit("TRACKINGS"), "candidate_type", "tier")
        return candidates.union(trackings).toDF("subject", "candidate_type", "category")


def validate_load(
    sources: Sources,
    state_location: str,
    report_location: str,
    campaign: int | str,
    sponsors: Sponsors = None,
    rules: BonusRules = BONUS_RULES,
) -> ValidationResult:
    """Publish all differences, the expected and stored row counts, and the pass/fail result. State is not modified."""
    with publishing(sources.spark, report_location) as report:
        tables = _compare_datasets(
            *_load_expected_and_stored(
                sources, state_location, campaign, sponsors, rules
            )
        )
        write_tasks = [partial(report.replace, name, df) for name, df in tables.items()]
        findings, summary, mismatches = run_in_parallel(sources.spark, write_tasks)
        report.notes["passed"] = (
            findings.isEmpty() and summary.filter(~F.col("agrees")).isEmpty()
        )
    return ValidationResult(report.notes["passed"], findings, summary, mismatches)


def _compare_datasets(expected: Side, stored: Side) -> dict[str, DataFrame]:
    expected = Side(expected.candidates, materialize(expected.trackings))
    tracking_key = [*TRACKING_JOIN_KEY, "tier"]
    candidate_diff = diff_by_key(
        expected.candidates, stored.candidates, "CANDIDATE", TRACKING_JOIN_KEY
    )
    tracking_diff = materialize(
        diff_by_key(
            expected.trackings,
            stored.trackings,
            "TRACKING",
            tracking_key,
            TRACKING_PAYLOAD,
        )
    )
    comparison_columns = [
        F.col(side)[name].alias(f"{side}_{name}")
        for name in TRACKING_PAYLOAD
        for side in ("expected", "stored")
    ]
    mismatches = tracking_diff.filter(F.isnotnull("differing_columns"))
    return {
        "findings": union_all(
            diff.drop("expected", "stored") for diff in (tracking_diff, candidate_diff)
        ),
        "summary": compare_row_counts(expected.categories(), stored.categories()),
        "mismatches": mismatches.select(
            *tracking_key, "differing_columns", *comparison_columns
        ),
    }


def check_load_health(
    sources: Sources,
    state_location: str,
    campaign: int | str,
    sponsors: Sponsors = None,
    rules: BonusRules = BONUS_RULES,
) -> DataFrame:
    """Run only the row count comparison from `validate_load`, as a quick check that publishes nothing."""
    sources_without_payments = sources.replacing(
        recurring_payments=sources.payments.filter(F.lit(False))
    )
    expected, stored = _load_expected_and_stored(
        sources_without_payments, state_location, campaign, sponsors, rules
    )
    return compare_row_counts(expected.categories(), stored.categories())


def _load_expected_and_stored(
    sources: Sources,
    state_location: str,
    campaign: int | str,
    sponsors: Sponsors,
    rules: BonusRules,
) -> tuple[Side, Side]:
    scope = Scope(find_campaign(sources.promotions, campaign), sponsors)
    state = Snapshot(sources.spark, state_location)
    stored = Side(
        *(
            scope.table(state, name).filter("is_current")
            for name in (CANDIDATES, TRACKINGS)
        )
    )
    sources = scope.sources(sources)
    excluded_products = scope.campaign.excluded_products
    cycles = scope.of_sponsors(get_sponsor_cycles(sources.promoters))
    candidates = materialize(
        evaluate_candidates(scope.recruiting(sources), cycles, excluded_products, rules)
    )
    payment_links = get_payment_links(scope.good_payments(sources.payments, candidates))
    return Side(candidates, build_trackings(candidates, payment_links, rules)), stored
