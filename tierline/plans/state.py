"""The five state tables that the bonus jobs persist between runs, and their constraints."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tierline.operators.awards import AWARD_KEY
from tierline.operators.campaigns import Campaign
from tierline.operators.constraints import (
    Constraints,
    observe_invalid_values,
    enforce_constraints,
    find_violations,
)
from tierline.operators.history import CANDIDATE_KEY, TRACKING_KEY
from tierline.operators.joins import create_id_df, filter_by_keys, skew_join, union_all
from tierline.operators.renewals import good_payments
from tierline.operators.strays import add_missing_referenced_rows
from tierline.plans.books import LEDGER
from tierline.rules import (
    AWARD_TIERS,
    CANDIDATE_TYPES,
    CHANGE_TYPES,
    HALVES,
    TIER_LABELS,
)
from tierline.sources.store import StagedSnapshot, Snapshot
from tierline.sources.tables import Sources

CANDIDATES = "candidates"
TRACKINGS = "trackings"
TRANSITIONS = "transitions"
AWARDS = "awards"
DETAILS = "award_details"

# A collection of IDs, a DataFrame of `sponsor_id` values of any size, or None for all sponsors.
Sponsors = Collection[int] | DataFrame | None
# Sort order of all state files, so that sponsor filters can skip most of the data in each file.
BY_SPONSOR = ("sponsor_id",)
# Maximum number of ID ranges used to push a DataFrame of sponsors down to the file scans.
_ID_RANGES = 32

_PARTICIPANT_COLUMNS = ("candidate_type", "customer_id", "user_id")
_AUDIT_COLUMNS = ("is_current", "first_seen_at", "last_seen_at")
_CAMPAIGN_FOREIGN_KEY = {"promotion_id": ("promotions", "promotion_id")}
_TRACKING_REFERENCE = (TRACKINGS, "tracking_id")

CONSTRAINTS = {
    CANDIDATES: Constraints(
        "candidate_id",
        required=(
            *CANDIDATE_KEY,
            *_PARTICIPANT_COLUMNS,
            "sponsor_user_id",
            "order_ts",
            "product_code",
            "is_eligible",
            *_AUDIT_COLUMNS,
        ),
        allowed={"candidate_type": CANDIDATE_TYPES},
        natural_key=CANDIDATE_KEY,
        foreign_keys=_CAMPAIGN_FOREIGN_KEY,
    ),
    TRACKINGS: Constraints(
        "tracking_id",
        required=(
            *TRACKING_KEY,
            *_PARTICIPANT_COLUMNS,
            "tier1_end",
            "ext_end",
            *_AUDIT_COLUMNS,
        ),
        allowed={"tier": TIER_LABELS, "candidate_type": CANDIDATE_TYPES},
        natural_key=TRACKING_KEY,
        foreign_keys=_CAMPAIGN_FOREIGN_KEY,
    ),
    TRANSITIONS: Constraints(
        "transition_id",
        required=("previous_tracking_id", "change_type", "created_at"),
        allowed={"change_type": CHANGE_TYPES},
        natural_key=("previous_tracking_id", "created_at"),
        foreign_keys={
            "previous_tracking_id": _TRACKING_REFERENCE,
            "replacement_tracking_id": _TRACKING_REFERENCE,
        },
    ),
    AWARDS: Constraints(
        "commission_id",
        required=(*AWARD_KEY, "created_at"),
        allowed={"award_tier": AWARD_TIERS, "half": HALVES},
        natural_key=AWARD_KEY,
        foreign_keys=_CAMPAIGN_FOREIGN_KEY | {"ledger_entry_id": (LEDGER, "entry_id")},
    ),
    DETAILS: Constraints(
        "commission_id",
        required=("commission_id", "tracking_id", "created_at"),
        natural_key=("commission_id", "tracking_id"),
        foreign_keys={
            "commission_id": (AWARDS, "commission_id"),
            "tracking_id": _TRACKING_REFERENCE,
        },
    ),
}


def campaign_partition_name(name: str, promotion_id: int) -> str:
    """Return a campaign's partition name. Candidates and trackings are partitioned by campaign because loads rewrite them."""
    return f"{name}/{promotion_id}"


@dataclass(frozen=True)
class Scope:
    """The campaign and sponsors that a job processes. None means no filter on that field."""

    campaign: Campaign | None = None
    sponsors: Sponsors = None

    def of_sponsors(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the sponsors in scope."""
        df = df.filter(self.may_be_sponsor())
        if isinstance(self.sponsors, DataFrame):
            return skew_join(
                df, self.sponsors.select("sponsor_id"), "sponsor_id", "left_semi"
            )
        return df

    def may_be_sponsor(self, name: str = "sponsor_id") -> Column:
        """Return a pushdown predicate matching all sponsors in scope. A large sponsor DataFrame can give false positives."""
        if isinstance(self.sponsors, DataFrame):
            return F.expr(
                " OR ".join(
                    f"{name} BETWEEN {low} AND {high}" for low, high in self._ranges
                )
                or "false"
            )
        return (
            F.lit(True)
            if self.sponsors is None
            else F.col(name).isin(list(self.sponsors))
        )

    @cached_property
    def _ranges(self) -> list[tuple[int, int]]:
        sponsor_ids = (
            self.sponsors.select("sponsor_id")
            .dropna()
            .distinct()
            .repartitionByRange(_ID_RANGES, "sponsor_id")
        )
        ranges = sponsor_ids.groupBy(F.spark_partition_id()).agg(
            F.min("sponsor_id"), F.max("sponsor_id")
        )
        return [(low, high) for _, low, high in ranges.collect()]

    def sources(self, sources: Sources, state: Snapshot | None = None) -> Sources:
        """Return sources covering the sponsors in scope and their trackings in `state`; see `Sources.around`."""
        if self.sponsors is None:
            return sources
        is_dataframe = isinstance(self.sponsors, DataFrame)
        sponsor_ids = (
            self.sponsors.select("sponsor_id")
            if is_dataframe
            else create_id_df(sources.spark, "sponsor_id", self.sponsors)
        )
        return add_missing_referenced_rows(
            sources.around(sponsor_ids), sources, state and self.get(state, TRACKINGS)
        )

    def recruiting(self, sources: Sources) -> Sources:
        """Prefilter promoters to the sponsors in scope and their direct recruits. Some other promoters may remain."""
        return sources.replacing(
            promoters=sources.promoters.filter(
                self.may_be_sponsor("promoter_id") | self.may_be_sponsor()
            )
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the campaign and sponsors in scope."""
        if self.campaign is not None:
            df = df.filter(F.col("promotion_id") == self.campaign.promotion_id)
        return self.of_sponsors(df)

    def good_payments(self, payments: DataFrame, orders: DataFrame) -> DataFrame:
        """Return successful payments, prefiltered to `orders` if the scope is limited to specific sponsors."""
        return good_payments(
            filter_by_keys(
                payments, None if self.sponsors is None else orders, "order_id"
            )
        )

    def table(self, state: Snapshot, name: str) -> DataFrame:
        """Read a state table, filtered to this scope. The table must exist."""
        has_partition = (
            self.campaign is not None
            and campaign_partition_name(name, self.campaign.promotion_id) in state
        )
        table_name = (
            campaign_partition_name(name, self.campaign.promotion_id)
            if has_partition
            else name
        )
        return self.narrow(state.table(table_name, self.may_be_sponsor()))

    def get(self, state: Snapshot, name: str) -> DataFrame | None:
        """Like `table`, but return None if the table has never been written."""
        return self.table(state, name) if name in state else None


FULL_SCOPE = Scope()


class ValidatedWrite:
    """Writes state rows with `write`, counting invalid values during the write. `rows` holds the data as read back."""

    def __init__(
        self, name: str, df: DataFrame, write: Callable[[DataFrame], DataFrame]
    ):
        self.name, self.counted = name, Observation()
        self.rows = write(observe_invalid_values(df, CONSTRAINTS[name], self.counted))


def append_state_rows(
    staged: StagedSnapshot, name: str, df: DataFrame
) -> ValidatedWrite:
    """Append rows to a state table."""
    return ValidatedWrite(name, df, partial(staged.append, name, sorted_by=BY_SPONSOR))


def require_consistent(
    written: ValidatedWrite,
    state: Snapshot,
    sources: Sources,
    scope: Scope,
    **linked: DataFrame,
) -> None:
    """Raise `ConstraintViolationError` if the rows just written for a scope violate the state table's constraints.

    Foreign keys may reference stored rows in scope, campaigns and any additional `linked` tables.
    The ledger defaults to empty, so a job must pass it in order to link awards to ledger entries.
    """
    linked = {
        "promotions": sources.promotions,
        LEDGER: state.spark.range(0).toDF("entry_id"),
    } | linked

    def resolve_table(name: str) -> DataFrame:
        return linked[name] if name in linked else scope.table(state, name)

    enforce_constraints(
        written.name,
        written.rows,
        written.counted,
        CONSTRAINTS[written.name],
        resolve_table,
    )


def find_state_violations(sources: Sources, state_location: str) -> DataFrame:
    """Return all stored rows that violate a constraint. Use this to check restored, migrated or manually edited state."""
    state = Snapshot(sources.spark, state_location)

    def find_table_violations(name: str) -> DataFrame:
        violations = find_violations(
            state.table(name),
            CONSTRAINTS[name],
            partial(_get_referenced_table, state, sources),
        )
        return violations.withColumnRenamed(CONSTRAINTS[name].row_id, "row_id").select(
            F.lit(name).alias("table_name"), "*"
        )

    return union_all(map(find_table_violations, CONSTRAINTS))


def _get_referenced_table(state: Snapshot, sources: Sources, name: str) -> DataFrame:
    return (
        state.table(name)
        if name in CONSTRAINTS or name in state
        else sources.table(name)
    )
