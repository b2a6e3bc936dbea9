"""Month-end close: load, reverse, post and pay on one ledger, and verify that every unpaid balance rolls forward.

The ledger is stored with the bonus state, so an award and its entry are always published together. Each
job is published with a completion marker, so an interrupted close can be resumed by rerunning it.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.errors import ConstraintViolationError, StaleRunError, TierlineError
from tierline.functions.columns import is_true
from tierline.functions.money import AMOUNT_TYPE, total
from tierline.operators.campaigns import Campaign, find_campaign
from tierline.operators.joins import absent_from, union_all
from tierline.plans.books import LEDGER, LedgerTransaction, bookkeeping, publish_ledger
from tierline.plans.load import LoadRun
from tierline.plans.pay_day import PayoutResult, settle_due_entries
from tierline.plans.posting import find_broken_links, post_reversals, post_stored_awards
from tierline.plans.state import AWARDS
from tierline.rules import BONUS_RULES
from tierline.session import background
from tierline.sources.store import StagedSnapshot, Snapshot, publishing
from tierline.sources.tables import Sources

# Snapshot metadata keys: each close's pay day and completed jobs (on the state), and released closes (on the ledger).
CLOSE_PROGRESS = "close_progress"
FINISHED_CLOSES = "finished_closes"

# Tables with one partition per close.
CLOSE_ENTRIES = "close_entries"
BALANCES = "close_balances"
PAYMENT_LIST = "close_payments"
PAID_ENTRIES = "close_paid_entries"

LINKED_AWARDS = "linked_awards"

_INFLOWS = ("opening", "reversed", "posted", "booked")
_OUTFLOWS = ("paid_out", "closing")


@dataclass(frozen=True)
class PeriodCloseResult:
    """The published output of a completed close.

    `balances` has one row per promoter with an unpaid or new entry. It holds signed totals for the unpaid
    balance before the close (`opening`), the amounts `reversed`, `posted`, `booked` and `paid_out`, and the
    unpaid balance afterwards (`closing`). `outcome` is the payout outcome, or null if nothing was due.
    """

    balances: DataFrame
    payments: DataFrame


def close_books(
    sources: Sources,
    state_location: str,
    ledger_location: str,
    campaign: int | str,
    closing_time: datetime,
    pay_day: datetime,
    year: int | None = None,
) -> PeriodCloseResult:
    """Load, reverse cancelled bonuses and post awards at `closing_time`, all due on `pay_day`, then run the payout.

    Each job reads the state and ledger written by the previous one. The search for second halves begins
    at the start of `year`, which defaults to the year of `closing_time`. The ledger, linked awards,
    payment list and balances are then published together at `ledger_location`.

    If an award's entry is missing from the ledger, or a balance does not roll forward,
    `ConstraintViolationError` is raised and nothing is paid. Rerunning a completed close is a no-op.
    """
    if pay_day < closing_time:
        raise TierlineError(
            f"pay day, {pay_day}, is before the close at {closing_time}"
        )
    resolved_campaign = find_campaign(sources.promotions, campaign)
    close_run = _PeriodCloseRun(
        sources, resolved_campaign, closing_time, pay_day, year or closing_time.year
    )
    ledger_snapshot = Snapshot(sources.spark, ledger_location)
    if close_run.name not in ledger_snapshot.notes.get(FINISHED_CLOSES, []):
        close_run.run_jobs(state_location)
        ledger_snapshot = close_run.release(
            Snapshot(sources.spark, state_location), ledger_location
        )
    return PeriodCloseResult(
        ledger_snapshot.table(close_run.part(BALANCES)),
        ledger_snapshot.table(close_run.part(PAYMENT_LIST)),
    )


@dataclass(frozen=True)
class _PeriodCloseRun:
    sources: Sources
    campaign: Campaign
    time: datetime
    pay_day: datetime
    year: int

    @property
    def name(self) -> str:
        return f"{self.campaign.promotion_id}-{self.time:%Y%m%dT%H%M%S}"

    def part(self, table: str) -> str:
        return f"{table}/{self.name}"

    def run_jobs(self, location: str) -> None:
        """Run the jobs that have not completed yet."""
        completed_jobs = self._jobs_done(Snapshot(self.sources.spark, location))
        if "load" not in completed_jobs:
            with publishing(self.sources.spark, location) as staged:
                LoadRun(
                    staged, self.sources, self.campaign, self.time, None, BONUS_RULES
                ).write()
                self._jobs_done(staged).append("load")
        for job_name, run_job in {
            "reverse": self._reverse,
            "post": self._post,
            "pay": self._pay,
        }.items():
            if job_name not in completed_jobs:
                with bookkeeping(self.sources, location) as ledger_txn:
                    run_job(ledger_txn)
                    self._jobs_done(ledger_txn.draft).append(job_name)

    def release(self, state: Snapshot, location: str) -> StagedSnapshot:
        """Publish the results for payments and accounting, and mark the close as finished."""
        with publishing(state.spark, location) as staged, background(
            state.spark
        ) as submit:
            for name in map(self.part, (BALANCES, PAYMENT_LIST, PAID_ENTRIES)):
                submit(staged.replace, name, state.table(name))
            submit(
                staged.replace,
                LINKED_AWARDS,
                state.table(AWARDS).filter(F.isnotnull("ledger_entry_id")),
            )
            publish_ledger(staged, state.table(LEDGER))
            staged.notes.setdefault(FINISHED_CLOSES, []).append(self.name)
        return staged

    def _jobs_done(self, state: Snapshot) -> list[str]:
        initial_progress = {"pay_day": self.pay_day.isoformat(), "done": []}
        progress = state.notes.setdefault(CLOSE_PROGRESS, {}).setdefault(
            self.name, initial_progress
        )
        if progress["pay_day"] != initial_progress["pay_day"]:
            raise StaleRunError(
                f"the close {self.name} was begun with the pay day {progress['pay_day']}"
            )
        return progress["done"]

    def _reverse(self, ledger_txn: LedgerTransaction) -> None:
        ledger_txn.draft.append(
            self.part(CLOSE_ENTRIES),
            _label_entries(
                "reversed", post_reversals(ledger_txn, self.time, self.pay_day)
            ),
        )

    def _post(self, ledger_txn: LedgerTransaction) -> None:
        outcomes = post_stored_awards(
            ledger_txn, self.campaign, self.time, self.pay_day
        )
        posted = outcomes.filter(F.col("outcome") == "POSTED").withColumnRenamed(
            "sponsor_id", "promoter_id"
        )
        ledger_txn.draft.append(
            self.part(CLOSE_ENTRIES), _label_entries("posted", posted)
        )

    def _pay(self, ledger_txn: LedgerTransaction) -> None:
        staged = ledger_txn.draft
        ledger_before = ledger_txn.sources().ledger
        if broken_link := find_broken_links(staged, ledger_before).first():
            raise ConstraintViolationError(
                f"the ledger lacks entry {broken_link.entry_id} of an award of sponsor {broken_link.sponsor_id}"
            )
        payout = settle_due_entries(ledger_txn, self.pay_day, self.year)
        staged.append(self.part(CLOSE_ENTRIES), _label_entries("booked", payout.booked))
        entries = staged.table(self.part(CLOSE_ENTRIES))
        balances = staged.replace(
            self.part(BALANCES),
            _roll_forward_balances(
                ledger_before, ledger_txn.sources().ledger, entries, payout
            ),
        )
        if mismatch := balances.filter(
            f"{' + '.join(_INFLOWS)} != {' + '.join(_OUTFLOWS)}"
        ).first():
            raise ConstraintViolationError(
                f"the balance of promoter {mismatch.promoter_id} does not roll forward: {mismatch}"
            )
        staged.replace(self.part(PAYMENT_LIST), payout.payments)
        staged.replace(self.part(PAID_ENTRIES), payout.settled)


def _label_entries(label: str, entries: DataFrame) -> DataFrame:
    return entries.select(
        "entry_id",
        "promoter_id",
        F.col("amount").cast(AMOUNT_TYPE),
        F.lit(label).alias("heading"),
    )


def _roll_forward_balances(
    before: DataFrame, after: DataFrame, added_entries: DataFrame, run: PayoutResult
) -> DataFrame:
    """Return each promoter's opening and closing ledger balances, with the additions and payouts reported by the jobs."""
    is_unpaid = ~is_true("paid")
    opening = _label_entries(
        "opening", absent_from(before.filter(is_unpaid), added_entries, "entry_id")
    )
    line_items = union_all(
        [
            opening,
            added_entries,
            _label_entries("paid_out", run.settled),
            _label_entries("closing", after.filter(is_unpaid)),
        ]
    )
    totals = (
        total("amount", F.col("heading") == label).alias(label)
        for label in (*_INFLOWS, *_OUTFLOWS)
    )
    outcomes = run.balances.select("promoter_id", "outcome")
    return (
        line_items.groupBy("promoter_id")
        .agg(*totals)
        .join(outcomes, "promoter_id", "left")
    )
