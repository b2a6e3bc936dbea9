"""Posting to the commission ledger, which the source system owns and keeps appending to.

Jobs store only their own changes: the entries they post, with ids from a reserved range, and the
entries they settle. The ledger they read and publish is always the current source with those changes
applied, so the source system can insert or update entries, or import job-posted ones, at any time.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.errors import SourceSchemaError
from tierline.functions.times import start_of_month
from tierline.operators.joins import absent_from
from tierline.operators.ledger import (
    EARNING,
    RESERVED_ID_START,
    UNLINKED,
    assign_reserved_ids,
)
from tierline.sources.schemas import SCHEMAS
from tierline.sources.store import StagedSnapshot, publishing
from tierline.sources.tables import Sources

LEDGER = "commission_ledger"
OWN_ENTRIES = "own_entries"
SETTLED_ENTRIES = "settled_entries"


class LedgerTransaction:
    """A single run's read/write view of the ledger. Writes are staged in `draft`."""

    def __init__(self, staged: StagedSnapshot, sources: Sources):
        self.draft, self._delivered = staged, sources
        self._taken_over = sources.ledger.filter(F.col("entry_id") > RESERVED_ID_START)
        if OWN_ENTRIES in staged:
            compared_fields = F.struct("promoter_id", "type_code", "amount")
            matched_df = (
                staged.table(OWN_ENTRIES)
                .select("entry_id", compared_fields.alias("posted"))
                .join(
                    self._taken_over.select(
                        "entry_id", compared_fields.alias("delivered")
                    ),
                    "entry_id",
                )
            )
            if conflict := matched_df.filter(
                F.col("posted") != F.col("delivered")
            ).first():
                raise SourceSchemaError(
                    f"the source holds another entry under the reserved id {conflict.entry_id}"
                )

    def sources(self) -> Sources:
        """Return the sources with all postings and settlements so far, including this run's, applied to the ledger."""
        ledger = self._delivered.ledger
        if OWN_ENTRIES in self.draft:
            ledger = ledger.unionByName(
                absent_from(self.draft.table(OWN_ENTRIES), self._taken_over, "entry_id")
            )
        if SETTLED_ENTRIES in self.draft:
            settled = self.draft.table(SETTLED_ENTRIES).select(
                "entry_id", F.lit(True).alias("settled")
            )
            ledger = ledger.join(settled, "entry_id", "left").withColumn(
                "paid", F.coalesce("settled", "paid")
            )
        return self._delivered.replacing(commission_ledger=ledger.drop("settled"))

    def post(self, journal_table: str, entries: DataFrame, key: list[str]) -> DataFrame:
        """Post the entries whose `key` is not yet in `journal_table` as unpaid, and return them with their ids.

        The journal keeps all input columns. Entries default to earnings with no reversal link, unless
        their own columns override this.
        """
        new_entries = absent_from(entries, self.draft.get(journal_table), key).select(
            *entries.columns
        )
        posted = self.draft.append(
            journal_table, assign_reserved_ids(new_entries, self.sources().ledger, key)
        )
        defaults = {
            "paid": F.lit(False),
            "kind": F.lit(EARNING),
            "created_ts": F.col("earned_ts"),
            "reverses_id": F.lit(UNLINKED),
        }
        column_exprs = defaults | {name: F.col(name) for name in posted.columns}
        ledger_columns = [
            column_exprs[field.name].cast(field.dataType).alias(field.name)
            for field in SCHEMAS[LEDGER]
        ]
        self.draft.append(OWN_ENTRIES, posted.select(*ledger_columns))
        return posted


@contextmanager
def bookkeeping(sources: Sources, location: str) -> Iterator[LedgerTransaction]:
    """Open a ledger transaction at `location`, and publish the resulting ledger together with the block's writes.

    The ledger is partitioned by entry creation month, and only changed partitions are written.
    """
    with publishing(sources.spark, location) as staged:
        ledger_txn = LedgerTransaction(staged, sources)
        yield ledger_txn
        publish_ledger(staged, ledger_txn.sources().ledger)


def publish_ledger(staged: StagedSnapshot, ledger: DataFrame) -> None:
    """Synchronize the staged snapshot's ledger table with `ledger`."""
    staged.synchronize(
        LEDGER,
        ledger.select(*SCHEMAS[LEDGER].names),
        start_of_month("created_ts").cast("string"),
    )
