"""Payout job: post outstanding second halves and settle each promoter's due entries in a single payment."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import first_match, is_true, stable_id
from tierline.functions.money import total
from tierline.functions.times import start_of_day, timestamp_ntz_lit, plus_days
from tierline.operators.joins import skew_join
from tierline.plans.books import SETTLED_ENTRIES, LedgerTransaction, bookkeeping
from tierline.plans.payouts import SecondHalves
from tierline.rules import PAYOUT_RULES, PayoutRules
from tierline.sources.scratch import materialize
from tierline.sources.tables import Sources

SECOND_HALF_POSTINGS = "second_half_postings"
PAYMENTS = "payments"
LAST_BALANCES = "last_payout_balances"
PAID = "PAID"


@dataclass(frozen=True)
class PayoutResult:
    """Output of a payout run: `booked` second halves, due `balances`, `payments` and `settled` entries."""

    booked: DataFrame
    balances: DataFrame
    payments: DataFrame
    settled: DataFrame


def run_payouts(
    sources: Sources,
    location: str,
    run_time: datetime,
    year: int,
    rules: PayoutRules = PAYOUT_RULES,
) -> DataFrame:
    """Run payouts and return the entry count, total amount and outcome for each promoter with due entries.

    An unpaid entry of any type is due from its payment time. `outcome` is UNKNOWN_PROMOTER, INACTIVE
    (not in good standing), CARRIED (the total is not positive) or PAID. Only PAID promoters get a row
    in `PAYMENTS`, linked to its entries through `SETTLED_ENTRIES`; all other entries remain due. All
    tables are published atomically, so a rerun or restart creates no duplicate postings or payments.
    """
    with bookkeeping(sources, location) as txn:
        return settle_due_entries(txn, run_time, year, rules).balances


def settle_due_entries(
    txn: LedgerTransaction,
    run_time: datetime,
    year: int,
    rules: PayoutRules = PAYOUT_RULES,
) -> PayoutResult:
    """Post second halves and settle due entries within an open transaction. See `run_payouts`."""
    second_halves = _post_second_halves(txn, run_time, year, rules)
    sources = txn.sources()
    run_ts = timestamp_ntz_lit(run_time)
    payable_from = F.coalesce(
        "payment_ts", plus_days("earned_ts", rules.usual_payment_days)
    )
    due_entries = sources.ledger.filter(~is_true("paid") & (payable_from <= run_ts))
    due_entries = materialize(due_entries.select("entry_id", "promoter_id", "amount"))
    balances = txn.draft.replace(
        LAST_BALANCES,
        _compute_due_balances(due_entries, second_halves, sources.promoters),
    )
    payment_rows = balances.filter(F.col("outcome") == PAID).select(
        stable_id("promoter_id", "first_entry_id").alias("payment_id"),
        "promoter_id",
        "entries",
        "amount",
        run_ts.alias("paid_ts"),
    )
    payments = txn.draft.append(PAYMENTS, payment_rows)
    settled_entries = skew_join(
        due_entries, payments.select("promoter_id", "payment_id"), "promoter_id"
    )
    return PayoutResult(
        second_halves,
        balances.drop("first_entry_id"),
        payments,
        txn.draft.append(SETTLED_ENTRIES, settled_entries),
    )


def _post_second_halves(
    txn: LedgerTransaction, run_time: datetime, year: int, rules: PayoutRules
) -> DataFrame:
    sources = txn.sources()
    run_ts = timestamp_ntz_lit(run_time)
    payable_claims = (
        SecondHalves(sources, run_time.date(), year, rules=rules)
        .payable()
        .filter(F.isnotnull("payout_type_code"))
    )
    entries = payable_claims.join(
        sources.ledger.select("entry_id", "promoter_id"), "entry_id"
    ).select(
        F.col("entry_id").alias("first_half_id"),
        "promoter_id",
        F.col("payout_type_code").alias("type_code"),
        "amount",
        F.lit("Second Half").alias("description"),
        start_of_day("earned_date").alias("earned_ts"),
        run_ts.alias("payment_ts"),
        run_ts.alias("created_ts"),
    )
    return txn.post(SECOND_HALF_POSTINGS, entries, ["first_half_id"])


def _compute_due_balances(
    due_entries: DataFrame, second_halves: DataFrame, promoters: DataFrame
) -> DataFrame:
    totals = due_entries.groupBy("promoter_id").agg(
        F.count("*").alias("entries"),
        total("amount").alias("amount"),
        F.min("entry_id").alias("first_entry_id"),
    )
    second_half_counts = second_halves.groupBy("promoter_id").agg(
        F.count("*").alias("second_halves")
    )
    promoter_status = promoters.select(
        "promoter_id", is_true(F.col("agent_status") == 1).alias("in_good_standing")
    )
    outcome = first_match(
        [
            (F.isnull("in_good_standing"), "UNKNOWN_PROMOTER"),
            (~F.col("in_good_standing"), "INACTIVE"),
            (F.col("amount") <= 0, "CARRIED"),
        ]
    ).otherwise(PAID)
    return (
        totals.join(second_half_counts, "promoter_id", "left")
        .join(promoter_status, "promoter_id", "left")
        .fillna({"second_halves": 0})
        .select(
            "promoter_id",
            "entries",
            "second_halves",
            "amount",
            outcome.alias("outcome"),
            "first_entry_id",
        )
    )
