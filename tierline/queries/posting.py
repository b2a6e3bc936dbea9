"""Queries that post awards to the ledger, reverse bonuses and run promoter payouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.times import timestamp_ntz_lit
from tierline.operators.candidates import CYCLE_KEY
from tierline.plans.closing import close_books
from tierline.plans.load import load
from tierline.plans.pay_day import run_payouts
from tierline.plans.posting import audit_links, post_awards, reverse_cancelled
from tierline.queries.period import CAMPAIGN, LEDGER_BACKUP_TIME, NOW, PAY_DAY
from tierline.sources.scratch import scratch_location
from tierline.sources.tables import Sources


def post_awards_to_ledger(spark: SparkSession, extract: str) -> DataFrame:
    """Run a load, post its awards and return each award with its new or existing ledger entry."""
    sources = Sources.from_folder(spark, extract)
    state = load(sources, scratch_location(spark, "state"), CAMPAIGN, NOW)
    return post_awards(sources, state.location, CAMPAIGN, NOW)


def reverse_cancelled_bonuses(spark: SparkSession, extract: str) -> DataFrame:
    """Post and return reversals for bonuses whose tier no longer qualifies because of early cancellations."""
    return reverse_cancelled(
        Sources.from_folder(spark, extract), scratch_location(spark, "books"), NOW
    )


def award_link_audit(spark: SparkSession, extract: str) -> DataFrame:
    """Return posted awards whose entry would be missing if the ledger were restored from a month-old backup."""
    sources = Sources.from_folder(spark, extract)
    state = load(sources, scratch_location(spark, "state"), CAMPAIGN, NOW)
    post_awards(sources, state.location, CAMPAIGN, NOW)
    restored_ledger = sources.ledger.filter(
        F.col("created_ts") <= timestamp_ntz_lit(LEDGER_BACKUP_TIME)
    )
    audit = audit_links(
        state.location, restored_ledger, scratch_location(spark, "link-audit")
    )
    return audit.broken.select(
        *CYCLE_KEY,
        "award_tier",
        "half",
        "outcome",
        "matched_entry_id",
        "entry_id",
        "amount"
    )


def payout_run(spark: SparkSession, extract: str) -> DataFrame:
    """Run payouts and return each promoter's amount due, including second halves, and payment status."""
    return run_payouts(
        Sources.from_folder(spark, extract),
        scratch_location(spark, "books"),
        NOW,
        NOW.year,
    )


def close_bonus_books(spark: SparkSession, extract: str) -> DataFrame:
    """Run the month-end close and its payout, and return the roll-forward of each promoter's unpaid balance."""
    state_location = scratch_location(spark, "state")
    ledger_location = scratch_location(spark, "ledger")
    return close_books(
        Sources.from_folder(spark, extract),
        state_location,
        ledger_location,
        CAMPAIGN,
        NOW,
        PAY_DAY,
    ).balances
