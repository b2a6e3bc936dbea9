"""Queries for each payout stage, from the commission ledger to pending second-half payouts."""

from pyspark.sql import DataFrame, SparkSession

from tierline.operators.fees import get_net_fees
from tierline.operators.ledger import get_net_bonuses
from tierline.plans.payouts import SecondHalves
from tierline.queries.period import NOW
from tierline.sources.tables import Sources


def _build_second_halves(spark: SparkSession, extract: str) -> SecondHalves:
    return SecondHalves(Sources.from_folder(spark, extract), NOW.date(), NOW.year)


def ledger_net_bonuses(spark: SparkSession, extract: str) -> DataFrame:
    """The ledger's bonus entries that remain after linked, unlinked and admin reversals."""
    net_bonuses_df = get_net_bonuses(Sources.from_folder(spark, extract))
    return net_bonuses_df.select(
        "entry_id", "user_id", "promoter_id", "type_code", "tier", "amount", "earned_ts"
    )


def open_first_halves(spark: SparkSession, extract: str) -> DataFrame:
    """Return this year's first-half awards that are at least a month old and have no subsequent second half."""
    return _build_second_halves(spark, extract).first_halves.select(
        "entry_id",
        "user_id",
        "promoter_id",
        "tier",
        "amount",
        "earned_ts",
        "is_standard",
        "promo_start",
        "promo_end",
    )


def direct_enrollments(spark: SparkSession, extract: str) -> DataFrame:
    """Return the membership orders of members enrolled within each open first half's window."""
    enrollments_df = _build_second_halves(spark, extract).enrollments()
    return enrollments_df.select(
        "entry_id", "order_id", "member_user_id", "enroll_ts", "service"
    )


def net_membership_fees(spark: SparkSession, extract: str) -> DataFrame:
    """Return Elite enrollment and renewal fees that were not fully refunded within a month."""
    fees_df = get_net_fees(Sources.from_folder(spark, extract))
    return fees_df.select(
        "transaction_id", "user_id", "order_id", "fee_kind", "created_ts", "amount"
    )


def enrollment_fee_renewals(spark: SparkSession, extract: str) -> DataFrame:
    """Return member enrollment fees per open first half, each with the first renewal fee before its deadline."""
    return (
        _build_second_halves(spark, extract)
        .members()
        .select(
            "entry_id",
            "member_seq",
            "member_user_id",
            "order_id",
            "service",
            "transaction_id",
            "fee_ts",
            "deadline_ts",
            "renewal_ts",
        )
    )


def member_pairs(spark: SparkSession, extract: str) -> DataFrame:
    """Return each open first half's paying members, paired by tier."""
    return _build_second_halves(spark, extract).pairs()


def second_half_claims(spark: SparkSession, extract: str) -> DataFrame:
    """Return second-half claims for fully renewed pairs, with payout type, date and sponsor status."""
    return _build_second_halves(spark, extract).claims.select(
        "entry_id",
        "user_id",
        "tier",
        "amount",
        "first_half_ts",
        "renewal_date",
        "earned_date",
        "payout_type_code",
        "payout_type",
        "standing",
        "qualification",
        "claim_count",
        "claim_seq",
    )


def duplicate_claims(spark: SparkSession, extract: str) -> DataFrame:
    """Return active sponsors with multiple claims for the same tier, which are held for manual review."""
    duplicates_df = _build_second_halves(spark, extract).duplicates()
    return duplicates_df.select(
        "user_id",
        "tier",
        "user_name",
        "claims",
        "claimed_amount",
        "first_entry_id",
        "last_entry_id",
    )


def pending_second_halves(spark: SparkSession, extract: str) -> DataFrame:
    """Return the list of pending second-half payouts."""
    return _build_second_halves(spark, extract).payout_list()


def second_half_liability(spark: SparkSession, extract: str) -> DataFrame:
    """Return the potential liability for open first halves by tier, blocking stage and age."""
    return _build_second_halves(spark, extract).liability()


def held_second_halves(spark: SparkSession, extract: str) -> DataFrame:
    """Return the claims excluded from the payout list, each with the first check it failed."""
    return _build_second_halves(spark, extract).held()
