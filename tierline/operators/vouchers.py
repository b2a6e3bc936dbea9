"""Guest passes, tokens and coupons used to pay for card transactions."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.text import contains, equals_any, normalize_text
from tierline.operators.joins import skew_join
from tierline.sizing import bounded_tasks, materialize_if_large

# Patterns that identify a guest pass or token in the payment gateways' free-text id.
GUEST_PASS_MARKER = " - CODE: "
TOKEN_MARKER = "Token: "
BARE_TOKEN_LENGTH = 7


def with_passes_and_tokens(transactions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Parse `guest_pass` and `token` from `external_id`, and add the token's issuing campaign as `token_type`."""
    external_id = F.col("external_id")
    is_token = contains(external_id, TOKEN_MARKER) | (
        F.length(F.rtrim(external_id)) == BARE_TOKEN_LENGTH
    )
    parsed_df = transactions.withColumns(
        {
            "guest_pass": F.when(contains(external_id, GUEST_PASS_MARKER), external_id),
            "token": F.when(
                is_token,
                F.regexp_replace(external_id, f"(?i){re.escape(TOKEN_MARKER)}", ""),
            ),
        }
    )
    enriched_df = _with_issuing_campaign(parsed_df, "token", promotions, "TOKEN")
    return enriched_df.select(
        *parsed_df.columns, F.col("listing.name").alias("token_type")
    )


def with_coupons(df: DataFrame, promotions: DataFrame) -> DataFrame:
    """Replace `coupon_code` with `coupon_used` (the code as issued, if known) and `coupon_type` (its campaign)."""
    return _with_issuing_campaign(df, "coupon_code", promotions, "COUPON").select(
        *(name for name in df.columns if name != "coupon_code"),
        F.coalesce("listing.spelling", "coupon_code").alias("coupon_used"),
        F.col("listing.name").alias("coupon_type"),
    )


def get_voucher_usage(
    transactions: DataFrame, orders: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Return one row per card transaction, successful or not, with its guest pass, token and order coupon."""
    deduplicated_df = transactions.select(
        "transaction_id", "order_id", "external_id"
    ).distinct()
    coupons = with_coupons(
        orders.select("order_id", "coupon_code").filter(F.isnotnull("coupon_code")),
        promotions,
    )
    usage_df = skew_join(
        with_passes_and_tokens(deduplicated_df, promotions), coupons, "order_id", "left"
    )
    with bounded_tasks(transactions):
        return materialize_if_large(usage_df.drop("order_id", "external_id"))


def _with_issuing_campaign(
    df: DataFrame, code_column: str, promotions: DataFrame, promo_type: str
) -> DataFrame:
    """Add a `listing` struct with the campaign name and original spelling of each code.

    Uses the code's first occurrence in the lowest-id campaign of `promo_type` that lists it.
    """
    voucher_lookup = (
        promotions.filter(equals_any("promo_type", promo_type))
        .select(
            "promotion_id",
            "name",
            F.posexplode("voucher_codes").alias("position", "spelling"),
        )
        .groupBy(normalize_text("spelling").alias("voucher"))
        .agg(
            F.min(F.struct("promotion_id", "position", "name", "spelling")).alias(
                "listing"
            )
        )
    )
    return skew_join(
        df.withColumn("voucher", normalize_text(code_column)),
        voucher_lookup,
        "voucher",
        "left",
    )
