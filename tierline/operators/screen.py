"""Build the sponsor's status screen: two participants per tier, each with a color-coded status."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import first_match, is_true, named_struct
from tierline.functions.text import full_name
from tierline.functions.times import date_of, plus_days, plus_months
from tierline.operators.awards import CAMPAIGN_CYCLE
from tierline.operators.candidates import is_active_order
from tierline.operators.joins import skew_join
from tierline.operators.ordered import top_n_per_group
from tierline.rules import (
    BONUS_RULES,
    ELITE,
    FIRST,
    HALVES,
    PAIR_SIZE,
    PRO_PRODUCT_CODE,
    PROMOTER,
    SECOND,
    BonusRules,
)
from tierline.sources.tables import Sources

COLOR_CODES = {"RED": 0, "GREEN": 1, "YELLOW": 2}


def get_display_rows(trackings: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the first two current trackings per cycle and tier, with their orders and a `display_rank`.

    Orders are exploded to one row per billing schedule, so a single tracking can occupy both ranks.
    """
    order_details = orders.select(
        "order_id", "order_ts", "status", "product_code", "is_elite", "schedules"
    )
    exploded = skew_join(
        trackings.filter("is_current"), order_details, "order_id"
    ).select("*", F.inline_outer("schedules"))
    sort_order = [
        "order_ts",
        "order_id",
        "candidate_key",
        "next_payment_ts",
        "payment_count",
    ]
    return top_n_per_group(
        exploded.drop("schedules"),
        [*CAMPAIGN_CYCLE, "tier"],
        sort_order,
        PAIR_SIZE,
        rank="display_rank",
    )


def with_projected_windows(df: DataFrame, rules: BonusRules = BONUS_RULES) -> DataFrame:
    """Fill null boundaries with projected dates for tiers that have not yet opened or closed."""
    tier2_start = F.coalesce("tier2_start", "tier1_end")
    tier3_start = F.coalesce(
        "tier3_start", plus_days("cycle_start", 2 * rules.window_days)
    )
    return df.withColumns(
        {
            "ext_start": F.col("tier1_end"),
            "tier2_start": tier2_start,
            "tier2_end": F.coalesce(
                "tier2_end", plus_days(tier2_start, rules.window_days)
            ),
            "tier3_start": tier3_start,
            "tier3_end": F.coalesce(
                "tier3_end", plus_days(tier3_start, rules.window_days)
            ),
        }
    )


def with_supported_award(df: DataFrame, award_details: DataFrame) -> DataFrame:
    """Add the `award_tier` whose first half a tracking supports, and whether it also supports the second half."""

    def min_award_tier(half: str) -> Column:
        return F.min(F.when(F.col("half") == half, F.col("award_tier")))

    supported_awards = award_details.groupBy("tracking_id").agg(
        min_award_tier(FIRST).alias("award_tier"),
        (min_award_tier(SECOND) == min_award_tier(FIRST)).alias("second_half_paid"),
    )
    return df.join(supported_awards, "tracking_id", "left").withColumn(
        "second_half_paid", is_true("second_half_paid")
    )


def with_award_headers(df: DataFrame, awards: DataFrame) -> DataFrame:
    """Add the ID and creation time of both halves of each row's `award_tier`, whichever trackings support them."""
    join_keys = [*CAMPAIGN_CYCLE, "award_tier"]
    award_headers = awards.groupBy(*join_keys).agg(
        *(
            F.max(F.when(F.col("half") == half, F.col(source_column))).alias(
                f"{half.lower()}_award_{suffix}"
            )
            for half in HALVES
            for source_column, suffix in (("commission_id", "id"), ("created_at", "at"))
        )
    )
    return df.join(award_headers, join_keys, "left")


def with_status(df: DataFrame, today: date) -> DataFrame:
    """Add `status_text`, `status_color` and `status_code`. Requires the payment and renewal columns."""

    def build_status(color: str, text: str) -> Column:
        return named_struct(
            status_text=F.lit(text),
            status_color=F.lit(color),
            status_code=F.lit(COLOR_CODES[color]),
        )

    is_unpaid = F.col("good_payments") == 0
    due_date = date_of("next_payment_ts")
    status = first_match(
        [
            (~is_active_order(), build_status("RED", "MEMBERSHIP_CANCELLED")),
            (
                is_unpaid & due_date.isNull(),
                build_status("RED", "RENEWAL_DATE_NOT_FOUND"),
            ),
            (
                is_unpaid & (due_date < F.lit(today)),
                build_status("RED", "RENEWAL_OVERDUE"),
            ),
            (is_unpaid, build_status("YELLOW", "ENROLLMENT_ONLY_PENDING_RENEWAL")),
            (
                ~F.col("has_renewal"),
                build_status("RED", "RENEWAL_PAID_OUTSIDE_ALLOWED_DATES"),
            ),
            (F.col("second_half_paid"), build_status("GREEN", "SECOND_HALF_GRANTED")),
        ]
    ).otherwise(build_status("GREEN", "VALID_RENEWAL_PAID"))
    return df.withColumn("light", status).select("*", "light.*").drop("light")


def with_display_fields(df: DataFrame, sources: Sources) -> DataFrame:
    """Add the names, product label, and enrollment and payment dates shown on the screen."""
    user_names = sources.users.select(
        "user_id",
        "user_name",
        F.trim(full_name("first_name", "last_name")).alias("name"),
    )
    recruits = sources.promoters.select(
        F.col("promoter_id").alias("candidate_key"), "enroll_ts"
    )
    products = sources.products.select(
        "product_code", F.col("name").alias("product_name")
    )
    enroll_ts = F.when(
        F.col("candidate_type") == PROMOTER, F.col("enroll_ts")
    ).otherwise(F.col("order_ts"))
    is_flagged_elite = (F.col("product_code") == PRO_PRODUCT_CODE) & F.col("is_elite")
    catalog_label = F.coalesce("product_name", F.col("product_code").cast("string"))
    is_unpaid = F.col("good_payments") == 0
    return (
        skew_join(
            skew_join(df, user_names, "user_id", "left"),
            recruits,
            "candidate_key",
            "left",
        )
        .join(products, "product_code", "left")
        .withColumns(
            {
                "display_name": F.coalesce(
                    F.nullif("name", F.lit("")),
                    "user_name",
                    F.abs("candidate_key").cast("string"),
                ),
                "product_label": F.when(is_flagged_elite, ELITE).otherwise(
                    catalog_label
                ),
                "enroll_ts": enroll_ts,
                "last_payment_ts": F.coalesce("last_good_ts", enroll_ts),
                "renewal_due_ts": F.when(is_unpaid, F.col("next_payment_ts")).otherwise(
                    plus_months(enroll_ts, 1)
                ),
            }
        )
    )
