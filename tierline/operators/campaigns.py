"""Look up and register campaigns, and list their product settings."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.errors import UnknownCampaignError
from tierline.functions.columns import is_true, named_struct
from tierline.functions.text import equals_any, normalize_text
from tierline.functions.times import timestamp_ntz_lit, start_of_month
from tierline.operators.joins import create_literal_df, union_all

BONUS_TYPE = "BONUS"


@dataclass(frozen=True)
class Campaign:
    """The fields of a stored campaign that the bonus jobs need."""

    promotion_id: int
    code: str
    excluded_products: tuple[int, ...]


@dataclass(frozen=True)
class NewCampaign:
    """A bonus campaign to register."""

    code: str
    name: str
    start: datetime
    end: datetime
    excluded_products: tuple[int, ...] = ()


def find_campaign(promotions: DataFrame, id_or_code: int | str) -> Campaign:
    """Look up a campaign by id or case-insensitive code, preferring an exact code match."""
    if isinstance(id_or_code, int):
        matches = promotions.filter(F.col("promotion_id") == id_or_code)
    else:
        matches = promotions.filter(equals_any("code", id_or_code)).orderBy(
            F.col("code") != id_or_code, "promotion_id"
        )
    return _require_first_campaign(matches, f"there is no campaign {id_or_code!r}")


def find_active_campaign(promotions: DataFrame, as_of: datetime) -> Campaign:
    """Return the bonus campaign active at `as_of`. If several overlap, prefer the latest start, then the highest id."""
    active = promotions.filter(
        equals_any("promo_type", BONUS_TYPE)
        & timestamp_ntz_lit(as_of).between(F.col("start_ts"), F.col("end_ts"))
    )
    latest_first = active.orderBy(F.desc("start_ts"), F.desc("promotion_id"))
    return _require_first_campaign(
        latest_first, f"no bonus campaign is in force at {as_of}"
    )


def _require_first_campaign(promotions: DataFrame, error_message: str) -> Campaign:
    row = promotions.select("promotion_id", "code", "product_settings").first()
    if row is None:
        raise UnknownCampaignError(error_message)
    excluded = {
        setting.product_code
        for setting in row.product_settings or ()
        if setting and setting.is_excluded
    }
    return Campaign(row.promotion_id, row.code, tuple(sorted(excluded - {None})))


def with_campaign_at_start(cycles: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add the bonus campaign active at the start of each cycle, and the number of campaigns active at that time.

    Campaigns are bucketed by each month they overlap, which turns the range join into an equi-join.
    """
    months = F.sequence(
        start_of_month("start_ts"), start_of_month("end_ts"), F.expr("INTERVAL 1 MONTH")
    )
    by_month = (
        promotions.filter(
            equals_any("promo_type", BONUS_TYPE)
            & (F.col("start_ts") <= F.col("end_ts"))
        )
        .withColumn("month", F.explode(months))
        .groupBy("month")
        .agg(
            F.collect_list(
                F.struct("start_ts", "promotion_id", "code", "end_ts")
            ).alias("campaigns")
        )
    )
    active_campaigns = F.filter(
        "campaigns", lambda c: F.col("cycle_start").between(c["start_ts"], c["end_ts"])
    )
    return (
        cycles.join(by_month, start_of_month("cycle_start") == F.col("month"), "left")
        .withColumn("chosen", F.array_max(active_campaigns))
        .withColumn(
            "campaigns_in_force",
            F.coalesce(F.array_size(active_campaigns), F.lit(0)).cast("long"),
        )
        .select(
            *cycles.columns, "chosen.promotion_id", "chosen.code", "campaigns_in_force"
        )
    )


def add_missing_campaigns(
    promotions: DataFrame, campaigns: Sequence[NewCampaign], run_time: datetime
) -> DataFrame:
    """Insert campaigns that do not exist yet, and append missing product exclusions to both existing and new ones."""
    if len({campaign.code.rstrip(" ").lower() for campaign in campaigns}) < len(
        campaigns
    ):
        raise ValueError("each campaign may be registered only once in a run")
    if not campaigns:
        return promotions
    requested = create_literal_df(
        promotions.sparkSession, map(_campaign_to_struct, campaigns)
    )
    existing = promotions.withColumn("folded_code", normalize_text("code"))
    max_id = promotions.agg(F.max("promotion_id")).first()[0] or 0
    inserts = requested.join(existing, "folded_code", "left_anti").withColumns(
        {
            "promotion_id": F.row_number()
            .over(Window.orderBy("folded_code"))
            .cast("long")
            + max_id,
            "created_at": timestamp_ntz_lit(run_time),
        }
    )
    settings = F.coalesce("product_settings", F.array())
    missing_codes = F.array_except("excluded", settings["product_code"])
    exclusions = F.transform(
        missing_codes,
        lambda code: named_struct(product_code=code, is_excluded=F.lit(True)),
    )
    merged_settings = F.concat(settings, exclusions)
    return (
        union_all([existing, inserts.drop("excluded")])
        .join(requested.select("folded_code", "excluded"), "folded_code", "left")
        .withColumn("product_settings", F.coalesce(merged_settings, "product_settings"))
        .select(*promotions.columns)
    )


def _campaign_to_struct(campaign: NewCampaign) -> Column:
    return named_struct(
        code=F.lit(campaign.code),
        folded_code=normalize_text(F.lit(campaign.code)),
        promo_type=F.lit(BONUS_TYPE),
        name=F.lit(campaign.name),
        start_ts=timestamp_ntz_lit(campaign.start),
        end_ts=timestamp_ntz_lit(campaign.end),
        excluded=F.lit(list(campaign.excluded_products)).cast("array<long>"),
    )


def product_settings(promotions: DataFrame) -> DataFrame:
    """Return one row per campaign and configured product. A product is excluded if any of its settings excludes it."""
    return (
        promotions.select("promotion_id", F.inline("product_settings"))
        .filter(F.isnotnull("product_code"))
        .groupBy("promotion_id", "product_code")
        .agg(F.bool_or(is_true("is_excluded")).alias("is_excluded"))
    )
