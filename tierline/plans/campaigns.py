"""Job that maintains the campaign configuration."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierline.errors import SourceSchemaError
from tierline.functions.text import equals_any, normalize_text
from tierline.operators.campaigns import (
    NewCampaign,
    product_settings,
    add_missing_campaigns,
)
from tierline.sources.store import Snapshot, publishing
from tierline.sources.tables import Sources

PROMOTIONS = "promotions"
PROMOTION_PRODUCTS = "promotion_products"


def register_campaigns(
    sources: Sources,
    location: str,
    campaigns: Sequence[NewCampaign],
    run_time: datetime,
) -> Snapshot:
    """Publish the source campaigns together with new ones. Stored campaigns are never updated.

    Pass the location of the ingested source tables to make the campaigns available to the bonus jobs.
    """
    with publishing(sources.spark, location) as staged:
        existing_df = _merge_campaigns(staged.get(PROMOTIONS), sources.promotions)
        promotions = staged.replace(
            PROMOTIONS, add_missing_campaigns(existing_df, campaigns, run_time)
        )
        staged.replace(PROMOTION_PRODUCTS, product_settings(promotions))
    return staged


def _merge_campaigns(stored_df: DataFrame | None, source_df: DataFrame) -> DataFrame:
    if stored_df is None:
        return source_df
    stored_codes = stored_df.select(normalize_text("code").alias("stored_code"))
    new_df = source_df.join(
        stored_codes, normalize_text("code") == stored_codes["stored_code"], "left_anti"
    )
    if (
        conflict := new_df.join(stored_df, "promotion_id", "left_semi")
        .select("promotion_id", "code")
        .first()
    ):
        raise SourceSchemaError(
            f"campaign {conflict.code} has the id {conflict.promotion_id} of another stored campaign"
        )
    return stored_df.unionByName(new_df)


def campaign_configuration(
    spark: SparkSession, location: str, codes: Sequence[str] = ()
) -> DataFrame:
    """Return stored campaigns left-joined to their product settings, optionally filtered by `codes`."""
    snapshot = Snapshot(spark, location)
    promotions = snapshot.table(PROMOTIONS).select(
        "promotion_id", "code", "promo_type", "start_ts", "end_ts"
    )
    if codes:
        promotions = promotions.filter(equals_any("code", *codes))
    return promotions.join(
        snapshot.table(PROMOTION_PRODUCTS), "promotion_id", "left"
    ).orderBy("code", "product_code")
