"""Campaign and date constants shared by the predefined queries."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from tierline.plans.standings import Standings
from tierline.sources.tables import Sources

CAMPAIGN = "LAUNCH_26"
NOW = datetime(2026, 10, 1)
PAY_DAY = datetime(2026, 10, 5)

MONTHLY_RUNS = (datetime(2026, 8, 1), datetime(2026, 9, 1), NOW)
VALIDATION_RUN = datetime(2026, 9, 1)
LEDGER_BACKUP_TIME = datetime(2026, 9, 1)
SCREEN_RUN = datetime(2026, 9, 21)
LAST_FULL_RUN = datetime(2026, 9, 24)

FIRST_FULL_WEEK = date(2025, 4, 7)
FULL_WEEKS = (NOW.date() - FIRST_FULL_WEEK).days // 7
ORDER_TRAINING_CUTOFF = datetime(2026, 5, 1)
CHARGE_TRAINING_CUTOFF = datetime(2026, 7, 1)


def build_standings(spark: SparkSession, extract: str) -> Standings:
    """Build the campaign standings for all sponsors in an extract."""
    return Standings(Sources.from_folder(spark, extract), CAMPAIGN)
