"""Sessionization of ad delivery into flights: continuous delivery periods within a campaign."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.reports.performance import aggregate_totals

CAMPAIGN_AD_KEYS = ("campaign_id", "ad_id")
MAX_GAP_DAYS = 3


def sessionize_flights(
    daily_totals: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Group daily totals per campaign and ad into flights, splitting where dates are over ``max_gap_days`` apart."""
    date_window = Window.partitionBy(*CAMPAIGN_AD_KEYS).orderBy("date")
    with_start_flags = daily_totals.withColumn(
        "takes_off", F.datediff("date", F.lag("date").over(date_window)) > max_gap_days
    )
    with_flight_ids = with_start_flags.withColumn(
        "flight", F.count_if("takes_off").over(date_window)
    )
    date_bounds = F.min("date").alias("start_date"), F.max("date").alias("end_date")
    active_days = F.count("*").cast("int").alias("active_days")
    return aggregate_totals(
        with_flight_ids, [*CAMPAIGN_AD_KEYS, "flight"], *date_bounds, active_days
    ).drop("flight")
