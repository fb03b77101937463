"""Location and volume insight jobs: sketches, site clusters, forecasts, anomalies."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import clusters, forecast, shifts, sketches
from curbside.operators.reporting import RequestTotals
from curbside.plans import common
from curbside.session import work_dir
from curbside.sources.export import materialize


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct dump locations per imputed ZIP and month."""
    keyed = common.enriched(spark, data_dir).withColumn("created_date", F.to_date("created_ts"))
    return sketches.approx_distinct_locations(keyed)


def approx_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location keys holding the largest shares of all requests."""
    return sketches.heavy_hitters(common.keyed(spark, data_dir))


def repeat_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of adjacent coordinate location keys with their request totals."""
    return clusters.repeat_site_clusters(common.keyed(spark, data_dir))


def _regional_totals(spark: SparkSession, data_dir: str) -> RequestTotals:
    """Daily requests per region, written once because the forecasts read them several times."""
    totals = common.totals(spark, data_dir, "CreatedDateOnly", "Region")
    return replace(totals, wide=materialize(totals.wide, work_dir(spark, "regional_totals")))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly request forecast per region for the weeks after the data."""
    return forecast.volume_forecast(_regional_totals(spark, data_dir))


def lasting_volume_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods between lasting changes of the weekly request volume, per region."""
    return shifts.lasting_volume_shifts(common.totals(spark, data_dir, "CreatedDateOnly", "Region"))


def volume_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days and regions with unusual request volume."""
    return forecast.volume_anomaly_days(_regional_totals(spark, data_dir))
