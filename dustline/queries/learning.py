"""Machine learning queries on room and node data. The last weeks of the study are held out for testing."""

from pyspark.sql import DataFrame, SparkSession

from dustline.models import anomalies, offsets, rhythms
from dustline.models.predictors import (
    MassFromCountsRegressor,
    NextHourForecast,
    UnhealthyDayForecast,
)
from dustline.plans import learn
from dustline.queries.study import Study

FIRST_TEST_DATE = "2024-10-25"
FIRST_TEST_INSTANT = f"{FIRST_TEST_DATE}T00:00:00Z"


def similar_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each room, find the three rooms with the most similar daily PM2.5 profile."""
    return rhythms.find_similar_devices(Study(spark, data_dir).readings())


def cluster_hourly_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the rooms into four clusters by the shape of their daily PM2.5 profile."""
    study = Study(spark, data_dir)
    return learn.cluster_rooms(study.readings(), study.output("room-types"))


def device_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each room's pollution offset relative to the fleet over the same hours."""
    return offsets.fit_device_offsets(Study(spark, data_dir).readings())


def forecast_next_hour_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each room's next-hour PM2.5 and return predicted and observed values."""
    study = Study(spark, data_dir)
    task = NextHourForecast(FIRST_TEST_INSTANT)
    return learn.train_and_test(task, study.readings(), study.output("next-hour"))


def predict_unhealthy_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that a room exceeds the Moderate limit the next day, with the observed outcome."""
    study = Study(spark, data_dir)
    task = UnhealthyDayForecast(FIRST_TEST_DATE)
    return learn.train_and_test(task, study.readings(), study.output("unhealthy-day"))


def impute_pm25_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate PM2.5 from particle counts, both to impute missing values and to evaluate against observed ones."""
    study = Study(spark, data_dir)
    task = MassFromCountsRegressor(FIRST_TEST_INSTANT)
    return learn.train_and_test(task, study.points(), study.output("mass-from-counts"))


def score_point_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each point relative to its node's data."""
    return anomalies.score_point_anomalies(Study(spark, data_dir).points())


def apportion_dust_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each room's PM2.5 among outdoor smoke, cooking and coarse dust."""
    study = Study(spark, data_dir)
    return learn.apportion_dust(
        study.points(), study.readings(), study.output("dust-signatures")
    )
