"""Jobs that train, save and apply models."""

import logging

from pyspark.sql import DataFrame

from dustline.functions.sql import exprs
from dustline.models.apportionment import (
    apportion,
    fit_source_model,
    aggregate_room_hours,
)
from dustline.models.linear import LinearModel
from dustline.models.predictors import Predictor
from dustline.models.rhythms import cluster_diurnal_profiles
from dustline.schema import DEFAULT_SITE, Site
from dustline.session import checkpoint_dataframe
from dustline.sources.partitioned import write_table

log = logging.getLogger(__name__)


def train_and_test(predictor: Predictor, rows: DataFrame, output: str) -> DataFrame:
    """Train a model and write ``model/``, the saved model's ``predictions/`` and their ``scores/``.

    Returns the predictions for the held-out examples.
    """
    spark = rows.sparkSession
    examples = checkpoint_dataframe(predictor.examples(rows))
    training = examples.filter("is_training")
    predictor.fit(training).save(spark, f"{output}/model")

    model = LinearModel.load(spark, f"{output}/model")
    predictions = predictor.predict(examples.filter("NOT is_training"), model)
    predictions = write_table(predictions, f"{output}/predictions")
    scores = write_table(predictor.evaluate(predictions, training), f"{output}/scores")
    log.info("%s scored %s", type(predictor).__name__, scores.first().asDict())
    return predictions


def cluster_rooms(
    readings: DataFrame, centers_path: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Cluster rooms by diurnal profile, and write the centers with one row per cluster and hour."""
    assignments = cluster_diurnal_profiles(readings, site)
    clusters = assignments.groupBy("cluster_no", "center").agg(
        *exprs("count(*) AS devices")
    )
    hourly_centers = clusters.selectExpr(
        "cluster_no", "devices", "posexplode(center) AS (local_hour, score)"
    )
    write_table(hourly_centers, centers_path)
    return assignments.drop("center")


def apportion_dust(
    points: DataFrame,
    readings: DataFrame,
    signatures_path: str,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Fit and write the source signatures, and apportion each room's PM2.5 among the sources."""
    room_hours = checkpoint_dataframe(aggregate_room_hours(points, site))
    model = fit_source_model(room_hours)
    write_table(model.table(points.sparkSession), signatures_path)
    return apportion(room_hours, model, readings, site)
