"""Three supervised models, each trained on data before a cutoff and tested on data after it.

Every predictor has the same four steps. ``examples`` builds features and flags training rows with
``is_training``; ``fit`` trains on those rows; ``predict`` applies a model to the remaining rows;
and ``evaluate`` returns one row of metrics for the predictions and a naive baseline.
"""

from dataclasses import dataclass
from datetime import date, datetime
from typing import Protocol

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from dustline.functions.air import MODERATE_LIMIT
from dustline.functions.devices import is_indoor
from dustline.functions.sql import exprs
from dustline.functions.times import HOUR, bucket_index, local_date, to_micros
from dustline.models.linear import LinearModel, fit_least_squares, fit_logistic
from dustline.operators.dedup import deduplicate_points
from dustline.operators.filters import select_pm25_values, to_date, to_instant
from dustline.schema import DEFAULT_SITE, DUST_COUNTS, Site

_TOLERANCE_FACTOR = 2


class Predictor(Protocol):
    def examples(self, df: DataFrame) -> DataFrame: ...

    def fit(self, training: DataFrame) -> LinearModel: ...

    def predict(self, examples: DataFrame, model: LinearModel) -> DataFrame: ...

    def evaluate(self, predictions: DataFrame, training: DataFrame) -> DataFrame: ...


def _log_level(pm_2_5: str) -> str:
    return f"log1p(greatest({pm_2_5}, 0))"


@dataclass(frozen=True)
class NextHourForecast:
    """Forecast a room's mean PM2.5 for the next UTC hour from its earlier readings.

    The target is the change in log PM2.5. Features compare the hour's last, minimum and maximum
    values, and rolling aggregates, with the hour's mean. An empty model predicts no change.
    """

    cutoff: str | datetime
    site: Site = DEFAULT_SITE

    FEATURES = (
        "to_last",
        "to_lowest",
        "to_highest",
        "to_hour_before",
        "to_floor",
        "to_day",
    )

    def examples(self, df: DataFrame) -> DataFrame:
        hourly_stats = (
            select_pm25_values(df.filter(is_indoor(self.site)))
            .groupBy("device", bucket_index("ts", HOUR).alias("hour"))
            .agg(
                *exprs(
                    "avg(pm_2_5) AS previous_hour",
                    f"{_log_level('avg(pm_2_5)')} AS level",
                    f"{_log_level('max_by(pm_2_5, ts)')} AS last",
                    f"{_log_level('min(pm_2_5)')} AS lowest",
                    f"{_log_level('max(pm_2_5)')} AS highest",
                )
            )
        )
        window_prefix = "PARTITION BY device ORDER BY hour RANGE BETWEEN"
        return hourly_stats.selectExpr(
            "device",
            f"timestamp_micros((hour + 1) * {to_micros(HOUR)}) AS ts",
            f"(hour + 2) * {to_micros(HOUR)} <= {to_micros(to_instant(self.cutoff))} AS is_training",
            f"max(previous_hour) OVER ({window_prefix} 1 FOLLOWING AND 1 FOLLOWING) AS actual",
            "previous_hour",
            "level",
            "last - level AS to_last",
            "lowest - level AS to_lowest",
            "highest - level AS to_highest",
            f"avg(level) OVER ({window_prefix} 1 PRECEDING AND CURRENT ROW) - level AS to_hour_before",
            f"min(level) OVER ({window_prefix} 5 PRECEDING AND CURRENT ROW) - level AS to_floor",
            f"avg(level) OVER ({window_prefix} 23 PRECEDING AND CURRENT ROW) - level AS to_day",
        ).filter("actual IS NOT NULL")

    def fit(self, training: DataFrame) -> LinearModel:
        return fit_least_squares(
            training, self.FEATURES, f"{_log_level('actual')} - level"
        )

    def predict(self, examples: DataFrame, model: LinearModel) -> DataFrame:
        # Cap the log value at 709 so that the exponential does not overflow.
        prediction_sql = (
            "expm1(least(greatest(level + coalesce(change, 0), 0), 709)) AS predicted"
        )
        scored = examples.withColumn("change", model.score())
        return scored.selectExpr(
            "device", "ts", "actual", "previous_hour", prediction_sql
        )

    def evaluate(self, predictions: DataFrame, training: DataFrame) -> DataFrame:
        def log_rmse_sql(prediction_col: str) -> str:
            return f"sqrt(avg(pow({_log_level(prediction_col)} - {_log_level('actual')}, 2)))"

        return predictions.selectExpr(
            "count(*) AS test_rows",
            f"{log_rmse_sql('predicted')} AS log_rmse",
            f"{log_rmse_sql('previous_hour')} AS previous_hour_log_rmse",
        )


@dataclass(frozen=True)
class UnhealthyDayForecast:
    """Predict the probability that a room's mean PM2.5 exceeds the limit on the next local date."""

    cutoff: str | date
    site: Site = DEFAULT_SITE
    limit: float = MODERATE_LIMIT

    FEATURES = ("level", "last", "typical", "week_level", "usual_level", "usual_share")

    def examples(self, df: DataFrame) -> DataFrame:
        daily_stats = (
            select_pm25_values(df.filter(is_indoor(self.site)))
            .groupBy("device", local_date("ts", self.site.zone).alias("day"))
            .agg(
                *exprs(
                    f"avg(pm_2_5) > {self.limit} AS above",
                    f"{_log_level('avg(pm_2_5)')} AS level",
                    f"{_log_level('max_by(pm_2_5, ts)')} AS last",
                    f"avg({_log_level('pm_2_5')}) AS typical",
                )
            )
        )
        window_prefix = "PARTITION BY device ORDER BY day RANGE BETWEEN"
        return daily_stats.selectExpr(
            "device",
            "date_add(day, 1) AS local_date",
            f"date_add(day, 1) < DATE '{to_date(self.cutoff)}' AS is_training",
            f"max(above) OVER ({window_prefix} 1 FOLLOWING AND 1 FOLLOWING) AS exceeded",
            "level",
            "last",
            "typical",
            f"avg(level) OVER ({window_prefix} 6 PRECEDING AND CURRENT ROW) AS week_level",
            f"avg(level) OVER ({window_prefix} UNBOUNDED PRECEDING AND CURRENT ROW) AS usual_level",
            f"avg(int(above)) OVER ({window_prefix} UNBOUNDED PRECEDING AND CURRENT ROW) AS usual_share",
        ).filter("exceeded IS NOT NULL")

    def fit(self, training: DataFrame) -> LinearModel:
        return fit_logistic(training, self.FEATURES, "exceeded")

    def predict(self, examples: DataFrame, model: LinearModel) -> DataFrame:
        return examples.withColumn("log_odds", model.score()).selectExpr(
            "device",
            "local_date",
            "exceeded",
            "1 / (1 + exp(-coalesce(log_odds, 0))) AS probability",
        )

    def evaluate(self, predictions: DataFrame, training: DataFrame) -> DataFrame:
        base_rate = training.selectExpr("avg(int(exceeded))").scalar()
        metrics = predictions.withColumn("base_rate", base_rate).selectExpr(
            "count(*) AS test_rows",
            "avg(pow(probability - int(exceeded), 2)) AS brier_score",
            "avg(pow(base_rate - int(exceeded), 2)) AS base_rate_brier_score",
        )
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", numBins=0
        )
        roc_auc = evaluator.evaluate(
            predictions.selectExpr("probability", "double(exceeded) AS label")
        )
        return metrics.withColumn("roc_auc", lit(roc_auc))


@dataclass(frozen=True)
class MassFromCountsRegressor:
    """Estimate PM2.5 mass from a point's six dust counts. The relationship is approximately linear."""

    cutoff: str | datetime

    def examples(self, df: DataFrame) -> DataFrame:
        points_with_counts = df.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in DUST_COUNTS)
        )
        cutoff = f"timestamp_micros({to_micros(to_instant(self.cutoff))})"
        return deduplicate_points(
            points_with_counts,
            "device",
            "pm_2_5 AS measured",
            f"pm_2_5 IS NOT NULL AND ts < {cutoff} AS is_training",
            *DUST_COUNTS,
        )

    def fit(self, training: DataFrame) -> LinearModel:
        """Fit weighted least squares. Weights are relative to geometric means, so no fixed thresholds are needed."""
        total = f"({' + '.join(f'abs({name})' for name in DUST_COUNTS)})"
        log_means = training.agg(
            *exprs(*(f"round(avg(ln({expr})), 2)" for expr in (total, "abs(measured)")))
        ).first()
        geomean_total, geomean_mass = (
            f"exp({log_mean or 0}D)" for log_mean in log_means
        )
        # Counting noise grows with the count, so high-count points are downweighted. A mass many times
        # higher or lower than the counts suggest indicates a faulty sensor and gets a near-zero weight.
        rel_count = f"({total} / {geomean_total})"
        rel_mass = f"(abs(measured) / {geomean_mass})"
        residual = f"({rel_mass} - {rel_count}) / ({_TOLERANCE_FACTOR} * (1 + least({rel_mass}, {rel_count})))"
        return fit_least_squares(
            training,
            DUST_COUNTS,
            "measured",
            f"1 / (1 + {rel_count}) / (1 + pow({residual}, 4))",
        )

    def predict(self, examples: DataFrame, model: LinearModel) -> DataFrame:
        return examples.withColumn("mass", model.score()).selectExpr(
            "point_id",
            "device",
            "IF(measured IS NULL, 'imputed', 'test') AS kind",
            "measured",
            "CASE WHEN mass < 0 OR mass >= double('inf') THEN 0 ELSE mass END AS estimated",
        )

    def evaluate(self, predictions: DataFrame, training: DataFrame) -> DataFrame:
        median = training.selectExpr("percentile_approx(measured, 0.5)").scalar()
        return predictions.withColumn("median", median).selectExpr(
            "count(measured) AS test_rows",
            "avg(abs(estimated - measured)) AS mean_absolute_error",
            "avg(abs(median - measured)) AS median_mean_absolute_error",
        )
