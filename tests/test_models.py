"""Validate models against brute-force results, synthetic ground truth and held-out data."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from dustline.functions.times import DAY, HOUR
from dustline.models import kmeans, neighbors
from dustline.models.anomalies import SCORED_FIELDS, score_point_anomalies
from dustline.models.apportionment import SOURCES, SPECIES
from dustline.models.neighbors import nearest_neighbors
from dustline.models.offsets import fit_device_offsets
from dustline.models.predictors import (
    MassFromCountsRegressor,
    NextHourForecast,
    UnhealthyDayForecast,
)
from dustline.operators import joins
from dustline.plans import learn
from dustline.queries import learning
from dustline.queries.shared_sql import (
    DAILY_PM25_CTE,
    DISTINCT_POINTS_CTE,
    HOURLY_PM25_CTE,
    IS_INDOOR,
    LOCAL_HOUR,
    PM25_VALUES_CTE,
)
from dustline.queries.study import Study
from dustline.schema import DUST_COUNTS, POINT_SCHEMA, READING_SCHEMA
from tests.support import (
    assert_rows_equal,
    parse_ts,
    create_df,
    get_generated_data_dir,
    collect_sorted_rows,
    run_sql,
)

CUTOFF = parse_ts("2024-10-25T00:00")
PROFILE_SCHEMA = "device string, profile array<double>"


@pytest.fixture(scope="module")
def study(spark):
    return Study(spark, get_generated_data_dir("sf0.1"))


def table(data):
    return (data.toArrow() if hasattr(data, "toArrow") else data).to_pandas()


def create_profiles_df(spark, vectors):
    return create_df(
        spark, PROFILE_SCHEMA, zip(vectors.index, vectors.to_numpy().tolist())
    )


def with_device_index(vectors):
    return pd.DataFrame(
        vectors, index=[f"room {i:05}" for i in range(len(vectors))], dtype=float
    )


@pytest.fixture(scope="module")
def profiles(study):
    sql = f"WITH {PM25_VALUES_CTE} SELECT device, {LOCAL_HOUR} AS hour, pm_2_5 FROM pm WHERE {IS_INDOOR}"
    means = (
        table(run_sql(study.data_dir, sql))
        .pivot_table("pm_2_5", "device", "hour")
        .dropna()
    )
    means = means[means.nunique(axis=1) > 1]
    return means.sub(means.mean(axis=1), axis=0).div(means.std(axis=1, ddof=0), axis=0)


def validate_and_compute_recall(result, vectors):
    """Validate the result's structure and distances, then return recall against an exact k-NN search."""
    result = table(result).sort_values(["device", "distance", "neighbor"])
    k = min(3, len(vectors) - 1)
    assert result["neighbor_no"].tolist() == list(range(1, k + 1)) * len(vectors)
    assert (
        not result.duplicated(["device", "neighbor"]).any()
        and (result.device != result.neighbor).all()
    )
    diffs = (
        vectors.loc[result.device].to_numpy() - vectors.loc[result.neighbor].to_numpy()
    )
    np.testing.assert_allclose(
        result.distance, np.linalg.norm(diffs, axis=1), atol=1e-9
    )
    kth_distances = vectors.apply(
        lambda row: np.sort(np.linalg.norm(vectors.values - row.values, axis=1))[k],
        axis=1,
    )
    return np.mean(
        result.distance.to_numpy() <= kth_distances[result.device].to_numpy() + 1e-9
    )


def test_similar_devices_has_high_recall(spark, study, profiles):
    assert (
        validate_and_compute_recall(
            learning.similar_devices(spark, study.data_dir), profiles
        )
        >= 0.95
    )


def test_nearest_neighbors_has_high_recall_on_noise_with_many_duplicates(spark):
    noise = np.random.default_rng(0).normal(size=(2000, 24))
    vectors = with_device_index(np.vstack([noise, np.repeat(noise[:1], 1000, axis=0)]))
    assert (
        validate_and_compute_recall(
            nearest_neighbors(create_profiles_df(spark, vectors), tile_rows=150),
            vectors,
        )
        >= 0.95
    )


def test_nearest_neighbors_is_exact_with_full_search_radius(spark):
    vectors = with_device_index(np.random.default_rng(5).normal(size=(1000, 3)))
    assert (
        validate_and_compute_recall(
            nearest_neighbors(create_profiles_df(spark, vectors), reach=1), vectors
        )
        == 1
    )


def test_fraction_of_cells_searched_decreases_with_fleet_size():
    def compute_searched_fraction(size):
        vectors = np.random.default_rng(6).normal(size=(size, 24))
        num_cells = neighbors.cell_count(size)
        centers = neighbors.fit_cell_centers(vectors[: 24 * num_cells], num_cells, 3)
        cell_ids = kmeans.nearest_centers(vectors, centers)
        radii = [
            np.sort(
                np.linalg.norm(vectors[cell_ids == cell_ids[i]] - vectors[i], axis=1)
            )[3]
            for i in range(200)
        ]
        return neighbors.cells_within_radius(
            vectors[:200],
            cell_ids[:200],
            neighbors.SEARCH_RADIUS_FACTOR * np.array(radii),
            centers,
        ).mean()

    small, medium, large = map(compute_searched_fraction, (2_000, 20_000, 200_000))
    assert small > medium > large and large < small / 2


@pytest.mark.parametrize(
    "points", [[[0], [1]], [[1], [1], [1]], [[n % 2] for n in range(40)]]
)
def test_nearest_neighbors_has_full_recall_with_few_distinct_profiles(spark, points):
    assert (
        validate_and_compute_recall(
            nearest_neighbors(create_profiles_df(spark, with_device_index(points))),
            with_device_index(points),
        )
        == 1
    )


def test_room_clustering_converges_with_deterministic_sequential_labels(
    spark, study, profiles, tmp_path
):
    rooms = learn.cluster_rooms(study.readings(), str(tmp_path / "centers"))
    assert_rows_equal(
        learn.cluster_rooms(study.readings().repartition(5), str(tmp_path / "again")),
        rooms,
    )

    rooms = table(rooms).set_index("device").sort_index()
    assert rooms.index.equals(
        profiles.index
    ) and rooms.cluster_no.unique().tolist() == [1, 2, 3, 4]
    centers = profiles.groupby(rooms.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centers, axis=2)
    np.testing.assert_allclose(rooms.distance, distances.min(axis=1), atol=1e-9)
    saved_centers = table(spark.read.parquet(str(tmp_path / "centers")))
    np.testing.assert_allclose(
        saved_centers.pivot_table("score", "cluster_no", "local_hour"),
        centers,
        atol=1e-9,
    )


def test_kmeans_finds_global_optimum_on_small_input(spark):
    points = np.random.default_rng(1).normal(size=(7, 3))

    def compute_inertia(labels):
        groups = [points[np.array(labels) == label] for label in set(labels)]
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    result = table(
        kmeans.cluster(
            create_profiles_df(spark, with_device_index(points)), "profile", 4
        )
    )
    assert (result.distance**2).sum() == pytest.approx(
        min(map(compute_inertia, product(range(4), repeat=7)))
    )


def test_kmeans_recovers_from_poor_initialization(spark, monkeypatch):
    corners = np.repeat([[0, 0], [0, 30], [30, 0], [30, 30]], 100, axis=0)
    points = corners + np.random.default_rng(2).normal(size=corners.shape)
    monkeypatch.setattr(
        kmeans, "_seeds", lambda *_: np.array([[1.0, 1], [2, 25], [28, 9], [900, 900]])
    )
    result = table(
        kmeans.cluster(
            create_profiles_df(spark, with_device_index(points)), "profile", 4
        )
    )
    assert (
        result.groupby("cluster").size().tolist() == [100] * 4
        and result.distance.max() < 5
    )


def test_fitting_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "_MAX_PASSES", 1)
    monkeypatch.setattr(kmeans, "_seeds", lambda *_: np.array([[0.0], [1.0]]))
    with pytest.raises(ArithmeticError):
        kmeans.cluster(
            create_profiles_df(spark, with_device_index([[i] for i in range(50)])),
            "profile",
            2,
        )
    rows = [
        (room, CUTOFF + hour * HOUR, 1e200 * hour) for room in "ab" for hour in range(3)
    ]
    with pytest.raises(ArithmeticError), np.errstate(all="ignore"):
        fit_device_offsets(create_df(spark, READING_SCHEMA, rows))


def test_kmeans_assigns_identical_profiles_to_one_cluster(spark):
    result = table(
        kmeans.cluster(
            create_profiles_df(spark, with_device_index([[1, 2]] * 5 + [[3, 4]])),
            "profile",
            4,
        )
    )
    assert result.cluster.nunique() == 2 and result.distance.max() == 0


def test_offsets_leave_near_zero_mean_residual_per_device(study):
    hourly = table(
        run_sql(
            study.data_dir,
            f"WITH {HOURLY_PM25_CTE} SELECT * FROM hourly WHERE {IS_INDOOR}",
        )
    )
    result = (
        table(fit_device_offsets(study.readings())).set_index("device").sort_index()
    )
    expected_stats = hourly.groupby("device")["level"].agg(["size", "mean"])
    np.testing.assert_allclose(result[["hour_count", "raw_mean"]], expected_stats)
    adjusted = hourly.level - hourly.device.map(result.pm_offset)
    residuals = adjusted - adjusted.groupby(hourly.ts).transform("mean")
    assert (
        abs(result.pm_offset.mean()) < 1e-9
        and residuals.groupby(hourly.device).mean().abs().max() < 0.01
    )


def test_offsets_propagate_across_rooms_with_minimal_time_overlap(spark):
    offsets = {f"room {i}": 10.0 * i - 35 for i in range(8)}
    rows = [
        (room, CUTOFF + hour * HOUR, offset + hour**2)
        for i, (room, offset) in enumerate(offsets.items())
        for hour in range(2 * i, 2 * i + 3)
    ]
    result = fit_device_offsets(create_df(spark, READING_SCHEMA, rows), tolerance=1e-7)
    assert dict(result.select("device", "pm_offset").collect()) == pytest.approx(
        offsets, abs=1e-4
    )


@pytest.mark.parametrize(
    ("which", "max_broadcast"), [("generated", 1000), ("awkward", 0)]
)
def test_anomaly_scores_are_squared_mahalanobis_distances(
    spark, awkward, monkeypatch, which, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast)
    study = Study(
        spark, awkward if which == "awkward" else get_generated_data_dir("sf0.01")
    )
    sql = f"WITH {DISTINCT_POINTS_CTE} SELECT point_id, device, {', '.join(SCORED_FIELDS)} FROM points"
    expected = []
    for _, points in table(run_sql(study.data_dir, sql)).dropna().groupby("device"):
        values = points[list(SCORED_FIELDS)]
        if (
            len(values) >= 30
            and values.nunique().min() > 1
            and np.linalg.det(values.corr()) >= 1e-9
        ):
            centered = (values - values.mean()).to_numpy()
            scores = (centered @ np.linalg.inv(values.cov()) * centered).sum(axis=1)
            expected += zip(points.point_id, scores, scores > 18.47)
    assert expected
    assert_rows_equal(
        score_point_anomalies(study.points()).drop("device", "ts"), expected
    )


def test_devices_without_a_usable_covariance_are_not_scored(spark):
    noise = np.random.default_rng(3).normal(size=(30, 4))
    points_by_device = {
        "fine": noise,
        "few": noise[:29],
        "constant": noise * [1, 1, 1, 0] + 0.1,
        "tied": noise[:, [0, 1, 1, 3]] * [1, 1, 3, 1],
    }
    rows = [
        {
            "device": device,
            "point_id": 100 * device_index + point_index,
            **dict(zip(SCORED_FIELDS, values)),
        }
        for device_index, (device, points) in enumerate(points_by_device.items())
        for point_index, values in enumerate(points)
    ]
    scored = score_point_anomalies(create_df(spark, POINT_SCHEMA, rows * 2))
    assert_rows_equal(scored.groupBy("device").sum("score"), [("fine", 4.0 * 29)])


def train_and_evaluate(spark, predictor, df, output_dir):
    predictions = learn.train_and_test(predictor, df, str(output_dir))
    return predictions, spark.read.parquet(str(output_dir / "scores")).first()


def test_hourly_forecast_beats_persistence_baseline(spark, study, tmp_path):
    predictions, scores = train_and_evaluate(
        spark, NextHourForecast(CUTOFF), study.readings(), tmp_path
    )
    sql = f"""WITH {HOURLY_PM25_CTE} SELECT now.device, now.ts, now.level, before.level
        FROM (SELECT * FROM hourly WHERE {IS_INDOOR}) AS now JOIN hourly AS before
            ON before.device = now.device AND before.ts = now.ts - INTERVAL 1 HOUR
        WHERE now.ts >= '{CUTOFF}'"""
    assert_rows_equal(predictions.drop("predicted"), run_sql(study.data_dir, sql))
    log_values = np.log1p(
        table(predictions)[["actual", "predicted", "previous_hour"]].clip(lower=0)
    )
    log_rmse = np.sqrt(log_values.sub(log_values.actual, axis=0).pow(2).mean())
    assert [scores.log_rmse, scores.previous_hour_log_rmse] == pytest.approx(
        log_rmse.tolist()[1:]
    )
    assert scores.log_rmse < 0.95 * scores.previous_hour_log_rmse


def test_unhealthy_day_forecast_beats_base_rate(spark, study, tmp_path):
    predictions, scores = train_and_evaluate(
        spark, UnhealthyDayForecast(CUTOFF.date()), study.readings(), tmp_path
    )
    sql = f"""WITH {DAILY_PM25_CTE} SELECT device, local_date, level > 35.4 FROM daily
        WHERE local_date >= '{CUTOFF.date()}'
            AND (device, local_date - 1) IN (SELECT (device, local_date) FROM daily)"""
    assert_rows_equal(predictions.drop("probability"), run_sql(study.data_dir, sql))
    days = table(predictions)
    margins = (
        days.probability[days.exceeded].to_numpy()[:, None]
        - days.probability[~days.exceeded].to_numpy()
    )
    assert (
        scores.roc_auc == pytest.approx((np.sign(margins).mean() + 1) / 2)
        and scores.roc_auc > 0.9
    )
    assert scores.brier_score == pytest.approx(
        ((days.probability - days.exceeded) ** 2).mean()
    )
    assert scores.brier_score < 0.6 * scores.base_rate_brier_score


def test_mass_regressor_beats_median_baseline(spark, study, tmp_path):
    predictions, scores = train_and_evaluate(
        spark, MassFromCountsRegressor(CUTOFF), study.points(), tmp_path
    )
    sql = f"""WITH {DISTINCT_POINTS_CTE} SELECT point_id, device, if(pm_2_5 IS NULL, 'imputed', 'test'), pm_2_5
        FROM points WHERE {" + ".join(DUST_COUNTS)} IS NOT NULL AND (pm_2_5 IS NULL OR ts >= '{CUTOFF}')"""
    assert_rows_equal(predictions.drop("estimated"), run_sql(study.data_dir, sql))
    points = table(predictions)
    assert points.estimated.ge(0).all()
    assert scores.mean_absolute_error == pytest.approx(
        (points.estimated - points.measured).abs().mean()
    )
    assert scores.mean_absolute_error < 0.15 * scores.median_mean_absolute_error


def scale_dust_counts(points, factor):
    return points.withColumns({name: col(name) * factor for name in DUST_COUNTS})


@pytest.mark.parametrize("factor", [0.001, 1000])
def test_mass_regressor_is_robust_to_count_scale_and_outliers(spark, tmp_path, factor):
    points = scale_dust_counts(
        Study(spark, get_generated_data_dir("sf0.01")).points(), factor
    )
    corrupted_df = points.withColumn(
        "pm_2_5", expr("IF(point_id % 500 = 0 AND ts < '2024-10-01', 1e9, pm_2_5)")
    )
    _, scores = train_and_evaluate(
        spark, MassFromCountsRegressor(CUTOFF), corrupted_df, tmp_path
    )
    assert scores.mean_absolute_error < 0.15 * scores.median_mean_absolute_error


def test_source_contributions_sum_to_room_mean_pm25(spark, tmp_path):
    study = Study(spark, get_generated_data_dir("sf0.01"))
    result = learn.apportion_dust(
        scale_dust_counts(study.points(), 1000), study.readings(), str(tmp_path)
    )
    sql = f"""WITH {DISTINCT_POINTS_CTE} SELECT device, count(*), avg(level) FROM (
        SELECT device, epoch_us(ts) // 3600000000, avg(pm_2_5) AS level
        FROM points WHERE {IS_INDOOR} AND pm_2_5 IS NOT NULL GROUP BY ALL) GROUP BY ALL"""
    assert_rows_equal(
        result.groupBy("device", "hour_count").sum("pm_2_5"),
        run_sql(study.data_dir, sql),
    )
    assert 0 < table(result.where("source = 'unattributed'")).pm_share.mean() < 0.2


@pytest.mark.parametrize(
    ("predictor", "until", "outcome"),
    [
        (NextHourForecast(CUTOFF), "ts <= '2024-10-25 04:00:00Z'", "actual"),
        (UnhealthyDayForecast(CUTOFF.date()), "local_date <= '2024-10-25'", "exceeded"),
    ],
)
def test_forecasts_have_no_future_data_leakage(
    spark, study, tmp_path, predictor, until, outcome
):
    perturbed_df = study.readings().withColumn(
        "pm_2_5", expr("pm_2_5 + IF(ts >= '2024-10-25 04:00:00Z', 99, 0)")
    )
    original_predictions, perturbed_predictions = (
        collect_sorted_rows(
            learn.train_and_test(predictor, df, str(tmp_path / name))
            .where(until)
            .drop(outcome)
        )
        for name, df in (("honest", study.readings()), ("misled", perturbed_df))
    )
    assert original_predictions == perturbed_predictions != []


@pytest.mark.parametrize("days_before", [0, 4], ids=["no history", "flat history"])
def test_predictions_stay_in_range_with_empty_or_constant_training_data(
    spark, tmp_path, days_before
):
    levels = {
        hour: 5.0 if hour < 4 else [-3.0, 1e300][hour % 2]
        for hour in range(-24 * days_before, 72)
    }
    rows = [
        {"point_id": hour, "device": "a", "ts": CUTOFF + hour * HOUR}
        | dict.fromkeys(["pm_2_5", *DUST_COUNTS], level)
        for hour, level in levels.items()
    ]

    def train_and_predict(predictor, column):
        output_dir = str(tmp_path / column)
        return table(
            learn.train_and_test(
                predictor, create_df(spark, POINT_SCHEMA, rows), output_dir
            )
        )[column]

    assert (
        train_and_predict(NextHourForecast(CUTOFF), "predicted").between(0, 1e308).all()
    )
    assert (
        train_and_predict(UnhealthyDayForecast(CUTOFF.date()), "probability")
        .between(0, 1)
        .all()
    )
    estimates = train_and_predict(MassFromCountsRegressor(CUTOFF), "estimated")
    assert estimates.eq(5).all() if days_before else estimates.isna().all()


def test_apportionment_recovers_synthetic_sources(spark, tmp_path):
    signatures = np.array(
        [
            [23, 7, 1, 0.1, 0.01, 0.002, 0],
            [8, 3, 1.2, 0.1, 0.01, 0.002, 12],
            [6, 3, 1.3, 0.6, 0.4, 0.15, 0],
        ]
    )
    rng = np.random.default_rng(4)
    smoke = rng.gamma(0.5, 30, 400)
    points, expected = [], {}
    for room, strengths in {
        "kitchen": (0.3, 30, 2),
        "workshop": (0.3, 2, 30),
        "porch": (1, 2, 2),
    }.items():
        amounts = np.c_[smoke, rng.gamma(0.3, 1, (400, 2))] * strengths
        expected.update(
            {
                (room, source): share
                for source, share in zip(SOURCES, amounts.sum(0) / amounts.sum())
            }
        )
        for hour, amount in enumerate(amounts):
            species = dict(zip(SPECIES, amount @ signatures))
            species["tvoc"] = (
                None if room == "porch" and hour % 2 else species["tvoc"] + 40
            )
            key_fields = {
                "point_id": len(points),
                "device": room,
                "ts": CUTOFF - 20 * DAY + hour * HOUR,
            }
            points.append({**key_fields, **species, "pm_2_5": amount.sum()})
    outdoor = [
        ("88439", CUTOFF - 20 * DAY + hour * HOUR, level)
        for hour, level in enumerate(smoke)
    ]

    inputs = create_df(spark, POINT_SCHEMA, points), create_df(
        spark, READING_SCHEMA, outdoor
    )
    result = table(learn.apportion_dust(*inputs, str(tmp_path))).set_index(
        ["device", "source"]
    )
    assert result.pm_share.xs("unattributed", level="source").eq(0).all()
    assert result.pm_share.drop(
        "unattributed", level="source"
    ).to_dict() == pytest.approx(expected, abs=0.08)
    assert result.pm_share.groupby("device").sum().tolist() == pytest.approx([1, 1, 1])
    assert result.outdoor_correlation.unstack().idxmax(axis=1).eq("outdoor_smoke").all()
    assert spark.read.parquet(str(tmp_path)).count() == len(SOURCES)
