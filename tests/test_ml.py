"""Clustering and trend on small inputs made up for the test."""

import random

import numpy as np
import pytest

from farebox.operators import ml


def test_trend_recovers_an_exact_line(spark):
    df = spark.createDataFrame([(float(x), 2.0 * x + 1.0) for x in range(1, 30)],
                               "trip_distance double, fare_amount double")
    r = ml.trend(df).first()
    assert r["n"] == 29 and r["slope"] == pytest.approx(2.0) and r["intercept"] == pytest.approx(1.0)
    assert r["r2"] == pytest.approx(1.0)


def test_trend_is_null_with_one_distance(spark):
    df = spark.createDataFrame([(2.0, 5.0), (2.0, 7.0)], "trip_distance double, fare_amount double")
    r = ml.trend(df).first()
    assert r["n"] == 2 and r["slope"] is None and r["r2"] is None


def test_scaling_uses_population_deviation_and_guards_zero(spark):
    df = spark.createDataFrame([(1.0, 4.0, 5.0), (3.0, 4.0, 7.0)],
                               "trip_distance double, fare_amount double, trip_duration_minutes double")
    s = ml.fit_scaling(df)
    assert s.means["trip_distance"] == 2.0 and s.sds["trip_distance"] == pytest.approx(1.0)
    assert s.sds["fare_amount"] == 1.0


def test_four_separated_groups_are_recovered(spark):
    rng = random.Random(7)
    centres = [(1, 5, 5), (5, 20, 15), (15, 50, 35), (30, 90, 60)]
    rows = []
    for g, (d, f, t) in enumerate(centres):
        for i in range(60):
            rows.append((f"t{g}-{i:03d}", d + rng.uniform(-0.2, 0.2), f + rng.uniform(-0.5, 0.5),
                         t + rng.uniform(-0.5, 0.5), g))
    df = spark.createDataFrame(rows, "trip_id string, trip_distance double, fare_amount double, "
                                     "trip_duration_minutes double, truth int")
    model = ml.kmeans(df.drop("truth"))
    labelled = model.assign(df)
    pairs = {(r["truth"], r["cluster"]) for r in labelled.collect()}
    assert pairs == {(0, 0), (1, 1), (2, 2), (3, 3)}


def test_result_is_a_fixed_point(spark):
    rng = random.Random(3)
    rows = [(f"t{i}", rng.uniform(0, 20), rng.uniform(3, 80), rng.uniform(1, 70)) for i in range(400)]
    df = spark.createDataFrame(rows, "trip_id string, trip_distance double, fare_amount double, "
                                     "trip_duration_minutes double")
    model = ml.kmeans(df)
    labelled = model.scaling.apply(model.assign(df)).collect()
    for k, centre in enumerate(model.centroids):
        members = [r for r in labelled if r["cluster"] == k]
        assert members
        for i, c in enumerate(model.z_cols):
            assert sum(r[c] for r in members) / len(members) == pytest.approx(centre[i], abs=1e-9)
    for r in labelled:
        d = [sum((r[c] - p[i]) ** 2 for i, c in enumerate(model.z_cols)) for p in model.centroids]
        assert d[r["cluster"]] <= min(d) + 1e-12
    means = [sum(r["trip_distance"] for r in labelled if r["cluster"] == k) for k in range(4)]
    counts = [sum(1 for r in labelled if r["cluster"] == k) for k in range(4)]
    ordered = [m / n for m, n in zip(means, counts)]
    assert ordered == sorted(ordered)


def test_standardized_sample_has_zero_mean_and_unit_deviation(spark):
    from pyspark.sql import functions as F
    from farebox.jobs import clusters
    from tests.conftest import feed
    df = clusters.standardize_features(spark, feed("sf0.001"))
    z = df.columns[1:]
    row = df.agg(*[F.avg(c) for c in z], *[F.stddev_pop(c) for c in z]).first()
    assert all(abs(v) < 1e-9 for v in row[:3])
    assert all(abs(v - 1.0) < 1e-9 for v in row[3:])


def test_fact_labels_agree_with_sample_labels(spark):
    from farebox.jobs import clusters
    from tests.conftest import feed
    labelled, model = clusters.cluster_sample(spark, feed("sf0.001"), store=False)
    sample = {r["trip_id"]: r["cluster"] for r in labelled.collect()}
    fact = model.assign(clusters._sample(spark, feed("sf0.001"), None)).collect()
    assert all(sample[r["trip_id"]] == r["cluster"] for r in fact if r["trip_id"] in sample)
    sizes = [sum(1 for v in sample.values() if v == k) for k in range(4)]
    assert sum(sizes) == len(sample) and all(sizes)


def test_no_single_run_beats_the_best_of_ten(spark):
    """The result costs at most what ten full runs with a plain implementation reach."""
    random = np.random.default_rng(6)
    rows = np.concatenate([random.normal(c, 1.0, (120, 3)) for c in ((0, 0, 0), (2, 2, 0), (4, 0, 3), (1, 5, 2), (6, 5, 5))])
    df = spark.createDataFrame(rows.tolist(), "trip_distance double, fare_amount double, trip_duration_minutes double")
    z = (rows - rows.mean(axis=0)) / rows.std(axis=0)

    def full_run(seed):
        own = np.random.default_rng(seed)
        centres = z[own.choice(len(z), 4, replace=False)]
        while True:
            near = ((z[:, None] - centres) ** 2).sum(axis=2)
            moved = np.array([z[near.argmin(axis=1) == j].mean(axis=0) for j in range(4)])
            if np.allclose(moved, centres, atol=1e-10):
                return near.min(axis=1).sum()
            centres = moved

    assert ml.kmeans(df).cost <= 1.01 * min(full_run(seed) for seed in range(10))


def test_a_run_that_does_not_end_is_an_error(spark):
    df = spark.createDataFrame([(float(i % 17), float(i % 5), float(i)) for i in range(200)],
                               "trip_distance double, fare_amount double, trip_duration_minutes double")
    with pytest.raises(RuntimeError):
        ml.kmeans(df, max_steps=1)


def test_a_step_sums_every_set_and_gives_ties_to_the_lower_cluster(spark):
    points = spark.createDataFrame([(0.0, 0.0), (2.0, 0.0), (1.0, 0.0), (9.0, 3.0)], "x double, y double").repartition(3)
    sets = [[[0.0, 0.0], [2.0, 0.0]], [[1.0, 0.0], [-50.0, 0.0]]]
    moved, costs = ml.lloyd_step(points, ["x", "y"], sets)
    assert moved == [[[0.5, 0.0], [5.5, 1.5]], [[3.0, 0.75], [-50.0, 0.0]]], "an empty cluster stays where it was"
    assert costs == [1.0 + 58.0, 1.0 + 1.0 + 73.0]
