"""Vector operators against brute force, with null, zero, non-finite, equal and short vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import vectors
from farebox.llm.components import connected_components, star_forest
from farebox.llm.sampling import share_package


@pytest.fixture(scope="module")
def points(spark):
    share_package(spark)
    random = np.random.default_rng(2)
    centres = random.standard_normal((300, 16))
    near = centres[random.integers(0, 40, 300)] + 0.15 * random.standard_normal((300, 16))
    values = [v.tolist() for v in np.concatenate([centres, near, near[:20]]).astype(np.float32)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [], [1.0, 2.0]]
    rows = [(i, v, "clash") for i, v in enumerate(values + odd)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string"), np.array(values), len(rows)


def test_similar_vectors_match_brute_force(points):
    frame, values, total = points
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    root = star_forest(*np.nonzero(linked), len(values))
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(frame, recall=1, cell_rows=64, part_rows=20).collect()}
    assert len(found) == total
    assert [(found[i].n_links, found[i].component_id) for i in range(len(values))] == list(zip(linked.sum(axis=1), root, strict=True))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(len(values), total))
    assert vectors.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_similar_pairs_are_found_between_many_cells(spark):
    share_package(spark)
    random = np.random.default_rng(3)
    first = random.standard_normal((1500, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    aside = random.standard_normal(first.shape)
    aside -= (aside * first).sum(axis=1, keepdims=True) * first
    second = 0.901 * first + (1 - 0.901 ** 2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = [(i, v) for i, v in enumerate(np.concatenate([first, second]).tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vectors.near_duplicate_vectors(frame, recall=1, cell_rows=30, part_rows=500).toPandas()
    assert (found["n_links"] == 1).all() and (found["component_id"] == found["vec_id"] % 1500).all()
    found = vectors.near_duplicate_vectors(frame, cell_rows=30).toPandas()
    assert (found["n_links"] == 1).mean() >= 0.99 and found["n_links"].max() == 1


def test_most_cells_are_out_of_reach():
    random = np.random.default_rng(4)
    sample = random.standard_normal((4000, 64))
    centres = vectors.train_cells(sample, 200)
    exact, chosen = (vectors.cell_reach(centres, sample, 0.9, recall) for recall in (1, 0.99))
    assert exact == pytest.approx(0.19 ** 0.5) and 0 < chosen < exact / 2
    assert vectors.cell_reach(centres, sample[:1], 0.9, 0.99) == exact


def test_nearest_neighbours_are_exact(points):
    frame, values, _ = points
    found = {}
    for r in vectors.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, most=7, query_rows=9, blocks=3).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for query in range(0, len(values), 20):
        scores = values @ values[query]
        order = [i for i in np.lexsort((np.arange(len(values)), -scores)) if i != query]
        assert found[query] == order[:7]
    assert vectors.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, 199)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)} | {199: 199, 200: 199}
