import numpy as np
import pytest

from shoppulse.llm.vectors import near_duplicate_vectors, table_plan

from .helpers import smallest_reachable


def brute(rows):
    """Links and components by comparing all pairs."""
    good = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]
    links = [(a, b) for a, x in good for b, y in good if a != b and len(x) == len(y)
             and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.9]
    least = smallest_reachable([i for i, _ in rows], links)
    return {i: (sum(a == i for a, _ in links), least[i], least[i] == i) for i, _ in rows}


@pytest.mark.parametrize("cell_rows", [1000, 7])
def test_same_as_all_pairs(spark, cell_rows):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 32))
    vectors = [(c + 0.05 * rng.standard_normal(32)).tolist() for c in np.repeat(centres, 9, 0)]
    vectors += rng.standard_normal((100, 32)).tolist() + [vectors[0]] * 5 + [(3 * np.array(vectors[9])).tolist()]
    vectors += [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] + [0.0] * 31, [1.0, 2.0],
                [1.0, 2.1]]
    rows = list(enumerate(vectors))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as id", "2 as n_links")
    found = near_duplicate_vectors(df, cell_rows=cell_rows)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == brute(rows)


def test_recall_at_the_smallest_cosine(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((1500, 24))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side = rng.standard_normal(x.shape)
    side -= (side * x).sum(1, keepdims=True) * x
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    y = 0.905 * x + np.sqrt(1 - 0.905 ** 2) * side
    df = spark.createDataFrame(list(enumerate(np.concatenate([x, y]).tolist())), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in near_duplicate_vectors(df).collect()}
    assert np.mean([found[k] > 0 for k in range(1500)]) >= 0.9


def test_empty_table_and_missing_ids(spark):
    df = spark.createDataFrame([(None, [1.0, 0.0]), (4, [1.0, 0.1])], "vec_id long, embedding array<float>")
    assert near_duplicate_vectors(df.limit(0)).count() == 0
    assert sorted(map(tuple, near_duplicate_vectors(df).collect()), key=str) == [(4, 1, 4, True), (None, 1, 4, False)]


def test_more_vectors_get_longer_keys_and_more_tables():
    plans = [table_plan(n) for n in (0, 10_000, 10_000_000)]
    assert plans == sorted(plans) and plans[0] != plans[2]
