import numpy as np
import pytest

from sigframe.llm.nearest import VantageTree, nearest_by_inner_product

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(vectors, ids, queries, k):
    found = {}
    for q in queries:
        scores = (vectors * vectors[list(ids).index(q)]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        found[q] = [(int(ids[i]), float(scores[i])) for i in order]
    return found


def by_query(rows):
    found = {}
    for row in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    return found


@pytest.mark.parametrize("values", ["continuous", "tied"])
def test_exact_search_equals_brute_force(spark, values):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 8)).astype(np.float32) if values == "continuous" else \
        rng.integers(1, 3, size=(1500, 4)).astype(np.float32)
    ids = rng.permutation(1500)
    df = spark.createDataFrame([(int(i), v.tolist(), "s") for i, v in zip(ids, vectors)], SCHEMA)
    found = by_query(nearest_by_inner_product(df, df.where("vec_id % 100 = 0"), k=7).collect())
    assert found == brute_force(vectors.astype(float), ids, [i for i in range(0, 1500, 100)], 7)


def test_relaxed_search_finds_most(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    vectors = (centres[rng.integers(0, 20, 3000)] + 0.2 * rng.normal(size=(3000, 16))).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist(), "s") for i, v in enumerate(vectors)], SCHEMA)
    found = by_query(nearest_by_inner_product(df, df.where("vec_id % 100 = 0"), k=10, slack=1.3).collect())
    wanted = brute_force(vectors.astype(float), np.arange(3000), range(0, 3000, 100), 10)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in wanted[q]}) for q in wanted)
    assert hits >= 0.9 * 10 * len(wanted)


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0], ""), (1, [2.0, 0.0], ""), (2, None, ""), (3, [0.0, 0.0], ""), (4, [1.0, None], ""),
            (5, [float("nan"), 1.0], ""), (6, [float("inf"), 1.0], ""), (7, [], ""), (8, [9.0], ""), (None, [5.0, 0.0], "")]
    df = spark.createDataFrame(rows, SCHEMA)
    found = nearest_by_inner_product(df, df).collect()
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in found} == {(0, 1, 1, 2.0), (1, 1, 0, 2.0)}
    assert nearest_by_inner_product(df.limit(0), df.limit(0)).count() == 0


def test_repeated_queries_are_asked_once(spark):
    rows = [(0, [1.0, 0.0], "a"), (0, [1.0, 0.0], "b"), (1, [2.0, 0.0], ""), (2, [3.0, 0.0], ""), (3, [0.5, 1.0], "")]
    df = spark.createDataFrame(rows, SCHEMA)
    found = nearest_by_inner_product(df, df.where("vec_id = 0"), k=2).collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in found) == [(1, 2, 3.0), (2, 1, 2.0)]
    differing = spark.createDataFrame([(0, [5.0, 0.0], ""), (0, [0.0, 5.0], "")], SCHEMA)
    assert [r.vec_id for r in nearest_by_inner_product(df, differing, k=1).collect()] == [3]


def test_copies_leave_room_for_ties_with_smaller_ids():
    vectors = np.array([[1.0, 2.0]] * 6 + [[2.0, 1.0]])
    ids = np.array([0, 10, 11, 12, 13, 14, 5])
    found = VantageTree(vectors, ids, 3.0).answers(np.array([[1.0, 1.0]]), np.array([99]), 3, 1.0)
    assert found.column("vec_id").to_pylist() == [0, 5, 10]
