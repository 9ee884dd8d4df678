"""Nearest neighbours against a full scan."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from switchboard.llm import neighbours
from switchboard.llm.neighbours import KMeansTree, nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<double>, key string, leaf int"  # the last two clash with names used inside


def exact(x, ids, queries, k=10):
    """(query, rank, id, distance) by a full scan."""
    out = []
    for q in queries:
        d = np.sqrt(np.square(x - x[ids.index(q)]).sum(axis=1))
        ranked = sorted((dist, i) for dist, i in zip(d.tolist(), ids) if i != q)[:k]
        out += [(q, r, i, round(dist, 9)) for r, (dist, i) in enumerate(ranked, 1)]
    return out


def found(df):
    return sorted((r.query_id, r["rank"], r.vec_id, round(r.score, 9)) for r in df.collect())


@pytest.fixture(scope="module")
def clustered():
    random = np.random.default_rng(3)
    centres = random.normal(size=(30, 16))
    return centres[random.integers(0, 30, 3000)] + random.normal(size=(3000, 16)) * 0.4


def test_small_tables_are_searched_exactly(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 7)  # many blocks on both sides
    monkeypatch.setattr(neighbours, "PIECE", 7)
    monkeypatch.setattr(neighbours, "HELD", 50)
    x = np.random.default_rng(1).normal(size=(90, 6)).round(1)
    x[40:60] = x[3]  # more copies than neighbours are asked for
    odd = [None, [], [0.0] * 6, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6]
    rows = [(k, v, "c", 1) for k, v in enumerate([*x.tolist(), *odd])] + [(None, x[0].tolist(), "c", 1), (5, x[5].tolist(), "c", 1)]
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, recall=1.0)
    assert found(got) == sorted(exact(x, list(range(90)), range(0, 90, 5)))


def test_recall_on_clusters(spark, monkeypatch, clustered):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 60)
    rows = [(k, v, None, None) for k, v in enumerate(clustered.tolist())]
    got = found(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0))
    want = exact(clustered, list(range(3000)), range(0, 3000, 20))
    assert len(got) == len(want)
    assert len({(q, i) for q, _, i, _ in got} & {(q, i) for q, _, i, _ in want}) >= 0.95 * len(want)


def test_trees_open_every_leaf_once(clustered):
    tree = KMeansTree(clustered, 50)
    assert tree.n_leaves > 30
    assert sorted(tree.opened(clustered[0])) == list(range(tree.n_leaves))
    own = tree.leaves_of(clustered)
    assert np.mean([next(tree.opened(x)) == leaf for x, leaf in zip(clustered[:200], own)]) > 0.8


def test_few_candidates_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0], None, None), (100, [0.0, 2.0], None, None), (7, [1.0], None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert found(nearest_neighbours(df, F.col("vec_id") % 100 == 0)) == [(0, 1, 100, round(5 ** 0.5, 9)), (100, 1, 0, round(5 ** 0.5, 9))]
    assert nearest_neighbours(df.limit(0), F.col("vec_id") % 100 == 0).count() == 0
    assert nearest_neighbours(df, F.lit(None).cast("boolean")).count() == 0


def test_queries_are_not_copied_for_every_leaf(spark, monkeypatch, clustered):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 60)
    stored, store = {}, neighbours.Scratch.store
    monkeypatch.setattr(neighbours.Scratch, "store", lambda self, df, name: stored.setdefault(name, store(self, df, name)))
    rows = [(k, v, None, None) for k, v in enumerate(clustered.tolist())]
    got = found(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, recall=1.0))
    assert got == exact(clustered, list(range(3000)), range(0, 3000, 20))
    assert stored["length0-queries"].count() == 150
