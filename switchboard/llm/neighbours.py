"""Nearest neighbours through a hierarchical k-means tree, searched best bin first.

A tree of centroids, fitted on a bounded sample, sorts every vector of the table
into a leaf. A query opens the closest part of the tree first, wherever it lies,
by a priority queue. How many leaves it must open for the wanted recall is not
guessed: for some queries the true neighbours are found by a full scan, and the
number of leaves grows until enough of these neighbours lie in them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.llm.shared import Scratch
from switchboard.sources.tables import read_table

NEIGHBOURS = 10
#: Share of the true neighbours that the opened leaves must hold.
RECALL = 0.95
#: Vectors that the tree is fitted on, and queries that its recall is measured with.
FITTED_ON, MEASURED_ON = 1 << 16, 256
BRANCHES, ROUNDS = 16, 8
#: Wanted size of a leaf; a node of fewer sampled vectors than ``LEAST`` is never split.
LEAF_ROWS, LEAST = 1024, 16
#: Query vectors of up to 64 numbers that a task holds at once (of longer ones fewer), and the least vectors it compares them with.
BLOCK, PIECE = 32768, 8192
#: Neighbours found that a task holds before it drops all but the closest.
HELD = 1 << 19
SAMPLE_STEPS = 1 << 30


def squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of every row of ``x`` to every row of ``y``."""
    return np.maximum((x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T), 0)


class KMeansTree:
    """Centroids of nested clusters; ``children[node]`` are node numbers, and leaves have a number of their own."""

    def __init__(self, x: np.ndarray, leaf_size: int):
        self.centres, self.children, self.leaf, self.n_leaves = [None], [None], [-1], 0
        random = np.random.default_rng(1)
        todo = [(0, np.arange(len(x)))]
        while todo:
            node, own = todo.pop()
            centres, nearest = self._clusters(x[own], random) if len(own) > leaf_size else (None, None)
            if centres is None:
                self.leaf[node], self.n_leaves = self.n_leaves, self.n_leaves + 1
                continue
            first = len(self.leaf)
            self.centres[node], self.children[node] = centres, range(first, first + len(centres))
            for k in range(len(centres)):
                self.centres.append(None)
                self.children.append(None)
                self.leaf.append(-1)
                todo.append((first + k, own[nearest == k]))

    @staticmethod
    def _clusters(x: np.ndarray, random: np.random.Generator):
        centres = x[random.choice(len(x), min(BRANCHES, len(x)), replace=False)]
        for _ in range(ROUNDS):
            nearest = squares(x, centres).argmin(axis=1)
            used, nearest, sizes = np.unique(nearest, return_inverse=True, return_counts=True)
            sums = np.zeros((len(used), x.shape[1]))
            np.add.at(sums, nearest, x)
            centres = sums / sizes[:, None]
        nearest = squares(x, centres).argmin(axis=1)
        return (centres, nearest) if len(np.unique(nearest)) == len(centres) > 1 else (None, None)

    def leaves_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each row falls into."""
        out, todo = np.zeros(len(x), np.int32), [(0, np.arange(len(x)))]
        while todo:
            node, own = todo.pop()
            if self.centres[node] is None:
                out[own] = self.leaf[node]
                continue
            nearest = squares(x[own], self.centres[node]).argmin(axis=1)
            todo += [(child, own[nearest == k]) for k, child in enumerate(self.children[node]) if (nearest == k).any()]
        return out

    def opened(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a query opens them: always the closest node seen so far."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.centres[node] is None:
                yield self.leaf[node]
                continue
            for distance, child in zip(squares(query[None], self.centres[node])[0].tolist(), self.children[node]):
                heapq.heappush(queue, (distance, child))


def closest(queries: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query: its ``k`` closest vectors, with all that tie with the last one, and their exact distances."""
    for at in range(0, len(queries), 256):
        some = queries[at:at + 256]
        rough = squares(some, vectors)
        last = np.partition(rough, min(k, len(vectors)) - 1, axis=1)[:, min(k, len(vectors)) - 1]
        # The rough form rounds; a margin keeps every vector that may belong to the closest.
        size = (some * some).sum(axis=1) + (vectors * vectors).sum(axis=1).max(initial=0)
        for i, limit in enumerate(last + 1e-12 * size):
            near = np.flatnonzero(rough[i] <= limit)
            yield at + i, near, np.sqrt(np.square(vectors[near] - some[i]).sum(axis=1))


def _stacked(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64, copy=False)


class Asked:
    """Queries that meet the vectors of their leaves a few at a time, and the ``k`` closest ids that each has found."""

    def __init__(self, k: int):
        self.k, self.keys, self.parts, self.opened = k, [], [], {}
        self.query, self.vec, self.score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def ask(self, rows: pd.DataFrame) -> None:
        for q, leaves in enumerate(rows["opened"], len(self.keys)):
            for leaf in leaves:
                self.opened.setdefault(leaf, []).append(q)
        self.keys += rows["key"].tolist()
        self.parts.append(_stacked(rows["vector"]))

    def compare(self, leaf: int, vectors: np.ndarray, ids: np.ndarray) -> None:
        """``ids`` holds the ids of each of ``vectors``, all of them of one leaf."""
        if len(self.parts) > 1:
            self.parts = [np.concatenate(self.parts)]
        asking = np.array(self.opened.get(leaf, []), np.int64)
        for at in range(0, len(asking), BLOCK // 8 + 1):
            some = asking[at:at + BLOCK // 8 + 1]
            places, nears, distances = zip(*closest(self.parts[0][some], vectors, self.k))
            query, near, score = np.repeat(some[list(places)], list(map(len, nears))), np.concatenate(nears), np.concatenate(distances)
            many = [len(ids[i]) for i in near]
            self.query = np.r_[self.query, np.repeat(query, many)]
            self.vec = np.r_[self.vec, np.concatenate(ids[near])]
            self.score = np.r_[self.score, np.repeat(score, many)]
            if len(self.query) > HELD:
                self._keep_closest()

    def _keep_closest(self) -> None:
        order = np.lexsort((self.vec, self.score, self.query))
        query = self.query[order]
        order = order[np.arange(len(query)) - np.searchsorted(query, query) < self.k]
        self.query, self.vec, self.score = self.query[order], self.vec[order], self.score[order]

    def found(self) -> pd.DataFrame:
        self._keep_closest()
        return pd.DataFrame({"key": [self.keys[q] for q in self.query], "vec": self.vec, "score": self.score})


def _visits(nodes: DataFrame, queries: DataFrame, tree: KMeansTree, k: int, recall: float) -> int:
    """Fewest leaves that hold the wanted share of the true neighbours of some queries, found by a full scan."""
    rows = queries.orderBy("key").limit(MEASURED_ON).collect()
    asked = np.array([r["vector"] for r in rows])

    def scan(batches):
        best = [(np.empty(0), np.empty(0, np.int32))] * len(asked)
        for batch in batches:
            x, leaf = _stacked(batch["vector"]), batch["leaf"].to_numpy()
            for q, near, distance in closest(asked, x, k + 1):
                distance, own = np.r_[best[q][0], distance], np.r_[best[q][1], leaf[near]]
                order = np.argsort(distance, kind="stable")[:k + 1]
                best[q] = distance[order], own[order]
        for q, (distance, leaf) in enumerate(best):
            yield pd.DataFrame({"q": np.full(len(leaf), q), "distance": distance, "leaf": leaf})

    found = nodes.select("vector", "leaf").mapInPandas(scan, "q int, distance double, leaf int")
    true = (found.withColumn("r", F.row_number().over(Window.partitionBy("q").orderBy("distance", "leaf")))
            .filter(F.col("r").between(2, k + 1)).select("q", "leaf").toPandas())  # the first is the query itself
    needed = [np.zeros(1, np.int64)]
    for q, leaves in true.groupby("q")["leaf"]:
        place = np.empty(tree.n_leaves, np.int64)
        place[list(tree.opened(asked[q]))] = np.arange(tree.n_leaves)
        needed.append(place[leaves])
    needed = np.sort(np.concatenate(needed))
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1


def _found(nodes: DataFrame, queries: DataFrame, k: int, recall: float, scratch: Scratch, name: str) -> DataFrame:
    """``key``, ``vec``, ``score``: the ids closest to each query vector, all vectors being of one length."""
    total = nodes.count()
    share = min(SAMPLE_STEPS, SAMPLE_STEPS * FITTED_ON // total)
    sample = _stacked(nodes.filter(F.pmod(F.xxhash64("key"), F.lit(SAMPLE_STEPS)) < share).select("vector").toPandas()["vector"])
    tree = KMeansTree(sample, max(LEAST, LEAF_ROWS * len(sample) // total))
    shared = nodes.sparkSession.sparkContext.broadcast(tree)

    def sort_in(batches):
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=shared.value.leaves_of(_stacked(batch["vector"])))

    nodes = scratch.store(nodes.select("key", "vector", "ids").mapInPandas(
        sort_in, "key string, vector array<double>, ids array<bigint>, leaf int"), f"{name}-nodes")
    visits = _visits(nodes, queries, tree, k, recall)

    # Leaves laid end to end are cut into pieces; a query goes once to each piece, with the leaves that it opens there.
    n_queries = queries.count()
    piece, n_blocks = max(PIECE, n_queries), -(-n_queries * max(sample.shape[1], 64) // (BLOCK * 64))
    size = np.zeros(tree.n_leaves, np.int64)
    for leaf, n in nodes.groupBy("leaf").count().collect():  # no more rows than the tree has leaves
        size[leaf] = n
    start = np.cumsum(size) - size
    reach = [range(at // piece, (at + n - 1) // piece + 1) if n else () for at, n in zip(start.tolist(), size.tolist())]

    def open_leaves(batches):
        for batch in batches:
            for key, vector in zip(batch["key"], batch["vector"]):
                opened = {}
                for leaf in islice(shared.value.opened(np.asarray(vector)), visits):
                    for k in reach[leaf]:
                        opened.setdefault(k, []).append(leaf)
                yield pd.DataFrame({"key": key, "vector": [vector] * len(opened), "piece": list(opened), "opened": list(opened.values())})

    queries = scratch.store(queries.select("key", "vector").mapInPandas(
        open_leaves, "key string, vector array<double>, piece int, opened array<int>"), f"{name}-queries")
    places = nodes.sparkSession.createDataFrame(pd.DataFrame({"leaf": np.arange(tree.n_leaves, dtype=np.int32), "start": start, "size": size}))
    place = F.xxhash64("key")
    own = (nodes.join(F.broadcast(places), "leaf")
           .withColumn("piece", F.floor((F.col("start") + F.pmod(place, "size")) / piece).cast("int"))
           .select("piece", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), "leaf", "vector", "ids"))
    asked = queries.select("piece", F.pmod(place, F.lit(n_blocks)).cast("int").alias("block"), F.lit(-1).alias("leaf"), "vector", "key", "opened")
    unit = F.shiftleft(F.col("piece").cast("long"), 32) + F.col("block")

    def compare(batches):
        current, unit = None, None
        for batch in batches:
            for name, rows in batch.groupby("unit", sort=False):
                if name != current:
                    if unit:
                        yield unit.found()
                    current, unit = name, Asked(k + 1)
                asks = rows["leaf"].to_numpy() < 0
                if asks.any():
                    unit.ask(rows[asks])
                for leaf, some in rows[~asks].groupby("leaf", sort=False):
                    unit.compare(leaf, _stacked(some["vector"]), some["ids"].to_numpy())
        if unit:
            yield unit.found()

    # The queries of a unit come first, then its leaves one after the other.
    return (own.unionByName(asked, allowMissingColumns=True).withColumn("unit", unit).select("unit", "leaf", "key", "vector", "ids", "opened")
            .repartition("unit").sortWithinPartitions("unit", "leaf").mapInPandas(compare, "key string, vec bigint, score double"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, id_col: str = "vec_id",
                       vector_col: str = "embedding", recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` rows closest to each row that ``is_query`` marks.

    ``score`` is the Euclidean distance in double precision; ranks count from 1,
    nearest first, ties by the smaller id. ``recall`` is the share of the true
    neighbours that the search is widened to find; what it returns is exact
    among the rows it saw. All rows are candidates, except those with the query's id.

    Vectors that are NULL, empty, zero or hold NULL or non-finite components take
    no part, nor do rows with a NULL id. Vectors of different lengths are not
    compared. Repeated rows count once; an id with several vectors is
    searched for with each of them. Fewer than ``k`` candidates give fewer rows.
    """
    scratch = Scratch(vectors.sparkSession)
    values = F.col(vector_col).cast("array<double>")
    usable = (F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
              & F.exists(values, lambda v: v != 0) & F.col(id_col).isNotNull())
    rows = vectors.filter(usable).select(F.col(id_col).cast("long").alias("id"), values.alias("vector"),
                                         F.coalesce(is_query, F.lit(False)).alias("asks")).distinct()
    # 128 bits name a vector.
    key = F.concat(F.hex(F.xxhash64("vector")), F.lit("-"), F.hex(F.xxhash64(F.lit(1), "vector")))
    rows = scratch.store(rows.withColumn("key", key), "rows")
    # Equal vectors are one node; of their ids only the smallest can be among the nearest of anything.
    smallest = rows.withColumn("r", F.row_number().over(Window.partitionBy("key").orderBy("id"))).filter(F.col("r") <= k + 1)
    nodes = scratch.store(smallest.groupBy("key").agg(F.first("vector").alias("vector"), F.collect_set("id").alias("ids")), "nodes")
    queries = scratch.store(rows.filter("asks").select("key", "vector").dropDuplicates(["key"]), "queries")
    found = None
    for n, (dims,) in enumerate(queries.select(F.size("vector")).distinct().collect()):
        same = [df.filter(F.size("vector") == dims) for df in (nodes, queries)]
        some = _found(*same, k, recall, scratch, f"length{n}")
        found = some if found is None else found.unionByName(some)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    nearest = Window.partitionBy("key").orderBy("score", "vec")
    found = found.withColumn("r", F.row_number().over(nearest)).filter(F.col("r") <= k + 1).drop("r")
    ranked = Window.partitionBy("query_id", "key").orderBy("score", "vec_id")
    return (rows.filter("asks").select(F.col("id").alias("query_id"), "key").join(found, "key")
            .filter("vec <> query_id").withColumnRenamed("vec", "vec_id").withColumn("rank", F.row_number().over(ranked))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def corpus_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth row of the ``embeddings`` table, among all rows."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
