"""Links between embeddings by exact cosine, compared in tiles along principal axes.

The vectors are rotated onto the principal axes of the table, so the leading
coordinates carry most of their length. Two tiles are first multiplied in the
leading coordinates only; the rest of a product can add at most the product
of the two remaining lengths. Pairs that cannot reach the threshold any more
stop there, and the few others are finished in double precision on the
vectors as they were given.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from switchboard.llm.shared import Scratch, connected_components, in_block_pairs, whole_groups
from switchboard.sources.tables import read_table

COSINE = 0.95
TILE = 1024
#: Rows of one block. Each vector travels to as many tasks as there are blocks.
BLOCK = 32768
#: The leading products run in single precision; this covers their rounding.
SLACK = 1e-4


def _matrix(column: pd.Series, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(-1, dims)


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Axes of the table's second moments, largest first; partitions add up their own sums."""
    def moments(batches):
        total = np.zeros((dims, dims))
        for batch in batches:
            x = _matrix(batch["unit_vector"], dims)
            total += x.T @ x
        yield pd.DataFrame({"cell": np.arange(dims * dims), "value": total.ravel()})

    sums = (vectors.select("unit_vector").mapInPandas(moments, "cell int, value double")
            .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
    total = np.zeros(dims * dims)
    total[sums["cell"]] = sums["value"]
    return np.linalg.eigh(total.reshape(dims, dims))[1][:, ::-1]


def tile_links(x: np.ndarray, y: np.ndarray, steps: list[int], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Candidate pairs of two tiles of rotated unit vectors: those no bound rules out."""
    def rest(z, k):
        return np.sqrt(np.maximum(0, 1 - np.square(z[:, :k], dtype=np.float64).sum(axis=1))).astype(np.float32)

    k = steps[0]
    bound = x[:, :k] @ y[:, :k].T
    bound += rest(x, k)[:, None] * rest(y, k)
    i, j = np.nonzero(bound >= least)
    for k in steps[1:]:
        if not len(i):
            break
        alive = []
        for at in range(0, len(i), 1 << 16):
            p, q = x[i[at:at + (1 << 16)]], y[j[at:at + (1 << 16)]]
            alive.append(np.einsum("ij,ij->i", p[:, :k], q[:, :k]) + rest(p, k) * rest(q, k) >= least)
        keep = np.concatenate(alive)
        i, j = i[keep], j[keep]
    return i, j


def embedding_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    cosine: float = COSINE, block: int = BLOCK) -> DataFrame:
    """One row per row of ``vectors``: ``id_col``, ``n_links``, ``component_id``, ``kept``.

    Two vectors are linked when their cosine is at least ``cosine``; ``n_links``
    counts the others linked directly, ``component_id`` is the smallest id
    reachable through links and ``kept`` marks the row with that id.

    Vectors that are NULL, empty, zero or hold NULL or non-finite components
    link with nothing, and vectors of different lengths do not link with each
    other. Repeated rows count as vectors of their own; a NULL id never
    becomes a component, unless nothing else is there. Other columns are
    ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark)
    values = F.col(vector_col).cast("array<double>")
    usable = (F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
              & F.exists(values, lambda v: v != 0))
    rows = scratch.store(vectors.select(F.col(id_col).alias("id"), F.when(usable, values).alias("vector")), "rows")
    # Equal vectors are one node that counts for all its copies.
    nodes = scratch.store(rows.filter("vector is not null").groupBy("vector")
                          .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                          .withColumn("node", F.xxhash64("vector", "first")), "nodes")
    found = []
    for dims, in nodes.select(F.size("vector")).distinct().collect():
        same = nodes.filter(F.size("vector") == dims).select(
            "node", "copies", packed_vectors("vector").alias("v")).select("node", "copies", "v.*")
        found.append(_links(same, dims, cosine, block))
    if not found:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    links = scratch.store(links, "links")
    counts = links.groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "node")
    edges = links.filter("b is not null").select("a", "b")
    classes = connected_components(edges, scratch, "edges")
    lowest = (nodes.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node")))
    lowest = scratch.store(lowest.select("vector", "node", "copies", "first", "component"), "lowest")
    smallest = lowest.groupBy("component").agg(F.min("first").alias("component_id"))
    known = scratch.store(lowest.join(smallest, "component").join(counts, "node", "left").select(
        "vector", "component_id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")), "known")
    component = F.coalesce("component_id", "id")
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))


@F.pandas_udf(StructType().add("raw", "binary").add("unit_vector", "binary"))
def packed_vectors(vectors: pd.Series) -> pd.DataFrame:
    """Vectors as bytes of doubles: as given, and scaled to length one."""
    raw, unit = [], []
    for v in vectors:
        v = np.asarray(v, np.float64)
        scaled = v / np.abs(v).max()  # first, so that squares neither overflow nor vanish
        raw.append(scaled.tobytes())
        unit.append((scaled / np.sqrt(scaled @ scaled)).tobytes())
    return pd.DataFrame({"raw": raw, "unit_vector": unit})


def _links(nodes: DataFrame, dims: int, cosine: float, block: int) -> DataFrame:
    """Per unit: ``a`` and ``n`` (copies linked to a), or an edge ``a``-``b`` with ``n`` 0."""
    axes = principal_axes(nodes, dims).astype(np.float32)
    steps = sorted({min(dims, max(8, dims // 4)), min(dims, max(8, dims // 2)), dims})
    total = nodes.count()
    spread = nodes.sparkSession.sparkContext.defaultParallelism
    # As many blocks as their size asks for, and enough pairs of them to keep every core busy.
    n_blocks = max(-(-total // block), min(int(np.sqrt(4 * spread)), -(-total // TILE)), 1)
    least = np.float32(cosine - SLACK)

    def compare(batches):
        for frame in whole_groups(batches, "unit"):
            for _, rows in frame.groupby("unit", sort=False):
                yield from compared(rows)

    def compared(rows):
        ids, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        raw = _matrix(rows["raw"], dims)
        raw = raw / np.sqrt(np.einsum("ij,ij->i", raw, raw))[:, None]
        turned, side = raw.astype(np.float32) @ axes, rows["block"].to_numpy()
        order = np.lexsort((turned[:, 0], side))
        ids, copies, raw, turned, side = ids[order], copies[order], raw[order], turned[order], side[order]
        within = bool(rows["diagonal"].iloc[0])
        cut = len(ids) if within else int(np.searchsorted(side, side[-1]))
        n, reach = np.zeros(len(ids), np.int64), np.sqrt(max(0, 2 - 2 * float(least)))
        x, y = [], []
        for s in range(0, cut, TILE):
            t = slice(s, min(s + TILE, cut))
            for r in range(s if within else cut, len(ids), TILE):
                u = slice(r, r + TILE)
                # Tiles follow the first axis: beyond this gap on it no pair is close enough.
                if turned[u.start, 0] - turned[t.stop - 1, 0] > reach or turned[t.start, 0] - turned[u, 0][-1] > reach:
                    continue
                i, j = tile_links(turned[t], turned[u], steps, least)
                i, j = i + s, j + r
                if r == s and within:
                    i, j = i[i < j], j[i < j]
                for at in range(0, len(i), 1 << 16):
                    p, q = i[at:at + (1 << 16)], j[at:at + (1 << 16)]
                    hit = np.einsum("ij,ij->i", raw[p], raw[q]) >= cosine
                    p, q = p[hit], q[hit]
                    np.add.at(n, p, copies[q])
                    np.add.at(n, q, copies[p])
                    p, q = spanning(p, q)
                    x.append(p)
                    y.append(q)
        some = np.flatnonzero(n)
        yield pd.DataFrame({"a": ids[some], "b": pd.array([None] * len(some), "Int64"), "n": n[some]})
        if x:
            p, q = spanning(np.concatenate(x), np.concatenate(y))
            yield pd.DataFrame({"a": ids[p], "b": pd.array(ids[q], "Int64"), "n": np.zeros(len(p), np.int64)})

    dealt = in_block_pairs(nodes.withColumn("g", F.lit(0)), "g", "node", F.lit(n_blocks))
    return (dealt.select("unit", "diagonal", "block", "node", "copies", "raw").repartition("unit")
            .sortWithinPartitions("unit").mapInPandas(compare, "a bigint, b bigint, n bigint"))


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest (each node with the smallest of its tree) of the edges ``a``-``b``."""
    if not len(a):
        return a, b
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = flat[:len(a)], flat[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    own = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[own], nodes[root[own]]


def corpus_embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Links and classes of the whole ``embeddings`` table."""
    return embedding_links(read_table(spark, root, "embeddings"))
