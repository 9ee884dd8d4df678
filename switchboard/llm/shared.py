"""What the corpus operators share: stored tables, words and their hashes,
hot groups dealt out in pairs of blocks, and connected components."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.session import checkpoint_dir

#: Bytes of texts that a Python worker receives at once; rows alone say nothing about long texts.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20
SPACES = "\t\n\x0b\x0c\r"
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's bound on the batches that Python workers receive to ``BATCH_BYTES``."""
    if int(spark.conf.get(BATCH_SETTING).rstrip("bB")) > BATCH_BYTES:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


class Scratch:
    """A new folder on shared storage for the tables one job writes between its stages.

    Writing a table cuts the lineage: a lost executor costs the running stage,
    not the ones before it. Tables that the returned (lazy) result still reads
    stay until their owner removes the checkpoint folder's old runs.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        bound_batches(spark)
        if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()) \
                and re.match(r"local(\[|$)", spark.sparkContext.master):
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
        self.folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` below this folder and return the table read back."""
        path = f"{self.folder}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote and nothing reads any more."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(conf).delete(path, True)


def plain_spaces(text: Column) -> Column:
    """``text`` with every ASCII white-space character as a space and NULL as ''."""
    return F.translate(F.coalesce(text, F.lit("")), SPACES, " " * len(SPACES))


def words_of(text: str) -> list[str]:
    """Runs of characters other than spaces (see ``plain_spaces``)."""
    return [w for w in text.split(" ") if w]


def word_hashes(words: list[str]) -> np.ndarray:
    """64-bit hash per word, by Python's own string hash.

    It is the same on all executors only if they share PYTHONHASHSEED, which
    PySpark sets for its workers unless told otherwise.
    """
    if TaskContext.get() is not None and not os.environ.get("PYTHONHASHSEED", "random").isdigit():
        raise RuntimeError("PYTHONHASHSEED must be the same number on all executors")
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive hashes; none when there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = mixed(out * GOLDEN + hashes[k:k + n])
    return out


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by ``key`` so that no key is spread over two frames."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or keys[0] != held[-1][key].iloc[-1]):
            start = int(np.searchsorted(keys, held[-1][key].iloc[-1], side="right"))
            yield pd.concat([*held, batch[:start]], ignore_index=True)
            held, batch, cut = [], batch[start:], cut - start
        if cut > 0:
            yield batch[:cut].reset_index(drop=True)
            batch = batch[cut:]
        held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


def in_block_pairs(df: DataFrame, group: str, member: str, size: Column) -> DataFrame:
    """Deal each group of rows out so that every two of its rows meet in some task.

    A group is cut into blocks of about ``size`` rows' worth each (column
    ``n_blocks`` of the input gives their number) and each pair of blocks
    becomes one unit of work: ``unit`` names it, ``block`` is the row's own
    block, ``diagonal`` tells whether the unit pairs a block with itself. A
    group of one block stays whole; a hot group spreads over many tasks.
    """
    block = F.pmod(F.xxhash64(member), size).cast("int")
    df = df.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), (size - 1).cast("int"))))
    return (df.withColumn("unit", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))
            .withColumn("diagonal", F.col("block") == F.col("other")).drop("other"))


def forest(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Edges of a spanning forest of the graph on 0..n-1.

    ``near(i, others)`` tells which of ``others`` are linked to ``i``. Each node
    is compared only with nodes not yet reached, so a dense group costs about
    one comparison a node instead of one a pair.
    """
    left, a, b = np.arange(n), [], []
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            i = front.pop()
            hit = near(i, left)
            new = left[hit]
            if len(new):
                a.append(np.full(len(new), i))
                b.append(new)
                front.extend(new)
                left = left[~hit]
    none = np.empty(0, np.int64)
    return np.concatenate(a or [none]), np.concatenate(b or [none])


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node``, ``component`` (smallest node reachable) for edges in columns ``a`` and ``b``.

    Alternates two steps until nothing changes: every larger neighbour of a
    node moves to the node's smallest neighbour, then every node and its
    smaller neighbours move to the smallest of these. Both are a grouped
    minimum and a join, so a node with very many links is no single task's
    work; the number of rounds grows with the logarithm of the longest chain.
    """
    links = (edges.filter("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    links, seen, turn = scratch.store(links, f"{name}-0"), None, 0
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == seen or state[0] == 0:
            break
        seen, turn = state, turn + 1
        both = links.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
            links.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("m"))
        moved = (both.filter("other > node").join(least, "node")
                 .select(F.col("other").alias("hi"), F.least("m", "node").alias("lo")).distinct())
        lowest = moved.groupBy("hi").agg(F.min("lo").alias("m"))
        moved = (moved.join(lowest, "hi").select(F.explode(F.array(
            F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
            .select("e.*").filter("hi <> lo").distinct())
        links = scratch.store(moved, f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")
    return (links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .unionByName(links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()))
