"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Every text becomes a set of word shingles and a signature of 128 minima. Bands
of the minima name candidate groups; the low four bits of each minimum, packed
into 64 bytes, estimate the similarity inside a group after correcting for
chance agreement. Groups that the estimate holds together are then compared
on their full sets, so no link rests on an estimate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from switchboard.llm.shared import (GOLDEN, Scratch, connected_components, forest, in_block_pairs, mixed,
                                    plain_spaces, whole_groups, window_hashes, word_hashes, words_of)
from switchboard.operators.joins import match_by_slot
from switchboard.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 75          # percent of the union that two linked sets share
MINIMA, BAND = 128, 4    # 32 bands: a pair at 0.75 shares none with probability 5e-6
BITS = 4
#: Five standard errors of the estimate (0.04 at 128 minima) below 0.75.
LOOSE = 0.55
BUCKET_BLOCK = 4096      # rows of a bucket compared in one unit
FACTORS = mixed(np.arange(1, MINIMA + 1, dtype=np.uint64) * GOLDEN) | np.uint64(1)
LOW = np.uint64(0x1111111111111111)
SKETCH = (StructType().add("n", "integer").add("digest", "binary").add("bands", ArrayType(LongType()))
          .add("bits", "binary"))


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles: the whole sequence when it is shorter."""
    hashes = word_hashes(words_of(text))
    return np.unique(window_hashes(hashes, min(SHINGLE, len(hashes)))) if len(hashes) else hashes


def minima(values: np.ndarray) -> np.ndarray:
    """Smallest value under each of the hash functions, in blocks of bounded memory."""
    best = np.full(MINIMA, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(values), 2048):
        block = ((values[at:at + 2048, None] * FACTORS) >> np.uint64(32)).astype(np.uint32)
        np.minimum(best, block.min(axis=0), out=best)
    return best


def packed(least: np.ndarray) -> bytes:
    """The low four bits of each minimum, two to a byte."""
    low = (least & np.uint32(15)).astype(np.uint8)
    return (low[::2] | low[1::2] << 4).tobytes()


def band_keys(least: np.ndarray) -> np.ndarray:
    rows = least.reshape(-1, BAND).astype(np.uint64)
    keys = np.arange(1, len(rows) + 1, dtype=np.uint64) * GOLDEN
    for k in range(BAND):
        keys = mixed(keys * GOLDEN + rows[:, k])
    return keys.view(np.int64)


def resemblance(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity estimated from packed bits, corrected for agreement by chance."""
    x = one ^ many
    x |= x >> np.uint64(2)
    x |= x >> np.uint64(1)
    equal = 1 - np.bitwise_count(x & LOW).sum(axis=-1) / MINIMA
    chance = 2.0 ** -BITS
    return (equal - chance) / (1 - chance)


@F.pandas_udf(SKETCH)
def sketch(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        values = shingles(text)
        if not len(values):
            rows.append((0, None, None, None))
            continue
        least = minima(values)
        digest = np.array([np.bitwise_xor.reduce(mixed(values + GOLDEN)), mixed(values ^ GOLDEN).sum()], np.uint64)
        rows.append((len(values), digest.tobytes(), band_keys(least), packed(least)))
    return pd.DataFrame(rows, columns=["n", "digest", "bands", "bits"])


@F.pandas_udf(BinaryType())
def shingle_bytes(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: shingles(text).tobytes())


def bucket_links(batches):
    """Per unit of a bucket: edges that hold together what resembles each other."""
    for frame in whole_groups(batches, "unit"):
        unit, ids = frame["unit"].to_numpy(), frame["id"].to_numpy()
        bits = np.frombuffer(b"".join(frame["bits"]), np.uint64).reshape(len(frame), -1)
        start = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
        first = np.repeat(start, np.diff(np.r_[start, len(unit)]))
        far = resemblance(bits[first], bits) < LOOSE
        mixed_groups = np.unique(first[far])
        plain = ~np.isin(first, mixed_groups) & (first != np.arange(len(unit)))
        a, b = [ids[first[plain]]], [ids[plain]]
        ends = dict(zip(start, np.r_[start[1:], len(unit)]))
        for s in mixed_groups:
            own, sigs = ids[s:ends[s]], bits[s:ends[s]]
            x, y = forest(len(own), lambda i, others: resemblance(sigs[i], sigs[others]) >= LOOSE)
            a.append(own[x])
            b.append(own[y])
        yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).drop_duplicates()


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets, by blocks of a membership matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    keep = times[column] > 1
    owner, column = owner[keep], (np.cumsum(times > 1) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out, width = np.zeros((len(sets), len(sets))), 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [at, at + width])
        member = np.zeros((len(sets), width), np.float32)
        member[owner[lo:hi], column[lo:hi] - at] = 1
        out += member @ member.T
    np.fill_diagonal(out, [len(s) for s in sets])
    return out


def confirmed_links(batches):
    """Per unit of a cluster: a spanning forest of the links that hold on full sets."""
    for frame in whole_groups(batches, "unit"):
        for _, rows in frame.groupby("unit", sort=False):
            if len(rows) < 2:
                continue
            ids, sets = rows["id"].to_numpy(), [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
            common, n = shared_counts(sets), np.array([len(s) for s in sets])
            linked = 100 * common >= SIMILARITY * (n[:, None] + n - common)
            x, y = forest(len(ids), lambda i, others: linked[i, others])
            if len(x):
                yield pd.DataFrame({"a": ids[x], "b": ids[y]})


def _plain(text: Column) -> Column:
    return F.translate(plain_spaces(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _classes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: ``id``, ``copy`` (a hash of its text), ``n``, ``component_id`` and ``kept``."""
    scratch = Scratch(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def hashed(rows: DataFrame) -> DataFrame:
        return rows.select("id", _plain(F.col("text")).alias("text")).withColumn("copy", F.xxhash64("text"))

    sketches = scratch.store(hashed(docs).select("id", "copy", sketch("text").alias("s")).select("id", "copy", "s.*"), "sketches")
    # Equal sets count once from here on: a group of copies costs one document, its first by id.
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "copy")).alias("first")
    sets = scratch.store(sketches.filter("n > 0").groupBy("digest").agg(first)
                         .select("digest", "first", F.monotonically_increasing_id().alias("node")), "sets")

    def of_first(rows: DataFrame, nodes: DataFrame) -> DataFrame:
        return rows.join(nodes, (F.col("copy") == F.col("first.copy")) & F.col("id").eqNullSafe(F.col("first.id")))

    own = sets.select("node", "first", F.col("digest").alias("own"))
    single = of_first(sketches, own).filter("digest = own").dropDuplicates(["node"])
    single = scratch.store(single.select(F.col("node").alias("id"), "bands", "bits"), "single")

    banded = single.select("id", F.explode("bands").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = (banded.join(sizes, "bucket").join(single.select("id", "bits"), "id")
               .withColumn("n_blocks", F.ceil(F.col("size") / BUCKET_BLOCK)))
    units = in_block_pairs(members, "bucket", "id", F.col("n_blocks")).select("unit", "id", "bits")
    loose = (units.repartition("unit").sortWithinPartitions("unit", "id")
             .mapInPandas(bucket_links, "a bigint, b bigint"))
    clusters = scratch.store(connected_components(loose, scratch, "loose"), "clusters")

    # A cluster's blocks grow with the square root of its size, so that units neither swell nor multiply too fast.
    sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    blocks = sizes.withColumn("n_blocks", F.ceil(F.col("size") / F.greatest(F.lit(128.0), 4 * F.sqrt("size"))))
    members = scratch.store(clusters.join(blocks, "component").join(sets, "node").select("node", "first", "component", "n_blocks"), "members")
    # Most texts are in no cluster and are left out before the join shuffles them.
    texts = hashed(match_by_slot(docs, members.select("first.id"), ["id"]))
    full = of_first(texts, members).select(F.col("node").alias("id"), "component", "n_blocks", shingle_bytes("text").alias("shingles"))
    units = in_block_pairs(full, "component", "id", F.col("n_blocks")).select("unit", "id", "shingles")
    links = (units.repartition("unit").sortWithinPartitions("unit", "id")
             .mapInPandas(confirmed_links, "a bigint, b bigint"))
    classes = sets.join(connected_components(links, scratch, "links"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = classes.groupBy("component").agg(F.min("first").alias("lowest"))
    classes = scratch.store(classes.join(lowest, "component").select(
        "digest", F.col("lowest.id").alias("component_id"), F.col("lowest.copy").alias("kept_copy")), "classes")
    linked = F.col("n") > 0
    component = F.when(linked, F.col("component_id")).otherwise(F.col("id"))
    return sketches.select("id", "copy", "n", "digest").join(classes, "digest", "left").select(
        "id", "copy", "n", component.alias("component_id"),
        (~linked | F.col("id").eqNullSafe(component) & (F.col("copy") == F.col("kept_copy"))).alias("kept"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked when they share at least 75% of the union of
    their sets of distinct five-word shingles (a shorter text is one shingle;
    A-Z are lower-cased); ``component_id`` is the smallest id reachable
    through links, and ``kept`` marks the row with that id.

    NULL, empty and blank texts have no shingles and are linked with nothing.
    Rows that repeat an id are judged each by its own text, and one text of a
    class is kept; rows equal in id and text are marked alike. A NULL id comes
    after all others. Other columns are ignored; an empty table gives an empty
    result.
    """
    return _classes(docs, id_col, text_col).select(
        F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"), "component_id", "kept")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near duplicates; its columns stay as they are.

    Every row is judged by its own text, also where an id repeats (see
    ``near_duplicate_classes``). Rows without words all stay.
    """
    scratch = Scratch(docs.sparkSession)
    marked = scratch.store(_classes(docs, id_col, text_col), "marked")
    dropped = scratch.store(marked.filter("not kept").select("id", "copy").distinct(), "dropped")

    def same(keys: DataFrame, how: str, rows: DataFrame) -> DataFrame:
        keys = keys.select(F.col("id").alias("__id"), F.col("copy").alias("__copy"))
        return rows.join(keys, F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(_plain(F.col(text_col))) == F.col("__copy")), how)

    # Only rows with the id of a dropped one are compared by text; the others are not shuffled.
    ids = dropped.select(F.col("id").alias(id_col))
    kept = match_by_slot(docs, ids, [id_col], "left_anti").unionByName(
        same(dropped, "left_anti", match_by_slot(docs, ids, [id_col])))
    # Rows equal in id and text are kept or dropped together; of the kept ones all but one go here.
    twice = marked.filter("kept and n > 0").groupBy("id", "copy").agg(F.count("*").alias("rows")).filter("rows > 1")
    if twice.isEmpty():
        return kept
    repeated = same(twice, "left_semi", kept).withColumn("__text", F.xxhash64(_plain(F.col(text_col))))
    return same(twice, "left_anti", kept).unionByName(repeated.dropDuplicates([id_col, "__text"]).drop("__text"))


def corpus_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table."""
    return near_duplicate_classes(read_table(spark, root, "documents"))
