"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Every row has a digest. Within a group, runs of consecutive digests are hashed
together, level by level, until one is left; the digests of the groups are
hashed the same way into the root. A row's proof lists what stands beside it
on the way up, so a changed row is found without reading any other.

The rows stay where they are while the levels are computed: a node lives in
the row of its first leaf, and windows reach its neighbours by fixed offsets.
Rows are dealt out in stretches of ``arity ** LEVELS`` positions, so that a
group of any size spreads over many tasks; a stretch leaves one node to the
next, far smaller, table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.llm.shared import Scratch
from switchboard.sources.tables import read_table

#: Levels computed in one stretch of rows.
LEVELS = 8
STEP = "struct<before:string,after:string>"


def row_digest(*columns: Column) -> Column:
    """Lower-case hex sha256 of the values: '-' for NULL, else the UTF-8 byte count, ':' and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _placed(rows: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``rows`` with ``pos``, the place in their ``tree`` in the order of ``sort``, and ``n``, the size of the tree.

    A range-partitioned sort is stored with row numbers per partition; the rows
    that stand before a partition's own then come from counts alone.
    """
    ordered = (scratch.store(rows, f"{name}-rows").repartitionByRange("tree", "sort", "digest")
               .sortWithinPartitions("tree", "sort", "digest")
               .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")))
    ordered = scratch.store(ordered, f"{name}-ordered")
    scratch.drop(f"{name}-rows")
    counts = ordered.groupBy("tree", "part").agg(F.count("*").alias("own"), F.min("place").alias("first"))
    # One row per tree and partition; read back, so that Spark knows how small it is.
    parts = scratch.store(counts.select(
        "tree", "part", F.sum("own").over(Window.partitionBy("tree")).alias("n"),
        (F.sum("own").over(Window.partitionBy("tree").orderBy("part")) - F.col("own") - F.col("first")).alias("shift")),
        f"{name}-parts")
    return ordered.join(parts, ["tree", "part"]).withColumn("pos", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def _climbed(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with ``path`` (what stands beside them on each level) and ``top`` (in a stretch's first row: its node)."""
    stretch = Window.partitionBy("tree", "stretch").orderBy("pos")
    steps = []
    df = nodes.withColumn("stretch", F.floor(F.col("pos") / arity ** LEVELS)).withColumn("top", F.col("digest"))
    for level in range(LEVELS):
        width = arity ** level
        slot = F.floor(F.col("pos") / width) % arity
        is_node = F.col("pos") % width == 0
        near = {k: (F.lag if k < 0 else F.lead)("top", abs(k) * width).over(stretch) for k in range(1 - arity, arity) if k}
        df = df.select("*", *(c.alias(f"near{k}") for k, c in near.items()))
        before = F.concat(*(F.when(slot >= -k, F.col(f"near{k}")).otherwise("") for k in near if k < 0))
        # Past the end of a shorter last run there is no row, hence nothing to add.
        after = F.concat(*(F.coalesce(F.when(slot < arity - k, F.col(f"near{k}")), F.lit("")) for k in near if k > 0))
        df = (df.withColumn(f"step{level}", F.when(is_node & (F.col("n") > width), F.struct(before.alias("before"), after.alias("after"))))
              .drop(*(f"near{k}" for k in near)))
        # The first child hashes the run into its parent; a tree's last node is not hashed again.
        df = df.withColumn("top", F.when(F.col("pos") % (width * arity) == 0, F.coalesce(
            F.sha2(F.concat("top", F.col(f"step{level}.after")), 256), F.col("top"))))
        steps.append(F.last(f"step{level}", ignorenulls=True).over(stretch.rowsBetween(Window.unboundedPreceding, 0)))
    path = F.array(*(F.col(f"s{level}") for level in range(LEVELS)))
    return (df.select(*nodes.columns, "stretch", "top", *(s.alias(f"s{level}") for level, s in enumerate(steps)))
            .withColumn("path", F.filter(path, lambda s: s.isNotNull())).drop(*(f"s{level}" for level in range(LEVELS))))


def _proved(nodes: DataFrame, arity: int, scratch: Scratch, name: str) -> DataFrame:
    """``nodes`` (``tree``, ``pos``, ``n``, ``digest``) with their ``path`` up to ``top``, the digest of their tree."""
    low = scratch.store(_climbed(nodes, arity), name)
    heads = low.filter(F.col("pos") % arity ** LEVELS == 0).select(
        "tree", F.col("stretch").alias("pos"), F.ceil(F.col("n") / arity ** LEVELS).alias("n"), F.col("top").alias("digest"))
    if heads.filter("n > 1").isEmpty():
        high = heads.select("tree", "pos", F.array().cast(f"array<{STEP}>").alias("path"), F.col("digest").alias("top"))
    else:
        high = _proved(heads, arity, scratch, f"{name}-up")
    high = high.select("tree", F.col("pos").alias("stretch"), F.col("path").alias("higher"), F.col("top").alias("summit"))
    return (low.join(high, ["tree", "stretch"]).withColumn("path", F.concat("path", "higher"))
            .withColumn("top", F.col("summit")).drop("stretch", "higher", "summit"))


def merkle_proofs(rows: DataFrame, digest: Column, group: Column, order: Column, arity: int = 2) -> DataFrame:
    """``rows`` with ``leaf``, ``subroot``, ``root`` and ``path``.

    ``digest`` is the digest of a row (see ``row_digest``). In each ``group`` the
    leaves ascend by ``order``, equal ones by their digest. While a group has
    several nodes, every ``arity`` consecutive ones are hashed into one (the last
    run may be shorter); the groups' last nodes, ordered by group, give ``root``
    in the same way. ``path`` holds, from leaf to root, what stands before and
    after the row's node in its run.

    NULL groups and NULL order values come first and count like any other.
    Repeated rows are leaves of their own. Columns of these four names are
    replaced; an empty table gives an empty result.
    """
    scratch = Scratch(rows.sparkSession)
    own = [c for c in rows.columns if c not in ("leaf", "subroot", "root", "path")]
    # The marked form keeps a NULL group apart from an empty name, and first.
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("")).alias("tree"),
                         order.alias("sort"), digest.alias("digest"), F.struct(*own).alias("row"))
    proved = _proved(_placed(leaves, scratch, "leaves"), arity, scratch, "tree")
    trees = proved.filter("pos = 0").select(F.lit("").alias("tree"), F.col("tree").alias("sort"), F.col("top").alias("digest"))
    roots = _proved(_placed(trees, scratch, "groups"), arity, scratch, "root").select(
        F.col("sort").alias("tree"), F.col("path").alias("higher"), F.col("top").alias("root"))
    return proved.join(roots, "tree").select("row.*", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
                                             F.concat("path", "higher").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``; it equals the manifest's root only for an unchanged row."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """Digest of all that ``path`` holds, from leaf to root and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def corpus_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of the ``documents`` table, with the check that finds rows tampered with.

    One document in seven, by a hash of its id, is checked with a character
    count that is one too high, and must not lead to the root.
    """
    docs = read_table(spark, root, "documents")

    def digest(n_chars: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    leaves = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("own"), F.when(
        F.crc32(F.col("doc_id").cast("string")) % 7 == 0, digest(F.col("n_chars") + 1)).alias("tampered"))
    proved = merkle_proofs(leaves, F.col("own"), F.col("lang"), F.col("doc_id"))
    return (proved.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                          folded(F.coalesce("tampered", "leaf"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
