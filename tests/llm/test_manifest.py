"""The manifest against a plain recursive tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from switchboard.llm import manifest
from switchboard.llm.manifest import corpus_manifest, folded, merkle_proofs, proof_digest, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes, arity):
    """Root of a list of digests, and for each of them what stands beside it on the way up."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(own):
            start = at // arity * arity
            paths[leaf].append(("".join(nodes[start:at]), "".join(nodes[at + 1:start + arity])))
        nodes = [sha("".join(nodes[k:k + arity])) for k in range(0, len(nodes), arity)]
        own = [at // arity for at in own]
    return nodes[0], paths


@pytest.mark.parametrize("arity,levels", [(2, 2), (2, 8), (3, 2)])
def test_proofs_match_a_plain_tree(spark, monkeypatch, arity, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    groups = ["a"] * 21 + ["b"] + [None] * 6 + [""] * 2 + ["é"] * 9
    rows = [(k * 7 % 40, g, None if k % 5 == 0 else k, "clash") for k, g in enumerate(groups)]
    rows += [rows[3], rows[3], (None, "a", 1, None)]  # repeated rows and a row without an id
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, value int, root string")
    got = merkle_proofs(docs, row_digest(F.col("doc_id"), F.col("value")), F.col("lang"), F.col("doc_id"), arity)
    got = got.withColumn("back", folded(F.col("leaf"), F.col("path"))).withColumn("sum", proof_digest(F.col("path"))).collect()

    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v))}:{v}" for v in (row[0], row[2])))

    names = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    parts = {g: sorted((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[1] == g) for g in names}
    trees = {g: tree([d for *_, d in parts[g]], arity) for g in names}
    root, above = tree([trees[g][0] for g in names], arity)
    want = sorted((str(g), d, trees[g][0], root, sha("".join(a + b for a, b in path + higher)), root)
                  for g, higher in zip(names, above) for (*_, d), path in zip(parts[g], trees[g][1]))
    assert sorted((str(r.lang), r.leaf, r.subroot, r.root, r.sum, r.back) for r in got) == want


def test_tampered_rows_are_found(spark, scratch_dir):
    rows = [(k, f"text {k}", "en" if k % 3 else None, "web", None if k == 7 else k) for k in range(60)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{scratch_dir}/documents.parquet")
    import zlib
    tampered = {k for k in range(60) if zlib.crc32(str(k).encode()) % 7 == 0} - {7}
    got = corpus_manifest(spark, scratch_dir).collect()
    assert tampered and {r.doc_id for r in got if not r.verified} == tampered
    assert all((r.folded_root == r.root) == r.verified for r in got) and len({r.root for r in got}) == 1


def test_empty_and_single_tables(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id bigint, lang string")
    digest, order = row_digest(F.col("doc_id")), (F.col("lang"), F.col("doc_id"))
    one = merkle_proofs(docs, digest, *order).first()
    assert one.leaf == one.subroot == one.root == sha("1:1") and one.path == []
    assert merkle_proofs(docs.limit(0), digest, *order).count() == 0
