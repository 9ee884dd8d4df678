"""Removal of word sequences that stand earlier in the corpus, by super-k-mers.

A window is ``WINDOW`` consecutive words. Each window belongs to its minimiser,
the smallest hash of a few consecutive words in it. Neighbouring windows mostly
share it, and such a run of windows travels as one string to the bucket of its
minimiser, where equal windows meet whatever document they come from. In the
bucket, runs in corpus order tell exactly which windows are the first of their
kind.

Word sequences that are frequent enough to overload a bucket are ranked last
as minimisers: a window picks one only if it holds nothing else. Of runs that
are equal as a whole, as in copied passages, only the first of each batch
travels with its words. Runs of neighbouring buckets share a compressed parcel.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from switchboard.llm.shared import Scratch, plain_spaces, whole_groups, window_hashes, word_hashes, words_of
from switchboard.sources.tables import read_table

WINDOW = 20
SEED = 3                 # words in a minimiser
LAST = np.int64(1) << np.int64(40)
#: Columns of numbers in a parcel, and texts that are handled and parcelled together.
KEYS = ("bucket", "doc", "tag", "start", "size")
TOGETHER = 1024
NO_ID = (1 << 63) - 1    # rows without an id come last in corpus order
KEPT = StructType().add("n_words", "long").add("n_removed", "long").add("kept", "string")


def runs(texts: list[list[str]], frequent: np.ndarray) -> pd.DataFrame:
    """Runs of windows that share a minimiser; ``frequent`` (sorted) ones are chosen last.

    ``bucket`` (the minimiser), ``text`` (its place in the list), ``start``
    (first window), ``size`` (windows) and ``again``: whether the minimiser
    occurs twice in the text, so that the run may repeat one of its own windows.
    The texts, of ``WINDOW`` words at least, are handled as one long sequence.
    """
    lengths = np.array([len(words) for words in texts])
    first = np.cumsum(lengths) - lengths
    # 32 bits name a bucket well enough: windows are compared by their words.
    seeds = (window_hashes(word_hashes(list(chain.from_iterable(texts))), SEED) >> np.uint64(32)).astype(np.int64)
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, seeds), len(frequent) - 1)
        seeds = np.where(frequent[place] == seeds, seeds | LAST, seeds)
    span, width, least = WINDOW - SEED + 1, 1, seeds
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    # Windows that lie within one text, and where their runs begin.
    windows = lengths - WINDOW + 1
    text = np.repeat(np.arange(len(texts)), windows)
    window = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    least = least[first[text] + window]
    start = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])])
    bucket, owner = least[start], text[start]
    place = np.sort(seeds * len(texts) + np.repeat(np.arange(len(texts)), lengths)[:len(seeds)])
    twice = place[1:][place[1:] == place[:-1]]
    key = bucket * len(texts) + owner
    at = np.minimum(np.searchsorted(twice, key), max(0, len(twice) - 1))
    return pd.DataFrame({"bucket": bucket, "text": owner, "start": window[start], "size": np.diff(np.r_[start, len(text)]),
                         "again": twice[at] == key if len(twice) else np.zeros(len(key), bool)})


def parcel(keys: np.ndarray, texts: list[str]) -> bytes:
    """Runs as compressed bytes: columns of numbers, then the words."""
    return zstandard.compress(len(keys).to_bytes(8, "little") + keys.T.tobytes() + "\n".join(texts).encode("utf-8", "surrogatepass"), 1)


def opened(data: bytes) -> tuple[np.ndarray, list[str]]:
    data = zstandard.decompress(data)
    n = int.from_bytes(data[:8], "little")
    end = 8 + n * 8 * len(KEYS)
    return np.frombuffer(data[8:end], np.int64).reshape(len(KEYS), n).T, data[end:].decode("utf-8", "surrogatepass").split("\n")


def frequent_minimisers(texts: DataFrame, most: float, scratch: Scratch) -> np.ndarray:
    """Minimisers of more than the share ``most`` of all runs.

    One that frequent has at least half that share in batches that hold most
    of its runs, so only locally frequent values leave their task.
    """
    def count(batches):
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                words = [w for w in map(words_of, batch["text"][at:at + TOGETHER]) if len(w) >= WINDOW]
                if words:
                    values, times = np.unique(runs(words, np.empty(0, np.int64))["bucket"], return_counts=True)
                    often = (times > 1) & (times >= most / 2 * times.sum())
                    yield pd.DataFrame({"value": np.r_[-1, values[often]], "n": np.r_[times.sum(), times[often]]})

    counts = texts.select("text").mapInPandas(count, "value bigint, n bigint").groupBy("value").agg(F.sum("n").alias("n"))
    counts = scratch.store(counts, "counts")
    total = counts.filter("value = -1").first()
    if total is None:
        return np.empty(0, np.int64)
    found = counts.filter((F.col("value") >= 0) & (F.col("n") >= most / 2 * total["n"])).toPandas()  # at most 2 / most rows
    return np.sort(found["value"].to_numpy(np.int64))


def repeated_windows(batches):
    """Per parcel group: spans of windows that stand earlier in the corpus."""
    for frame in whole_groups(batches, "target"):
        for _, rows in frame.groupby("target", sort=False):
            parts = [opened(data) for data in rows["parcel"]]
            keys, texts = np.concatenate([k for k, _ in parts]), [t for _, own in parts for t in own]
            bucket, doc, tag, start, size = keys.T
            copies = np.array([not t for t in texts])
            out = [pd.DataFrame({"doc": doc[copies], "tag": tag[copies], "span": start[copies] << 32 | (start + size)[copies]})]
            order = np.lexsort((start, tag, doc, bucket))
            order = order[~copies[order]]
            # The same run of the same document, from repeated rows, counts once.
            at = keys[order, :4]
            order = order[np.r_[True, (at[1:] != at[:-1]).any(axis=1)][:len(order)]]
            own = bucket[order]
            # A bucket of one run repeats nothing, unless its minimiser occurs twice in the document (negative size).
            alone = (np.r_[True, own[1:] != own[:-1]] & np.r_[own[1:] != own[:-1], True])[:len(own)]
            order = order[~alone | (size[order] < 0)]
            spans, seen, last = [], set(), None
            for k, b, first in zip(order.tolist(), bucket[order].tolist(), start[order].tolist()):
                if b != last:
                    seen, last = set(), b
                run = texts[k]
                at = np.cumsum([0, *(len(w) + 1 for w in run.split(" "))]).tolist()
                since = -1
                n = len(at) - WINDOW
                for w in range(n):
                    window = run[at[w]:at[w + WINDOW] - 1]
                    if window in seen:
                        if since < 0:
                            since = w
                    else:
                        seen.add(window)
                        if since >= 0:
                            spans.append((k, first + since << 32 | first + w))
                            since = -1
                if since >= 0:
                    spans.append((k, first + since << 32 | first + n))
            if spans:
                at, span = np.array(spans, np.int64).T
                out.append(pd.DataFrame({"doc": doc[at], "tag": tag[at], "span": span}))
            yield pd.concat(out)


@F.pandas_udf(KEPT)
def without_repeats(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
    rows = []
    for text, spans in zip(texts, repeats):
        words = words_of(text)
        n = len(words)
        repeated = np.zeros(max(0, n - WINDOW + 1), np.int64)
        for span in [] if spans is None else np.asarray(spans, np.int64).tolist():
            repeated[span >> 32:span & 0xFFFFFFFF] = 1
        if repeated.any():
            cover = np.zeros(n + 1, np.int64)
            cover[:len(repeated)] += repeated
            cover[WINDOW:WINDOW + len(repeated)] -= repeated
            keep = np.cumsum(cover[:n]) == 0
            words = [w for w, k in zip(words, keep.tolist()) if k]
        rows.append((n, n - len(words), " ".join(words)))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by spaces).

    A word goes when a window of 20 words that covers it also starts earlier in
    the corpus: in a document with a smaller id, or earlier in the same one.
    Windows are judged on the texts as given.

    NULL, empty and blank texts have no words; texts of fewer than 20 words are
    kept whole. Rows that repeat both id and text count as one document and
    get the same result; rows that repeat only the id are documents of their
    own, and documents without an id come last. Other columns are ignored; an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    text = plain_spaces(F.col(text_col))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"),
                        F.shiftrightunsigned(F.xxhash64(text), 32).alias("tag"), text.alias("text"))
    share = 1 / (4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    frequent = spark.sparkContext.broadcast(frequent_minimisers(texts, share, scratch))

    n_targets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches):
        for batch in batches:
            batch = batch.sort_values(["doc", "tag"]).drop_duplicates(["doc", "tag"])
            for at in range(0, len(batch), TOGETHER):
                part = batch[at:at + TOGETHER]
                words = list(map(words_of, part["text"]))
                long = np.array([len(w) >= WINDOW for w in words])
                words = [w for w in words if len(w) >= WINDOW]
                if words:
                    found = runs(words, frequent.value)
                    bucket, text, start, size = (found[c].to_numpy() for c in ("bucket", "text", "start", "size"))
                    doc, tag = part["doc"].to_numpy()[long][text], part["tag"].to_numpy()[long][text]
                    yield parcels(np.stack([bucket, doc, tag, start, np.where(found["again"], -size, size)], axis=1), [
                        " ".join(words[t][a:b]) for t, a, b in zip(text.tolist(), start.tolist(), (start + size + WINDOW - 1).tolist())])

    def parcels(keys, texts):
        seen: set[str] = set()
        for k, text in enumerate(texts):  # in corpus order, so later equals repeat the first
            if text in seen:
                texts[k] = ""
                keys[k, 4] = abs(keys[k, 4])
            else:
                seen.add(text)
        target = keys[:, 0] % n_targets
        order = np.argsort(target, kind="stable")
        cuts = np.flatnonzero(np.diff(target[order])) + 1
        groups = np.split(order, cuts)
        return pd.DataFrame({"target": [int(target[g[0]]) for g in groups],
                             "parcel": [parcel(keys[g], [texts[k] for k in g]) for g in groups]})

    repeats = (texts.select("doc", "tag", "text").mapInPandas(cut, "target int, parcel binary")
               .repartition("target").sortWithinPartitions("target")
               .mapInPandas(repeated_windows, "doc bigint, tag bigint, span bigint"))
    repeats = scratch.store(repeats, "repeats").groupBy("doc", "tag").agg(F.collect_list("span").alias("spans"))
    return (texts.join(repeats, ["doc", "tag"], "left").select("id", without_repeats("text", "spans").alias("r"))
            .select(F.col("id").alias(id_col), "r.*"))


def corpus_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once repeated passages are gone, as a digest."""
    return without_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
