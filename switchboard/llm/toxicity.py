"""Toxicity scores: logistic regression over hashed word n-grams, fitted by FTRL-proximal.

Every weight has a learning rate of its own that falls with the gradients it
has seen, and weights whose evidence stays small are exactly zero. What is left
is a short list of weights, small enough to send to every executor.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from switchboard.llm.shared import GOLDEN, Scratch, mixed, word_hashes
from switchboard.sources.tables import read_table

BUCKETS_LOG = 20
#: Most labelled texts that a model is fitted on; more are thinned out evenly by hash.
FITTED_ON = 20_000
#: A strong L1 keeps n-grams of single texts out, which would otherwise take up the fit before rarer languages are learnt.
ALPHA, BETA, L1, L2, PASSES = 3.0, 1.0, 6.0, 0.1, 3
WORD = re.compile(r"\w+")


def word_features(text: str) -> np.ndarray:
    """Distinct buckets of a text's words, word pairs and pairs with one word between."""
    h = word_hashes(WORD.findall(text.lower()))
    parts = [mixed(h)]
    if len(h) > 1:
        parts.append(mixed(h[:-1] * GOLDEN + h[1:]))
    if len(h) > 2:
        parts.append(mixed((h[:-2] ^ GOLDEN) * GOLDEN + h[2:]))
    return np.unique(np.concatenate(parts) >> np.uint64(64 - BUCKETS_LOG)).astype(np.int32)


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> tuple[np.ndarray, np.ndarray, float]:
    """Buckets with a weight, their weights, and the intercept."""
    size = 1 << BUCKETS_LOG
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at):
        own = z[at]
        return np.where(np.abs(own) <= L1, 0, (np.sign(own) * L1 - own) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    order = np.random.default_rng(seed)
    for _ in range(PASSES):
        for k in order.permutation(len(rows)):
            at = np.append(rows[k], size)  # the last place is the intercept
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            seen = n[at]
            z[at] += gradient - (np.sqrt(seen + gradient ** 2) - np.sqrt(seen)) / ALPHA * w
            n[at] = seen + gradient ** 2
    w = weights(np.arange(size + 1))
    some = np.flatnonzero(w[:-1])
    return some, w[some], float(w[-1])


@F.pandas_udf(ArrayType(IntegerType()))
def feature_column(texts: pd.Series) -> pd.Series:
    return texts.map(word_features)


def fit_toxicity(labelled: DataFrame, docs: DataFrame, scratch: Scratch, most: int = FITTED_ON) -> tuple:
    """Fit on at most ``most`` rows of ``labelled`` (``id``, ``label``) and the texts of ``docs`` (``id``, ``text``).

    The features are made where the texts lie. One task then streams over the
    bounded sample, as the method is sequential, and returns the weights.
    """
    chosen = labelled.filter("id is not null and label is not null").orderBy(F.xxhash64("id"), "id", "label").limit(most)
    sample = docs.join(F.broadcast(chosen), "id").select("id", "label", feature_column(F.coalesce("text", F.lit(""))).alias("x"))
    sample = scratch.store(sample, "sample")

    def fit(batches):
        rows = pd.concat([pd.DataFrame({"id": [], "label": [], "x": []}), *batches]).sort_values(["id", "label"])
        at, w, intercept = fit_ftrl([np.asarray(x, np.int64) for x in rows["x"]], rows["label"].to_numpy(float))
        yield pd.DataFrame({"bucket": np.r_[-1, at], "weight": np.r_[intercept, w]})

    fitted = sample.coalesce(1).mapInPandas(fit, "bucket long, weight double").toPandas()
    scratch.drop("sample")
    return fitted["bucket"].to_numpy()[1:], fitted["weight"].to_numpy()[1:], float(fitted["weight"].iloc[0] if len(fitted) else 0)


def toxicity_scores(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", most: int = FITTED_ON) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic.

    ``labelled`` holds ``id_col`` and ``label_col`` (0 or 1) of the documents to
    learn from; rows with a NULL in either are left out. NULL and empty texts
    get the score of a text without any known word. Without labels every score
    is 0.5. Every row is kept; a column named ``score`` is replaced.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labels = labelled.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    at, weight, intercept = fit_toxicity(labels, texts, Scratch(spark), most)
    shared = spark.sparkContext.broadcast((at, weight, intercept))

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        at, weight, intercept = shared.value
        every = np.zeros(1 << BUCKETS_LOG)
        every[at] = weight
        for texts in batches:
            total = np.array([every[word_features(text)].sum() for text in texts]) + intercept
            yield pd.Series(1 / (1 + np.exp(-np.clip(total, -500, 500))), dtype=float)

    return docs.withColumn("score", score(F.coalesce(F.col(text_col), F.lit(""))))


def corpus_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is never learnt from, to measure the scores."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, root, "labels").filter(~held_out)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return toxicity_scores(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
