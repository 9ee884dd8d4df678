"""Quality scores: a Gaussian kernel over document statistics, by random Fourier features.

A few statistics describe each text: lengths, repetition, symbols, case.
Random cosines of them stand in for a Gaussian kernel, so ridge regression needs
only sums that partitions add up by themselves, over every labelled document.
Isotonic regression on other labelled documents turns the raw scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from switchboard.llm.shared import Scratch
from switchboard.sources.tables import read_table

FOURIER, RIDGE, SEED = 160, 1.0, 11
#: Raw scores are grouped this finely before they are calibrated, so the table on the driver stays small.
GROUPS = 1000


def statistics(text: str, lines: int) -> list[float]:
    """What describes a text: size, words, repetition, symbols, case and layout."""
    words = text.split()
    n, chars = len(words) or 1, len(text) or 1
    letters = sum(map(len, (w for w in words if w.isalpha())))
    pairs = set(zip(words, words[1:]))
    upper = sum(w.isupper() and len(w) > 1 for w in words)
    last = [w[-1] for w in words]
    return [np.log1p(len(words)), np.log1p(chars), np.log1p(sum(map(len, words)) / n), len(set(words)) / n,
            len(pairs) / n, sum(a == b for a, b in zip(words, words[1:])) / n, letters / chars, upper / n,
            sum(w.istitle() for w in words) / n, sum(c in ".,;:?" for c in last) / n,
            sum(not (c.isalnum() or c in ".,;:?'\")") for c in last) / n, sum(not w[0].isalnum() for w in words) / n,
            sum(any(c.isdigit() for c in w) for w in words) / n, sum(map(text.count, "|{}<>=_\\")) / chars,
            text.count("!") / n, np.log1p(lines)]


N_STATISTICS = len(statistics("", 0))


@F.pandas_udf(ArrayType(DoubleType()))
def statistics_column(texts: pd.Series, lines: pd.Series) -> pd.Series:
    return pd.Series([statistics(text, n) for text, n in zip(texts, lines)], dtype=object)


class Kernel:
    """Scaled statistics and their random cosines."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        random = np.random.default_rng(SEED)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1)
        self.turn = random.normal(size=(len(mean), FOURIER)) / np.sqrt(len(mean))
        self.shift = random.uniform(0, 2 * np.pi, FOURIER)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        scaled = np.clip((x - self.mean) / self.spread, -6, 6)
        waves = np.sqrt(2 / FOURIER) * np.cos(scaled @ self.turn + self.shift)
        return np.hstack([waves, scaled / 10, np.ones((len(x), 1))])


def isotonic(score: np.ndarray, mean: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The closest values to ``mean`` that never fall as ``score`` (sorted) rises: neighbours that do are pooled."""
    pools: list[list[float]] = []
    for m, w in zip(mean, weight):
        pools.append([m, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            m, w, k = pools.pop()
            pools[-1] = [(pools[-1][0] * pools[-1][1] + m * w) / (pools[-1][1] + w), pools[-1][1] + w, pools[-1][2] + k]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def _sums(rows: DataFrame, of) -> np.ndarray:
    """Add up ``of(x, y)``, an array per batch, over a table with columns ``x`` and ``y``."""
    def add(batches):
        total = None
        for batch in batches:
            if len(batch):
                part = of(np.stack(batch["x"]), batch["y"].to_numpy(float)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"cell": np.arange(len(total)), "value": total})

    cells = rows.mapInPandas(add, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    return cells.sort_values("cell")["value"].to_numpy()


def fit_quality(rows: DataFrame):
    """Kernel, ridge weights and calibration (scores and probabilities) from ``id``, ``x`` and ``y``; None without rows."""
    fitted, other = (rows.filter(F.pmod(F.xxhash64("id"), F.lit(4)) != 3), rows.filter(F.pmod(F.xxhash64("id"), F.lit(4)) == 3))
    n = N_STATISTICS
    first = _sums(fitted.select("x", "y"), lambda x, y: np.r_[len(x), x.sum(axis=0), np.square(x).sum(axis=0)])
    if not len(first):
        return None
    mean = first[1:n + 1] / first[0]
    kernel = Kernel(mean, np.sqrt(np.maximum(0, first[n + 1:] / first[0] - mean ** 2)))
    size = n + FOURIER + 1

    def normal(x, y):
        waves = kernel(x)
        return np.hstack([waves.T @ waves, (waves.T @ y)[:, None]])

    sums = _sums(fitted.select("x", "y"), normal).reshape(size, size + 1)
    weights = np.linalg.solve(sums[:, :size] + RIDGE * np.eye(size), sums[:, size])

    def grouped(batches):
        for batch in batches:
            if len(batch):
                raw = kernel(np.stack(batch["x"])) @ weights
                yield pd.DataFrame({"score": np.round(np.clip(raw, -1, 2) * GROUPS) / GROUPS, "y": batch["y"].to_numpy(float)})

    known = (other.select("x", "y").mapInPandas(grouped, "score double, y double")
             .groupBy("score").agg(F.avg("y").alias("mean"), F.count("*").alias("n")).toPandas().sort_values("score"))
    score = known["score"].to_numpy()
    if len(score) < 2:
        return kernel, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return kernel, weights, score, isotonic(score, known["mean"].to_numpy(), known["n"].to_numpy())


def quality_scores(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """``id_col`` and ``score``, the probability that a text is of good quality, for every row of ``docs``.

    ``labelled`` holds ``id_col`` and ``label_col`` (0 or 1) of the documents to
    learn from; all of them are used but those with a NULL. NULL and empty
    texts are scored as texts without words. Without labels every score is
    0.5. Repeated rows are kept; other columns are not returned.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.length(text) - F.length(F.translate(text, "\n", ""))
    described = scratch.store(docs.select(F.col(id_col).alias("id"), statistics_column(text, lines).alias("x")), "statistics")
    labels = labelled.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("y")).filter("y is not null")
    model = fit_quality(scratch.store(described.join(labels, "id"), "labelled"))
    scratch.drop("labelled")
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            if shared.value is None or not len(rows):
                yield pd.Series(np.full(len(rows), 0.5))
                continue
            kernel, weights, known, probability = shared.value
            yield pd.Series(np.interp(kernel(np.stack(rows)) @ weights, known, probability))

    return described.select(F.col("id").alias(id_col), score("x").alias("score"))


def corpus_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is never learnt from, to measure the scores."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, root, "labels").filter(~held_out)
    scored = quality_scores(read_table(spark, root, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
