"""Language of a text by Bayesian evidence: its letters, the declared language and where it comes from.

Each source of evidence is weak by itself. Short texts say little, declared
languages are often a template's default, and hosts carry several languages.
Their likelihoods multiply. How far a declaration or a host can be trusted is
itself learnt from the corpus, by counting what the texts found there look
like; a host with few texts leans on its address suffix, and a rare suffix on
the whole corpus.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from switchboard.llm.shared import GOLDEN, Scratch, mixed
from switchboard.sources.tables import read_table

GRAMS = 1 << 15
#: About so many labelled texts of each language are learnt from at most; more are thinned out evenly by hash.
FITTED_ON = 20_000
#: A text counts as so many independent letter groups at most, as neighbouring groups repeat each other.
TRUSTED_GRAMS = 200
UNKNOWN = "und"
#: Texts that a host's or suffix's own counts must outweigh.
PRIOR_WEIGHT = 20.0
BLOCK_CHARS = 1 << 20
HIDDEN = re.compile(r"<(script|style)\b|<!--", re.I)
ENDS = {"script": re.compile(r"</script\s*>", re.I), "style": re.compile(r"</style\s*>", re.I), None: re.compile("-->")}


def letter_groups(text: str):
    """Buckets of every three neighbouring characters, in blocks; runs of non-letters count as one space."""
    for at in range(0, len(text), BLOCK_CHARS):
        codes = np.frombuffer(f" {text[at:at + BLOCK_CHARS].lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        letter = (codes > 127) | ((codes >= 97) & (codes <= 122))
        codes = np.where(letter, codes, 32)
        codes = codes[letter | np.r_[True, letter[:-1]]]
        if len(codes) > 2:
            yield (mixed((codes[:-2] << np.uint64(42)) + (codes[1:-1] << np.uint64(21)) + codes[2:]) % np.uint64(GRAMS)).astype(np.int64)


class Letters:
    """Log-likelihood per letter group of each language, and of none of them."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = [*sorted(counts), UNKNOWN]
        rows = [counts[name] + 0.1 for name in sorted(counts)]
        self.table = np.log(np.stack([row / row.sum() for row in rows] + [np.full(GRAMS, 1 / GRAMS)]))

    def evidence(self, text: str) -> np.ndarray:
        """Log-likelihoods of a text; all zero when it has no letters."""
        total, n = np.zeros(len(self.languages)), 0
        for grams in letter_groups(text):
            total += self.table[:, grams].sum(axis=1)
            n += len(grams)
        return total * min(1, TRUSTED_GRAMS / max(n, 1))


def fit_letters(labelled: DataFrame, id_col: str, text_col: str, label_col: str, most: int = FITTED_ON) -> Letters:
    """Count letter groups by language over about ``most`` labelled texts of each; partitions add up their own.

    A language with fewer texts is learnt from all of them, however large the table is.
    """
    known = (labelled.select(F.col(id_col).alias("id"), F.lower(F.trim(F.col(label_col))).alias("language"), F.col(text_col).alias("text"))
             .filter("language <> '' and text <> ''"))
    shares = known.groupBy("language").agg((F.lit(most) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) / (1 << 30)
    texts = known.join(F.broadcast(shares), "language").filter(place < F.col("share"))

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch["language"], batch["text"]):
                own = counts.setdefault(language, np.zeros(GRAMS, np.int64))
                for grams in letter_groups(text):
                    own += np.bincount(grams, minlength=GRAMS)
        for language, own in counts.items():
            some = np.flatnonzero(own)
            yield pd.DataFrame({"language": language, "gram": some, "n": own[some]})

    rows = (texts.select("language", "text").mapInPandas(count, "language string, gram int, n bigint")
            .groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas())
    return Letters({language: np.bincount(own["gram"], own["n"], GRAMS) for language, own in rows.groupby("language")})


def identify_languages(docs: DataFrame, letters: Letters, text: Column, declared: Column, host: Column,
                       suffix: Column, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (its columns ``keep``, or all) with ``language`` and ``probability``.

    ``declared`` is the language a document claims, ``host`` where it comes
    from and ``suffix`` the wider group of the host; any of them may be NULL,
    which is a value like others with its own statistics. ``und`` means that
    the letters fit no known language. A text without letters is judged by the
    other evidence. Every row is kept, repeated ones too; columns of these two
    names are replaced, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    scratch, languages = Scratch(spark), letters.languages
    shared = spark.sparkContext.broadcast(letters)

    @F.pandas_udf(ArrayType(DoubleType()))
    def evidence(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.evidence)

    listed = F.array(*map(F.lit, languages))
    seen = docs.select(F.struct(*(docs[c] for c in keep or docs.columns)).alias("row"), F.coalesce(F.lower(declared), F.lit("")).alias("declared"),
                       F.coalesce(F.lower(host), F.lit("")).alias("host"), F.coalesce(F.lower(suffix), F.lit("")).alias("suffix"),
                       evidence(F.coalesce(text, F.lit(""))).alias("letters"))
    seen = scratch.store(seen, "evidence")

    # What the texts look like at first sight, by declaration, suffix and host. Texts without letters say nothing.
    looks = F.array_position("letters", F.array_max("letters")).cast("int") - 1
    counts = scratch.store(seen.filter(F.exists("letters", lambda v: v != 0)).groupBy("declared", "suffix", "host", looks.alias("look"))
                           .agg(F.count("*").alias("n")), "counts")

    def tally(*keys: str) -> DataFrame:
        """One row per key with the counts of each language."""
        by = counts.groupBy(*keys) if keys else counts.groupBy()
        return by.agg(F.array(*(F.coalesce(F.sum(F.when(F.col("look") == k, F.col("n"))), F.lit(0)).cast("double")
                                for k in range(len(languages)))).alias("own"))

    def smoothed(own: Column, wider: Column) -> Column:
        total = F.aggregate(own, F.lit(0.0), lambda a, v: a + v)
        return F.zip_with(own, wider, lambda n, p: (n + PRIOR_WEIGHT * p) / (total + PRIOR_WEIGHT))

    whole = np.array(tally().first()["own"]) + 1
    whole = whole / whole.sum()
    everywhere = F.array(*map(F.lit, whole.tolist()))
    suffixes = tally("suffix").select("suffix", smoothed(F.col("own"), everywhere).alias("wider"))
    hosts = scratch.store(tally("suffix", "host").join(suffixes, "suffix")
                          .select("suffix", "host", smoothed(F.col("own"), F.col("wider")).alias("prior")), "hosts")
    suffixes = scratch.store(suffixes, "suffixes")
    # How often texts of a language carry a declaration.
    each = F.array(*map(F.lit, (whole * 0 + np.array(tally().first()["own"]) + 2 * PRIOR_WEIGHT).tolist()))
    claims = scratch.store(tally("declared").select("declared", F.zip_with(
        "own", each, lambda n, total: (n + 1) / total).alias("claim")), "claims")

    flat = F.array_repeat(F.lit(1.0), len(languages))
    joined = seen.join(hosts, ["suffix", "host"], "left").join(suffixes, "suffix", "left").join(claims, "declared", "left")
    logs = F.zip_with(F.zip_with("letters", F.coalesce("prior", "wider", everywhere), lambda a, p: a + F.log(p)),
                      F.coalesce("claim", flat), lambda a, p: a + F.log(p))
    weights = joined.select("row", logs.alias("logs")).select("row", "logs", F.array_max("logs").alias("top"))
    total = F.aggregate("logs", F.lit(0.0), lambda a, v: a + F.exp(v - F.col("top")))
    return (weights.select("row", listed[F.array_position("logs", F.col("top")).cast("int") - 1].alias("_language"),
                           (1 / total).alias("_probability"))
            .select("row.*", "_language", "_probability")
            .drop("language", "probability").withColumnsRenamed({"_language": "language", "_probability": "probability"}))


def in_known_languages(docs: DataFrame) -> DataFrame:
    """Documents (``doc_id``, ``text``, ``lang``, ``source``, ...) without those whose text fits no known language.

    The letter statistics come from the table's own ``lang``; ``source`` stands
    for the host. The columns stay as they are. A text with a wrong label
    teaches that language its letters: a few among many do not matter, but in a
    table of some dozen texts one can be enough to keep its like.
    """
    letters = fit_letters(docs, "doc_id", "text", "lang")
    found = identify_languages(docs, letters, F.col("text"), F.col("lang"), F.col("source"), F.lit(None).cast("string"))
    return found.filter(F.col("language") != UNKNOWN).select(*docs.columns)


@F.pandas_udf(StringType())
def visible_text(pages: pd.Series) -> pd.Series:
    """Text of web pages without tags, scripts, styles and comments."""
    return pages.map(without_tags)


def without_tags(page: str) -> str:
    """``page`` with a space for every tag, script, style and comment.

    The scan only moves forward: an end that is missing once is not searched for
    again, and what opened it counts as a plain tag.
    """
    out, at, missing = [], 0, set()
    while (start := page.find("<", at)) >= 0:
        hidden, end = HIDDEN.match(page, start), None
        name = hidden[1] and hidden[1].lower() if hidden else None
        if hidden and name not in missing:
            end = ENDS[name].search(page, hidden.end())
            if not end:
                missing.add(name)
        close = end.end() if end else page.find(">", start) + 1
        if not close:
            break
        out += [page[at:start], " "]
        at = close
    return "".join([*out, page[at:]])


def corpus_page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page, with letter statistics learnt from the labelled documents."""
    letters = fit_letters(read_table(spark, root, "documents"), "doc_id", "text", "lang")
    host = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    claim = F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)
    pages = read_table(spark, root, "pages").select("page_id", "html", host.alias("host"), claim.alias("declared"))
    return identify_languages(pages, letters, visible_text(F.coalesce("html", F.lit(""))), F.col("declared"), F.col("host"),
                              F.regexp_extract("host", r"([^.]+)$", 1), keep=["page_id", "host", "declared"])
