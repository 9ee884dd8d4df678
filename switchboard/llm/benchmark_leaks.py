"""Benchmark items inside documents, found through exact pieces and confirmed by edit distance.

An item may be changed by a few edits. Cut into one piece more than edits are
allowed, at least one piece must still stand unchanged in the document
(the pigeonhole principle). One automaton finds all pieces of all items in one
pass over a text; each hit fixes where the item would lie, and Myers'
bit-parallel search counts the edits there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from switchboard.llm.shared import bound_batches
from switchboard.sources.tables import read_table

#: One edit is allowed per so many characters of an item.
CHARS_PER_EDIT = 16
#: Items that are shorter by both measures are phrases that any text may hold.
LEAST_WORDS, LEAST_CHARS = 5, 30
#: Letters of scripts written without spaces; each says about as much as three others.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: Items are searched for in blocks of this many characters, the bound of what is broadcast.
BLOCK_CHARS = 4_000_000
NO_WORD = re.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    """Lower-case words joined by single spaces: case, punctuation and line breaks do not count."""
    return NO_WORD.sub(" ", (text or "").lower()).strip()


def is_phrase(text: str) -> bool:
    """Whether a plain text is too short to tell a leak from common wording."""
    return text.count(" ") + 1 < LEAST_WORDS and len(text) + 2 * len(UNSPACED.findall(text)) < LEAST_CHARS


def fewest_edits(pattern_bits: dict[str, int], size: int, text: str, most: int) -> int | None:
    """Edits between the pattern and the closest stretch of ``text``; None above ``most`` (Myers 1999)."""
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score, best = full, 0, size, size
    for c in text:
        equal = pattern_bits.get(c, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(horizontal | plus) & full, plus & horizontal
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            if score < best:
                best = score
                if not best:
                    break
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(vertical | up) & full, up & vertical
    return best if best <= most else None


class Leaks:
    """Finds a block of benchmark items in texts; phrases only if asked to, and then only word for word."""

    def __init__(self, items: list[tuple[str | None, str]], phrases: bool = False):
        self.items, pieces = [], {}
        for item, text in items:
            if not text or is_phrase(text) and not phrases:
                continue
            edits = 0 if is_phrase(text) else len(text) // CHARS_PER_EDIT
            text = f" {text} " if is_phrase(text) else text
            cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((len(self.items), a))
            bits: dict[str, int] = {}
            for k, c in enumerate(text):
                bits[c] = bits.get(c, 0) | 1 << k
            self.items.append((item, len(text), edits, bits))
        self.names = [item for item, *_ in self.items]
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        if pieces:
            self.pieces.make_automaton()

    def search(self, text: str) -> dict[int, int]:
        """Fewest edits of each item (by its place in ``names``) that the text holds."""
        text, found, tried = f" {plain(text)} ", {}, set()
        for end, (size, places) in self.pieces.iter(text) if self.items else ():
            for k, offset in places:
                _, length, edits, bits = self.items[k]
                start = end + 1 - size - offset
                # Hits of one stretch share a window; it is wide enough for all of them.
                step = start // (edits + 1)
                if found.get(k) == 0 or (k, step) in tried:
                    continue
                tried.add((k, step))
                a = step * (edits + 1) - edits
                n = fewest_edits(bits, length, text[max(0, a):max(0, a + length + 3 * edits + 1)], edits)
                if n is not None:
                    found[k] = min(n, found.get(k, n))
        return found


def _blocks(benchmark: DataFrame, item_col: str, text_col: str):
    """Broadcast lists of items, each within the bound (one longer item makes a block of its own)."""
    spark = benchmark.sparkSession
    bound_batches(spark)
    items = (benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
             .filter("text is not null").distinct())
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-total // BLOCK_CHARS) or 1
    for k in range(n):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(n)) == k).collect()
        yield spark.sparkContext.broadcast([(r["item"], plain(r["text"])) for r in rows])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", phrases: bool = False) -> DataFrame:
    """``id_col``, ``item_col`` and ``edits`` for each document and benchmark item that it holds.

    An item counts as held when some stretch of the document differs from it by
    at most one edit per 16 characters, once both are lower-cased and reduced to
    words. Items of fewer than five words and 30 characters (ten in scripts
    without spaces) are phrases that any text may hold: they are left out, or with
    ``phrases`` searched for word for word. NULL and empty texts on either side
    hold nothing. Ids may be of any simple type. Rows that repeat an id or have none
    are searched for and reported each on its own, equal benchmark rows once; other
    columns are ignored; empty tables give an empty result.
    """
    found = None
    for items in _blocks(benchmark, item_col, item_text_col):
        def search(batches, items=items):
            leaks = Leaks(items.value, phrases)
            for batch in batches:
                rows = [(doc, leaks.names[k], edits) for doc, text in zip(batch["doc"], batch["text"]) if text
                        for k, edits in leaks.search(text).items()]
                yield pd.DataFrame(rows, columns=["doc", "item", "edits"])

        texts = docs.select(F.col(id_col).cast("string").alias("doc"), F.col(text_col).alias("text"))
        some = texts.mapInPandas(search, "doc string, item string, edits int")
        found = some if found is None else found.unionByName(some)
    return found.select(F.col("doc").cast(docs.schema[id_col].dataType).alias(id_col),
                        F.col("item").cast(benchmark.schema[item_col].dataType).alias(item_col), "edits")


def without_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", phrases: bool = False) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item (see ``benchmark_leaks``); NULL texts stay."""
    for items in _blocks(benchmark, item_col, item_text_col):
        docs = docs.filter(_is_clean(items, phrases)(F.coalesce(text_col, F.lit(""))))
    return docs


def _is_clean(items, phrases: bool):
    """A column function: whether a text holds none of the broadcast items."""
    @F.pandas_udf(BooleanType())
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        leaks = Leaks(items.value, phrases)
        for texts in batches:
            yield texts.map(lambda text: not leaks.search(text)).astype(bool)

    return clean


def corpus_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items held by the documents of the whole corpus."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
