"""Byte-pair encoding and decoding as bounded-lookahead streams.

An encoder normally needs the whole piece of text before its first token is
certain. How far a later byte can reach back is bounded by the merge list
itself: a merge is undone only by a stronger merge that takes its right half,
which in turn can be undone only by a stronger one further right. The longest
such chain is the sufficient lookahead. Pieces longer than a window are read
in windows, and each token is emitted as soon as that many bytes follow it, so
memory stays constant however long a piece is.
"""

from __future__ import annotations

import codecs
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from switchboard.llm.shared import bound_batches
from switchboard.sources.tables import read_table

#: How byte-level vocabularies split text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces remembered per worker; all are forgotten when there are more.
REMEMBERED = 1 << 18
MANY_IDS = 4096
ID_BITS = 24
ID_MASK, NO_MERGE = (1 << ID_BITS) - 1, 1 << 62


def byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairs:
    """A merge list as an encoder (text to ids) and a decoder (ids to text)."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[str, int]):
        self.special = special
        self.single = [vocabulary.get(bytes([b]), -1) for b in range(256)]
        self.merges: dict[tuple[int, int], int] = {}  # rank and resulting id of a pair, in one number
        for rank, (a, b) in enumerate(merges):
            self.merges.setdefault((vocabulary[a], vocabulary[b]), rank << ID_BITS | vocabulary[a + b])
        self.bytes_of = {i: b for b, i in vocabulary.items()} | {i: s.encode() for s, i in special.items()}
        self.lookahead = self._sufficient_lookahead()
        self.window = max(512, 4 * self.lookahead)
        self.pieces = regex.compile(PIECES)
        names = sorted(map(regex.escape, special), key=len, reverse=True)
        self.marks = regex.compile(f"({'|'.join(names)})") if names else None
        self.known: dict[str, bytes] = {}  # ids of 32 bits

    @classmethod
    def from_file(cls, path: str) -> BytePairs:
        """Read a ``tokenizers`` JSON file of a byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        names = byte_names()
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        raw = {token: bytes(map(names.__getitem__, token)) for token in stored["model"]["vocab"] if token not in special}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"])
        return cls({raw[t]: i for t, i in stored["model"]["vocab"].items() if t in raw},
                   [(raw[a], raw[b]) for a, b in pairs], special)

    def _sufficient_lookahead(self) -> int:
        """Most bytes after a token that can still decide whether it stands.

        ``reach[t]``: bytes to the right that merges taking ``t`` as their left
        half can depend on, for the merges seen so far (stronger ones only).
        ``inner[t]``: the same for the parts at the right end of ``t``, as of
        the moment when ``t`` is formed.
        """
        reach: dict[int, int] = {}
        inner: dict[int, int] = {}
        for (a, b), merge in sorted(self.merges.items(), key=lambda m: m[1]):
            merged = merge & ID_MASK
            inner[merged] = max(inner.get(merged, 0), reach.get(b, 0), inner.get(b, 0))
            behind = len(self.bytes_of[b]) + max(reach.get(b, 0), inner.get(b, 0))
            reach[a] = max(reach.get(a, 0), behind)
        return max([1, *reach.values(), *inner.values()])

    def _merged(self, data: bytes) -> list[int]:
        """Merge neighbours, strongest pair first and leftmost among equals.

        ``found`` holds what each neighbouring pair merges to, as one number
        that sorts by strength. The window bounds the length of ``data``.
        """
        ids, known = [self.single[b] for b in data], self.merges.get
        found = [known(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while found and (best := min(found)) != NO_MERGE:
            i = found.index(best)
            ids[i:i + 2] = [best & ID_MASK]
            del found[i]
            if i:
                found[i - 1] = known((ids[i - 1], ids[i]), NO_MERGE)
            if i < len(found):
                found[i] = known((ids[i], ids[i + 1]), NO_MERGE)
        return ids

    def stream(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Ids of one piece that arrives in chunks; holds a window of bytes at most."""
        held = b""
        for chunk in chunks:
            for at in range(0, len(chunk), self.window):
                held += chunk[at:at + self.window]
                if len(held) < self.window:
                    continue
                done = 0
                for token in self._merged(held):
                    size = len(self.bytes_of[token])
                    if done + size + self.lookahead > len(held):
                        break
                    done += size
                    yield token
                held = held[done:]
        yield from self._merged(held)

    def _piece(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "replace")
        ids = array("i", self._merged(data) if len(data) < self.window else self.stream([data])).tobytes()
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        if len(data) <= 64:
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; the names of special tokens in it become their ids."""
        out: list[bytes] = []
        known, parts = self.known, self.marks.split(text) if self.marks else [text]
        for k, part in enumerate(parts):
            if k % 2:
                out.append(array("i", [self.special[part]]).tobytes())
                continue
            for piece in self.pieces.findall(part):
                out.append(known.get(piece) or self._piece(piece))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """Text of ids, special tokens included.

        Bytes become text as they come: the decoder keeps the started
        character between steps, and a byte that fits no character becomes
        U+FFFD. Unknown ids stand for nothing.
        """
        state, out, bytes_of = codecs.getincrementaldecoder("utf-8")("replace"), [], self.bytes_of
        ids = list(ids)
        for at in range(0, len(ids), MANY_IDS):
            out.append(state.decode(b"".join([bytes_of.get(i, b"") for i in ids[at:at + MANY_IDS]])))
        return "".join([*out, state.decode(b"", final=True)])


@lru_cache(maxsize=4)
def load(path: str) -> BytePairs:
    """The merge list of a file, once per process."""
    return BytePairs.from_file(path)


def byte_pair_ids(text: Column, path: str) -> Column:
    """Array of token ids of ``text``; NULL and '' give an empty array."""
    @F.pandas_udf(ArrayType(IntegerType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = load(path)
        for texts in batches:
            yield texts.map(pairs.encode)
        pairs.known.clear()  # workers live on after a task

    return encode(F.coalesce(text, F.lit("")))


def byte_pair_text(ids: Column, path: str) -> Column:
    """Text of an array of token ids; NULL arrays and NULL ids stand for nothing."""
    @F.pandas_udf(StringType())
    def decode(arrays: pd.Series) -> pd.Series:
        pairs = load(path)
        return arrays.map(lambda a: pairs.decode(a.tolist()))

    return decode(F.coalesce(F.array_compact(ids), F.array().cast("array<int>")))


def encoded_documents(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (token ids of the text), ``n_tokens`` and ``decoded`` (their text).

    Every row is kept, repeated ones too; NULL and empty texts have no tokens
    and decode to ''. Columns that already have one of these names are replaced.
    """
    bound_batches(docs.sparkSession)
    return (docs.withColumn("ids", byte_pair_ids(F.col(text_col), path))
            .withColumn("n_tokens", F.size("ids").cast("long"))
            .withColumn("decoded", byte_pair_text(F.col("ids"), path)))


def vocabulary_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def corpus_byte_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded_documents(docs, vocabulary_file("byte_bpe_50k.json")).select(
        "doc_id", "n_tokens", F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
