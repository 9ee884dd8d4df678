"""Token ids of a corpus in compact files: canonical Huffman codes in independent blocks.

One code serves the whole corpus. It comes from the global counts of the ids
and no code is longer than ``LONGEST`` bits, so a single table look-up decodes
an id. A block holds whole documents in ascending order of their ids and the
bit offset of every 256th token; all stretches between these offsets are
decoded side by side.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from switchboard.llm.byte_pairs import byte_names, vocabulary_file
from switchboard.llm.shared import SPACES, Scratch
from switchboard.sources.tables import read_table

LONGEST = 18
STRIDE = 256
#: A block is closed once it holds this many tokens; documents are never divided.
BLOCK_TOKENS = 1 << 19
REMEMBERED = 1 << 19
#: Marks that never join the letters before them; an apostrophe may ("'s").
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
U64 = np.uint64


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of the best prefix code with no code above ``longest`` bits (package-merge); 0 for unused ids."""
    used = np.flatnonzero(counts)
    order = used[np.argsort(counts[used], kind="stable")]
    weights, lengths = counts[order].astype(np.int64), np.zeros(len(counts), np.uint8)
    if len(order) < 2:
        lengths[order] = 1
        return lengths
    if len(order) > 1 << longest:
        raise ValueError(f"{len(order)} ids need codes longer than {longest} bits")
    levels, packages = [], np.empty(0, np.int64)
    for _ in range(longest):
        items = np.concatenate([weights, packages])
        place = np.argsort(items, kind="stable")
        levels.append(place < len(weights))
        packages = items[place][:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(weights) - 2
    for leaf in reversed(levels):
        n = int(leaf[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


class PrefixCode:
    """The canonical code that a list of lengths defines."""

    def __init__(self, lengths: np.ndarray):
        self.lengths, self.longest = lengths, max(1, int(lengths.max(initial=1)))
        used = np.flatnonzero(lengths)
        order = used[np.lexsort((used, lengths[used]))]
        room = 1 << (self.longest - lengths[order].astype(np.int64))
        self.codes = np.zeros(len(lengths), U64)  # aligned to the left of ``longest`` bits
        self.codes[order] = np.cumsum(room) - room
        self.table = np.zeros(1 << self.longest, np.uint32)
        self.table[:room.sum()] = np.repeat(order, room)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Bits of ``ids`` and the bit offset of every ``STRIDE``-th of them."""
        sizes = self.lengths[ids].astype(np.int64)
        at = np.cumsum(sizes) - sizes
        word, shift = at >> 5, (at & 31).astype(U64)
        bits = (self.codes[ids] << U64(64 - self.longest)) >> shift
        n = int(word[-1]) + 2 if len(ids) else 0
        # Codes do not overlap, so adding them up is the same as joining their bits.
        packed = (np.bincount(word, (bits >> U64(32)).astype(np.float64), n)
                  + np.bincount(word + 1, (bits & U64(0xFFFFFFFF)).astype(np.float64), n))
        return packed.astype(">u4").tobytes(), at[::STRIDE]

    def unpack(self, data: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids packed in ``data``."""
        words = np.r_[np.frombuffer(data, ">u4").astype(U64), U64(0), U64(0)]
        at, out = offsets.astype(np.int64), np.empty((len(offsets), STRIDE), np.uint32)
        end, right = len(words) - 2, U64(64 - self.longest)
        for k in range(min(STRIDE, n)):
            word = np.minimum(at >> 5, end)
            window = ((words[word] << U64(32) | words[word + 1]) << (at & 31).astype(U64)) >> right
            out[:, k] = self.table[window]
            at = at + self.lengths[out[:, k]]
        return out.ravel()[:n]


class EncodedWords(dict):
    """Ids (32 bits each) per word, for a tokenizer that drops white space and case.

    Each distinct word is encoded once. Marks after letters are a token run of
    their own, so they are looked up apart, unless the letters end in a mark
    themselves once in lower case. A word of letters alone needs no
    splitting and goes straight to the tokenizer's model, with its UTF-8 bytes
    spelt as byte-level vocabularies spell them; all other words take the
    tokenizer's whole path. Everything is forgotten when there are more than
    ``REMEMBERED`` words.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.own = Tokenizer.from_file(path)
        self.own.no_truncation()
        self.own.no_padding()
        self.model, self.normalizer = self.own.model, self.own.normalizer
        self.spelling = {byte: name for name, byte in byte_names().items()}

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(MARKS)
        if letters != word and letters.isalpha() and self._plain(letters).isalpha():
            ids = self[letters] + self[word[len(letters):]]
        else:
            plain = self._plain(word) if word.isalpha() else ""
            if plain == word:
                spelt = word if word.isascii() else word.encode().decode("latin-1").translate(self.spelling)
                ids = array("I", [token.id for token in self.model.tokenize(spelt)]).tobytes()
            elif plain.isalpha():  # some capitals become a letter and a mark
                ids = self[plain]
            else:
                ids = array("I", self.own.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def _plain(self, letters: str) -> str:
        low = letters.lower()
        if letters.isascii() or low == letters and is_normalized("NFC", letters):
            return low
        return self.normalizer.normalize_str(letters)

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        for space in SPACES:
            text = text.replace(space, " ")
        return b"".join(map(self.__getitem__, text.split(" ")))


@lru_cache(maxsize=2)
def encoded_words(path: str) -> EncodedWords:
    """The words of a tokenizer file seen so far, once per process."""
    return EncodedWords(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, scratch: Scratch,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids below ``folder``.

    The tokenizer must drop white space and case and split words from marks, as
    lower-case BPE files with word ends do. Documents are written in ascending order of ``id_col``, rows with a
    NULL id first and repeated ids next to each other; NULL and empty texts
    hold the end id alone. An empty table gives empty files. Other columns are
    not written.
    """
    spark, width = docs.sparkSession, np.uint32

    @F.pandas_udf(BinaryType())
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words, end = encoded_words(tokenizer_path), np.array([end_id], width).tobytes()
        for texts in batches:
            yield pd.Series([words.encode(text) + end for text in texts], dtype=object)
        words.clear()  # workers live on after a task

    def count(batches):
        total = np.zeros(1, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 256):
                found = np.bincount(np.frombuffer(b"".join(batch["ids"][at:at + 256]), width))
                if len(found) > len(total):
                    total = np.pad(total, (0, len(found) - len(total)))
                total[:len(found)] += found
        some = np.flatnonzero(total)
        yield pd.DataFrame({"id": some, "n": total[some]})

    encoded = scratch.store(docs.select(F.col(id_col).cast("long").alias("doc"),
                                        encode(text_col).alias("ids")), "encoded")
    counted = (encoded.select("ids").mapInPandas(count, "id bigint, n bigint")
               .groupBy("id").agg(F.sum("n").alias("n")).toPandas())  # one row per id of the vocabulary
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"].to_numpy(np.int64)] = counted["n"]
    lengths = code_lengths(counts)
    shared = spark.sparkContext.broadcast(lengths)

    def pack(batches):
        code, part, start = PrefixCode(shared.value), TaskContext.get().partitionId(), 0

        def block(docs, ids):
            flat = np.concatenate(ids)
            bits, offsets = code.pack(flat)
            return pd.DataFrame({"part": [part], "start": [start], "docs": [docs], "sizes": [[len(i) for i in ids]],
                                 "offsets": [offsets], "bits": [bits]})

        docs, ids, held = [], [], 0
        for batch in batches:
            for doc, data in zip(batch["doc"].astype("Int64"), batch["ids"]):
                docs.append(None if doc is pd.NA else doc)
                ids.append(np.frombuffer(data, width))
                held += len(ids[-1])
                if held >= BLOCK_TOKENS:
                    yield block(docs, ids)
                    docs, ids, start, held = [], [], start + held, 0
        if docs:
            yield block(docs, ids)

    (encoded.repartitionByRange("doc").sortWithinPartitions("doc")
     .mapInPandas(pack, "part int, start bigint, docs array<bigint>, sizes array<bigint>, offsets array<bigint>, "
                        "bits binary")
     .write.parquet(f"{folder}/blocks"))
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").coalesce(1).write.parquet(f"{folder}/code")
    scratch.drop("encoded")


def read_token_files(spark: SparkSession, folder: str, as_bytes: bool = False) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it) and ``ids`` of every document.

    ``ids`` is an array, or with ``as_bytes`` the same numbers as little-endian
    unsigned 32-bit integers in one binary value.
    """
    lengths = spark.read.parquet(f"{folder}/code").first()[0]
    shared = spark.sparkContext.broadcast(np.frombuffer(bytes(lengths), np.uint8))
    blocks = spark.read.parquet(f"{folder}/blocks")
    sizes = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)
    # One row per file, so the running total over them is a short local list.
    totals = sorted(blocks.groupBy("part").agg(F.sum(sizes)).collect())
    before = np.cumsum([0, *(n for _, n in totals)])
    offset = dict(zip((part for part, _ in totals), before.tolist()))

    def unpack(batches):
        code = PrefixCode(shared.value)
        for batch in batches:
            for row in batch.itertuples(index=False):
                sizes = np.asarray(row.sizes, np.int64)
                ids = code.unpack(row.bits, np.asarray(row.offsets), int(sizes.sum()))
                ends = np.cumsum(sizes)
                starts = offset[row.part] + row.start + ends - sizes
                docs = pd.array([None if d is None or d != d else int(d) for d in row.docs], "Int64")
                for at in range(0, len(sizes), 1024):
                    part = slice(at, at + 1024)
                    yield pd.DataFrame({"doc_id": docs[part], "start": starts[part], "ids": [
                        ids[e - n:e].astype("<u4").tobytes() if as_bytes else ids[e - n:e].astype(np.int32)
                        for e, n in zip(ends[part], sizes[part])]})

    kind = "binary" if as_bytes else "array<int>"
    return blocks.mapInPandas(unpack, f"doc_id bigint, start bigint, ids {kind}")


def corpus_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of every document to compact files and summarise what they hold."""
    scratch = Scratch(spark)
    folder = f"{scratch.folder}/tokens"
    write_token_files(read_table(spark, root, "documents"), folder, vocabulary_file("word_bpe_49k.json"), 1, scratch)
    return read_token_files(spark, folder, as_bytes=True).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
