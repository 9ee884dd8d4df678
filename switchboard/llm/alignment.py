"""Which tokens of two tokenizers stand for the same bytes of a text.

Both lists of ids cover the same bytes. An offset at which a token of each list
ends closes a group; a token of one list is linked to each token of the other
that it shares bytes with. How often two ids are linked in the whole corpus
tells which links can be relied on.

No token of either tokenizer reaches over a single space into the next word, so
texts are aligned word by word and each distinct word once.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.byte_pairs import byte_names, vocabulary_file
from switchboard.llm.shared import Scratch
from switchboard.sources.tables import read_table

#: A block of documents is closed once it holds this many links or distinct words.
BLOCK_LINKS, BLOCK_WORDS = 1 << 21, 1 << 18
#: Words that are encoded as one text.
TOGETHER = 16
BORDER = re.compile(r"(?<=\S) (?=\S)")
#: A row is a document (``k`` is -1) or a pair of ids that a block links, with its place ``k`` and how often.
BLOCKS = ("block bigint, k int, id string, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links binary, "
          "pair bigint, times bigint")
COUNTS = "id string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


class AlignedWords(dict):
    """Per word: token counts, number and text of its groups, and its links as places in ``pairs``; None if bytes are lost."""

    def __init__(self, path_a: str, path_b: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        names = byte_names()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(names[c] for c in token) if all(c in names for c in token) else token.encode()
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.size_a, self.size_b = (np.array([len(t) for t in known]) for known in (self.bytes_a, self.bytes_b))
        #: Every id as text, followed by each mark that can stand behind it.
        self.marked = [f"{i}{mark}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in ",|;"]
        self.pairs: dict[int, int] = {}

    def learn(self, words: list[str]) -> None:
        """Align words that are not known yet."""
        # Words with spaces at an end would run together with others.
        alone = [w for w in words if w != w.strip()]
        plain = [w for w in words if w == w.strip()]
        together = [plain[at:at + TOGETHER] for at in range(0, len(plain), TOGETHER)] + [[w] for w in alone]
        whole, ids_a, ids_b = [], [], []
        while together:
            torn, texts = [], [" ".join(some) for some in together]
            encoded = self.a.encode_batch_fast([f" {text}" for text in texts], add_special_tokens=False)
            for some, text, a, b in zip(together, texts, encoded, self.b.encode(texts, num_threads=1)):
                data, a = f" {text}".encode(), a.ids
                if b"".join([self.bytes_a[i] for i in a]) == data == b"".join([self.bytes_b[i] for i in b]):
                    whole += some
                    ids_a += a
                    ids_b += b
                elif len(some) > 1:
                    torn += [[word] for word in some]
                else:
                    self[some[0]] = None
            together = torn
        if whole:
            self._align(whole, np.array(ids_a, np.int64), np.array(ids_b, np.int64))

    def _align(self, words: list[str], a: np.ndarray, b: np.ndarray) -> None:
        """Align words of which both tokenizers keep all bytes, laid end to end."""
        sizes = [len(word.encode()) + 1 for word in words]
        end_a, end_b, last = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b]), np.cumsum(sizes)
        # Between two neighbouring ends lie the bytes that one token of each list share: a link.
        ends = np.union1d(end_a, end_b)
        pairs, place = np.unique(a[np.searchsorted(end_a, ends)] << 32 | b[np.searchsorted(end_b, ends)], return_inverse=True)
        known = self.pairs
        links = np.array([known.setdefault(pair, len(known)) for pair in pairs.tolist()], np.int32)[place].tobytes()
        # Ends of both lists close groups; a group's tokens of a are written before those of b.
        common = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 3 * a + (common[group_a] == end_a)
        written[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = 3 * b + 2 * (common[group_b] == end_b)
        texts = [self.marked[i] for i in written.tolist()]
        link = group = n_a = n_b = 0
        for word, *upto in zip(words, *(np.searchsorted(x, last, side="right").tolist() for x in (ends, common, end_a, end_b))):
            own = "".join(texts[n_a + n_b:upto[2] + upto[3]])
            self[word] = upto[2] - n_a, upto[3] - n_b, upto[1] - group, own, links[4 * link:4 * upto[0]]
            link, group, n_a, n_b = upto

    def align(self, texts: list[str | None]):
        """Per text: its counts, the digest of its groups and its links; zeros and nothing if it has no tokens."""
        split = [BORDER.split(text) if text else [] for text in texts]
        new = {word for words in split for word in words if word not in self}
        if new:
            self.learn(list(new))
        for words in split:
            found = [self[word] for word in words]
            if not found or None in found:
                yield 0, 0, 0, "", b""
                continue
            n_a, n_b, n_groups, groups, links = zip(*found)
            yield sum(n_a), sum(n_b), sum(n_groups), hashlib.sha256("".join(groups)[:-1].encode()).hexdigest(), b"".join(links)

    def forget(self) -> None:
        self.clear()
        self.pairs.clear()


_words: dict[tuple[str, str], AlignedWords] = {}


def aligned_words(path_a: str, path_b: str) -> AlignedWords:
    """The words of two tokenizer files seen so far, once per process."""
    if (path_a, path_b) not in _words:
        _words[path_a, path_b] = AlignedWords(path_a, path_b)
    return _words[path_a, path_b]


def token_alignment(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of each text line up between a byte-level BPE file (a) and a sentencepiece model (b).

    One row per row of ``docs``: ``id_col``, the token counts ``n_a`` and ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links whose two ids are linked as often
    in the whole table as the id of b is with any other), ``count_sum`` (how
    often, added up over all links) and ``groups_sha256``, the digest of the groups
    written as ``a1,a2|b1;a3|b2,b3``.

    Texts are read with a space before them. NULL and empty texts, and texts of
    which one tokenizer loses bytes, have no tokens: zeros and an empty digest.
    Names of special tokens are plain text. Repeated rows and rows with a NULL
    id count like any other; other columns are ignored; an empty table gives an
    empty result.
    """
    scratch = Scratch(docs.sparkSession)

    def encode(batches):
        from pyspark import TaskContext
        words, block = aligned_words(path_a, path_b), TaskContext.get().partitionId() << 32
        words.forget()  # workers live on after a task
        held = []

        def closed():
            times = np.bincount(np.frombuffer(b"".join(held), np.int32), minlength=len(words.pairs))
            used = np.flatnonzero(times)
            return pd.DataFrame({"block": block, "k": used, "id": None, "n_a": 0, "n_b": 0, "n_groups": 0, "groups_sha256": None,
                                 "links": None, "pair": np.fromiter(words.pairs, np.int64)[used], "times": times[used]})

        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch[at:at + 256]
                n_a, n_b, n_groups, digests, links = zip(*words.align(some["text"].tolist()))
                yield pd.DataFrame({"block": block, "k": -1, "id": some["id"].to_numpy(), "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
                                    "groups_sha256": digests, "links": links, "pair": 0, "times": 0})
                held += links
                if sum(map(len, held)) >= 4 * BLOCK_LINKS or len(words) > BLOCK_WORDS:
                    yield closed()
                    held, block = [], block + 1
                    if len(words) > BLOCK_WORDS // 2:
                        words.forget()
        if held:
            yield closed()
        words.forget()

    texts = docs.select(F.col(id_col).cast("long").cast("string").alias("id"), F.col(text_col).alias("text"))
    blocks = scratch.store(texts.mapInPandas(encode, BLOCKS), "blocks")

    # Each block sends its distinct pairs and gets their counts in the whole table back.
    pairs = blocks.filter("k >= 0").select("block", "k", "pair", "times")
    totals = pairs.groupBy("pair").agg(F.sum("times").alias("total")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    totals = scratch.store(totals, "totals")
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    totals = totals.join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    counts = pairs.join(totals, "pair").select("block", "k", "total", "best")
    rows = (blocks.filter("k < 0").drop("pair", "times").withColumns({"total": F.lit(0).cast("long"), "best": F.lit(False)})
            .unionByName(counts.withColumns({n: F.lit(0).cast("long") for n in ("n_a", "n_b", "n_groups")}), allowMissingColumns=True))

    def add_up(batches):
        current, total, best = None, None, None
        for batch in batches:
            for block, some in batch.groupby("block", sort=False):
                k = some["k"].to_numpy()
                counted = k >= 0
                if block != current:  # its largest place comes first
                    current, total, best = block, np.zeros(k[0] + 1, np.int64), np.zeros(k[0] + 1, np.int64)
                total[k[counted]], best[k[counted]] = some["total"].to_numpy()[counted], some["best"].to_numpy()[counted]
                docs = some[~counted]
                links = np.frombuffer(b"".join(docs["links"]), np.int32)
                sizes = docs["links"].map(len).to_numpy(np.int64) // 4
                ends = np.cumsum(sizes)

                def sums(values):
                    added = np.r_[0, np.cumsum(values[links])]
                    return added[ends] - added[ends - sizes]

                yield docs[["id", "n_a", "n_b", "n_groups", "groups_sha256"]].assign(n_links=sizes, n_best=sums(best), count_sum=sums(total))

    # Counts of a block come before its documents, so a task holds the counts of one block and a few documents.
    return (rows.repartition("block").sortWithinPartitions("block", F.desc("k")).mapInPandas(add_up, COUNTS)
            .withColumn("id", F.col("id").cast("long")).withColumnRenamed("id", id_col))


def corpus_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of two public vocabularies over the whole ``documents`` table."""
    return token_alignment(read_table(spark, root, "documents"), vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"))
