"""Operators that treat each text by itself: round trips, the tokenizers library, and held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from switchboard.llm.byte_pairs import BytePairs, encoded_documents, vocabulary_file
from switchboard.llm.languages import UNKNOWN, fit_letters, in_known_languages, without_tags
from switchboard.llm.personal_data import ADDED, certain_spans, fitted_detector, personal_spans, proposals, without_personal_data
from switchboard.llm.personal_examples import Examples
from switchboard.llm.quality import isotonic, quality_scores
from switchboard.llm.shared import Scratch
from switchboard.llm.token_files import STRIDE, PrefixCode, code_lengths, read_token_files, write_token_files
from switchboard.llm.toxicity import fit_ftrl, toxicity_scores, word_features

ODD = ["", "Don't stop, it's 12345!", "  spaces \n\n and\ttabs ", "naïve café 漢字 😀", "<|endoftext|>x<|ENDOFTEXT|>.",
       "a" * 3000, "İ ΣΑΣ é", "ab" * 1500, "word. Word, WORD", "\x1c\x1d​　"]


def test_byte_pairs_equal_the_library(spark):
    path = vocabulary_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = [(k, t, "clash") for k, t in enumerate([*ODD, None])]
    got = encoded_documents(spark.createDataFrame(rows, "doc_id int, text string, ids string"), path).collect()
    for row in got:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.n_tokens, row.decoded) == (ids, len(ids), row.text or "")


def test_streaming_needs_only_its_lookahead():
    """Random merge lists: a window that moves on early gives the same ids as merging the whole text."""
    pick = random.Random(4)
    for _ in range(60):
        tokens, merges = [bytes([c]) for c in b"abc"], []
        while len(tokens) < 25:
            a, b = pick.choice(tokens), pick.choice(tokens)
            if a + b not in tokens:
                tokens.append(a + b)
                merges.append((a, b))
        pairs = BytePairs({t: k for k, t in enumerate(tokens)}, merges, {})
        text = bytes(pick.choices(b"abc", k=400))
        pairs.window = 2 * pairs.lookahead + max(map(len, tokens))
        assert list(pairs.stream([text[:123], text[123:]])) == pairs._merged(text)


def test_prefix_codes_round_trip():
    random_ = np.random.default_rng(3)
    for counts in ([5], [1, 1], [0, 3, 0, 900, 1, 1], 2 ** np.arange(30), random_.integers(0, 9, 3000)):
        lengths = code_lengths(np.array(counts, np.int64))
        used = lengths[lengths > 0].astype(float)
        assert lengths.max() <= 18 and (2.0 ** -used).sum() <= 1
        code, ids = PrefixCode(lengths), random_.choice(np.flatnonzero(counts), 3 * STRIDE + 7)
        bits, offsets = code.pack(ids)
        assert (code.unpack(bits, offsets, len(ids)) == ids).all()


def test_token_files_equal_the_library(spark):
    path, scratch = vocabulary_file("word_bpe_49k.json"), Scratch(spark)
    pick = random.Random(8)
    mixed = ["".join(pick.choices("aBİIıßŞçÉΣΑς.,'!-1 ", k=60)) for _ in range(40)]
    texts = [*ODD, "TARİHİ. İ! İ'dir", *mixed]
    rows = [(90 - k, t) for k, t in enumerate(texts)] + [(100, None), (None, "no id")]
    folder = f"{scratch.folder}/files"
    write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string"), folder, path, 1, scratch)
    library, start = Tokenizer.from_file(path), 0
    got = {r.doc_id: (r.start, r.ids) for r in read_token_files(spark, folder).collect()}
    for doc, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert got[doc] == (start, ids)
        start += len(ids)
    packed = read_token_files(spark, folder, as_bytes=True).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in packed} == {doc: ids for doc, (_, ids) in got.items()}


def test_certain_personal_data():
    """Addresses and numbers here are made up for the test."""
    text = ("a.b@mail.example.org, x@y @z.example.org 10.0.0.255 1.2.3.256 4111 1111 1111 1111 4111111111111112 "
            "+1 (555) 010-9999 +12 34")
    found = {kind: [text[a:b] for a, b in spans] for kind, spans in certain_spans(text).items()}
    assert found == {"email": ["a.b@mail.example.org"], "ip": ["10.0.0.255"], "card": [], "phone": ["+1 (555) 010-9999"]}
    assert certain_spans("4111 1111 1111 1111")["card"] == [(0, 19)]


def test_written_out_addresses_are_proposed():
    """The addresses are made up for the test."""
    for text in ("maria (at) example.com", "maria[at]example.com", "maria at example.com", "maria-at-example.com", "maria at example dot com"):
        assert ("email", 0, len(text)) in proposals(text)
    name = "m" * 300
    assert proposals(f"{name} (at) example.com") == [("email", 0, 317)]
    assert proposals("she was at home") == []


def test_more_is_found_than_the_fixed_patterns_tell():
    """Unseen made-up texts: the added spans are nearly all right, and most of what the patterns miss is found."""
    examples, detector, found, right, there = Examples(77), fitted_detector(), 0, 0, 0
    for n in range(2000):
        text, kind, start, end = examples.text(n % 2 == 0)
        certain, every = detector.spans(text)
        added = [(k, *span) for k in ADDED for span in every[k] if span not in certain.get(k, [])]
        if kind and any(a <= start and end <= b for a, b in certain.get(kind, [])):
            continue
        there += kind is not None
        found += len(added)
        right += any(k == kind and a <= start + 1 and b >= end - 1 for k, a, b in added)
    assert there > 500 and right > 0.95 * there and right > 0.95 * found


def test_added_spans_do_not_depend_on_the_table(spark):
    text = 'tel. 912-555-0100, maria (at) example dot org, api_key = "9f8e7d6c5b4a39281706"'
    rows = [(k, text if k == 7 else f"nothing {k}") for k in range(300)]
    docs = spark.createDataFrame([*rows, (300, ""), (300, None), (7, text)], "doc_id int, text string")
    want = "email:19:45,phone:5:17,secret:58:78"
    assert text[19:45] == "maria (at) example dot org" and text[58:78] == "9f8e7d6c5b4a39281706"
    for table in (docs, docs.filter("doc_id = 7")):
        assert {r.spans for r in personal_spans(table.withColumn("certain_spans", F.lit(1))).filter("doc_id = 7").collect()} == {want}
    assert without_personal_data(docs.limit(0)).count() == 0
    assert without_personal_data(docs).filter("doc_id = 7").first().text == 'tel. [phone], [email], api_key = "[secret]"'


def test_certain_personal_data_matches_a_plain_reading():
    """Random texts over few characters: the fixed patterns as they are defined, each match checked and never tried again."""
    import re
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    def holds(kind, span):
        digits = re.sub("[^0-9]", "", span)
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in span.split(".")), "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15}[kind]

    pick = random.Random(6)
    for _ in range(3000):
        text = "".join(pick.choices(["a", "@", ".", "-", " ", "+", "(", "1", "2", "25", "400", "0"], k=40))
        assert certain_spans(text) == {kind: [m.span() for m in re.finditer(p, text) if holds(kind, m[0])] for kind, p in kinds.items()}


def test_personal_data_is_redacted(spark):
    rows = [(1, "write to me@host.example.org now"), (2, None), (3, ""), (4, "nothing here")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    assert [r.text for r in without_personal_data(docs).orderBy("doc_id").collect()] == ["write to [email] now", None, "", "nothing here"]
    assert [r.spans for r in personal_spans(docs).orderBy("doc_id").collect()] == ["email:9:28", "", "", ""]


def labelled(spark, good, bad, seed=1):
    pick = random.Random(seed)
    rows = [(k, (bad if k % 4 == 0 else good)(pick), int(k % 4 == 0)) for k in range(600)]
    return spark.createDataFrame([*rows, (600, None, None), (601, "", None)], "doc_id bigint, text string, label int")


def accuracy(scored, rows):
    both = scored.select("doc_id", "score").join(rows.select("doc_id", "label"), "doc_id").filter("doc_id >= 400")
    assert both.filter("score is null or score < 0 or score > 1").count() == 0
    return both.filter("label is not null").agg(F.avg(((F.col("score") >= 0.5) == (F.col("label") == 1)).cast("int"))).first()[0]


def test_toxicity_on_held_out_texts(spark):
    plain = lambda pick: " ".join(pick.choices([f"w{k}" for k in range(300)], k=40))
    rows = labelled(spark, plain, lambda pick: f"{plain(pick)} you awful fool {plain(pick)}")
    learnt = rows.filter("doc_id < 400").withColumnRenamed("label", "toxic")
    assert accuracy(toxicity_scores(rows, learnt), rows) > 0.95
    assert {r.score for r in toxicity_scores(rows, learnt.limit(0)).collect()} == {0.5}


def test_toxicity_of_a_rare_language():
    """One text in five is in language b, whose bad words are its own; all words are made up for the test."""
    def texts(n, seed):
        pick, rows = random.Random(seed), []
        for k in range(n):
            language = "b" if k % 5 == 0 else "a"
            words = [f"{language}{pick.randrange(300)}" for _ in range(60)]
            if k % 8 == 0:
                words[pick.randrange(60)] = f"{language}awful{pick.randrange(2)}"
            rows.append(word_features(" ".join(words)))
        return rows, np.arange(n) % 8 == 0

    rows, toxic = texts(2400, 1)
    at, weights, intercept = fit_ftrl([x.astype(np.int64) for x in rows], toxic.astype(float))
    rows, toxic = texts(800, 2)
    found = np.array([weights[np.isin(at, x)].sum() + intercept > 0 for x in rows])
    assert found[toxic & (np.arange(800) % 5 == 0)].mean() > 0.8
    assert found[~toxic].mean() < 0.02


def test_quality_on_held_out_texts(spark):
    plain = lambda pick: " ".join(pick.choices(["the", "house", "stands", "near", "a", "river.", "We", "went"], k=60))
    rows = labelled(spark, plain, lambda pick: " ".join(f"{w}###" for w in plain(pick).split()))
    learnt = rows.filter("doc_id < 400").withColumnRenamed("label", "quality")
    assert accuracy(quality_scores(rows, learnt), rows) > 0.95
    assert {r.score for r in quality_scores(rows, learnt.limit(0)).collect()} == {0.5}


def test_isotonic_never_falls():
    fitted = isotonic(np.arange(5), np.array([0.1, 0.5, 0.3, 0.3, 0.9]), np.ones(5))
    assert np.allclose(fitted, [0.1, 1.1 / 3, 1.1 / 3, 1.1 / 3, 0.9])


def test_foreign_texts_are_dropped(spark):
    english, french = "the house that we saw was near the old river and the town ", "la maison que nous avons vue était près de la rivière "
    rows = [(k, (english if k % 2 else french) * 3, "en" if k % 2 else "fr", f"s{k % 3}", 1) for k in range(80)]
    rows += [(100, "это совсем другой язык и другие буквы " * 4, None, "s1", 1), (101, None, None, None, None), (102, "", "en", "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, language int")
    kept = in_known_languages(docs)
    assert kept.columns == docs.columns and UNKNOWN == "und"
    assert {r.doc_id for r in kept.collect()} == {*range(80), 101, 102}
    assert in_known_languages(docs.limit(0)).count() == 0


def test_rare_languages_are_learnt_from_large_tables(spark):
    rows = [(k, f"the house number {k} near the river", "en") for k in range(2000)]
    rows += [(2000, "дом у реки", "ru"), (2001, "σπίτι στο ποτάμι", "el"), (2002, "", "fr")]
    letters = fit_letters(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), "doc_id", "text", "lang", most=50)
    assert letters.languages == ["el", "en", "ru", UNKNOWN]


def test_tags_are_dropped_in_one_pass():
    pages = {"a<b>c</b>d": "a c d", "<script>x<b></SCRIPT >y": " y", "<!-- a > b -->c": " c", "<!-- a > b": "  b", "a < b": "a < b",
             "<style>p{}</style><script>z": "  z", "": "", "<scripts>k</scripts>": " k "}
    assert {page: without_tags(page) for page in pages} == pages
    import time
    start = time.process_time()
    assert without_tags("<script>a" * 200_000).count("a") == 200_000
    assert time.process_time() - start < 10
