"""Personal data in texts: fixed patterns, and look-alikes chosen by boosted trees.

E-mail and IP addresses, card and phone numbers of the usual form are always
reported. People also write them without the mark that the patterns rely on: a
phone number without its '+', an address with 'at' and 'dot'; and passwords and
access keys have no form of their own. Generous patterns propose such spans, and
trees decide by their form and surroundings. They learn from made-up texts whose
personal data is known, so what is found in a text depends on that text alone.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from switchboard.llm.boosted_trees import BoostedTrees
from switchboard.llm.personal_examples import Examples
from switchboard.llm.shared import bound_batches
from switchboard.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
ADDED = (*KINDS, "secret")
#: Made-up texts that the trees are fitted on, and the precision that an added span must be expected to have.
FITTED_ON, PRECISION = 12_000, 0.98

# The local part is read backwards from the '@' (see ``emails``), so that long runs of letters cost one pass.
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# An 'at' with a domain behind it; the name before it is read backwards.
AT_DOMAIN = re.compile(r"(?:@|\(at\)|\[at\]|\bat\b) ?[A-Za-z0-9-]{1,63}"
                       r"(?: ?(?:\(dot\)|\[dot\]|\bdot\b) ?[A-Za-z0-9-]{1,63}|\.[A-Za-z0-9-]{1,63})+")
CARD_GROUP = re.compile(r"(?<![0-9])(?=([0-9]{13,19}(?![0-9])|[0-9]{4}(?:[\x20-][0-9]{4}){3}(?![0-9])))")
NUMBER = re.compile(r"[0-9](?:[\x20().\-/]{0,2}[0-9]){6,}")
# Long runs from their first digits on, and whatever a text assigns to a name.
KEY_END = re.compile(r"[0-9][A-Za-z0-9_+/-]{5,}={0,2}")
KEY_START = re.compile(r"[A-Za-z0-9_+/-]*")
ASSIGNED = re.compile(r"[:=] ?[\"']?([^\s\"',;<>:=]{8,})")
SECRET_NAME = re.compile(r"(?:token|secret|passw|pwd|key|clave|contrase|credential)[a-zñ_]*[\"']? ?[:=]+ ?[\"']?$", re.I)
PHONE_NAME = re.compile(r"(?:call|phone|tel[eé]?\w*|mobile?|m[oó]vil|llame al|appelez le|handy|fax|whatsapp|cell\w*)[.:]? ?[+(]?$", re.I)
COMMON_ENDING = re.compile(r"(?:com|org|net|edu|gov|io|de|fr|es|cl|uk|it|nl|br|mx|ar|pe|co)$", re.I)
DATE = re.compile(r"(?:19|20)[0-9]{2}[-/. ][0-9]{2}(?:[-/. ][0-9]{2})?|[0-9]{1,2}[-/.][0-9]{1,2}[-/.](?:19|20)[0-9]{2}")
AMOUNT = re.compile(r"[0-9]{1,3}(?:[., ][0-9]{3})+(?:[.,][0-9]{1,2})?$")


def passes_luhn(digits: str) -> bool:
    """The check-sum rule of card numbers."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(d * 2 - 9 * (d > 4) for d in map(int, digits[-2::-2]))) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        back = LOCAL_END.match(text[end:at][::-1]).end()
        domain = DOMAIN.match(text, at + 1) if back else None
        if domain:
            spans.append((at - back, domain.end()))
        end = domain.end() if domain else at + 1
        at = text.find("@", end)
    return spans


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def certain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of the fixed patterns by kind, leftmost first and free of overlaps within a kind."""
    def of(pattern, valid):
        return [m.span() for m in pattern.finditer(text) if valid(m[0])]

    return {"email": emails(text) if "@" in text else [],
            "ip": of(IP, lambda s: all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in s.split("."))),
            "card": of(CARD, lambda s: 13 <= len(d := digits_of(s)) <= 19 and passes_luhn(d)),
            "phone": of(PHONE, lambda s: 9 <= len(digits_of(s)) <= 15) if "+" in text else []}


def proposals(text: str) -> list[tuple[str, int, int]]:
    """Overlapping spans that may be personal data."""
    found, last = [], 0
    for m in AT_DOMAIN.finditer(text):
        end = m.start() - (text[m.start() - 1:m.start()] == " ")
        size = LOCAL_END.match(text[last:max(last, end)][::-1]).end()
        if size:
            found.append(("email", end - size, m.end()))
        last = m.end()
    for m in NUMBER.finditer(text):
        n, start = len(digits_of(m[0])), m.start() - (text[m.start() - 1:m.start()] in ("+", "("))
        if 7 <= n <= 15:
            found.append(("phone", start, m.end()))
        if n >= 13:  # card numbers next to other digits, which the fixed pattern reads as one long number
            found += [("card", *c.span(1)) for c in CARD_GROUP.finditer(text, *m.span())]
    for m in KEY_END.finditer(text):
        start = m.start() - KEY_START.match(text[max(0, m.start() - 64):m.start()][::-1]).end()
        if m.end() - start >= 12:
            found.append(("secret", start, m.end()))
    return found + ([("secret", *m.span(1)) for m in ASSIGNED.finditer(text)] if "=" in text or ":" in text else [])


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Form and surroundings of a span."""
    span, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 8]
    groups = [len(g) for g in re.split(r"[^0-9A-Za-z]+", span) if g] or [0]
    letters = [c for c in span if c.isalpha()]
    return [ADDED.index(kind), len(span), len(digits_of(span)), len(letters), len(groups), max(groups), min(groups), groups[0], groups[-1],
            span.count(" "), span.count("-"), span.count("."), span.count("/"), span.count("("),
            len(set(span)) / len(span), sum(c.isupper() for c in letters), sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:])),
            bool(PHONE_NAME.search(before)), bool(SECRET_NAME.search(before)), bool(DATE.match(span)), bool(AMOUNT.match(span)),
            "(at)" in span or "[at]" in span, "dot" in span, bool(COMMON_ENDING.search(span)), kind == "card" and passes_luhn(digits_of(span)),
            before[-1:].isalnum(), after[:1].isalnum(), before.rstrip()[-1:] in tuple("$€£#")]


class Detector:
    """All spans of a text: the certain ones, and proposals above their kind's threshold."""

    def __init__(self, trees: BoostedTrees, limits: dict[str, float]):
        self.trees, self.limits = trees, limits

    def spans(self, text: str) -> tuple[dict[str, list], dict[str, list]]:
        certain = certain_spans(text)
        taken = [s for spans in certain.values() for s in spans]
        rest = [p for p in proposals(text) if p[0] in self.limits and not any(a < p[2] and p[1] < b for a, b in taken)]
        every = {kind: list(certain.get(kind, ())) for kind in ADDED}
        if rest:
            scores = self.trees.predict(np.array([features(text, *p) for p in rest], float))
            for score, (kind, a, b) in sorted(zip(scores, rest), key=lambda s: (-s[0], s[1])):
                if score >= self.limits[kind] and not any(x < b and a < y for x, y in taken):
                    taken.append((a, b))
                    every[kind].append((a, b))
        return certain, {kind: sorted(spans) for kind, spans in every.items()}


@lru_cache(maxsize=1)
def fitted_detector() -> Detector:
    """Trees and thresholds from ``FITTED_ON`` made-up texts.

    A proposal counts as personal data when it covers just the text's known value.
    Three quarters of the texts fit the trees; on the rest, a kind's threshold is
    the lowest score above which the wanted share is right.
    """
    examples, x, y, held = Examples(1), [], [], []
    for n in range(FITTED_ON):
        text, kind, start, end = examples.text(n % 2 == 0)
        for proposed, a, b in proposals(text):
            x.append(features(text, proposed, a, b))
            y.append(proposed == kind and a <= start + 1 and b >= end - 1)
            held.append(n % 8 > 5)
    x, y, held = np.array(x, float), np.array(y, float), np.array(held)
    trees, limits = BoostedTrees(x[~held], y[~held]), {}
    scores = trees.predict(x[held])
    for k, kind in enumerate(ADDED):
        own = x[held][:, 0] == k
        order = np.argsort(-scores[own], kind="stable")
        right = np.cumsum(y[held][own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= PRECISION)
        if len(good):
            limits[kind] = max(0.5, float(scores[own][order][good[-1]]))
    return Detector(trees, limits)


def listed(spans: dict[str, list[tuple[int, int]]]) -> str:
    """``kind:start:end`` of all spans, comma-joined."""
    return ",".join(f"{kind}:{a}:{b}" for kind in ADDED for a, b in spans.get(kind, ()))


def _detector(docs: DataFrame):
    bound_batches(docs.sparkSession)
    return docs.sparkSession.sparkContext.broadcast(fitted_detector())


def personal_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``certain_spans`` and ``spans``: personal data by fixed patterns, and with the added finds.

    Both are text, ``kind:start:end`` joined by commas, by kind (email, ip, card,
    phone, secret) and start, in code points with the end exclusive. NULL and empty
    texts hold none; every row is kept; columns of these names are replaced.
    """
    detector = _detector(docs)

    @F.pandas_udf("certain string, every string")
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([tuple(map(listed, detector.value.spans(text))) for text in texts], columns=["certain", "every"])

    found = find(F.coalesce(F.col(text_col), F.lit("")))
    return (docs.withColumn("spans", found).withColumn("certain_spans", F.col("spans.certain"))
            .withColumn("spans", F.col("spans.every")))


def without_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text_col`` replaced by its kind in brackets; NULL stays NULL."""
    detector = _detector(docs)

    @F.pandas_udf(StringType())
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: None if text is None else redacted(text, detector.value.spans(text)[1]))

    return docs.withColumn(text_col, redact(text_col))


def redacted(text: str, spans: dict[str, list[tuple[int, int]]]) -> str:
    """``text`` with each span replaced; where kinds overlap, the first span decides and covers the rest."""
    out, end = [], 0
    for a, b, kind in sorted((a, b, kind) for kind, own in spans.items() for a, b in own):
        if a >= end:
            out += [text[end:a], f"[{kind}]"]
        end = max(end, b)
    return "".join([*out, text[end:]])


def count_of(kind: str, spans: Column) -> Column:
    """How many spans of ``kind`` a list holds."""
    return F.regexp_count(spans, F.lit(f"{kind}:")).cast("long")


def corpus_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and digest of the certain finds, and all spans."""
    found = personal_spans(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", *(count_of(kind, F.col("certain_spans")).alias(f"n_{kind}") for kind in KINDS),
                        F.sha2("certain_spans", 256).alias("base_sha256"), "spans")
