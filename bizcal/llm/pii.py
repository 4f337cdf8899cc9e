"""Personal data in texts: exact formats, and further spans that boosted trees select.

Four formats with a strict definition are always found.  Looser generators then
propose spans that may be personal: national phone numbers, identity numbers,
bank accounts, spelled-out mail addresses and credentials.  Boosted trees judge
each by its format and the text around it, and a threshold per kind, set on
held-out examples, selects those to redact.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .boosting import BoostedTrees, fit_trees, threshold_for
from .buffers import sums, text_bytes, text_slices
from .own_names import keep_columns
from .pii_examples import labelled_examples

FORMATS = ("email", "ip", "card", "phone")
LEARNED = ("mail_words", "local_phone", "identity", "account", "credential")
KINDS = FORMATS + LEARNED
PRECISION = 0.99
COLUMN = "_personal_spans"

# Runs are taken whole, so that a long one is not searched again from each of its characters.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

AT = re.compile(r"\s?[(\[{]\s?at\s?[)\]}]\s?| at ", re.I)
BEFORE_AT = re.compile(r"[\w.+-]{1,64}\Z")
AFTER_AT = re.compile(r"[\w-]{1,63}(?:(?:\s?[(\[{]\s?dot\s?[)\]}]\s?| dot |\.)[\w-]{2,63}){1,4}", re.I)
GENERATORS = {
    "local_phone": re.compile(r"(?<![\w.+-])\(?[0-9]{2,4}\)?[ ./-]{1,2}[0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])"),
    "identity": re.compile(r"(?<![\w.-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"),
    "account": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
}
#: Keys of any length, also in base64 with its padding or in parts joined by dots.
CREDENTIAL = re.compile(r"(?<![\w+/-])[\w+/-][\w+/.-]{13,}+(?:=++\.[\w+/.-]++)*+(?:=++(?!\w))?+", re.ASCII)
DIGIT = re.compile(r"[0-9]")
#: A whole private key with its first and last line; the body may hold single hyphens.
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:[^-]|-(?!----))++-----END [A-Z ]{0,30}PRIVATE KEY-----")
#: How keys of widespread services begin.
KEY_STARTS = re.compile(r"-----BEGIN|A[KS]IA[A-Z0-9]|AIza|gh[opsu]_|glpat-|xox[abp]-|sk[_-]|npm_|hf_")
#: A value of any form that follows a colon or an equals sign, and the names of secret ones.
ASSIGNED = re.compile(r"[=:]\s?[\"']?([^\s\"'<>]{6,}+)")
SECRET_NAME = re.compile(r"(?:passw(?:or)?d|passphrase|pwd|secret|token|api.?key)[\"']?\s?\Z", re.I)
#: Words that come before data of each kind.
CUES = {
    "mail_words": re.compile(r"mail|write|contact|reach", re.I),
    "local_phone": re.compile(r"phone|tel|call|mobile|fax|cell", re.I),
    "identity": re.compile(r"ssn|social|identity|insurance|\bid\b", re.I),
    "account": re.compile(r"iban|account|bank|konto|compte|cuenta", re.I),
    "credential": re.compile(r"token|secret|password|passwd|api.?key|credential|bearer|authorization", re.I),
}


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    values = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Spans of ``FORMATS``, leftmost and non-overlapping per kind."""
    found = []
    if "@" in text:
        found += [Span(*m.span(), "email") for m in EMAIL.finditer(text) if m[1]]
    found += [Span(*m.span(), "ip") for m in IP.finditer(text)
              if m[1] and all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if 14 <= len(m[0]) and 14 <= len(digits := digits_of(m[0])) <= 19 and passes_luhn(digits):
            found.append(Span(*m.span(), "card"))
    if "+" in text:
        found += [Span(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return found


def candidate_spans(text: str) -> list[Span]:
    """Spans that may be personal data of a looser kind; they may overlap."""
    found = [Span(*m.span(), kind) for kind, pattern in GENERATORS.items() for m in pattern.finditer(text)]
    blocks = [Span(*m.span(), "credential") for m in PRIVATE_KEY.finditer(text)] if "-----BEGIN" in text else []
    keys = {}
    for m in CREDENTIAL.finditer(text):
        end = m.start() + len(m[0].rstrip("."))  # the full stop of a sentence
        if end - m.start() >= 16 and DIGIT.search(text, m.start(), end):
            keys[m.start()] = Span(m.start(), end, "credential")
    for m in ASSIGNED.finditer(text):
        if SECRET_NAME.search(text, max(0, m.start() - 16), m.start()):
            end = m.start(1) + len(m[1].rstrip(".,;:)"))
            if end - m.start(1) >= 6:
                keys.setdefault(m.start(1), Span(m.start(1), end, "credential"))
    found += blocks
    if blocks:  # the lines of a private key are no keys of their own
        starts = [b.start for b in blocks]
        inside = lambda at: (i := bisect_right(starts, at)) and at < blocks[i - 1].end
        keys = {at: span for at, span in keys.items() if not inside(at)}
    found += keys.values()
    for m in AT.finditer(text):
        left = BEFORE_AT.search(text, max(0, m.start() - 64), m.start())
        right = AFTER_AT.match(text, m.end(), m.end() + 260)
        if left and right:
            found.append(Span(left.start(), right.end(), "mail_words"))
    return found


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate as numbers."""
    inside, before = text[span.start:span.end], text[max(0, span.start - 30):span.start]
    digits = digits_of(inside)
    letters = [c for c in inside if c.isalpha()]
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(inside, inside[1:]))
    rest = inside[4:].replace(" ", "") + inside[:4]
    checks = span.kind == "account" and rest.isascii() and rest.isalnum() and int("".join(str(int(c, 36)) for c in rest)) % 97 == 1
    return [
        *(span.kind == k for k in LEARNED), len(inside), len(digits), len(set(digits)), len(digits) / len(inside),
        len(letters), sum(c.isupper() for c in letters) / max(1, len(letters)), changes / len(inside), inside.count("_") + inside.count("-"),
        bool(CUES[span.kind].search(before)), bool(re.search(r"[:=]\s?[\"']?\Z", before)), inside.count("("), checks,
        bool(re.search(r"[(\[{]\s?(?:at|dot)|\sdot\s", inside, re.I)), digits[:1] in ("0", "9"),
        (inside.count("/") + inside.count(".")) / len(inside), bool(KEY_STARTS.match(inside)),
        bool(SECRET_NAME.search(re.sub(r"[:=]\s?[\"']?\Z", "", before))),
    ]


class Judge(NamedTuple):
    """Trees and, per kind, the probability from which a candidate is redacted."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def select(self, text: str, candidates: list[Span]) -> list[Span]:
        if not candidates:
            return []
        scores = self.trees.probability(np.array([features(text, c) for c in candidates], float))
        picked: list[Span] = []
        for score, span in sorted(zip(scores, candidates), key=lambda x: (-x[0], x[1])):
            if score >= self.thresholds[span.kind] and all(span.end <= p.start or p.end <= span.start for p in picked):
                picked.append(span)
        return picked


@lru_cache(maxsize=1)
def trained_judge(examples: int = 6000, precision: float = PRECISION) -> Judge:
    """Trees fitted to two thirds of the examples, thresholds to the others."""
    x, y, kinds = [], [], []
    for text, personal in labelled_examples(examples):
        for span in candidate_spans(text):
            x.append(features(text, span))
            y.append(any(a < span.end and span.start < b for a, b in personal))
            kinds.append(span.kind)
    x, y, kinds, held = np.array(x, float), np.array(y, float), np.array(kinds), np.arange(len(y)) % 3 == 0
    trees = fit_trees(x[~held], y[~held])
    scores = trees.probability(x)
    return Judge(trees, {k: max(0.5, threshold_for(scores[at], y[at], precision))
                         for k in LEARNED for at in [held & (kinds == k)]})


def personal_spans(text: str, judge: Judge) -> list[Span]:
    """All spans by start, then by the order of ``KINDS``; learned ones never overlap strict ones."""
    strict = strict_spans(text)
    taken = [c for c in candidate_spans(text) if all(c.end <= s.start or s.end <= c.start for s in strict)]
    return sorted(strict + judge.select(text, taken), key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def find_personal_data(docs: DataFrame, text_column: str = "text", redact: bool = False) -> DataFrame:
    """All columns of ``docs`` and an array ``COLUMN`` of (start, end, kind), in code points.

    ``redact`` also replaces each span in the text by its kind in brackets;
    overlapping spans become one, named after the first.  Whole texts are
    searched; null and empty ones hold nothing and stay as they are.  A column
    that already has the name ``COLUMN`` is replaced.
    """
    docs, judge = docs.drop(COLUMN), trained_judge()
    spans = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                                      T.StructField("kind", T.StringType())]))
    schema = T.StructType([*docs.schema.fields, T.StructField(COLUMN, spans)])
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    marks = np.zeros(256, bool)
    marks[list(b"0123456789@:=")] = True

    def search(batches):
        for batch in text_slices(batches, text_column):
            column = batch.column(text_column)
            data, offsets = text_bytes(column)
            marked = sums(marks[data], offsets) > 0
            texts = column.to_pylist()
            found = [personal_spans(t, judge) if t and (m or AT.search(t)) else [] for t, m in zip(texts, marked)]
            columns = list(batch.columns)
            if redact:
                columns[batch.schema.get_field_index(text_column)] = pa.array(map(redacted, texts, found), column.type)
            rows = [[s._asdict() for s in spans] for spans in found]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(rows, kind)], schema.names)

    return docs.mapInArrow(search, schema)


def redacted(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span, or run of overlapping spans, replaced by ``[KIND]``."""
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at:span.start], f"[{span.kind.upper()}]"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]]) if spans else text


def without_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows with personal data redacted from the text."""
    return keep_columns(docs, lambda plain, names: find_personal_data(plain, names[text_column], redact=True))
