"""Secrets in text: fixed patterns, and character Markov models for the rest.

Assignments to credential names, access key ids and long hexadecimal strings
are found by pattern. Any other long token is judged by two character
Markov models, one of random strings and one of ordinary identifiers: it counts
as a secret when its log-likelihood ratio outweighs the prior odds against it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
REDACTED = "[SECRET]"

_SYMBOLS = np.full(128, 63, np.int64)
for _i, _c in enumerate("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"):
    _SYMBOLS[ord(_c)] = _i
_SYMBOLS[[ord(c) for c in "+/_=-"]] = 62
# Small letters, capitals, digits and signs.
_CLASSES = np.repeat([0, 1, 2, 3], [26, 26, 10, 2])


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every pattern match that is long enough."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _transitions(token: str) -> np.ndarray:
    codes = _SYMBOLS[np.frombuffer(token.encode("ascii"), np.uint8)]
    return codes[:-1] * 64 + codes[1:]


@dataclass
class TokenModel:
    """``ratio`` holds the log-likelihood ratio of each character transition."""

    ratio: np.ndarray
    prior: float

    def is_secret(self, token: str) -> bool:
        # Each transition counts once, so a repeated letter is no evidence.
        return float(self.ratio[np.unique(_transitions(token))].sum()) > self.prior


def train(samples: list[tuple[str, int]], prior: float = np.log(1e6)) -> TokenModel:
    """Fit both Markov models on ``(token, 1 for random or 0 for ordinary)`` samples.

    ``prior`` is the log odds that a long token is ordinary. Rare transitions
    borrow from how often the classes of their characters follow each other.
    """
    counts = np.zeros((2, 64 * 64))
    for token, label in samples:
        np.add.at(counts[label], _transitions(token), 1)
    logs = np.stack([np.log(_smoothed(c.reshape(64, 64))).ravel() for c in counts])
    return TokenModel(logs[1] - logs[0], float(prior))


def _smoothed(counts: np.ndarray, weight: float = 30.0) -> np.ndarray:
    """Transition probabilities, backed by those between character classes."""
    member = np.eye(4)[_CLASSES]
    classes = member.T @ counts @ member + 1
    classes /= classes.sum(1, keepdims=True)
    backing = member @ (classes / member.sum(0)) @ member.T
    return (counts + weight * backing) / (counts.sum(1, keepdims=True) + weight)


def labelled_tokens(documents: DataFrame, texts: int = 1000, words_each: int = 200) -> list[tuple[str, int]]:
    """Labelled samples from at most ``texts`` documents, chosen by a hash.

    Each gives at most ``words_each`` words. Words of letters are the ordinary identifiers, alone and joined as names
    are. Values found by the fixed patterns are random strings, and so are
    uniform draws from the alphabets that keys are written in.
    """

    def sample(frames):
        for frame in frames:
            out = []
            for text in frame["text"]:
                spans = fixed_spans(text)
                out += [(text[a:b], 1) for a, b, kind in spans if kind != "assign"][:words_each]
                words = re.findall(r"(?<![0-9A-Za-z])[A-Za-z]{2,}(?![0-9A-Za-z])", text)[:words_each]
                out += [(w, 0) for w in words]
                for i in range(0, len(words) - 3, 6):
                    out.append(("_-/"[i % 3].join(words[i : i + 3]), 0))
                    out.append(("".join(w.capitalize() for w in words[i + 3 : i + 6]), 0))
            yield pd.DataFrame(out, columns=["token", "label"])

    # A hash first thins all partitions to about twice the sample, so that choosing it moves few texts.
    share = min(1.0, 2 * texts / max(documents.count(), 1))
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))
    chosen = documents.select("text").filter(drawn & (F.length("text") > 0)).orderBy(F.xxhash64("text"), "text").limit(texts)
    rows = chosen.mapInPandas(sample, "token string, label int")
    found = [(r["token"], r["label"]) for r in rows.collect()]
    draw = np.random.default_rng(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    for alphabet in (letters + "0123456789", letters + letters.lower() + "0123456789+/", "0123456789abcdef"):
        found += [("".join(draw.choice(list(alphabet), 40)), 1) for _ in range(1500)]
    return found


def find_spans(text: str, model: TokenModel) -> list[tuple[int, int, str]]:
    """Pattern matches, and the long tokens outside them that look random."""
    found = fixed_spans(text)
    fixed = list(found)
    for m in _TOKEN.finditer(text):
        token = m[0]
        if token.isdigit() or any(a < m.end() and m.start() < b for a, b, _ in fixed):
            continue
        if model.is_secret(token):
            found.append((m.start(), m.end(), "random"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]))) if len(found) > len(fixed) else found


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """Replace every span, overlapping ones together, by a marker."""
    out, end = [], 0
    for start, stop, _ in spans:
        if start >= end:
            out += [text[end:start], REDACTED]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def scan_secrets(documents: DataFrame, model: TokenModel) -> DataFrame:
    """Find secrets in every whole text.

    Returns ``doc_id`` and ``spans``, an array of ``start``, ``end``
    (exclusive, in characters) and ``kind`` in text order. A null text has no
    spans. Every input row returns a row; other columns are ignored.
    """

    def scan(frames):
        for frame in frames:
            found = [find_spans(t, model) for t in frame.pop("text").fillna("")]
            frame["spans"] = [[{"start": a, "end": b, "kind": k} for a, b, k in spans] for spans in found]
            yield frame

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInPandas(scan, "doc_id long, spans array<struct<start:int,end:int,kind:string>>")


def redact_documents(documents: DataFrame, model: TokenModel) -> DataFrame:
    """The documents with every secret replaced; ``n_chars`` follows the new text."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact(t, find_spans(t, model)), na_action="ignore")

    out = documents.withColumn("text", redacted("text"))
    if "n_chars" in out.columns:
        kind = documents.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.char_length("text").cast(kind))
    return out


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts, and where they stand."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = scan_secrets(documents, train(labelled_tokens(documents)))
    return found.select(
        "doc_id",
        *[_count(F.col("spans"), kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(span_text(F.filter("spans", lambda s: s["kind"] != "random")).cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
