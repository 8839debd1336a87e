"""Quality rules: exact counts, and a model for what fixed counts don't see.

The counts cover words, symbols, repeated lines and repeated passages of eight
words. A text with too few words, or with too many words in repeated passages,
fails at once. Others are judged by a logistic regression on hashed word and
character n-grams, trained on labelled documents and calibrated on labelled ones
that it hasn't seen; a text is kept from a fixed probability on.

* Null and empty texts have no words, so they fail.
* Without labels of both kinds, the counts alone decide.
* Columns named like the result's own are replaced, others are kept.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm import training
from tallystar.llm.common import id_remainder, per_text, read
from tallystar.llm.quality_score import labelled_excerpts

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
PASSAGE_WORDS = 8
#: A text is kept from this calibrated probability of being good on.
KEPT_FROM = 0.3
#: Places in the weight table for hashed n-grams.
BUCKETS = 1 << 16
CHAR_GRAMS = (1, 3, 5)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = b"#*$%&|<>"
_OTHERS = bytes(i for i in range(256) if i not in _SYMBOLS)
#: All but the bytes that continue a code point.
_LEADING = bytes(i for i in range(256) if not 0x80 <= i < 0xC0)
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def counts(data: bytes) -> tuple[int, int, int, int, int]:
    """The values of ``COUNTS`` for a text in UTF-8."""
    words = data.split()
    chars = sum(map(len, words)) - len(data.translate(None, _LEADING))
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > PASSAGE_WORDS:
        passages = [*zip(*(words[i:] for i in range(PASSAGE_WORDS)), strict=False)]
        if len(set(passages)) < len(passages):
            times = Counter(passages)
            often = np.array([times[p] > 1 for p in passages], np.int64)
            edges = np.zeros(len(words) + 1, np.int64)
            edges[:len(often)] += often
            edges[PASSAGE_WORDS:PASSAGE_WORDS + len(often)] -= often
            repeated = int((np.cumsum(edges) > 0).sum())
    return (len(words), chars, len(data.translate(None, _OTHERS)), len(lines) - len(set(lines)), repeated)


def features(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and weights of a text's n-grams; the weights' squares sum to one."""
    text = np.frombuffer(data, np.uint8).astype(np.uint64)
    places = []
    for n in CHAR_GRAMS:
        value = np.zeros(max(0, len(text) - n + 1), np.uint64)
        for k in range(n):
            value = (value + text[k:k + len(value)] + np.uint64(n)) * _PRIME
        places.append(value >> np.uint64(48))
    # Words and pairs of neighbours, by the sum of a word's hashed bytes and their places.
    space = np.isin(text, np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8))
    first = np.flatnonzero(~space & np.append(True, space[:-1])) if len(text) else np.zeros(0, np.int64)
    if len(first):
        since = np.arange(len(text)) - np.maximum.accumulate(_starts(first, len(text)))
        mixed = np.where(space, 0, (text + np.uint64(1)) * _PRIME * (since.astype(np.uint64) * 2 + 1))
        word = np.add.reduceat(mixed.astype(np.uint64), first) * _PRIME
        places += [word >> np.uint64(48), (word[1:] + word[:-1] * np.uint64(3)) * _PRIME >> np.uint64(48),
                   # A word after itself.
                   np.where(word[1:] == word[:-1], 1, 0).astype(np.uint64)]
    found = np.bincount(np.concatenate(places).astype(np.int64), minlength=BUCKETS)
    at = np.flatnonzero(found)
    weight = np.log1p(found[at])
    return at, (weight / max(np.sqrt((weight**2).sum()), 1e-9)).astype(np.float32)


def _starts(first: np.ndarray, length: int) -> np.ndarray:
    marks = np.zeros(length, np.int64)
    marks[first] = first
    return marks


@dataclass
class QualityRules:
    """Weights by n-gram place, and the calibration's slope and offset."""

    weights: np.ndarray
    scale: np.ndarray

    def probability(self, texts: list[bytes]) -> np.ndarray:
        raw = np.array([self.weights[at] @ w for at, w in map(features, texts)])
        return 1 / (1 + np.exp(-(raw * self.scale[0] + self.scale[1])))


def train_quality_rules(docs: DataFrame, labels: DataFrame, per_label: int = 1500, chars: int = 3000,
                        steps: int = 1500) -> QualityRules | None:
    """Learn from about ``per_label`` labelled documents of each kind; a quarter calibrates."""
    rows = labelled_excerpts(docs, labels, per_label, chars)
    good = np.array([q for q, _ in rows], np.float32)
    if len(set(good.tolist())) < 2:
        return None
    seen = [features(t.encode()) for _, t in rows]
    held = np.arange(len(rows)) % 4 == 0
    learn = np.flatnonzero(~held)
    # Both kinds count alike, whatever their numbers.
    balance = np.where(good == 1, 0.5 / max(good.mean(), 1e-6), 0.5 / max(1 - good.mean(), 1e-6))
    weights = np.zeros(BUCKETS, np.float32)

    def gradients(chosen: np.ndarray) -> list[np.ndarray]:
        down = 1e-6 * weights
        for i in learn[chosen]:
            at, w = seen[i]
            down[at] += balance[i] * (1 / (1 + np.exp(-weights[at] @ w)) - good[i]) * w / len(chosen)
        return [down]

    training.fit([weights], gradients, len(learn), steps // 4, rate=0.1)
    raw = np.array([weights[at] @ w for at, w in seen], np.float32)
    scale, tuned = np.array([1, 0], np.float32), np.flatnonzero(held)

    def calibrate(chosen: np.ndarray) -> list[np.ndarray]:
        i = tuned[chosen]
        error = 1 / (1 + np.exp(-(raw[i] * scale[0] + scale[1]))) - good[i]
        return [np.array([(error * raw[i]).mean(), error.mean()], np.float32)]

    training.fit([scale], calibrate, len(tuned), steps, rate=0.05)
    return QualityRules(weights, scale)


def judge_quality(docs: DataFrame, rules: QualityRules | None) -> DataFrame:
    """``docs`` with ``COUNTS``, ``base_failed``, ``probability`` and ``kept``."""

    def judge(texts: list[str]) -> pa.Array:
        data = [t.encode() for t in texts]
        found = np.array([counts(d) for d in data], np.int64).reshape(-1, len(COUNTS))
        p = rules.probability(data) if rules else np.ones(len(data))
        return pa.StructArray.from_arrays([*map(pa.array, found.T), pa.array(p)], [*COUNTS, "p"])

    kinds = ", ".join(f"{c} long" for c in COUNTS)
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (docs.withColumn("_found", per_text(f"{kinds}, p double", judge)("text"))
            .withColumns({c: F.col(f"_found.{c}") for c in COUNTS} | {"probability": F.col("_found.p")})
            .drop("_found").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= KEPT_FROM)))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document; a fifth of the labels is left for tests."""
    docs = read(spark, root).select("doc_id", "text")
    labels = read(spark, root, "labels").where(id_remainder("doc_id", 5) != 0)
    return judge_quality(docs, train_quality_rules(docs, labels)).select(
        "doc_id", *COUNTS, "base_failed", "kept")
