"""Language identification with a byte convolutional network.

The network is trained on the driver, on a bounded sample of excerpts of
labelled documents, and applied by the executors to whole texts in batches of
fixed-length windows.

* A text that is null or holds no letter is ``und`` with score 0.
* Without any labelled row, every text is ``und``.
* Columns named ``lang_pred`` and ``score`` are replaced, others are kept.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.byte_cnn import ByteConvNet
from tallystar.llm.common import balanced_sample, excerpt, id_remainder, per_text, read

#: Letters and signs like ½, which aren't any.
_NEARLY_LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in _NEARLY_LETTER.finditer(text))


def train_language_model(labelled: DataFrame, per_language: int = 800, chars: int = 480,
                         steps: int = 400) -> tuple[ByteConvNet, list[str]]:
    """Learn from ``text`` and ``lang`` of about ``per_language`` rows of each language."""
    known = labelled.where(F.length("text") > 0).select("doc_id", "text", "lang")
    sample = balanced_sample(known, "lang", "doc_id", per_language)
    rows = sorted(sample.select("lang", excerpt("text", "doc_id", chars)).collect())
    languages = sorted({r[0] for r in rows})
    net = ByteConvNet.create(len(languages), widths=(2, 3, 4), filters=8, window=256,
                             overlap=16, seed=1)
    if len(languages) > 1:
        net.fit([r[1].lower().encode() for r in rows],
                np.array([languages.index(r[0]) for r in rows]), steps)
    return net, languages


def identify_language(docs: DataFrame, model: tuple[ByteConvNet, list[str]]) -> DataFrame:
    """``docs`` with ``lang_pred`` and the model's probability for it as ``score``."""
    net, languages = model

    def predict(texts: list[str]) -> pa.Array:
        lettered = np.array([has_letter(t) for t in texts], bool) & bool(languages)
        found = np.full(len(texts), UNKNOWN, object)
        score = np.zeros(len(texts))
        if lettered.any():
            p = net.predict([t.lower().encode() for t, x in zip(texts, lettered, strict=True) if x])
            found[lettered] = np.array(languages, object)[p.argmax(axis=1)]
            score[lettered] = p.max(axis=1)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(score)],
                                          ["lang", "score"])

    guess = per_text("lang string, score double", predict)
    return (docs.withColumn("_guess", guess("text"))
            .withColumns({"lang_pred": F.col("_guess.lang"), "score": F.col("_guess.score")})
            .drop("_guess"))


def with_letters(docs: DataFrame) -> DataFrame:
    """The documents whose text holds a letter."""
    lettered = per_text("boolean", lambda texts: pa.array([has_letter(t) for t in texts], pa.bool_()))
    return docs.withColumn("_lettered", lettered("text")).where("_lettered").drop("_lettered")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, root).withColumn("held_out", id_remainder("doc_id", 3) == 1)
    model = train_language_model(docs.where(~F.col("held_out")))
    return (identify_language(docs.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))
