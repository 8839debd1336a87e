"""Document quality from a byte-level convolutional network.

Filters slide over overlapping chunks that cover the whole text; the pooled
chunks are combined into one probability that the text is good.

* Null and empty texts are scored as an empty chunk.
* Without labelled rows of both kinds every score is the network's neutral
  start value.
* Columns named ``score`` and ``predicted`` are replaced, others are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.byte_cnn import ByteConvNet
from tallystar.llm.common import balanced_sample, excerpt, id_remainder, per_text, read

#: A text counts as good from this probability on.
GOOD_FROM = 0.3


def labelled_excerpts(docs: DataFrame, labels: DataFrame, per_label: int,
                      chars: int) -> list[tuple[int, str]]:
    """Sorted ``(quality, excerpt)`` rows for training.

    The labels are sampled before they meet the texts, so the side that is
    broadcast has a bounded size.
    """
    chosen = balanced_sample(labels.select("doc_id", "quality"), "quality", "doc_id", per_label)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = (texts.join(F.broadcast(chosen), "doc_id")
            .select("quality", excerpt("text", "doc_id", chars)).limit(8 * per_label).collect())
    return sorted((int(q), t) for q, t in rows)


def train_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = 1500,
                        chars: int = 1000, steps: int = 500) -> ByteConvNet:
    """Learn ``quality`` (0 or 1) from about ``per_label`` labelled documents of each kind."""
    rows = labelled_excerpts(docs, labels, per_label, chars)
    net = ByteConvNet.create(2, widths=(2, 3, 4, 5), filters=8, window=512, overlap=64, seed=1)
    if len({q for q, _ in rows}) == 2:
        net.fit([t.encode() for _, t in rows], np.array([q for q, _ in rows]), steps)
    return net


def score_quality(docs: DataFrame, net: ByteConvNet) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1: good)."""

    def predict(texts: list[str]) -> pa.Array:
        return pa.array(net.predict([t.encode() for t in texts])[:, 1].astype(float))

    return (docs.withColumn("score", per_text("double", predict)("text"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, root)
    labels = read(spark, root, "labels").where(id_remainder("doc_id", 5) != 0)
    net = train_quality_model(docs, labels)
    return (score_quality(docs.select("doc_id", "text"), net)
            .select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score",
                    "predicted"))
