"""From raw documents to packed training sequences, in five stages.

``run(spark, root)`` reads ``{root}/documents.parquet`` and applies ``STAGES`` in
turn. Each stage works on all that the one before it kept, which is written as a
Parquet table in the shared working folder in between. A stage is a function of
``(spark, docs, root)``; all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm import decontamination, language, packing, personal_data, simhash
from tallystar.llm.common import read, written
from tallystar.llm.tokens import default_tokenizer

#: Below this probability of the likeliest language, a text counts as no language.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters and those that resemble none of the languages.

    Where no row names a language there is nothing to compare with, and only texts
    without letters are dropped.
    """
    model = language.train_language_model(docs)
    if not model[1]:
        return language.with_letters(docs)
    # The row is kept as one column, so that its own columns may have any name.
    found = language.identify_language(docs.select(F.struct("*").alias("_row"), "text"), model)
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark or a passage of one."""
    return decontamination.without_benchmark_items(docs, read(spark, root, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return (personal_data.redacted(docs, personal_data.train_tagger(docs))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' token ids into sequences, sources mixed as in the corpus."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep."""
    docs = read(spark, root)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
