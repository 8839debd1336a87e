"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallystar.llm import lexical_search as search

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def scored_one_by_one(docs, items, k):
    texts = [(i, Counter(words(t))) for i, t in docs]
    texts = [(i, c, sum(c.values())) for i, c in texts if c]
    n_docs, n_words = len(texts), sum(n for _, _, n in texts)
    df = Counter(w for _, c, _ in texts for w in c)
    out = []
    for item, text in set(items):
        found = []
        for i, c, n in texts:
            m = 75 + 25 * n * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                        * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in words(text) if w in c)
            if score > 0:
                found.append((-score, i is not None, i or 0, i))
        out += [(item, rank, f[3], -f[0]) for rank, f in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(8)
    letters = ["the", "of", "a", "Été", "x1", "été", "ÉTÉ", "中文", "rare", "Word", "-", "_x", "B", "b"]

    def text(n):
        return draw.choice([" ", ", ", "\n"]).join(draw.choice(letters[:draw.randint(2, 14)]) for _ in range(n))

    docs = [(i, text(draw.randint(0, 40))) for i in range(900)]
    docs += [(None, "rare word"), (5, "rare word"), (5, "rare word"), (7, None), (8, ""), (9, "the of " * 60000)]
    items = [(i, text(draw.randint(1, 12))) for i in range(30)]
    return docs, [*items, items[0], (3, "rare"), (None, "word b"), (77, None), (78, "nowhere"), (79, "..")]


@pytest.mark.parametrize("portion", [search.PORTION, 300])
def test_results_equal_scoring_every_document(spark, tables, portion):
    docs, items = tables
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("own")).repartition(5)
    got = search.best_documents(frame, spark.createDataFrame(items, "item_id long, text string"), 20, portion)
    assert sorted(map(tuple, got.collect()), key=str) == scored_one_by_one(docs, items, 20)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search.best_documents(docs.limit(0), items).count() == 0
    assert search.best_documents(docs, items.limit(0)).count() == 0


def test_pair_bounds_skip_blocks_that_single_words_would_open(spark):
    # Made-up blocks: a few documents hold both words, later ones only one of them, but often.
    rows = [(i, "left right " * 6) for i in range(64)]
    rows += [(i, ("left " if i % 2 else "right ") * 12) for i in range(64, 64 * 20)]
    queries = search.Queries.of([(0, "left right")])
    counted = search.count_words(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), queries)
    corpus = search.describe(counted, 2)
    pairs, own = queries.pairs(corpus.weights)
    index = [r.asDict() for r in search.build_index(counted, corpus, pairs).collect()]
    best, opened = search.search_blocks(iter(index), queries, corpus, own, 20)
    assert best[0].keys.tolist() == list(range(20))
    single = [sum(search.Block(r, corpus).impacts.max(axis=1)) for r in index]
    assert opened < sum(bound >= best[0].least for bound in single)
