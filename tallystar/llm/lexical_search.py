"""Ranked search for words: the best documents for each item of a query set.

A document's score for an item is the sum, over the item's words, of the word's weight
(rarer words weigh more) times an impact that grows with the word's count in the
document and falls with the document's length. All of it is whole numbers, so scores
are exact and ties are real ties.

The index holds documents in small blocks. For every pair of words that some item has
side by side in its order of weights, a list gives the largest *joint* impact that one
document of each block reaches. An item's words fall into such pairs, so the sum over
them bounds every score in a block, and more tightly than the largest impacts of the
single words, which rarely meet in one document. Blocks whose bound is below the item's
``k``-th best score so far are skipped; no document that belongs in the result is.

* Letters are compared as they are, apart from A-Z, which count as a-z.
* A null text has no words. Words that an item repeats count as often as they occur.
* Equal scores rank by ascending ``doc_id``, a null one first. Repeated documents rank each.
* Items repeated in all columns are searched once; items that share only their id are
  searched each. Items without a word in common with any document have no rows.
* The result has its own columns only, so others can't clash.

Only the item set is sent to the tasks. A large one is cut into portions of bounded
size, each searched by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.common import read, slices, written

#: Documents in a block.
BLOCK = 64
#: Bytes of items that are searched for at once.
PORTION = 1 << 18
#: Stands for a null ``doc_id``.
NULL_KEY = np.iinfo(np.int64).min

#: Word characters stay, A-Z in lower case; all others become spaces.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

COUNTED = "docs binary, sizes binary, doc binary, word binary, count binary"
INDEXED = "docs binary, lengths binary, doc binary, word binary, count binary, joint binary"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLDED).split()


@dataclass
class Queries:
    """Items as rows of word numbers, and the pairs that their words fall into."""

    keys: list[int | None]
    words: list[list[int]]
    vocabulary: dict[bytes, int]

    @classmethod
    def of(cls, items: list[tuple[int | None, str | None]]) -> Queries:
        found = [words_of((text or "").encode()) for _, text in items]
        vocabulary = {w: i for i, w in enumerate(sorted(set(chain.from_iterable(found))))}
        return cls([key for key, _ in items], [[vocabulary[w] for w in ws] for ws in found], vocabulary)

    def pairs(self, weights: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """All distinct pairs, and which of them make up each item.

        A word left over is paired with the number after the last, which stands for no word.
        """
        none = len(self.vocabulary)
        number: dict[tuple[int, int], int] = {}
        own = []
        for words in self.words:
            row = sorted(words, key=lambda w: (weights[w], w)) + [none] * (len(words) % 2)
            own.append(np.array([number.setdefault(p, len(number))
                                 for p in zip(row[::2], row[1::2], strict=True)], np.int64))
        return np.array(list(number), np.int64).reshape(-1, 2), own


@dataclass
class Corpus:
    """What scores need to know of all documents."""

    documents: int
    words: int
    weights: np.ndarray

    def lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Each document's length against the average one, in hundredths and damped."""
        return 75 + (25 * sizes * self.documents) // max(self.words, 1)

    def impacts(self, word: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        return self.weights[word] * ((1_000_000_000 * count) // (1000 * count + 12 * length))


def count_words(docs: DataFrame, queries: Queries) -> DataFrame:
    """Blocks of documents with the counts of the items' words in each."""
    vocabulary, size = queries.vocabulary, max(len(queries.vocabulary), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["doc_id"].fill_null(NULL_KEY).to_numpy()
            for start, texts in slices(batch["text"]):
                words = [words_of(t.encode()) for t in texts]
                sizes = np.array([len(w) for w in words], np.int64)
                number = np.fromiter(map(vocabulary.get, chain.from_iterable(words), repeat(-1)), np.int64)
                doc = np.repeat(np.arange(len(texts)), sizes)[number >= 0]
                cells, counts = np.unique(doc * size + number[number >= 0], return_counts=True)
                doc, word = np.divmod(cells, size)
                for low in range(0, len(texts), BLOCK):
                    a, b = np.searchsorted(doc, [low, low + BLOCK])
                    yield pa.RecordBatch.from_pydict({
                        "docs": [keys[start:][low:min(low + BLOCK, len(texts))].tobytes()],
                        "sizes": [sizes[low:low + BLOCK].tobytes()],
                        "doc": [(doc[a:b] - low).astype(np.uint8).tobytes()],
                        "word": [word[a:b].astype(np.int32).tobytes()],
                        "count": [counts[a:b].astype(np.int64).tobytes()]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, COUNTED)


def describe(counted: DataFrame, n_words: int) -> Corpus:
    """The number of documents with words, of all words, and each word's weight."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_words + 2, np.int64)
        for batch in batches:
            for sizes, word in zip(batch["sizes"].to_pylist(), batch["word"].to_pylist(), strict=True):
                n = np.frombuffer(sizes, np.int64)
                total[:n_words] += np.bincount(np.frombuffer(word, np.int32), minlength=n_words)
                total[n_words:] += (np.count_nonzero(n), n.sum())
        yield pa.RecordBatch.from_pydict({"place": np.flatnonzero(total), "n": total[total > 0]})

    total = np.zeros(n_words + 2, np.int64)
    # One row for each word of the items and two more.
    for row in (counted.select("sizes", "word").mapInArrow(totals, "place long, n long")
                .groupBy("place").agg(F.sum("n").alias("n")).collect()):
        total[row["place"]] = row["n"]
    documents, words = total[n_words:].tolist()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in total[:n_words].tolist()]
    return Corpus(documents, words, np.array(weights, np.int64))


class Block:
    """The impacts of the items' words in the documents of one block."""

    def __init__(self, row: dict, corpus: Corpus):
        self.keys, length = np.frombuffer(row["docs"], np.int64), np.frombuffer(row["lengths"], np.int64)
        doc, word = np.frombuffer(row["doc"], np.uint8), np.frombuffer(row["word"], np.int32)
        held, place = np.unique(word, return_inverse=True)
        # Row 0 stands for words that no document of the block holds.
        self.row = np.zeros(len(corpus.weights) + 1, np.int64)
        self.row[held] = np.arange(1, len(held) + 1)
        self.impacts = np.zeros((len(held) + 1, len(self.keys)), np.int64)
        self.impacts[place + 1, doc] = corpus.impacts(word, np.frombuffer(row["count"], np.int64), length[doc])

    def joint(self, pairs: np.ndarray) -> np.ndarray:
        """For each pair of words, the largest sum of their impacts in one document."""
        out, rows = np.zeros(len(pairs), np.int64), self.row[pairs]
        some = np.flatnonzero(rows.any(axis=1))
        out[some] = (self.impacts[rows[some, 0]] + self.impacts[rows[some, 1]]).max(axis=1)
        return out

    def scores(self, words: np.ndarray) -> np.ndarray:
        return self.impacts[self.row[words]].sum(axis=0)


def build_index(counted: DataFrame, corpus: Corpus, pairs: np.ndarray) -> DataFrame:
    """The counted blocks with the list of joint impacts of all pairs."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                row["lengths"] = corpus.lengths(np.frombuffer(row.pop("sizes"), np.int64)).tobytes()
                row["joint"] = Block(row, corpus).joint(pairs).tobytes()
                yield pa.RecordBatch.from_pylist([row]).select(
                    ["docs", "lengths", "doc", "word", "count", "joint"])

    return counted.mapInArrow(index, INDEXED)


class Best:
    """The best documents of one item so far."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.keys, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            keys, scores = np.concatenate([self.keys, keys[good]]), np.concatenate([self.scores, scores[good]])
            first = np.lexsort((keys, -scores))[:self.k]
            self.keys, self.scores = keys[first], scores[first]
            if len(first) == self.k:
                self.least = int(self.scores[-1])


def search_blocks(rows: Iterator[dict], queries: Queries, corpus: Corpus, own: list[np.ndarray],
                  k: int) -> tuple[list[Best], int]:
    """The best documents of these blocks for each item, and how many blocks were scored for one."""
    best, opened = [Best(k) for _ in own], 0
    words = [np.array(w, np.int64) for w in queries.words]
    asked = [i for i, pairs in enumerate(own) if len(pairs)]
    flat = np.concatenate([own[i] for i in asked]) if asked else None
    starts = np.cumsum([0, *[len(own[i]) for i in asked]])[:-1]
    for row in rows if asked else ():
        bounds = np.add.reduceat(np.frombuffer(row["joint"], np.int64)[flat], starts)
        # A bound equal to the least score may hide a tie with a smaller id.
        open_for = [i for i, bound in zip(asked, bounds.tolist(), strict=True) if bound >= best[i].least]
        block = Block(row, corpus) if open_for else None
        for i in open_for:
            best[i].add(block.keys, block.scores(words[i]))
        opened += len(open_for)
    return best, opened


def search(docs: DataFrame, items: list[tuple[int | None, str | None]], k: int) -> DataFrame:
    """The ``k`` best documents for each of a bounded number of items."""
    queries = Queries.of(items)
    counted = written(count_words(docs, queries), "search-counts")
    corpus = describe(counted, len(queries.vocabulary))
    pairs, own = queries.pairs(corpus.weights)
    index = written(build_index(counted, corpus, pairs), "search-index")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        best, _ = search_blocks(rows, queries, corpus, own, k)
        for i, found in enumerate(best):
            if len(found.keys):
                yield pa.RecordBatch.from_pydict({
                    "item": np.full(len(found.keys), i), "item_id": pa.array([queries.keys[i]] * len(found.keys), pa.int64()),
                    "doc_id": pa.array(found.keys, mask=found.keys == NULL_KEY), "score": found.scores})

    place = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return (index.mapInArrow(find, "item long, item_id long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, portion: int = PORTION) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id``, ``rank``,
    ``doc_id`` and ``score``."""
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = -(-size // portion) or 1
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    return reduce(DataFrame.unionByName, [
        search(docs, [tuple(r) for r in items.where(share == i).collect()], k) for i in range(n)])


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best documents for each item of the benchmark."""
    return best_documents(read(spark, root), read(spark, root, "benchmark"))
