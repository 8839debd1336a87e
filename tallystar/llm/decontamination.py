"""Finding passages of benchmark items in documents, a few edits included.

By the q-gram lemma, a passage of ``m`` characters that differs from an item by at
most ``k`` edits shares at least ``m - q + 1 - k * q`` of the item's q-grams with it,
at places whose distance shifts by at most ``k``. So shared q-grams are counted in
diagonal bands of width ``2k``, each overlapping the next by half, and only bands that
reach the bound are aligned. The alignment, limited to the band, tells the true number
of edits.

Items longer than ``PASSAGE`` characters are also cut into overlapping passages, each
with a budget of its own, so that a document holding a good part of an item is found
too: any copied run of ``PASSAGE + PASSAGE_STEP`` characters holds a whole passage.

Texts are compared without regard to case, and any white space counts as one space.
A benchmark too large for one index is dealt into blocks. Each block meets every text,
and its finds are written before the next one is indexed, so that no process holds more
than one.

* Null and empty texts and items match nothing.
* Items shorter than ``q`` characters are only found as they are written.
* Repeated items are each reported, under their own ids.
* Other columns of the documents are kept, those named like the result's own replaced.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.common import per_text, read, written

#: Characters in a q-gram, and edits allowed in each hundred characters of an item.
Q = 12
EDITS_PER_100 = 7
#: Characters in a passage of a longer item, and from one passage's start to the next.
PASSAGE = 64
PASSAGE_STEP = 32
#: About as many characters of items are indexed and broadcast at once; with its passages,
#: a character takes some 50 bytes of the index.
BLOCK_CHARS = 4 << 20
LEAKS = "array<struct<item_id:long, edits:int, place:long>>"
#: Places in the table that tells quickly whether a q-gram may belong to an item.
_MARKS = 1 << 20
_SPACES = re.compile(r"\s+")

Hit = tuple[int, int, int]


def plain(text: str) -> bytes:
    """Lower-case text with single spaces, one byte for each character.

    Characters beyond Latin-1 share the upper 128 values.
    """
    text = _SPACES.sub(" ", text.lower()).strip()
    try:
        return text.encode("latin-1")
    except UnicodeEncodeError:
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        return np.where(codes < 256, codes, 128 + codes % 128).astype(np.uint8).tobytes()


def grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` bytes from each place on."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    eights = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view("<u8").ravel()
    return eights[:8 - Q] * np.uint64(0x9E3779B97F4A7C15) + eights[Q - 8:] * np.uint64(0xC2B2AE3D27D4EB4F)


def _place(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(44)).astype(np.int64)


def passages(item: bytes) -> list[bytes]:
    """The overlapping passages of a long item, the last one at its end; none of a short one."""
    last = len(item) - PASSAGE
    return [item[at:at + PASSAGE] for at in [*range(0, last, PASSAGE_STEP), last]] if last > 0 else []


def _distinct(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns in ascending order, and how often each occurs."""
    ordered = columns[:, np.lexsort(columns[::-1])]
    first = np.flatnonzero(np.append(True, (ordered[:, 1:] != ordered[:, :-1]).any(axis=0)))
    return ordered[:, first], np.diff(np.append(first, ordered.shape[1]))


@dataclass
class BenchmarkIndex:
    """The q-grams of a block of items, sorted, with the part and place of each.

    The parts of an item are the whole of it, which comes first, and its passages.
    """

    items: list[tuple[int, bytes]]
    parts: list[tuple[int, bytes]] = field(init=False)
    sizes: np.ndarray = field(init=False)
    grams: np.ndarray = field(init=False)
    part: np.ndarray = field(init=False)
    at: np.ndarray = field(init=False)
    marks: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.parts = [(i, part) for i, (_, text) in enumerate(self.items) for part in (text, *passages(text))]
        self.sizes = np.array([len(text) for _, text in self.parts], np.int64)
        each = [grams(np.frombuffer(text, np.uint8)) for _, text in self.parts]
        every = np.concatenate([np.zeros(0, np.uint64), *each])
        order = np.argsort(every, kind="stable")
        self.grams = every[order]
        self.part = np.repeat(np.arange(len(each), dtype=np.int32), [len(g) for g in each])[order]
        self.at = np.concatenate([np.zeros(0, np.int32), *[np.arange(len(g), dtype=np.int32) for g in each]])[order]
        self.marks = np.zeros(_MARKS, bool)
        self.marks[_place(every)] = True

    def matches(self, texts: list[str]) -> list[list[Hit]]:
        """For each text, ``(item number, edits, place)`` of the items that it holds.

        Of an item that is not there as a whole, the closest passage counts.
        """
        found: list[list[Hit]] = [[] for _ in texts]
        whole = set()
        data = [plain(t) for t in texts]
        # All texts in a row; a q-gram that crosses from one to the next is never an item's.
        joined = np.frombuffer(b"\0".join(data), np.uint8)
        starts = np.cumsum([0, *[len(d) + 1 for d in data]])
        here = grams(joined)
        seen = np.flatnonzero(self.marks[_place(here)])
        first = np.searchsorted(self.grams, here[seen], "left")
        count = np.searchsorted(self.grams, here[seen], "right") - first
        place = np.repeat(seen, count)
        entry = np.arange(len(place)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
        # The bands come in the order of texts and parts, an item's whole before its passages.
        for text, part, shift, width in self._bands(place, self.part[entry], place - self.at[entry], starts):
            item, is_whole = self.parts[part][0], self._is_whole(part)
            if not is_whole and (text, item) in whole:
                continue
            hit = self._align(data[text], part, shift - int(starts[text]), width)
            if hit is not None:
                found[text].append((part, *hit))
                if is_whole:
                    whole.add((text, item))
        for part in np.flatnonzero((self.sizes > 0) & (self.sizes < Q)).tolist():
            for text, d in enumerate(data):
                if (at := d.find(self.parts[part][1])) >= 0:
                    found[text].append((part, 0, at))
        return [self._best(hits) for hits in found]

    def budget(self, part: int | np.ndarray) -> np.ndarray:
        """Edits allowed in a part, at most as many as leave one shared q-gram for sure."""
        size = self.sizes[part]
        return np.clip(size * EDITS_PER_100 // 100, 0, np.maximum(size - Q, 0) // Q)

    def _is_whole(self, part: int) -> bool:
        return part == 0 or self.parts[part - 1][0] != self.parts[part][0]

    def _bands(self, place: np.ndarray, part: np.ndarray, shift: np.ndarray,
               starts: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Text, part, first diagonal and width of the bands with enough shared q-grams.

        Bands of one part that touch are taken together, as in a long run of one character.
        """
        if not len(place):
            return []
        text = np.searchsorted(starts, place, "right") - 1
        edits = self.budget(part)
        half = np.maximum(edits, 1)
        band = (shift + self.sizes[part]) // half
        # Each diagonal lies in two bands, which begin half a width apart.
        keys = np.stack([np.tile(text, 2), np.tile(part, 2), np.concatenate([band, band - 1]),
                         np.tile(place - shift, 2)])
        bands, counts = _distinct(_distinct(keys)[0][:3])
        size = self.sizes[bands[1]]
        enough = counts >= size - Q + 1 - self.budget(bands[1]) * Q
        if not enough.any():
            return []
        text, part, band = bands[:, enough]
        first = np.ones(len(text), bool)
        first[1:] = (np.diff(text) != 0) | (np.diff(part) != 0) | (np.diff(band) > 2)
        first = np.flatnonzero(first)
        last = np.append(first[1:], len(text)) - 1
        half = np.maximum(self.budget(part[first]), 1)
        return [*zip(text[first].tolist(), part[first].tolist(),
                     (band[first] * half - self.sizes[part[first]]).tolist(),
                     ((band[last] - band[first] + 2) * half).tolist(), strict=True)]

    def _align(self, text: bytes, number: int, shift: int, reach: int) -> tuple[int, int] | None:
        """Fewest edits and place of the part near ``reach`` diagonals, if within its budget."""
        item, edits = self.parts[number][1], int(self.budget(number))
        low = max(0, shift - edits)
        part = text[low:max(0, shift + reach + len(item) + edits)]
        if (at := part.find(item)) >= 0:
            return 0, low + at
        if not edits or not part:
            return None
        data = np.frombuffer(part, np.uint8)
        # Row by row over the item; a passage may begin and end anywhere in the part.
        steps = np.arange(len(data) + 1)
        row = np.zeros(len(data) + 1, np.int64)
        for i, char in enumerate(item, 1):
            ways = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (data != char)))
            row = np.minimum.accumulate(ways - steps) + steps
            if row.min() > edits:
                return None
        end = int(row.argmin())
        return (int(row[end]), max(0, low + end - len(item))) if row[end] <= edits else None

    def _best(self, hits: list[Hit]) -> list[Hit]:
        """The closest place of each item, or of one of its passages if the whole isn't there."""
        best: dict[int, Hit] = {}
        for part, edits, at in sorted(hits, key=lambda h: (not self._is_whole(h[0]), h[1], h[2])):
            item = self.parts[part][0]
            best.setdefault(item, (item, edits, at))
        return sorted(best.values())


def _leaks(docs: DataFrame, index: BenchmarkIndex) -> tuple[DataFrame, Broadcast]:
    """``docs`` with the finds of one block as ``leaks``, and the block's broadcast."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def find(texts: list[str]) -> pa.Array:
        index = shared.value
        return pa.array([[{"item_id": index.items[i][0], "edits": k, "place": at}
                          for i, k, at in hits] for hits in index.matches(texts)],
                        pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()),
                                            ("place", pa.int64())])))

    return docs.withColumn("leaks", per_text(LEAKS, find)("text")), shared


def _index(items: DataFrame) -> BenchmarkIndex:
    rows = items.select("item_id", "text").collect()
    return BenchmarkIndex([(i, plain(text)) for i, text in sorted(rows)])


def _block_finds(docs: DataFrame, items: DataFrame) -> DataFrame:
    """What the texts hold of one block, written: ``_text`` (a digest) and ``leaks``, once for each text."""
    found, shared = _leaks(docs.select("text"), _index(items))
    finds = written(found.where(F.size("leaks") > 0).select(_digest().alias("_text"), "leaks")
                    .dropDuplicates(["_text"]), "benchmark-finds")
    shared.destroy()
    return finds


def _digest() -> Column:
    return F.sha2(F.col("text").cast("binary"), 256)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``: an array of ``item_id``, ``edits`` and ``place``, empty if clean.

    ``place`` counts characters of the text with single spaces. If only passages of an item
    are there, ``edits`` and ``place`` are those of the closest one.
    """
    items = benchmark.where("item_id is not null and length(trim(text)) > 0").select("item_id", "text")
    size = items.agg(F.sum(F.length("text"))).head()[0] or 0
    if size <= BLOCK_CHARS:
        return _leaks(docs, _index(items))[0]
    blocks = -(-size // BLOCK_CHARS)
    numbered = written(items.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks))),
                       "benchmark-blocks")
    finds = [_block_finds(docs, numbered.where(F.col("block") == n)) for n in range(blocks)]
    every = (reduce(DataFrame.unionAll, finds).groupBy("_text")
             .agg(F.sort_array(F.flatten(F.collect_list("leaks"))).alias("leaks")))
    return (docs.drop("leaks").withColumn("_text", _digest()).join(every, "_text", "left").drop("_text")
            .withColumn("leaks", F.coalesce("leaks", F.array().cast(LEAKS))))


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item and no passage of one."""
    rows = docs.select(F.struct("*").alias("_row"), "text")  # whatever the columns' names
    return find_benchmark_items(rows, benchmark).where(F.size("leaks") == 0).select("_row.*")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """One row for each document and benchmark item found in it."""
    docs = read(spark, root).select("doc_id", "text")
    found = find_benchmark_items(docs, read(spark, root, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))
