"""Removing every byte that belongs to a longer string seen earlier in the corpus.

A byte goes if some string of ``LENGTH`` bytes around it also starts earlier: in a
document with a smaller id, or before in the same one. Sorting all suffixes would
need a row for each byte. Here a sample of them is sorted first:

1. Of the ``GRAM``-byte strings inside any ``LENGTH`` bytes, the one with the smallest
   hash is their anchor. Equal strings have equal anchors at equal places, so both
   are met where their anchors are sorted next to each other. There is one anchor
   for about 26 bytes.
2. Starts in a row that share an anchor are one range. Ranges with the same anchor
   and the same bytes repeat as a whole: all but the first are settled.
3. What is left are first ranges that share an anchor but differ around it, at the
   edges of repeated passages. Only their suffixes are sorted one by one, and each is
   compared with the one before it.

Results go back to the partition of the documents that they came from, as a file for
each partition in the shared folder, so the texts themselves are never moved.

* Null texts are empty; texts shorter than ``LENGTH`` stay whole.
* Rows that repeat a ``doc_id`` are documents of their own, in stored order; null ids
  come first.
* Partitions must hold the same rows whenever they are read, as those of stored
  tables do; otherwise the job fails.
* Columns named like the result's own are replaced, others are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.common import read, slices
from tallystar.llm.token_files import open_folder
from tallystar.session import new_run_dir

LENGTH = 100
GRAM = 50
#: Anchors are chosen among so many neighbouring places.
CHOICES = LENGTH - GRAM + 1
#: A place is a partition's number and, in so many bits, a byte among its texts.
PLACE_BITS = 38
NULL_KEY = np.iinfo(np.int64).min

_BASE = 0x5851F42D4C957F2D
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

ANCHORS = "anchor long, around long, doc_id long, place long, size int"
MARKS = "place long, size int, open boolean"
SUFFIXES = "anchor long, prefix long, doc_id long, place long"


def _power_tables(size: int) -> list[np.ndarray]:
    """The hash's base and its inverse, to the powers from 0 on."""
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


class Hashes:
    """Hashes of any stretch of some bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.inverse[start]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0x9E3779B97F4A7C15)
        return value ^ value >> np.uint64(29)


def anchor_ranges(data: np.ndarray, ends: np.ndarray) -> tuple[Hashes, np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of starts with one anchor: first start, number of starts, and the anchor's place.

    ``data`` holds the texts in a row and ``ends`` where each ends.
    """
    hashes, n = Hashes(data), len(data)
    if n < LENGTH:
        return hashes, *[np.zeros(0, np.int64)] * 3
    at = np.arange(n - GRAM + 1)
    low = np.uint64((1 << 28) - 1)
    best = hashes.of(at, at + GRAM) & ~low | at.astype(np.uint64)
    width = 1
    while 2 * width <= CHOICES:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    rest = CHOICES - width
    best = np.minimum(best[:len(best) - rest], best[rest:])
    anchor = (best & low).astype(np.int64)
    # A start counts if its text has LENGTH bytes from there on.
    room = np.repeat(ends, np.diff(ends, prepend=0))[:len(anchor)]
    valid = np.arange(len(anchor)) + LENGTH <= room
    edge = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | np.diff(valid, prepend=False))
    size = np.diff(np.append(edge, len(anchor)))
    kept = valid[edge]
    return hashes, edge[kept], size[kept], anchor[edge[kept]]


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Bytes before them in the partition, ids, joined bytes and ends of a few texts at a time."""
    before = 0
    for batch in batches:
        for start, texts in slices(batch["text"]):
            data = [t.encode() for t in texts]
            joined = np.frombuffer(b"".join(data), np.uint8)
            yield before, batch["doc_id"].slice(start, len(texts)), joined, np.cumsum([*map(len, data)])
            before += len(joined)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    for before, ids, data, ends in _joined(batches):
        hashes, start, size, anchor = anchor_ranges(data, ends)
        around = hashes.of(start, start + size - 1 + LENGTH) \
            + ((anchor - start) * 64 + size).astype(np.uint64) * np.uint64(_BASE)
        keys = ids.fill_null(NULL_KEY).to_numpy()[np.searchsorted(ends, start, "right")]
        yield pa.RecordBatch.from_pydict(
            {"anchor": hashes.of(anchor, anchor + GRAM).view(np.int64), "around": around.view(np.int64),
             "doc_id": keys, "place": (part << PLACE_BITS) + before + start, "size": size.astype(np.int32)})


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Later copies of ranges, and (``open``) first ones that share an anchor with others.

    Rows come sorted by anchor, bytes, and order in the corpus.
    """
    last: tuple[int, int] | None = None
    waiting = None  # the latest first range, if it isn't known to share its anchor yet
    for batch in batches:
        anchor, around, place, size = (batch[c].to_numpy() for c in ("anchor", "around", "place", "size"))
        if not len(anchor):
            continue
        same_anchor = np.append(last is not None and anchor[0] == last[0], anchor[1:] == anchor[:-1])
        same = same_anchor & np.append(last is not None and around[0] == last[1], around[1:] == around[:-1])
        heads = np.flatnonzero(~same)
        shares = same_anchor[heads]
        followed = np.append(shares[1:], False)
        if waiting is not None and len(heads) and shares[0]:
            yield _marks(*waiting, True)
        if len(heads):
            waiting = None
            if not shares[-1]:
                waiting = place[heads[-1:]], size[heads[-1:]]
        opened = heads[shares | followed]
        yield _marks(place[same], size[same], False)
        yield _marks(place[opened], size[opened], True)
        last = int(anchor[-1]), int(around[-1])


def _marks(place: np.ndarray, size: np.ndarray, opened: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"place": place, "size": size, "open": np.full(len(place), opened)})


def _by_partition(marks: DataFrame, name: str) -> str:
    """Write marks as one folder for each partition of the documents; returns the top folder."""
    folder = new_run_dir(marks.sparkSession, name)
    part = F.shiftright("place", PLACE_BITS).cast("int")
    (marks.withColumn("part", part).repartition("part").sortWithinPartitions("part", "place")
     .write.partitionBy("part").parquet(folder))
    return folder


def _own_marks(folder: str) -> tuple[np.ndarray, np.ndarray]:
    """This partition's marks: bytes before each range, and its size."""
    part = TaskContext.get().partitionId()
    store, top = open_folder(folder)
    path = f"{top}/part={part}"
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    files = sorted(f.path for f in store.get_file_info(fs.FileSelector(path)) if f.path.endswith(".parquet"))
    found = pa.concat_tables([pq.read_table(store.open_input_file(f), columns=["place", "size"]) for f in files])
    place = found["place"].to_numpy() - (part << PLACE_BITS)
    order = np.argsort(place, kind="stable")
    return place[order], found["size"].to_numpy()[order].astype(np.int64)


def _suffixes(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each start of this partition's open ranges, with hashes of its anchor and its bytes."""
    place, size = _own_marks(folder)
    for before, ids, data, ends in _joined(batches):
        a, b = np.searchsorted(place, [before, before + len(data)])
        if a == b:
            continue
        hashes = Hashes(data)
        start = np.repeat(place[a:b] - before, size[a:b])
        start += np.arange(len(start)) - np.repeat(np.cumsum(size[a:b]) - size[a:b], size[a:b])
        prefix = hashes.of(start, start + LENGTH)
        keys = ids.fill_null(NULL_KEY).to_numpy()[np.searchsorted(ends, start, "right")]
        yield pa.RecordBatch.from_pydict(
            {"anchor": hashes.of(start + LENGTH // 2, start + LENGTH).view(np.int64),
             "prefix": prefix.view(np.int64), "doc_id": keys,
             "place": (TaskContext.get().partitionId() << PLACE_BITS) + before + start})


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes that begin with the same bytes as the one sorted before them."""
    last = None
    for batch in batches:
        rows = np.stack([batch["prefix"].to_numpy(), batch["anchor"].to_numpy()])
        if rows.shape[1]:
            same = np.append(last is not None and bool((rows[:, 0] == last).all()),
                             (rows[:, 1:] == rows[:, :-1]).all(axis=0))
            place = batch["place"].to_numpy()[same]
            yield _marks(place, np.ones(len(place), np.int32), False)
            last = rows[:, -1]


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes.

    ``kept`` is binary, as a cut may fall inside a character.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    order = ["doc_id", "place"]
    step = new_run_dir(docs.sparkSession, "repeat-ranges")
    (rows.mapInArrow(_anchors, ANCHORS).repartition("anchor")
     .sortWithinPartitions("anchor", "around", *order).mapInArrow(_settle, MARKS).write.parquet(step))
    marks = docs.sparkSession.read.schema(MARKS).parquet(step)
    opened = _by_partition(marks.where("open"), "repeat-edges")
    later = (rows.mapInArrow(lambda batches: _suffixes(opened, batches), SUFFIXES).repartition("prefix")
             .sortWithinPartitions("prefix", "anchor", *order).mapInArrow(_later, MARKS))
    folder = _by_partition(marks.where("not open").unionAll(later), "repeats")

    def cut(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        place, size = _own_marks(folder)
        before = 0
        for batch in texts:
            out = []
            for _, part in slices(batch):
                for text in part:
                    data = text.encode()
                    a, b = np.searchsorted(place, [before, before + len(data)])
                    out.append(_cut(data, place[a:b] - before, size[a:b]))
                    before += len(data)
            yield pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                           ("n_spans", pa.int64()), ("kept", pa.binary())]))
        if len(place) and place[-1] >= before:
            raise ValueError("a partition held other rows than before; write the documents as a table first")

    cut.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    result = "n_bytes long, n_removed long, n_spans long, kept binary"
    names = ("n_bytes", "n_removed", "n_spans", "kept")
    return (docs.withColumn("_cut", F.arrow_udf(cut, result).asNondeterministic()("text"))
            .withColumns({n: F.col(f"_cut.{n}") for n in names}).drop("_cut"))


def _cut(data: bytes, start: np.ndarray, size: np.ndarray) -> dict[str, int | bytes]:
    """Remove ``LENGTH`` bytes from each start of the ranges on."""
    if not len(start):
        return {"n_bytes": len(data), "n_removed": 0, "n_spans": 0, "kept": data}
    ends = np.maximum.accumulate(start + size - 1 + LENGTH)
    first = np.flatnonzero(np.append(True, start[1:] > ends[:-1]))
    low, high = start[first], ends[np.append(first[1:], len(start)) - 1]
    if high[-1] > len(data):
        raise ValueError("a partition held other rows than before; write the documents as a table first")
    kept = b"".join(data[a:b] for a, b in zip([0, *high.tolist()], [*low.tolist(), len(data)], strict=True))
    return {"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": len(low), "kept": kept}


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document, as counts and a checksum."""
    return without_repeats(read(spark, root).select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
