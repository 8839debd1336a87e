"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint has a bit for each place that is set in over half of the hashes of
a text's word shingles. Two documents are linked if their fingerprints differ in
at most ``RADIUS`` bits; groups are what links connect.

Candidates come from a covering family of bit masks. Every place of a fingerprint
gets a non-zero code of ``RADIUS + 1`` bits, and mask ``v`` keeps the places whose
code has an odd number of bits in common with ``v``. For any ``RADIUS`` places, some
``v`` has an even number in common with all of their codes, so its mask keeps none
of them: any two fingerprints that close agree under at least one of the 15 masks.
Nothing is missed, whatever the data.

A bucket with too many fingerprints for one task is dealt out again by masks over
the places that its first mask left free. That keeps the guarantee, and as copies of
a fingerprint are merged beforehand, it ends.

* Case differences of A to Z and kinds of white space don't count.
* Texts without words (null ones too) have fingerprint zero and are linked like others.
* A null ``doc_id`` joins a group but never names it, unless all its ids are null.
* Columns named like the result's own are replaced, others are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallystar.llm.common import per_text, read, written
from tallystar.operators.graph import connected_components

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
#: Fingerprints of one bucket that a task compares directly.
BUCKET_LIMIT = 2048

LINKS = "mask long, fingerprint long, other long"


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint as an unsigned integer."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = min(shingle_words, len(words))
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in
                       zip(starts[:len(words) - n + 1].tolist(), ends[n - 1:].tolist(), strict=True)],
                      ">u8")
    counts = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def covering_masks(taken: int = 0, radius: int = RADIUS) -> list[int]:
    """Masks over the places outside ``taken``, each joined with ``taken``."""
    free = [i for i in range(64) if not taken >> i & 1]
    codes = {place: 1 + i % (2**(radius + 1) - 1) for i, place in enumerate(free)}
    return [taken | sum(1 << p for p, code in codes.items() if (code & v).bit_count() % 2)
            for v in range(1, 2**(radius + 1))]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many places signed fingerprints differ."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _spanning_links(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected among ``prints``, without all of its pairs."""
    rest = prints
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = differing(rest, at) <= radius
            if near.any():
                for x in rest[near]:
                    yield int(at), int(x)
                queue.extend(rest[near])
                rest = rest[~near]


def link_buckets(batches: Iterator[pa.RecordBatch], radius: int = RADIUS,
                 limit: int = BUCKET_LIMIT) -> Iterator[pa.RecordBatch]:
    """Links within runs of rows of equal ``(mask, key)``, and the rows of too large runs.

    The latter have no ``other``; ``mask`` is then the next one to try.
    """
    held = np.zeros((3, 0), np.int64)
    too_large: tuple[int, int] | None = None

    def again(mask: int, prints: np.ndarray) -> pa.RecordBatch:
        masks = np.array([signed(m) for m in covering_masks(mask & (2**64 - 1), radius)])
        return _links(np.tile(masks, len(prints)), np.repeat(prints, len(masks)), None)

    for batch in _with_end(batches):
        if batch is not None:
            rows = np.stack([batch[c].to_numpy() for c in ("mask", "key", "fingerprint")])
            held = np.concatenate([held, rows], axis=1)
        if too_large:
            same = (held[0] == too_large[0]) & (held[1] == too_large[1])
            if same.any():
                yield again(too_large[0], held[2][same])
                held = held[:, ~same]
            if held.shape[1]:
                too_large = None
        if not held.shape[1]:
            continue
        starts = np.flatnonzero(np.concatenate(
            [[True], (held[:2, 1:] != held[:2, :-1]).any(axis=0)]))
        # The last run may go on in the next batch.
        whole = held.shape[1] if batch is None else starts[-1]
        sizes = np.diff(np.append(starts, held.shape[1]))
        if batch is None or sizes[-1] > limit:
            whole = held.shape[1]
            if batch is not None:
                too_large = (int(held[0, -1]), int(held[1, -1]))
        pairs = starts[(sizes == 2) & (starts < whole)]
        near = pairs[differing(held[2][pairs], held[2][pairs + 1]) <= radius]
        found = [np.stack([held[2][near], held[2][near + 1]], axis=1)]
        for start, size in zip(starts.tolist(), sizes.tolist(), strict=True):
            if size > 2 and start < whole:
                prints = held[2, start:start + size]
                if size > limit:
                    yield again(int(held[0, start]), prints)
                else:
                    found.append(np.array([*_spanning_links(prints, radius)], np.int64).reshape(-1, 2))
        links = np.concatenate(found)
        if len(links):
            yield _links(None, links[:, 0], links[:, 1])
        held = held[:, whole:]


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _links(mask: np.ndarray | None, fingerprint: np.ndarray, other: np.ndarray | None) -> pa.RecordBatch:
    empty = pa.nulls(len(fingerprint), pa.int64())
    return pa.RecordBatch.from_pydict({"mask": empty if mask is None else pa.array(mask),
                                       "fingerprint": pa.array(fingerprint),
                                       "other": empty if other is None else pa.array(other)})


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``radius``."""
    masks = F.array(*[F.lit(signed(m)) for m in covering_masks(0, radius)])
    todo = prints.select("fingerprint", F.explode(masks).alias("mask"))
    found = None
    while True:
        dealt = (todo.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
                 .select("mask", "key", "fingerprint"))
        step = written(dealt.repartition("mask", "key").sortWithinPartitions("mask", "key")
                       .mapInArrow(lambda batches: link_buckets(batches, radius), LINKS), "simhash-links")
        links = step.where("other is not null").select(F.col("fingerprint").alias("a"),
                                                       F.col("other").alias("b"))
        found = links if found is None else found.unionAll(links)
        todo = step.where("other is null").select("fingerprint", "mask").distinct()
        if todo.isEmpty():
            return found


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          radius: int = RADIUS) -> DataFrame:
    """``docs`` without ``text``, with ``fingerprint``, ``component_id`` and ``group_fingerprint``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, itself included.
    ``group_fingerprint`` is the group's smallest fingerprint; it tells groups apart even
    where ids repeat. Fingerprints are written as 16 hex digits.
    """

    def prints(texts: list[str]) -> pa.Array:
        return pa.array([signed(fingerprint(t.encode(), shingle_words)) for t in texts], pa.int64())

    marked = written(docs.withColumn("fingerprint", per_text("long", prints)("text"))
                     .drop("text", "component_id", "group_fingerprint"), "simhash")
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(fingerprint_links(firsts, radius)).toDF("fingerprint", "group")
    grouped = (firsts.join(groups, "fingerprint", "left")
               .withColumn("group", F.coalesce("group", "fingerprint")))
    least = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    ids = grouped.join(least, "group").select("fingerprint", "component_id",
                                              _digits("group").alias("group_fingerprint"))
    return marked.join(ids, "fingerprint").withColumn("fingerprint", _digits("fingerprint"))


def _digits(value: str) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The row with the smallest ``doc_id`` of each group of near duplicates."""
    stored = written(docs.withColumn("_row", F.monotonically_increasing_id()), "documents")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    firsts = (near_duplicate_groups(stored.select("_row", "doc_id", "text"))
              .groupBy("group_fingerprint").agg(F.min_by("_row", order).alias("_row")))
    return stored.join(firsts, "_row", "left_semi").drop("_row")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read(spark, root).select("doc_id", "text")).select(
        "doc_id", "fingerprint", "component_id")
