"""Packing documents into fixed-length sequences that keep a target mixture.

Each source has a queue of its documents' token ids. Slots of at most a few hundred
ids are dealt to the queues by deficit round-robin: the next slot goes to the queue
that is furthest behind its share of the mixture, and what a queue is owed is
carried on from one sequence to the next. The slots in a row, cut every
``length`` ids, are the sequences, and only the last one is padded. A slot is three quarters of
what the smallest of the larger sources, those due ``LARGER`` ids a sequence or more, is to have
in each. So every sequence holds each of them, close to its share; smaller sources get a
slot now and then.

The deficits after any number of slots follow from the shares alone: slot ``j``
of a queue with share ``w`` is due at time ``(2j + 1) / w``. So every partition
works out where its own ids go, without passing over the others' first.

* A null text is an empty one; its document holds only the end id.
* A null source is a source of its own. If there are more than ``max_queues`` sources,
  the smallest share a queue, except those with a given share.
* A queue that runs out leaves its share to the others. A share may be given for
  any source; the other sources divide what the given shares leave of 1 in proportion
  to their ids. Without shares, all sources are mixed so, and all queues last to the end.
* No documents make no pieces. Repeated rows are packed once each. The result has
  the columns of ``PIECES`` only, so others can't clash.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.common import read, slices, written
from tallystar.llm.tokens import default_tokenizer, encoder

END_ID = 1
LENGTH = 2048
#: Most ids in a slot.
SLOT = 256
#: A source due fewer ids a sequence gets a slot now and then, not a few ids in every one.
LARGER = 64
#: Shares are whole numbers of about this sum, so that times are compared exactly.
SHARES = 1 << 20

ENCODED = "doc_id long, part int, queue int, at long, n_tokens long, ids binary"
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")


class Schedule:
    """Where the slots of each queue lie in the row of all slots.

    ``sizes`` and ``shares`` hold the ids and the share of every queue.
    """

    def __init__(self, sizes: np.ndarray, shares: np.ndarray, slot: int):
        self.sizes, self.shares, self.slot = sizes, shares, slot

    def place(self, queue: np.ndarray, number: np.ndarray) -> np.ndarray:
        """The position of the first id of slot ``number`` of ``queue``."""
        due = (2 * number + 1)[:, None] * self.shares
        own = self.shares[queue][:, None]
        # Slots of each queue due earlier; among slots due at once, lower queues come first.
        first = np.arange(len(self.sizes)) < queue[:, None]
        earlier = np.where(first, (due // own + 1) // 2, -(-due // own) // 2)
        return np.minimum(earlier * self.slot, self.sizes).sum(axis=1)


def slot_size(shares: np.ndarray, length: int) -> int:
    """Ids in a slot with which each larger source enters every sequence."""
    ids = length * shares / max(shares.sum(), 1)
    return min(length, int(ids[ids >= LARGER].min(initial=4 * SLOT / 3) * 3) // 4)


def cut(schedule: Schedule, length: int, queue: np.ndarray, begin: np.ndarray,
        n_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pieces of documents that begin at id ``begin`` of their queue.

    Returns each piece's document, its start in the document, its length and its
    position in the row of all sequences.
    """
    slot, end = schedule.slot, begin + n_tokens
    count = (end - 1) // slot - begin // slot + 1
    doc = np.repeat(np.arange(len(begin)), count)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count) + (begin // slot)[doc]
    low = np.maximum(begin[doc], number * slot)
    size = np.minimum(end[doc], (number + 1) * slot) - low
    at = schedule.place(queue[doc], number) + low - number * slot
    # A slot that crosses the end of a sequence is cut there.
    room = length - at % length
    over = size > room
    doc = np.concatenate([doc, doc[over]])
    low = np.concatenate([low, (low + room)[over]])
    at = np.concatenate([at, (at + room)[over]])
    size = np.concatenate([np.minimum(size, room), (size - room)[over]])
    order = np.lexsort((low, doc))
    doc, low, at, size = doc[order], low[order], at[order], size[order]
    # Slots in a row that went to one document make one piece.
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + size[:-1]) | (at[1:] % length == 0)
    first = np.flatnonzero(new)
    return doc[first], (low - begin[doc])[first], np.add.reduceat(size, first), at[first]


def encode_queues(docs: DataFrame, sources: list[str | None], tokenizer: str, end_id: int) -> DataFrame:
    """The ids of each document and their place among those of its queue and partition."""
    numbers = F.create_map(*[F.lit(x) for i, s in enumerate(sources, 1) if s is not None
                             for x in (s, i)]) if any(s is not None for s in sources) else None
    null = F.when(F.col("source").isNull(), sources.index(None) + 1 if None in sources else 0)
    queue = F.coalesce(null, *[] if numbers is None else [numbers[F.col("source")]], F.lit(0))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, known, filled = TaskContext.get().partitionId(), encoder(tokenizer), Counter()
        for batch in batches:
            for start, texts in slices(batch["text"]):
                ids = known.encode(texts, end_id)
                own = batch.slice(start, len(texts))
                at = []
                for q, x in zip(own["queue"].to_pylist(), ids, strict=True):
                    at.append(filled[q])
                    filled[q] += len(x) // 4
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": own["doc_id"], "part": pa.array([part] * len(ids), pa.int32()),
                     "queue": own["queue"], "at": at, "n_tokens": [len(x) // 4 for x in ids],
                     "ids": ids})

    return docs.select(F.col("doc_id").cast("long"), "text", queue.cast("int").alias("queue")
                       ).mapInArrow(encode, ENCODED)


def mixture(total: np.ndarray, sources: list[str | None], shares: dict[str | None, float]) -> np.ndarray:
    """The share of every queue; the first one holds ``total[0]`` ids of sources not in ``sources``."""
    given = np.array([0.0, *[float(shares.get(s, 0)) for s in sources]])
    free = np.where([False, *[s in shares for s in sources]], 0, total)
    return given + max(0.0, 1 - given.sum()) * free / max(free.sum(), 1)


def pack(docs: DataFrame, tokenizer: str, shares: dict[str | None, float] | None = None,
         length: int = LENGTH, slot: int | None = None, end_id: int = END_ID,
         max_queues: int = 1000) -> DataFrame:
    """Pieces of documents with their place in sequences of ``length`` ids.

    Every id lies in exactly one piece. ``ids`` are little-endian unsigned 32-bit
    integers; the pieces of a sequence follow each other without a gap. ``slot`` is
    derived from the shares unless given.
    """
    shares = shares or {}
    sizes = docs.groupBy("source").count().orderBy(F.desc("count"), "source").limit(max_queues + len(shares))
    others = [r["source"] for r in sizes.collect() if r["source"] not in shares]
    sources = [*shares, *others[:max(0, max_queues - len(shares))]]
    encoded = written(encode_queues(docs, sources, tokenizer, end_id), "packing-ids")

    # The ids of a queue before each partition: one small row for each pair of them.
    ends = encoded.groupBy("queue", "part").agg(F.max(F.col("at") + F.col("n_tokens")).alias("size"))
    before = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = written(ends.withColumn("base", F.coalesce(F.sum("size").over(before), F.lit(0))),
                    "packing-bases")
    total = np.zeros(len(sources) + 1, np.int64)
    for r in bases.groupBy("queue").agg(F.sum("size").alias("size")).collect():
        total[r["queue"]] = r["size"]
    wanted = mixture(total, sources, shares)
    parts = np.maximum(1, np.rint(wanted * (SHARES / max(wanted.sum(), 1e-9)))).astype(np.int64)
    schedule = Schedule(total, parts, min(slot or slot_size(parts, length), length))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, ids in _id_slices(batch["ids"]):
                own = batch.slice(start, len(ids))
                n = own["n_tokens"].to_numpy()
                doc, low, size, at = cut(schedule, length, own["queue"].to_numpy(),
                                         own["begin"].to_numpy(), n)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": own["doc_id"].take(pa.array(doc)), "start": low, "length": size,
                     "doc_tokens": n[doc], "sequence_id": at // length, "offset": at % length,
                     "ids": [ids[d][4 * a:4 * (a + m)] for d, a, m in
                             zip(doc.tolist(), low.tolist(), size.tolist(), strict=True)]})

    return (encoded.join(bases.select("queue", "part", "base"), ["queue", "part"])
            .select("doc_id", "queue", (F.col("base") + F.col("at")).alias("begin"), "n_tokens", "ids")
            .mapInArrow(deal, PIECES))


def _id_slices(ids: pa.Array, rows: int = 500) -> Iterator[tuple[int, list[bytes]]]:
    for start in range(0, len(ids), rows):
        yield start, ids.slice(start, rows).to_pylist()


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents, sources mixed as in the corpus, and report every piece's place."""
    pieces = pack(read(spark, root), tokenizer or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
