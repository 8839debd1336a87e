"""Token ids as flat binary files that training jobs can memory-map.

Every partition of the sorted documents becomes three files with one name:

* ``.ids``: the ids of its documents in a row, each an unsigned integer of 16
  bits if the vocabulary allows, else of 32 bits;
* ``.offsets``: where each document begins in ``.ids``, counted in ids, and the
  end of the last one, as 64-bit integers;
* ``.keys``: the documents' ids as 64-bit integers.

The table of files names the files that count and gives each the number of ids
before it, a running sum over the partitions. A task that runs twice writes
files of another name, so the table never mixes two attempts.

* A null text is an empty one; it holds only the end id.
* Documents are in ascending order of ``doc_id``, null ids first and equal ids in
  the order of their texts. A null id is stored as the smallest 64-bit integer.
* No documents make an empty table. Other columns aren't stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.common import read, slices, written
from tallystar.llm.tokens import default_tokenizer, encoder
from tallystar.session import new_run_dir

END_ID = 2
#: Ids that are handed on at once when files are read.
BATCH_IDS = 1 << 20
NULL_KEY = np.iinfo(np.int64).min
FILES = "part int, path string, width int, n_docs long, n_tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; local files are memory-mapped."""
    found, path = fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(use_mmap=True) if isinstance(found, fs.LocalFileSystem) else found, path


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` into files under ``folder``; returns the table of files with their bases."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encode = TaskContext.get(), encoder(tokenizer)
        width = 2 if encode.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        store, top = open_folder(folder)
        store.create_dir(top, recursive=True)
        path = f"{top}/part-{task.partitionId():06d}-{task.taskAttemptId()}"
        sizes, keys = [np.zeros(1, np.int64)], []
        with store.open_output_stream(f"{path}.ids") as out:
            for batch in batches:
                keys.append(batch["doc_id"].fill_null(NULL_KEY).to_numpy())
                for _, texts in slices(batch["text"]):
                    ids = encode.encode(texts, end_id)
                    sizes.append(np.array([len(x) // 4 for x in ids], np.int64))
                    out.write(np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}").tobytes())
        offsets = np.cumsum(np.concatenate(sizes))
        for name, values in (("offsets", offsets), ("keys", np.concatenate([*keys, offsets[:0]]))):
            with store.open_output_stream(f"{path}.{name}") as out:
                out.write(values.astype("<i8").tobytes())
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([task.partitionId()], pa.int32()), "path": [path],
             "width": pa.array([width], pa.int32()), "n_docs": [len(offsets) - 1],
             "n_tokens": [int(offsets[-1])]})

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    # Equal ids are told apart by their texts' hashes, so one repeated id can fill several files.
    by = ["doc_id", F.xxhash64("text")]
    files = written(rows.repartitionByRange(*by).sortWithinPartitions(*by, "text")
                    .mapInArrow(write, FILES).where("n_docs > 0"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (ids of all before it), ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, whatever the files hold.
    """

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        for file in (row for batch in batches for row in batch.to_pylist()):
            whole = {}
            for name, kind in (("offsets", "<i8"), ("keys", "<i8"), ("ids", f"<u{file['width']}")):
                with store.open_input_file(f"{file['path']}.{name}") as source:
                    whole[name] = np.frombuffer(source.read_buffer(), kind)
            offsets, keys = whole["offsets"], whole["keys"]
            at = 0
            while at < len(keys):
                end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BATCH_IDS, "right")) - 1)
                part, key = offsets[at:end + 1], keys[at:end]
                at = end
                ids = [whole["ids"][a:b].astype("<u4").tobytes()
                       for a, b in zip(part[:-1], part[1:], strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": pa.array(key, mask=key == NULL_KEY), "start": part[:-1] + file["base"],
                     "n_tokens": np.diff(part), "ids": ids})

    # One task per file: a given number of partitions is never merged.
    files = written(files, "token-file-table")
    n = max(1, files.count())
    return files.repartitionByRange(n, "part").mapInArrow(load, DOCUMENTS)


def token_file_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and report each one's place and checksum in them."""
    folder = new_run_dir(spark, "tokens")
    files = write_token_files(read(spark, root), folder, tokenizer or default_tokenizer())
    return (read_token_files(files, folder)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))
