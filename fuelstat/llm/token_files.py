"""Write a corpus as flat files of token ids, and read documents back from them.

A part of the corpus is two files: ``.bin`` holds the ids of its documents one
after the other, as little-endian unsigned integers (of 16 bits if the whole
vocabulary fits, else of 32, as the manifest says), and ``.idx`` holds
64-bit integers, first the ids of the documents and then the ends of their
tokens in the ``.bin`` file. Parts follow each other in ascending order of
doc_id. The manifest lists them, with the number of tokens before each part
(a prefix sum), so any document or token of the corpus can be found by offset
and read through a memory map.

Every attempt of a task writes files of its own name, and the manifest names
those of the attempt that succeeded: lost executors leave no half-written part.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelstat.llm import tables
from fuelstat.llm.encoding import encoder, tokenizer_json
from fuelstat.session import cut_lineage, new_run_folder

#: Ends every document.
END_ID = 0
#: Stands for a null doc_id in the files; such documents come first.
NO_ID = -(1 << 63)
#: Documents encoded at a time.
CHUNK = 500
MANIFEST = "part int, path string, id_bytes int, n_docs long, n_tokens long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode whole texts into ``folder`` and return the manifest: part, path, id_bytes, n_docs, n_tokens, first_token.

    ``folder`` is a path or URI that every executor can write, ``tokenizer``
    the JSON text of a tokenizer. A null text counts as empty and is only its
    end id. Ids may be null or repeated.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        path = f"{root}/tokens-{part:06d}-{uuid.uuid4().hex[:12]}"
        store.create_dir(root)
        encode = encoder(tokenizer)
        end = np.array([end_id], encode.dtype).tobytes()
        doc_ids, sizes = [], []
        with store.open_output_stream(f"{path}.bin") as out:
            for batch in batches:
                doc_ids += batch.column(0).to_pylist()
                for start in range(0, len(batch), CHUNK):
                    for ids in encode.encode([t or "" for t in batch.column(1).slice(start, CHUNK).to_pylist()]):
                        out.write(ids + end)
                        sizes.append(len(ids) // len(end) + 1)
        with store.open_output_stream(f"{path}.idx") as out:
            out.write(np.array([doc_ids, np.cumsum(sizes)], "<i8").tobytes())
        if doc_ids:
            row = [[part], [path], [len(end)], [len(doc_ids)], [sum(sizes)]]
            types = [pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
            names = ["part", "path", "id_bytes", "n_docs", "n_tokens"]
            yield pa.record_batch([pa.array(v, t) for v, t in zip(row, types)], names)

    ordered = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    manifest = cut_lineage(ordered.mapInArrow(write, MANIFEST))
    before = Window.orderBy("part")
    return manifest.withColumn("first_token", F.sum("n_tokens").over(before) - F.col("n_tokens"))


def read_documents(manifest: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files that ``manifest`` lists."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        local = isinstance(store, fs.LocalFileSystem)
        for part in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{part['path']}.idx") as file:
                doc_ids, ends = np.frombuffer(file.read(), "<i8").reshape(2, -1)
            starts = np.append(0, ends[:-1])
            size, dtype = part["id_bytes"], f"<u{part['id_bytes']}"
            path = f"{part['path']}.bin"
            with pa.memory_map(path) if local else store.open_input_file(path) as file:
                ids = (np.frombuffer(file.read_at(int(size * (b - a)), int(size * a)), dtype) for a, b in zip(starts, ends))
                sums = [crc32(own.astype("<u4").tobytes()) for own in ids]
            yield pa.record_batch(
                [doc_ids, starts + part["first_token"], ends - starts, pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    parts = manifest.repartition("path")
    documents = parts.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return documents.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def token_file_report(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files in a new shared folder and report each document as read from them."""
    folder = new_run_folder(spark, "tokens")
    manifest = write_token_files(tables.documents(spark, data_dir), folder, tokenizer_json(tokenizer_path))
    return read_documents(manifest, folder)
