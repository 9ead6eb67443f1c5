"""Token ids of a corpus in compressed files that can be searched without unpacking them to text."""
from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from pricecast.llm.staging import open_folder, stage
from pricecast.llm.tokens import default_tokenizer, encoder
from pricecast.llm.wavelet import WaveletMatrix


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 0,
                      file_tokens: int = 4_000_000) -> DataFrame:
    """Write the token ids of ``docs`` (``doc_id``, ``text``) to wavelet-matrix files in ``folder``, in doc_id order.

    Every document is its ids and ``end_id``. A file ends with the document that
    takes it over ``file_tokens``, which bounds a task's memory, and lists the
    doc_ids and lengths it holds. Returns one row per file, ``part``, ``path`` and
    ``n_tokens``; (doc_id order is order by ``part``). A repeated task writes under
    another name, and only files in the returned table count. A null text is empty;
    null doc_ids come first; rows of one doc_id follow each other in order of their
    texts' hashes.
    """
    path = tokenizer or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        task = TaskContext.get().partitionId()
        ids: list[np.ndarray] = []
        names: list[int | None] = []
        size = n_files = 0
        end = np.array([end_id], dtype="<u4")

        def close() -> pa.RecordBatch:
            name = f"{root}/tokens-{task:05d}-{n_files:05d}-{uuid.uuid4().hex[:8]}.wavm"
            about = {"doc_ids": names, "lengths": [len(x) for x in ids]}
            with store.open_output_stream(name) as file:
                file.write(WaveletMatrix.build(np.concatenate(ids)).to_bytes(about))
            return pa.RecordBatch.from_pydict({"part": pa.array([(task << 33) + n_files]), "path": [name], "n_tokens": pa.array([size])})

        for batch in batches:
            for doc_id, tokens in zip(batch.column("doc_id").to_pylist(), encoder(path).encode(x.as_py() for x in batch.column("text"))):
                names.append(doc_id)
                ids.append(np.concatenate([tokens, end]))
                size += len(ids[-1])
                if size >= file_tokens:
                    yield close()
                    ids, names, size, n_files = [], [], 0, n_files + 1
        if ids:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").withColumn("_text", F.xxhash64("text"))
    return stage(rows.sortWithinPartitions("doc_id", "_text").select("doc_id", "text")
                 .mapInArrow(write, "part bigint, path string, n_tokens bigint"), "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Documents in the ``files`` that ``write_token_files`` returned: ``doc_id``, ``start``, ``ids``.

    ``start`` counts the ids of all documents before it in all files; ``ids`` are
    little-endian unsigned 32-bit integers. No files give no rows.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
                with store.open_input_file(path) as file:
                    matrix, about = WaveletMatrix.from_bytes(file.read())
                ends = np.cumsum(about["lengths"])
                tokens = matrix.values().astype("<u4")
                for s in range(0, len(ends), 1_000):
                    part = ends[s:s + 1_000]
                    starts = part - np.array(about["lengths"][s:s + 1_000])
                    yield pa.RecordBatch.from_arrays([pa.array(about["doc_ids"][s:s + 1_000], pa.int64()), pa.array(first + starts),
                                                      pa.array([tokens[a:b].tobytes() for a, b in zip(starts, part)], pa.binary())],
                                                     ["doc_id", "start", "ids"])

    n_files = max(1, files.count())
    return starts.repartition(min(n_files, 10_000), "path").mapInArrow(read, "doc_id bigint, start bigint, ids binary")
