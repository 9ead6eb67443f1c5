"""Packing documents into training sequences of several context sizes."""
from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from pricecast.llm.tokens import default_tokenizer, encoder

PIECE = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
         "sequence_id bigint, offset bigint, context int, step_group bigint")


class Packer:
    """Packs the documents of one task, a pool of bounded size at a time.

    A piece is ``(doc_id, ids of the whole document, start, length)``.
    """

    def __init__(self, contexts: tuple[int, ...], step_tokens: int, first_id: int):
        self.contexts = sorted(contexts)
        self.step_tokens = step_tokens
        self.next_sequence = self.next_group = first_id
        self.lengths: list[int] = []  # of the waiting pieces, ascending
        self.pieces: list[tuple] = []
        self.full: list[tuple[int, list[tuple]]] = []

    def _wait(self, piece: tuple) -> None:
        at = bisect.bisect_right(self.lengths, piece[3])
        self.lengths.insert(at, piece[3])
        self.pieces.insert(at, piece)

    def _take(self, at: int) -> tuple:
        del self.lengths[at]
        return self.pieces.pop(at)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Cut off whole longest windows; what is left waits for its context size."""
        longest, n = self.contexts[-1], len(ids)
        rest = n - n % longest
        self.full += [(longest, [(doc_id, ids, s, longest)]) for s in range(0, rest, longest)]
        if n > rest:
            self._wait((doc_id, ids, rest, n - rest))

    def _fill(self) -> list[tuple] | None:
        """One sequence: the longest waiting piece in its context, its gap filled from shorter ones.

        The longest piece that fits goes first; when none fits, the shortest
        is cut. Returns the pieces if they can't fill the context.
        """
        sequence = [self._take(-1)]
        context = self.contexts[bisect.bisect_left(self.contexts, sequence[0][3])]
        gap = context - sequence[0][3]
        while gap and self.pieces:
            at = bisect.bisect_right(self.lengths, gap) - 1
            doc_id, ids, start, length = self._take(max(at, 0))
            used = min(gap, length)
            sequence.append((doc_id, ids, start, used))
            if used < length:
                self._wait((doc_id, ids, start + used, length - used))
            gap -= used
        if gap:
            return sequence
        self.full.append((context, sequence))
        return None

    def pack(self, last: bool = False) -> Iterator[dict]:
        """Pack what waits and yield its rows; an unfilled sequence waits for the next pool, or is padded at the end."""
        left = None
        while self.pieces and left is None:
            left = self._fill()
        if left and last:
            self.full.append((self.contexts[-1], left))
        elif left:
            for piece in left:
                self._wait(piece)
        yield from self._rows()
        self.full = []

    def _rows(self) -> Iterator[dict]:
        """Deal the sequences of each context to step groups of equal token and near equal attention cost."""
        for context in self.contexts:
            own = [s for c, s in self.full if c == context]
            if not own:
                continue
            own.sort(key=lambda s: -sum(p[3] ** 2 for p in s))
            groups = -(-len(own) * context // self.step_tokens)
            for k, sequence in enumerate(own):
                turn, at = divmod(k, groups)
                group = self.next_group + (at if turn % 2 == 0 else groups - 1 - at)
                offset = 0
                for doc_id, ids, start, length in sequence:
                    yield {"doc_id": doc_id, "start": start, "length": length, "ids": ids[start:start + length].tobytes(),
                           "doc_tokens": len(ids), "sequence_id": self.next_sequence, "offset": offset,
                           "context": context, "step_group": group}
                    offset += length
                self.next_sequence += 1
            self.next_group += groups


def pack_sequences(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1,
                   contexts: tuple[int, ...] = (256, 512, 1024, 2048), step_tokens: int = 65_536,
                   pool_tokens: int = 2_000_000) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``text``) into sequences.

    Each document is its token ids and ``end_id``. Whole windows of the longest
    context are cut off first; the rest goes to the smallest context that holds
    it, and gaps are filled from shorter documents, the last one cut to fit. So
    every sequence is exactly full except one per task, which is to be padded to
    the longest context. Sequences of one context are dealt to step groups of
    ``step_tokens`` tokens with near equal sums of squared piece lengths.

    Returns one row per piece with its ids (little-endian unsigned 32-bit). Tasks
    pack on their own in pools of ``pool_tokens``, so nothing is shuffled and no
    task holds more than a pool and one document. A null text counts as empty and
    keeps its end id; repeated rows are packed like any others; a null doc_id
    stays null; other columns are ignored.
    """
    path = tokenizer or default_tokenizer()
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                        ("context", pa.int32()), ("step_group", pa.int64())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(contexts, step_tokens, TaskContext.get().partitionId() << 33)
        waiting = 0
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for doc_id, ids in zip(doc_ids, encoder(path).encode(x.as_py() for x in batch.column("text"))):
                packer.add(doc_id, np.concatenate([ids, end]))
                waiting += len(ids) + 1
                if waiting >= pool_tokens:
                    yield pa.RecordBatch.from_pylist(list(packer.pack()), schema)
                    waiting = 0
        yield pa.RecordBatch.from_pylist(list(packer.pack(last=True)), schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECE)
