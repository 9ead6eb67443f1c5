"""Near-duplicate documents by 64-bit fingerprints of word shingles."""
from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from pricecast.llm.components import connected_components, spanning_labels
from pricecast.llm.staging import stage

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SHINGLES_AT_ONCE = 100_000
PAIRS_AT_ONCE = 4_000_000
NO_ID = -(1 << 63)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text: bit k is 1 if it is set in over half of the shingle hashes.

    Words are runs without ASCII white space, A-Z in lower case; repeated shingles
    count each time. Fewer words than a shingle form one together; a text without
    words has fingerprint 0.
    """
    words = _WORD.findall((text or "").encode().lower())
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for s in range(0, n, SHINGLES_AT_ONCE):
        part = words[s:s + SHINGLES_AT_ONCE + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(x), 42) for x in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text that tells rows of one doc_id apart) and ``fingerprint`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "text_key", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
            .mapInArrow(run, "doc_id bigint, text_key bigint, fingerprint bigint"))


class _Tile:
    """Fingerprints grouped by the bit counts of their four 16-bit quarters."""

    def __init__(self, packed: bytes):
        prints = np.frombuffer(packed, dtype="<u8")
        counts = np.bitwise_count(prints.view("<u2").reshape(-1, 4)).astype(np.int16)
        code = counts @ np.array([17 ** 3, 17 ** 2, 17, 1], dtype=np.int32)
        self.order = np.argsort(code, kind="stable")
        self.prints = prints[self.order]
        _, first, self.sizes = np.unique(code[self.order], return_index=True, return_counts=True)
        self.starts = first
        self.counts = counts[self.order][first]


def linked_pairs(left: _Tile, right: _Tile, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in the two tiles of all fingerprints that differ in at most ``radius`` bits.

    Two fingerprints differ in at least as many bits as the bit counts of their
    quarters do in sum, so only groups within the radius by those are compared.
    """
    if len(left.prints) * len(right.prints) <= PAIRS_AT_ONCE:
        yield np.nonzero(np.bitwise_count(left.prints[:, None] ^ right.prints) <= radius)
        return
    for start, size, counts in zip(left.starts, left.sizes, left.counts):
        near = np.abs(right.counts - counts).sum(axis=1) <= radius
        among = np.flatnonzero(np.repeat(near, right.sizes))
        if not len(among):
            continue
        step = max(1, PAIRS_AT_ONCE // len(among))
        for s in range(start, start + size, step):
            own = left.prints[s:min(s + step, start + size)]
            x, y = np.nonzero(np.bitwise_count(own[:, None] ^ right.prints[among]) <= radius)
            yield x + s, among[y]


def _links(a: bytes, b: bytes, same: bool, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what the pairs of two tiles join, at most one for each fingerprint."""
    left = _Tile(a)
    right = left if same else _Tile(b)
    prints = left.prints if same else np.concatenate([left.prints, right.prints])
    shift = 0 if same else len(left.prints)
    label = np.arange(len(prints))
    xs, ys, waiting = [], [], 0

    def merge() -> np.ndarray:
        every = np.arange(len(prints))
        return spanning_labels(np.concatenate([every, *xs]), np.concatenate([label, *ys]), len(prints))

    for x, y in linked_pairs(left, right, radius):
        xs.append(x)
        ys.append(y + shift)
        waiting += len(x)
        if waiting > PAIRS_AT_ONCE:
            label, xs, ys, waiting = merge(), [], [], 0
    label = merge()
    moved = np.flatnonzero(label != np.arange(len(prints)))
    return prints[moved], prints[label[moved]]


def fingerprint_links(prints: DataFrame, radius: int = 3, tile_rows: int = 65_536) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``radius`` bits, and no others.

    Fingerprints are sorted by bit count into tiles of about ``tile_rows``. Only
    tiles whose bit counts come within the radius meet; each meeting is one row
    of two packed tiles, compared with exclusive-or and bit counts.
    """
    n_tiles = max(1, -(-prints.count() // tile_rows))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b.column("fingerprint").to_numpy(zero_copy_only=False) for b in batches]
        own = np.concatenate(parts or [np.zeros(0, np.int64)]).view(np.uint64)
        if len(own):
            bits = np.bitwise_count(own)
            yield pa.RecordBatch.from_pydict({"tile": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                              "low": pa.array([bits.min()], pa.int32()), "high": pa.array([bits.max()], pa.int32()),
                                              "packed": pa.array([own.astype("<u8").tobytes()], pa.binary())})

    tiles = stage(prints.repartitionByRange(n_tiles, F.bit_count("fingerprint"), "fingerprint").select("fingerprint")
                  .mapInArrow(pack, "tile int, low int, high int, packed binary"), "tiles")
    # For each of the 65 bit counts, the last tile that begins at or below it.
    reach = tiles.select("tile", F.explode(F.sequence("low", F.lit(64))).alias("bits")).groupBy("bits").agg(F.max("tile").alias("last"))
    meetings = (tiles.select("tile", "packed", F.least(F.col("high") + radius, F.lit(64)).alias("bits"))
                .join(F.broadcast(reach), "bits")
                .select("tile", "packed", F.explode(F.sequence("tile", "last")).alias("other"))
                .join(tiles.select(F.col("tile").alias("other"), F.col("packed").alias("other_packed")), "other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tile, other, a, b = (batch.column(k)[row].as_py() for k in ("tile", "other", "packed", "other_packed"))
                x, y = _links(a, b, tile == other, radius)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)), pa.array(y.view(np.int64))], ["a", "b"])

    n_tasks = min(10_000, n_tiles * (n_tiles + 1) // 2)
    return (meetings.select("tile", "other", "packed", "other_packed").repartition(n_tasks, "tile", "other")
            .mapInArrow(compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are joined by links of at most ``radius`` differing bits.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``text_key``, ``fingerprint`` (signed 64-bit), ``component_id`` (smallest doc_id
    of the group) and ``kept`` (true for the group's first document by doc_id and
    text). Null and empty texts have fingerprint 0 and link like others. Null
    doc_ids come last in a group; only a group of nothing else has a null
    component_id. Exact copies share a fingerprint, which is compared once.
    Repeated rows are kept or dropped together. Other columns are ignored.
    """
    rows = stage(fingerprints(docs, shingle_words), "fingerprints")
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    prints = stage(rows.groupBy("fingerprint").agg(F.min(first).alias("first")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(prints, radius))
    prints = (prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    best = prints.groupBy("component").agg(F.min("first").alias("best"))
    found = prints.join(best, "component").select("fingerprint", "best")
    return (rows.join(found, "fingerprint")
            .select("doc_id", "text_key", "fingerprint", F.col("best.doc_id").alias("component_id"),
                    (F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("text_key") == F.col("best.text_key"))).alias("kept")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, by ``near_duplicates``; all columns stay."""
    def key(doc_id: Column) -> Column:
        return F.coalesce(doc_id, F.lit(NO_ID))

    kept = (near_duplicates(docs, shingle_words, radius).where("kept")
            .select(key(F.col("doc_id")).alias("_id"), F.col("text_key").alias("_text")))
    rows = docs.select(F.struct("*").alias("_doc"), key(F.col("doc_id").cast("long")).alias("_id"), F.xxhash64("text").alias("_text"))
    return rows.join(kept, ["_id", "_text"], "left_semi").dropDuplicates(["_id", "_text"]).select("_doc.*")
