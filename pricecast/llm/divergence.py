"""Which sources of a language use other words than the rest: exact counts with perfect hashes of frequent terms."""
from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from pricecast.llm.staging import stage

SHARD_TERMS = 65_536
TERMS_AT_ONCE = 2_000_000
HELD_TERMS = 500_000
HELD_SLOTS = 16_000_000
BLOCK = 1_024
SCALE = 1_000_000_000
#: Capitals become small letters; other ASCII characters but letters separate terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, made small, and non-ASCII characters, in order."""
    return (text or b"").translate(_LETTERS).split()


class PerfectHash:
    """A number from 0 to ``len(keys) - 1`` for each of ``keys`` (distinct hashed terms), without gaps.

    Each level is a row of bits. A key whose bit no other key claims stays on that
    level and is numbered by the bits before it; the others go to the next. The keys
    themselves are kept in order of their numbers, so a lookup knows a stranger.
    """

    def __init__(self, keys: list[bytes], hashes: np.ndarray):
        self.levels: list[tuple[int, np.ndarray]] = []
        slots, left, used = np.empty(len(keys), dtype=np.int64), np.arange(len(keys)), 0
        while len(left) and len(self.levels) < 40:
            size = 2 * len(left)
            at = self._at(hashes[left], len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            rank = np.where(alone, used + np.cumsum(alone) - 1, -1)
            self.levels.append((size, rank.astype(np.int32)))
            stays = alone[at]
            slots[left[stays]] = rank[at[stays]]
            used, left = used + stays.sum(), left[~stays]
        slots[left] = np.arange(used, len(keys))
        self.rest = {keys[k]: int(slots[k]) for k in left}  # terms with the same 64-bit hash
        self.keys = np.empty(len(keys), dtype=object)
        self.keys[slots] = keys

    @staticmethod
    def _at(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
        return ((mixed ^ mixed >> np.uint64(29)) % np.uint64(size)).astype(np.int64)

    def __call__(self, words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, -1 for words that are no keys."""
        slots = np.full(len(words), -1)
        left = np.arange(len(words))
        for level, (size, rank) in enumerate(self.levels):
            slots[left] = rank[self._at(hashes[left], level, size)]
            left = left[slots[left] < 0]
        for k in left if self.rest else ():
            slots[k] = self.rest.get(words[k], -1)
        slots[self.keys[slots] != words] = -1
        return slots


def hashed(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64)


def frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Terms (``lang``, ``term``) found in at least ``min_docs`` documents of their language (``lang``, ``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, found in seen.items():
                yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(found)), "term": pa.array(found.keys(), pa.binary()),
                                                  "n": pa.array(found.values(), pa.int64())})
            seen.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                seen[lang].update(set(terms(text.as_py())))
            if sum(map(len, seen.values())) > HELD_TERMS:
                yield from flush()
        yield from flush()

    found = docs.select("lang", "text").mapInArrow(count, "lang string, term binary, n bigint")
    return found.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs).select("lang", "term")


def _perfect_hashes(vocabulary: DataFrame) -> DataFrame:
    """Perfect hashes of ``vocabulary`` in shards of about ``SHARD_TERMS``: ``lang``, ``shard``, ``shards``, ``size``, ``hash``, ``terms``."""
    sizes = vocabulary.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).alias("shards"))

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = hashed(b["term"].to_pylist()) % b["shards"].to_numpy().astype(np.uint64)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(at.astype(np.int64))], [*b.schema.names, "shard"])

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys = sorted(rows["term"])
        table = PerfectHash(keys, hashed(keys))
        return pd.DataFrame({"lang": rows["lang"][:1], "shard": rows["shard"][:1], "shards": rows["shards"][:1], "size": len(keys),
                             "hash": [pickle.dumps(table)], "terms": [list(table.keys)]})

    placed = vocabulary.join(sizes, "lang").mapInArrow(shard, "lang string, term binary, shards bigint, shard bigint")
    return placed.groupBy("lang", "shard").applyInPandas(
        build, "lang string, shard bigint, shards bigint, size bigint, hash binary, terms array<binary>")


def _slot_counts(docs: DataFrame, tables: list[tuple[str, int, int, int, bytes]]) -> DataFrame:
    """Occurrences in ``docs`` by ``lang``, ``source`` and ``slot`` of the terms in ``tables`` (lang, shard, shards, first slot, hash)."""
    shared = docs.sparkSession.sparkContext.broadcast(tables)  # at most TERMS_AT_ONCE terms and one shard more

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = defaultdict(list)
        for lang, shard, n, first, table in shared.value:
            shards[lang].append((shard, n, first, pickle.loads(table)))
        start = {lang: min(first for _, _, first, _ in own) for lang, own in shards.items()}
        size = {lang: max(first + len(t.keys) for _, _, first, t in own) - start[lang] for lang, own in shards.items()}
        slots: dict[tuple[str, str], np.ndarray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in slots.items():
                at = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(at)), "source": pa.repeat(source, len(at)),
                                                  "slot": at + start[lang], "n": counts[at]})
            slots.clear()

        for batch in batches:
            found: dict[tuple[str, str], Counter] = defaultdict(Counter)
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                if lang in shards:
                    found[lang, source].update(terms(text.as_py()))
            for (lang, source), counter in found.items():
                if (lang, source) not in slots:
                    if sum(map(len, slots.values())) > HELD_SLOTS:
                        yield from flush()
                    slots[lang, source] = np.zeros(size[lang], dtype=np.int64)
                words, counts = np.empty(len(counter), dtype=object), np.fromiter(counter.values(), np.int64, len(counter))
                words[:] = list(counter)
                hashes = hashed(counter)
                for shard, n, first, table in shards[lang]:
                    own = np.flatnonzero(hashes % np.uint64(n) == shard)
                    at = table(words[own], hashes[own])
                    slots[lang, source][at[at >= 0] + first - start[lang]] += counts[own[at >= 0]]
        yield from flush()

    found = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, slot bigint, n bigint")
    counted = stage(found.groupBy("lang", "source", "slot").agg(F.sum("n").alias("n")), "term-counts")
    shared.unpersist()
    return counted


def term_counts(docs: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """Numbered frequent terms (``lang``, ``slot``, ``term``) and their exact counts (``lang``, ``source``, ``slot``, ``n``).

    The first pass over ``docs`` finds the frequent terms of each language. Their perfect
    hashes are broadcast, and the second pass adds up dense slots for each language and
    source. A further pass follows for every ``TERMS_AT_ONCE`` terms, so that what is
    broadcast stays bounded.
    """
    hashes = stage(_perfect_hashes(frequent_terms(docs, min_docs)), "perfect-hashes")
    firsts: dict[tuple[str, int], int] = {}
    passes: list[list[tuple[str, int]]] = []
    room, next_slot = 0, Counter()
    for lang, shard, size in sorted(hashes.select("lang", "shard", "size").collect()):  # one row per SHARD_TERMS terms
        firsts[lang, shard] = next_slot[lang]
        next_slot[lang] += size
        if room <= 0:
            passes.append([])
            room = TERMS_AT_ONCE
        passes[-1].append((lang, shard))
        room -= size
    counts = None
    for chosen in passes:
        wanted = hashes.join(docs.sparkSession.createDataFrame(chosen, "lang string, shard bigint"), ["lang", "shard"])
        tables = [(r.lang, r.shard, r.shards, firsts[r.lang, r.shard], r.hash) for r in wanted.select("lang", "shard", "shards", "hash").collect()]
        counted = _slot_counts(docs, tables)
        counts = counted if counts is None else counts.unionByName(counted)
    if counts is None:
        counts = docs.sparkSession.createDataFrame([], "lang string, source string, slot bigint, n bigint")
    starts = docs.sparkSession.createDataFrame([(a, b, c) for (a, b), c in firsts.items()], "lang string, shard bigint, first bigint")
    vocabulary = (hashes.join(starts, ["lang", "shard"]).select("lang", "first", F.posexplode("terms").alias("at", "term"))
                  .select("lang", (F.col("first") + F.col("at")).alias("slot"), F.col("term").cast("string").alias("term")))
    return vocabulary, counts


def _share(n: Column) -> Column:
    """Smoothed share in billionths of ``n`` among the ``total`` occurrences of ``kept`` terms, exact."""
    return F.lit(1) + F.call_function("div", (n + F.lit(2)).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(11,0)"),
                                         (F.col("total") + 2 * F.col("kept")).cast("decimal(20,0)"))


def _distance(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _pair_sums(shares: DataFrame, unused: DataFrame) -> DataFrame:
    """Distance summed over all terms of every two sources of a language: ``lang``, ``source`` < ``item``, ``value``.

    ``shares`` has the share ``p`` of each term that a source uses, ``unused`` the share of
    any other. Each task has all sources but only ``BLOCK`` terms.
    """
    blocks = shares.select("lang", F.expr(f"slot div {BLOCK}").alias("block"), "source", "slot", "p")
    rest = blocks.select("lang", "block").distinct().join(unused, "lang").select("lang", "block", "source", F.lit(-1).cast("long").alias("slot"), "p")

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        zero = rows[rows["slot"] < 0].sort_values("source")
        used = rows[rows["slot"] >= 0]
        slots, at = np.unique(used["slot"], return_inverse=True)
        names = zero["source"].to_numpy()
        table = np.repeat(zero["p"].to_numpy()[:, None], len(slots), axis=1)
        table[pd.Index(names).get_indexer(used["source"]), at] = used["p"]
        out = []
        for k in range(len(names) - 1):
            apart = table[k + 1:] - table[k]
            out.append(pd.DataFrame({"source": names[k], "item": names[k + 1:], "value": (apart * apart // (table[k + 1:] + table[k])).sum(axis=1)}))
        found = pd.concat(out) if out else pd.DataFrame({"source": [], "item": [], "value": []})
        return found.assign(lang=rows["lang"].iloc[0])[["lang", "source", "item", "value"]]

    sums = blocks.unionByName(rest).groupBy("lang", "block").applyInPandas(add, "lang string, source string, item string, value bigint")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """How far the words of each source are from other sources of its language, and which words set it apart.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty and other columns are
    ignored. Terms in fewer than ``min_docs`` documents of a language don't count. Part ``pair``
    ranks all other sources by distance, summed over all terms; part ``term`` ranks the ``top``
    terms that a source uses more than its language does. A source without frequent terms
    still has its pairs; a language without any has distances of 0. Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``.
    """
    empty = F.lit("")
    docs = docs.select(F.coalesce("lang", empty).alias("lang"), F.coalesce("source", empty).alias("source"), F.col("text").cast("binary").alias("text"))
    vocabulary, counts = term_counts(docs, min_docs)
    groups = docs.select("lang", "source").distinct()
    kept = vocabulary.groupBy("lang").agg(F.count("*").alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = stage(groups.join(totals, ["lang", "source"], "left").join(kept, "lang", "left").fillna(0, ["total", "kept"]), "source-sizes")
    shares = stage(counts.join(sizes, ["lang", "source"]).select("lang", "source", "slot", _share(F.col("n")).alias("p")), "term-shares")

    unused = sizes.where("kept > 0").select("lang", "source", _share(F.lit(0)).alias("p"))
    sums = _pair_sums(shares, unused)
    sums = sums.unionByName(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    others = groups.join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")  # as many rows as the result
    pairs = others.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])

    whole = counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).join(
        sizes.groupBy("lang").agg(F.sum("total").alias("total"), F.max("kept").alias("kept")), "lang")
    marked = (shares.join(whole.select("lang", "slot", _share(F.col("n")).alias("q")), ["lang", "slot"]).where("p > q")
              .join(vocabulary, ["lang", "slot"]).select("lang", "source", F.col("term").alias("item"), _distance("p", "q").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(marked, "term").where(F.col("rank") <= top))
