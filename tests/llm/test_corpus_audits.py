"""Hash trees, source divergence and quality scores against brute force and held-out accuracy, odd rows included."""
from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict
from itertools import batched

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from pricecast.llm import divergence, merkle, quality, queries

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: a source with a third of the rows, lone documents, nulls, repeated rows and clashing columns."""
    rng = np.random.default_rng(3)
    words = ["The", "the", "über", "sea", "sea,land", "42", "it's", "ЖУК", "rare", "İo", *"abcdefgh"]
    rows = []
    for k in range(420):
        text = " ".join(rng.choice(words, rng.integers(0, 30)))
        source = "big" if k % 3 == 0 else f"s{k % 7}"
        rows.append((k * 3, text, "en" if k % 5 else None, source, len(text)))
    rows += [rows[5], rows[5], (None, None, None, None, None), (7, "", "xx", "", 0), (8, None, "en", "lone", None),
             (10, "sea " * 20_000, "en", "Ünique", 80_000)]
    frame = spark.createDataFrame(rows, DOCS)
    return frame.selectExpr("*", *[f"'x' as {n}" for n in ("row", "tree", "parent", "leaf", "place", "slot", "n", "kept", "total", "term", "value")])


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _leaf(r, text) -> str:
    return _hash(*map(_field, (r.doc_id, r.source, r.lang, r.n_chars, text)))


def _grow(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The last node, and the siblings of each of ``nodes`` on the way to it, each with the place that the node takes among them."""
    paths: list[list] = [[] for _ in nodes]
    members = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs, groups = list(batched(nodes, 16)), list(batched(members, 16))
        for run, group in zip(runs, groups):
            for place, below in enumerate(group):
                for k in below:
                    paths[k].append((run[:place], run[place + 1:]))
        nodes, members = [_hash(*run) for run in runs], [[k for below in group for k in below] for group in groups]
    return nodes[0], paths


def _manifest(rows: list, drilled=lambda doc_id: doc_id % 2) -> Counter:
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        own = sorted(by_source[s], key=lambda r: (r.doc_id is not None, r.doc_id or 0, _leaf(r, r.text)))
        trees[s] = own, *_grow([_leaf(r, r.text) for r in own])
    root, upper = _grow([trees[s][1] for s in sources])
    found = Counter()
    for s, up in zip(sources, upper):
        own, subroot, paths = trees[s]
        for r, path in zip(own, paths):
            small = None if r.text is None else "".join(c.lower() if "A" <= c <= "Z" else c for c in r.text)
            folded = _leaf(r, small if r.doc_id is not None and drilled(r.doc_id) else r.text)
            for left, right in [*path, *up]:
                folded = _hash(*left, folded, *right)
            proof = _hash(*[h for left, right in [*path, *up] for h in (*left, *right)])
            found[r.doc_id, _leaf(r, r.text), subroot, root, proof, folded, folded == root] += 1
    return found


@pytest.mark.parametrize("where", ["true", "source = 'big'", "doc_id = 7", "doc_id in (3, 7)", "false"])
def test_manifest_equals_hash_tree_built_by_hand(docs, where):
    chosen = docs.where(where)
    got = merkle.manifest(chosen, F.col("doc_id") % 2 == 1).collect()
    rows = chosen.collect()
    assert Counter(map(tuple, got)) == (_manifest(rows) if rows else Counter())


def _divergence(rows: list, min_docs: int, top: int) -> set:
    groups, seen = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        found = [t.translate({c: c + 32 for c in range(65, 91)}) for t in regex.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r.text or "")]
        groups[r.lang or "", r.source or ""].update(found)
        seen[r.lang or ""].update(set(found))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = sorted((t for t, n in seen[lang].items() if n >= min_docs), key=str.encode)

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own = {s: shares(c) for (g, s), c in groups.items() if g == lang}
        whole = shares(sum((c for (g, _), c in groups.items() if g == lang), Counter()))

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        for s, p in own.items():
            pairs = [(sum(apart(p[t], q[t]) for t in kept), o) for o, q in own.items() if o != s]
            marked = [(apart(p[t], whole[t]), t) for t in kept if groups[lang, s][t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", marked, top)):
                for rank, (value, item) in enumerate(sorted(found, key=lambda f: (-f[0], f[1].encode()))[:most], 1):
                    out.add((lang, s, part, item, value, rank))
    return out


@pytest.mark.parametrize("min_docs", [10, 1, 10_000])
def test_divergence_equals_exact_counts(docs, monkeypatch, min_docs):
    for name, few in (("SHARD_TERMS", 5), ("TERMS_AT_ONCE", 12), ("BLOCK", 4), ("HELD_TERMS", 9), ("HELD_SLOTS", 20)):
        monkeypatch.setattr(divergence, name, few)  # several shards, passes and blocks even for few terms
    got = [tuple(r) for r in divergence.source_divergence(docs, min_docs, top=3).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _divergence(docs.collect(), min_docs, 3)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_audit_jobs_on_landed_documents(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    proofs = queries.document_proofs(spark, data_dir).collect()
    assert Counter(map(tuple, proofs)) == _manifest(rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0)
    shown = list(map(tuple, queries.diverging_sources(spark, data_dir).collect()))
    assert len(shown) == len(set(shown)) and set(shown) == _divergence(rows, 10, 10)


def test_divergence_of_no_documents(docs):
    assert divergence.source_divergence(docs.where("false")).count() == 0


def test_perfect_hash_numbers_keys_without_gaps_and_knows_strangers():
    keys = [f"key{k}".encode() for k in range(5_000)]
    hashes = divergence.hashed(keys)
    hashes[:3] = 17  # as if three keys had one hash
    table = divergence.PerfectHash(keys, hashes)
    asked = np.empty(len(keys), dtype=object)
    asked[:] = keys
    assert sorted(table(asked, hashes)) == list(range(len(keys)))
    asked[:] = [k + b"?" for k in keys]
    assert (table(asked, divergence.hashed(asked)) == -1).all()


def test_rising_fit_is_the_nearest_rising_sequence():
    assert quality.rising_fit(np.array([1.0, 3, 2, 2, 5, 0]), np.array([1.0, 1, 1, 2, 1, 1])).tolist() == [1, 2.25, 2.25, 2.25, 2.5, 2.5]


def test_normal_equations_sum_over_partitions(spark):
    rng = np.random.default_rng(5)
    rows = [(int(k % 2), float(rng.integers(0, 2)), rng.normal(size=quality.N_STATISTICS).tolist()) for k in range(60)]
    frame = spark.createDataFrame(rows, "half long, good double, stats array<double>").repartition(7)
    features = quality.KernelFeatures(np.zeros(quality.N_STATISTICS), np.ones(quality.N_STATISTICS), 4.0)
    got = quality._normal_equations(frame, features)
    for half in (0, 1):
        own = [r for r in rows if r[0] == half]
        z, good = features(np.array([r[2] for r in own])), np.array([r[1] for r in own])
        assert np.allclose(got[half], z.T @ np.column_stack([z, good]))


def test_features_approximate_a_gaussian_kernel():
    rows = np.random.default_rng(1).normal(size=(40, quality.N_STATISTICS))
    z = quality.KernelFeatures(np.zeros(quality.N_STATISTICS), np.ones(quality.N_STATISTICS), 4.0)(rows)[:, :-1]
    apart = ((rows[:, None] - rows) ** 2).sum(axis=2)
    assert np.abs(z @ z.T - np.exp(-apart / 32)).max() < 0.2


def test_quality_of_odd_rows(spark, docs):
    labels = spark.createDataFrame([(3, 1), (6, 0), (7, None), (None, 1), (9, 5)], "doc_id bigint, quality int")
    measured = docs.select("doc_id", quality.statistics("text").alias("stats"))
    for chosen in (labels, labels.where("quality = 1"), labels.where("false")):
        scores = [r[0] for r in measured.select(quality.quality("stats", quality.train(measured, chosen))).collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert measured.where("false").select(quality.quality("stats", quality.train(measured.where("false"), labels))).count() == 0


def test_quality_is_right_about_documents_without_a_label(spark, small_dir):
    data_dir = small_dir.replace("sf0.001", "sf0.01")
    found = queries.document_quality(spark, data_dir).join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id").where("held_out").toPandas()
    good = found["quality"] == 1
    ranks = found["score"].rank()
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.9
    assert (found["predicted"] == found["quality"]).mean() > 0.9
