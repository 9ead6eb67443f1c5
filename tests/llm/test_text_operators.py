"""Operators on documents and pages against brute force, round trips and held-out accuracy, odd rows included."""
from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from pricecast.llm import mixing, packing, queries, sharding, simhash, token_files, token_rollups, toxicity, warc
from pricecast.llm.tokens import default_tokenizer, encoder
from pricecast.session import new_run_dir

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Made-up texts; the last columns of `crowded` clash with names that operators use.
TEXTS = ["", None, " ", "one", "one two", "One  two\n\nthree", "line\nline \n line\t\ttab", "ünïcode wörds 日本語 text", "a" * 3_000,
         "the same text here", "the same text here", "it's we'll 12,5 -- <|endoftext|> end", "\n\nlead", " lead", "trail ", "trail\n",
         " ".join(f"word{k % 97}" for k in range(5_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", f"s{k % 3}" if k % 5 else None, len(t or "")) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[9], (None, "no id", None, None, None), (None, "no id", None, None, None)], DOCS)


@pytest.fixture(scope="module")
def crowded(docs):
    names = ["shard", "slot", "copies", "_copies", "fingerprint", "component_id", "kept", "tile", "score", "first", "ids", "start", "rate"]
    return docs.selectExpr("*", *[f"'x' as {n}" for n in names])


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def test_word_cache_gives_the_ids_of_whole_texts(tokenizer):
    rng = np.random.default_rng(1)
    parts = ["a", "Foo", "bar,", " ", "  ", "\n", "\t", "\x1c", " ", "'s", "12", "é", "日", "--", "<|endoftext|>", "\r\n"]
    texts = ["".join(rng.choice(parts, 30)) for _ in range(300)] + [" ".join(rng.choice(parts, 30)) for _ in range(300)] + [t or "" for t in TEXTS]
    for text, ids in zip(texts, encoder(default_tokenizer()).encode(texts)):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("pool", [500, 2_000_000])
def test_packing_covers_every_token_once(spark, crowded, none, tokenizer, pool):
    rows = packing.pack_sequences(crowded.repartition(1), contexts=(16, 64, 256), step_tokens=1_024, pool_tokens=pool).toPandas()
    want = [(r.doc_id, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]) for r in crowded.collect()]
    sequences = rows.groupby("sequence_id")
    for _, own in sequences:
        own = own.sort_values("offset")
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
    used = sequences["length"].sum()
    assert (used != sequences["context"].first()).sum() <= 1  # only the last one is padded
    got = {}
    for doc_id, own in rows[rows["doc_id"].notna() & (rows["doc_id"] != 9)].groupby("doc_id"):
        own = own.sort_values("start")
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and set(own["doc_tokens"]) == {own["length"].sum()}
        got[doc_id] = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
    assert got == {k: ids for k, ids in want if k not in (9, None)}
    assert rows["length"].sum() == sum(len(ids) for _, ids in want)
    assert (rows.drop_duplicates("sequence_id").groupby("step_group")["context"].agg(["nunique", "sum"]) <= [1, 1_024]).all(axis=None)
    assert packing.pack_sequences(none).count() == 0


def test_shards_follow_the_permutation(spark, crowded, none):
    rows = sharding.shard_documents(crowded, n_shards=4, seed=3).toPandas()
    n = len(rows)
    assert n == crowded.count() and sorted(zip(rows["shard"], rows["slot"])) == sorted((k % 4, k // 4) for k in range(n))
    ordered = sharding.numbered(spark.range(1_000).selectExpr("id % 7 as a", "id"), ["a", "id"]).toPandas().sort_values("row")
    assert ordered["row"].tolist() == list(range(1_000)) and ordered[["a", "id"]].apply(tuple, axis=1).is_monotonic_increasing
    for n in (1, 2, 3, 7, 101, 1_000):
        placed = sharding.shard_rows(spark.range(n).repartition(3), ["id"], 10, seed=n).toPandas()
        assert {r.id: r.slot * 10 + r.shard for r in placed.itertuples()} == {k: sharding.position(k, n, n) for k in range(n)}
    assert sharding.shard_documents(none).count() == 0
    text = crowded.where("doc_id = 7").first().text.encode()
    row = rows[rows["doc_id"] == 7].iloc[0]
    assert (row["size"], row["text_crc32"]) == (len(text) + 16, zlib.crc32(text))


def test_mixing_draws_poisson_counts(spark, crowded, none):
    many = spark.range(60_000).selectExpr("id as doc_id", "'twenty characters...' as text", "if(id % 10 = 0, 'small', if(id % 10 = 1, null, 'big')) as source", "'x' as _copy")
    copies = mixing.mix_sources(many, {"small": 3, "big": 1, "absent": 5}, seed=5)
    assert copies.columns == many.columns
    n = Counter((r.source, r.doc_id) for r in copies.select("source", "doc_id").collect())
    for source, docs, rate in (("small", 6_000, 7.5), ("big", 48_000, 0.3125)):
        counts = np.array([c for (s, _), c in n.items() if s == source])
        p = [np.exp(-rate)]
        for k in range(1, 25):
            p.append(p[-1] * rate / k)
        have = np.bincount(counts, minlength=25)[:25]
        have[0] = docs - len(counts)
        assert np.abs(have / docs - p).max() < 0.02 and abs(counts.sum() / docs - rate) < 0.1
    assert not any(s is None for s, _ in n)
    assert sorted(map(str, mixing.mix_sources(many, seed=5).limit(100).collect())) == sorted(map(str, mixing.mix_sources(many, seed=5).limit(100).collect()))
    assert {r.text for r in mixing.mix_sources(crowded, seed=1).collect()} <= set(TEXTS) | {"no id"}
    assert mixing.mix_sources(none).count() == 0
    big = spark.createDataFrame([(900.0,)], "rate double").select(mixing._poisson_steps(mixing.F.col("rate")).alias("p")).first().p
    assert big[0] == 0 and abs(big[900] - 0.5) < 0.02 and abs(big[-1] - 1) < 1e-9


def test_mixing_inverts_the_distribution_for_every_document(spark, crowded):
    rows = crowded.selectExpr("*", "shiftrightunsigned(xxhash64(7, doc_id, text), 11) as bits").collect()
    weights = {"s0": 1, "s1": 4, "s2": 2}
    chars = Counter()
    for r in rows:
        chars[r.source] += len(r.text or "") + 1
    want = Counter()
    for r in rows:
        rate = weights.get(r.source, 0) / sum(w for s, w in weights.items() if s in chars) * sum(chars.values()) / chars[r.source]
        copies, chance = 0, math.exp(-rate)
        total = chance
        while rate and total <= r.bits * 2.0 ** -53:
            copies += 1
            chance *= rate / copies
            total += chance
        want[r.doc_id, r.text] += copies
    assert Counter((r.doc_id, r.text) for r in mixing.mix_sources(crowded, weights, seed=7).collect()) == +want


def _groups(prints: list[int], radius: int) -> list[int]:
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return group


def _plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split() if (text or "").isprintable() else [
        w.decode() for w in (text or "").encode().lower().split()]
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark, crowded, none):
    base = " ".join(f"w{k}" for k in range(400))
    near = [base.replace(f"w{k} ", f"v{k} ") for k in range(0, 400, 20)]
    rows = [(100 + k, t, None, None, None) for k, t in enumerate([base, *near, base.upper().replace("W", "w")])]
    table = crowded.select("doc_id", "text").unionByName(spark.createDataFrame(rows, DOCS).select("doc_id", "text"))
    got = simhash.near_duplicates(table).collect()
    texts = table.collect()
    prints = [_plain_fingerprint(r.text) for r in texts]
    assert Counter((r.doc_id, r.fingerprint & (1 << 64) - 1) for r in got) == Counter((r.doc_id, p) for r, p in zip(texts, prints))
    members = defaultdict(set)
    for r, g in zip(texts, _groups(prints, 3)):
        members[g].add(r.doc_id)
    least = {d: min((x for x in m if x is not None), default=None) for m in members.values() for d in m if d is not None}
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == least
    left = simhash.drop_near_duplicates(crowded)
    assert left.columns == crowded.columns
    groups = Counter(r.component_id for r in simhash.near_duplicates(crowded).collect())
    assert left.count() == len(groups)
    assert simhash.near_duplicates(none).count() == simhash.drop_near_duplicates(none).count() == 0


def test_simhash_tiles_lose_no_pair(spark, monkeypatch):
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 1 << 63, 600, dtype=np.uint64)
    moved = prints[:200] ^ np.uint64(1) << rng.integers(0, 64, 200, dtype=np.uint64) ^ np.uint64(1) << rng.integers(0, 64, 200, dtype=np.uint64)
    prints = np.unique(np.concatenate([prints, moved]))
    want = {(a, b) for a in range(len(prints)) for b in range(len(prints)) if (int(prints[a]) ^ int(prints[b])).bit_count() <= 3}
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 1_000)
    tile = simhash._Tile(prints.tobytes())
    at = {int(p): k for k, p in enumerate(prints)}
    got = {(at[int(tile.prints[i])], at[int(tile.prints[j])]) for x, y in simhash.linked_pairs(tile, tile, 3) for i, j in zip(x, y)}
    assert got == want
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint bigint")
    links = simhash.fingerprint_links(table, tile_rows=50).collect()
    joined = _groups([int(p) for p in prints], 3)
    group = dict(zip(prints.view(np.int64).tolist(), joined))
    assert all(group[r.a] == group[r.b] for r in links)
    linked = {r.a for r in links} | {r.b for r in links}
    assert linked == {p for p, g in group.items() if joined.count(g) > 1}


def test_token_files_round_trip(spark, crowded, none, tokenizer):
    folder = new_run_dir(spark, "test-token-files")
    files = token_files.write_token_files(crowded, folder, file_tokens=2_000)
    rows = token_files.read_token_files(files, folder).toPandas().sort_values("start")
    assert rows["start"].tolist() == [0, *(rows["ids"].str.len() // 4).cumsum()[:-1]]
    assert rows["doc_id"].dropna().is_monotonic_increasing and rows["doc_id"].isna()[:2].all()
    want = Counter(np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for r in crowded.collect())
    assert Counter(rows["ids"]) == want
    files = token_files.write_token_files(none, folder)
    assert token_files.read_token_files(files, folder).count() == 0


def test_rollup_counts_each_batch_once(spark, crowded, tokenizer):
    path = new_run_dir(spark, "test-rollup")
    counts = token_rollups.count_documents(crowded, "v1")

    def expected(rows):
        out = defaultdict(lambda: [0, 0])
        for r in rows:
            out[r.source, r.lang][0] += 1
            out[r.source, r.lang][1] += len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
        return {k: tuple(v) for k, v in out.items()}

    def totals():
        return {(r.source, r.lang): (r.documents, r.tokens) for r in token_rollups.token_totals(spark, path).collect()}

    assert totals() == {}
    assert token_rollups.commit_batch(token_rollups.signed_changes(None, counts), path, "a")
    assert not token_rollups.commit_batch(token_rollups.signed_changes(None, counts), path, "a")
    assert totals() == expected(crowded.collect())
    revised = crowded.where("doc_id != 3 or doc_id is null").selectExpr("doc_id", "if(doc_id = 4, 'longer than before', text) as text", "lang", "source")
    assert token_rollups.commit_batch(token_rollups.signed_changes(counts, token_rollups.count_documents(revised, "v1")), path, "b")
    assert totals() == expected(revised.collect())
    broken = spark.createDataFrame([("s1", "en", "v1", 5, 5, "c", "x", 2)], token_rollups.ROLLUP)
    broken.write.mode("append").parquet(path)
    assert totals() == expected(revised.collect())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_token_totals_equal_a_recount(spark, folder, request, tokenizer):
    data_dir = request.getfixturevalue(folder)
    want = defaultdict(lambda: [0, 0])
    for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        want[r.source, r.lang][0] += 1
        want[r.source, r.lang][1] += len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
    got = {(r.source, r.lang): [r.documents, r.tokens] for r in queries.token_totals(spark, data_dir).collect()}
    assert got == want


def test_archives_round_trip(spark):
    long = "<p>" + "made-up page " * 50
    pages = [(k, f"http://example.com/{k}", h) for k, h in enumerate(["", None, "short", "short", long, long, "é" * 60, "\r\n\r\n" * 30, "x" * 3_000_000])]
    pages += [(None, None, long), (20, "http://example.com/a b\r\nc", "é" * 60), (6, "again", "é" * 60)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").selectExpr("*", "1 as digest", "2 as first")
    folder = new_run_dir(spark, "test-archives")
    got = warc.read_archives(warc.write_archives(table, folder), folder).collect()
    want = Counter()
    for page_id, _, html in pages:
        body = (html or "").encode()
        first = min(p for p, _, h in pages if h == html and p is not None) if len(body) >= 100 else page_id
        want[page_id, len(body), hashlib.sha256(body).hexdigest(), "response" if page_id == first else "revisit", None if page_id == first else first] += 1
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == want
    assert all(bytes(r.payload) == (dict((p[0], p[2]) for p in pages)[r.page_id] or "").encode() for r in got if r.record_type == "response")
    none = warc.write_archives(table.limit(0), folder)
    assert warc.read_archives(none, folder).count() == 0


def test_archive_records_stand_alone():
    records = [f"record {k} of a made-up archive".encode() * 20 for k in range(300)]
    frames = list(warc.archive_frames(iter(records)))
    assert len(frames) == 301
    dictionary = warc.zstandard.ZstdCompressionDict(frames[0][8:])
    assert warc.zstandard.ZstdDecompressor(dict_data=dictionary).decompress(frames[200]) == records[199]
    assert list(warc.read_archive(warc.io.BytesIO(b"".join(frames)))) == records


def test_toxicity_on_held_out_documents(spark, crowded, none, small_dir):
    big = f"{os.path.dirname(small_dir)}/sf0.01"
    docs, labels = (spark.read.parquet(f"{big}/{t}.parquet") for t in ("documents", "labels"))
    # A few dozen toxic examples only, so the ranking tells more than the decisions.
    model = toxicity.train(docs, labels.where("doc_id % 5 != 0"))
    scored = docs.withColumn("toxicity", toxicity.toxicity("text", model)).join(labels.where("doc_id % 5 = 0"), "doc_id").toPandas()
    assert ((scored["toxicity"] >= 0.5) == (scored["toxic"] == 1)).mean() > 0.85
    toxic, clean = (scored.loc[scored["toxic"] == k, "toxicity"].to_numpy() for k in (1, 0))
    assert (toxic[:, None] > clean).mean() > 0.8
    left = toxicity.drop_toxic(crowded, labels.limit(0))
    assert left.count() == crowded.count() and left.columns == crowded.columns
    assert toxicity.drop_toxic(none, labels).count() == 0
    odd = labels.selectExpr("if(doc_id % 3 = 0, null, doc_id) as doc_id", "if(doc_id % 4 = 0, null, toxic) as toxic").unionByName(labels.select("doc_id", "toxic"))
    assert 0 < toxicity.drop_toxic(docs, odd).count() < docs.count()


def test_toxicity_fit_equals_the_same_steps_by_hand(monkeypatch):
    # Made-up texts; the marker word stands for what the labels mark.
    rng = np.random.default_rng(2)
    words = ["blue", "tree", "walks", "seven", "house", "river"]
    texts = [" ".join([*rng.choice(words, 12), *(["grumbleword"] if k % 3 == 0 else [])]) for k in range(90)]
    toxic = np.array([float(k % 3 == 0) for k in range(90)])
    found = [{f" {t} "[k:k + n] for n in (4, 5) for k in range(len(t) + 3 - n)} for t in texts]
    grams = sorted(set().union(*found))
    x = np.array([[g in own for g in grams] for own in found], dtype=float)
    yes, no = x[toxic == 1].sum(axis=0) + 1, x[toxic == 0].sum(axis=0) + 1
    unseen = 2 ** toxicity.HASH_BITS - len(grams)
    ratio = np.log(yes / (yes.sum() + unseen)) - np.log(no / (no.sum() + unseen))
    x *= np.where(yes + no < 5, 0, ratio)
    weights, mean, spread = np.zeros((3, len(grams) + 1))
    x = np.column_stack([x, np.ones(len(x))])
    for step in range(1, 101):
        slope = (x.T @ (1 / (1 + np.exp(-x @ weights)) - toxic) + 3.0 * np.append(weights[:-1], 0)) / len(x)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights = weights - 0.02 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    model = toxicity.fit(texts, toxic, base_rate=1 / 3)
    assert np.allclose(model.scores(texts), 1 / (1 + np.exp(-x @ weights)), atol=0.01)
    assert (model.scores(texts) >= 0.5).tolist() == (toxic == 1).tolist()
    monkeypatch.setattr(toxicity, "SAMPLE_NGRAMS", 3_000)
    assert (toxicity.fit(texts, toxic, base_rate=1 / 3).scores(texts[:3]) >= 0.5).tolist() == [True, False, False]
