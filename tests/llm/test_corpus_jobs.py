"""Corpus jobs on whole landed tables: the columns they publish, against plain Python over the same rows."""
from __future__ import annotations

import hashlib
import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricecast.llm import queries
from pricecast.llm.tokens import default_tokenizer
from tests.llm.test_text_operators import _groups, _plain_fingerprint


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _rows(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


@pytest.fixture(scope="module")
def encoded(spark, folder):
    """Token ids of every document, without an end."""
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in _rows(spark, folder, "documents")}


def _crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_packed_pieces_hold_their_ids(spark, folder, encoded):
    pieces, places = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        ids = [*encoded[r.doc_id], 1]
        assert (r.doc_tokens, r.ids_crc32) == (len(ids), _crc(ids[r.start:r.start + r.length]))
        pieces[r.doc_id].append((r.start, r.length))
        places[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(encoded)
    for parts, whole in [*((p, len(encoded[k]) + 1) for k, p in pieces.items()), *((p, None) for p in places.values())]:
        end = 0
        for start, length in sorted(parts):
            assert start == end and length > 0
            end += length
        assert end == whole if whole else end <= 2048


def test_token_files_give_back_every_document(spark, folder, encoded):
    start = 0
    for r in sorted(queries.token_file_documents(spark, folder).collect(), key=lambda r: r.doc_id):
        ids = [*encoded.pop(r.doc_id), 0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), _crc(ids))
        start += len(ids)
    assert not encoded


def test_shards_hold_every_document_once(spark, folder):
    texts = {r.doc_id: (r.text or "").encode() for r in _rows(spark, folder, "documents")}
    slots = defaultdict(list)
    for r in queries.document_shards(spark, folder).collect():
        text = texts.pop(r.doc_id)
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 16, zlib.crc32(text), "rows", None)
        slots[r.shard].append(r.slot)
    assert not texts and set(slots) <= set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[k]) for k in range(40)]
    assert max(sizes) - min(sizes) <= 1


def test_fingerprints_group_documents(spark, folder):
    rows = sorted(_rows(spark, folder, "documents"), key=lambda r: r.doc_id)
    prints = [_plain_fingerprint(r.text) for r in rows]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert found == {r.doc_id: (f"{p:016x}", rows[g].doc_id) for r, p, g in zip(rows, prints, _groups(prints, 3))}


def test_archives_refer_to_the_first_of_equal_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in _rows(spark, folder, "pages")}
    first = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id], page_id)
    want = set()
    for page_id, body in pages.items():
        stored = first[body] if len(body) >= 100 else page_id
        kind = ("response", None) if stored == page_id else ("revisit", stored)
        want.add((page_id, len(body), hashlib.sha256(body).hexdigest(), *kind))
    found = queries.archived_pages(spark, folder).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_best_matches_equal_all_inner_products(spark, folder):
    vectors = defaultdict(dict)
    for r in _rows(spark, folder, "embeddings"):
        if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            vectors[len(r.embedding)][r.vec_id] = [math.floor(256 * float(x)) for x in r.embedding]
    want = set()
    for own in vectors.values():
        ids, x = np.array(list(own)), np.array(list(own.values()), dtype=np.int64)
        for q in ids[ids % 50 == 0]:
            scores = x @ np.array(own[q])
            best = [k for k in np.lexsort((ids, -scores)) if ids[k] != q][:5]
            want |= {(int(q), rank, int(ids[k]), int(scores[k])) for rank, k in enumerate(best, 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in queries.best_matching_vectors(spark, folder).collect()} == want


def test_vector_groups_equal_all_cosines(spark, folder):
    rows = {r.vec_id: r.embedding for r in _rows(spark, folder, "embeddings")}
    usable = [k for k, v in sorted(rows.items()) if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    links, group = defaultdict(int), {k: k for k in rows}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for n in {len(rows[k]) for k in usable}:
        ids = [k for k in usable if len(rows[k]) == n]
        x = np.array([rows[k] for k in ids], dtype=np.float64)
        x /= np.linalg.norm(x, axis=1)[:, None]
        for a, b in zip(*np.nonzero(np.triu(x @ x.T >= 0.95, 1))):
            links[ids[a]] += 1
            links[ids[b]] += 1
            low, high = sorted((root(ids[a]), root(ids[b])))
            group[high] = low
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in queries.near_duplicate_vectors(spark, folder).collect()}
    assert found == {k: (links[k], root(k), root(k) == k) for k in rows}


@pytest.mark.parametrize("job, folds, left_out", [(queries.document_toxicity, 5, 0), (queries.document_quality, 3, 1)])
def test_scores_cover_every_document(spark, small_dir, job, folds, left_out):
    ids = {r.doc_id for r in _rows(spark, small_dir, "documents")}
    for r in job(spark, small_dir).collect():
        ids.remove(r.doc_id)
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == left_out)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
    assert not ids
