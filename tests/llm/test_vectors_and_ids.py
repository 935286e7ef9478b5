"""Whitening, clusters and packed token ids against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from opsdeck.llm import packed_ids, pivot_clusters, whitening

VECTORS = "vec_id long, embedding array<float>, x string, idx string"
"""Other columns may carry names that the operators use themselves."""


def rows(n: int, dims: int, seed: int) -> list[tuple]:
    draw = np.random.default_rng(seed)
    mixed = draw.normal(size=(n, dims)) @ draw.normal(size=(dims, dims)) / 8
    good = [(k, v.tolist(), "x", None) for k, v in enumerate(mixed.astype(np.float32))]
    again = [good[3]] * 40 + [(None, good[5][1], None, None)]
    bad = [(9001, None, None, None), (9002, [], None, None), (9003, [None] * dims, None, None), (9004, [float("nan")] * dims, None, None),
           (9005, [1.0] * (dims - 1) + [float("-inf")], None, None), (9006, [1.0] * (dims + 1), None, None)]
    return good + again + bad


def fixed(data: list[tuple], dims: int) -> tuple[list, np.ndarray]:
    kept = [(k, v) for k, v, *_ in data if v and len(v) == dims and None not in v and np.isfinite(v).all()]
    return [k for k, _ in kept], np.floor(1024 * np.array([v for _, v in kept], float)).astype(np.int64)


def test_whitening(spark):
    data = rows(300, 12, 1)
    keys, x = fixed(data, 12)
    got = whitening.whiten(spark.createDataFrame(data, VECTORS), 5).toPandas()
    assert len(got) == 5 * len(keys) and (got.n == len(keys)).all()
    n, values = len(keys), np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    want = sorted((-1 if k is None else k, sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, x.sum(0)))) for k, v in zip(keys, x, strict=True))
    one = got[got.component == 1]
    assert sorted(zip(one.vec_id.fillna(-1).astype(int), one.deviation, strict=True)) == want
    for component, part in got.groupby("component"):
        assert np.isclose(part.explained, values[component - 1] / values.sum(), rtol=1e-9).all()
    assert got.identity_error.nunique() == 1 and 0 <= got.identity_error[0] < 1e-9
    lookup = dict(zip(keys, x, strict=True))
    table = got.dropna(subset="vec_id").drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    centred = np.array([lookup[k] for k in table.index]) - x.mean(0)
    axes = np.linalg.eigh(np.cov(x.T, bias=True))[1][:, ::-1][:, :5]
    expected = centred @ axes / np.sqrt(values[:5])
    signs = np.sign((expected * table.values).sum(0))
    assert np.allclose(expected * signs, table.values, atol=1e-8)


def test_whitening_without_variance_or_rows(spark):
    same = whitening.whiten(spark.createDataFrame([(k, [1.0, 2.0], "", "") for k in range(3)], VECTORS)).collect()
    assert len(same) == 6 and all(r.whitened is None and r.deviation == 0 and r.explained == 0 and r.identity_error == 0 for r in same)
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).collect() == []


def test_clusters(spark):
    data = rows(400, 64, 2)
    keys, x = fixed(data, 64)
    order = sorted(range(len(keys)), key=lambda i: (keys[i] is None, hashlib.sha256(f"3:{keys[i]}".encode()).hexdigest()))
    centroids = x[order[:8]]
    away = lambda: ((x[:, None] - centroids[None]) ** 2).sum(-1)
    for _ in range(10):
        nearest = away().argmin(1)
        centroids = np.array([x[nearest == k].sum(0) // (nearest == k).sum() if (nearest == k).any() else c for k, c in enumerate(centroids)])
    nearest, distance = away().argmin(1), away().min(1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    want = sorted((-1 if k is None else k, c, d, distance[nearest == c].sum(), distance.sum(), digest[c]) for k, c, d in zip(keys, nearest, distance, strict=True))
    got = pivot_clusters.cluster_vectors(spark.createDataFrame(data, VECTORS)).collect()
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in got) == want


def test_few_or_no_vectors_to_cluster(spark):
    few = pivot_clusters.cluster_vectors(spark.createDataFrame([(1, [1.0, 2.0], "", ""), (2, [1.0, 2.0], "", "")], VECTORS), dims=2).collect()
    assert [(r.cluster, r.distance, r.inertia) for r in few] == [(0, 0, 0)] * 2  # equally near: the first centroid
    assert pivot_clusters.cluster_vectors(spark.createDataFrame([], VECTORS)).collect() == []


def test_bounds_never_exceed_distances():
    draw = np.random.default_rng(3)
    x, pivots = draw.integers(-500, 500, (500, 6)), draw.integers(-500, 500, (5, 6))
    away = np.sqrt(np.stack([pivot_clusters.squared(x, p) for p in pivots], 1).astype(float))
    for c in [*draw.integers(-500, 500, (20, 6)), *pivots]:
        assert (pivot_clusters.lower_bounds(away, c, pivots) <= np.sqrt(pivot_clusters.squared(x, c))).all()
    centroids = draw.integers(-500, 500, (9, 6))
    centroids[4] = centroids[2]
    cluster, distance, checked = pivot_clusters.nearest(x, away, centroids, pivots)
    every = ((x[:, None] - centroids[None]) ** 2).sum(-1)
    assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all() and checked < every.size


@pytest.mark.parametrize("n", [1, 5, 61, 1024, 1025, 30_000])
def test_packed_ids_come_back(n):
    draw = random.Random(n)
    ids = np.array([draw.choice([0, 1, 2, draw.randrange(1 << draw.choice([1, 4, 15, 16, 20, 32]))]) for _ in range(n)], np.uint64)
    segment = packed_ids.Segment(packed_ids.write_segment(0, 0, [(1, ids[:n // 2]), (2, ids[n // 2:])]), 0)
    assert (segment.ids() == ids).all()
    for _ in range(50):
        a, z = draw.randrange(n + 1), draw.randrange(n + 1)
        assert (segment.ids(a, z) == ids[a:z]).all()


def test_texts_encode_as_the_tokenizer_does():
    tokenizer = Tokenizer.from_file(packed_ids.default_tokenizer_file())
    tokenizer.encode_special_tokens = True
    draw = random.Random(7)
    signs = [*" \n\t\x1c\x85 ́aÅs'é1!Σς.İ,ßÞª<", "Å", "'s", "word", "<|endoftext|>"]
    texts = ["", "x" * 5000] + ["".join(draw.choice(signs) for _ in range(draw.randrange(15))) for _ in range(5000)]
    ids, sizes = packed_ids.text_encoder(packed_ids.default_tokenizer_file()).encode(pa.array(texts))
    for text, its in zip(texts, np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
        assert its.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_packed_texts(spark, monkeypatch):
    for name, value in (("SEGMENT_IDS", 300), ("FILE_SEGMENTS", 3)):
        monkeypatch.setattr(packed_ids, name, value)
    draw = random.Random(4)
    docs = [(k * 7 % 1009, " ".join(draw.choice(["the", "Cat,", "1999", "zürich"]) for _ in range(draw.choice([0, 3, 40, 900]))), "p") for k in range(300)]
    docs += [(2000, None, None), (2001, "", None), (None, "no id", None), (5, "again", None), (5, "again", None), (2002, "long text " * 50_000, None)]
    tokenizer = Tokenizer.from_file(packed_ids.default_tokenizer_file())
    got = packed_ids.pack_texts(spark.createDataFrame(docs, "doc_id long, text string, part string").repartition(5)).collect()
    want = sorted((-1 if d is None else d, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for d, t, _ in docs)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.token_ids) for r in got) == want
    start = 0
    for r in sorted(got, key=lambda r: r.start):
        assert (r.start, r.n_tokens) == (start, len(r.token_ids)) and r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4").tobytes())
        start += r.n_tokens
    in_order = [-1 if r.doc_id is None else r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert in_order == sorted(in_order)


def test_no_texts_to_pack(spark):
    assert packed_ids.pack_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_new_words_reach_the_tokenizer_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(packed_ids, "LEARNT_WORDS", 10)
    encoder = packed_ids.TextEncoder(packed_ids.default_tokenizer_file())
    given, ids_of = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text: given.append(text) or ids_of(text))
    text = " ".join(a + b for a in "abcdefgh" for b in "klmnop")  # made-up words
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == ids_of(text).tolist()
    assert max(len(part.split()) for part in given) <= 10
