"""Clusters, shared chunks and the filter audit against plain Python versions.

All texts, vectors and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlane.llm import centroids, chunk_tokens, filter_audit


def plain_clusters(vectors, first, rounds):
    rows = [[math.floor(1024 * x) for x in v] for v in vectors]
    means = [rows[i] for i in first]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for last in range(rounds + 1):
        best = [min(range(len(means)), key=lambda c: (apart(v, means[c]), c)) for v in rows]
        if last == rounds:
            return means, [(c, apart(v, means[c])) for v, c in zip(rows, best)]
        for c in range(len(means)):
            own = [v for v, b in zip(rows, best) if b == c]
            means[c] = [sum(x) // len(own) for x in zip(*own)] if own else means[c]


@pytest.mark.parametrize("scale", [0.01, 1.0, 1e6])
def test_clusters_match_plain_whole_numbers(spark, scale):
    rng = random.Random(6)
    made = [[rng.choice([-1, 0, 0.5, 1]) * scale + rng.random() * scale / 4 for _ in range(4)] for _ in range(120)]
    made += made[:9] + [[0.0] * 4] * 5
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 0.0, 0.0]), (903, [float("nan")] * 4), (904, [float("inf")] * 4)]
    table = spark.createDataFrame([*enumerate(made), *odd], "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clash"))
    vectors = centroids.usable(table, 4)
    start = centroids.first_centroids(vectors, 5, F.col("vec_id"))
    means = centroids.refine(vectors, start, 4)
    expected, nearest = plain_clusters(made, range(5), 4)
    assert means.tolist() == expected
    assert {r.vec_id: (r.cluster, r.distance) for r in centroids.assign(vectors, means).collect()} == dict(enumerate(nearest))


def test_fewer_vectors_than_centroids_and_none(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (None, [0.5, 1.0])], "vec_id long, embedding array<float>")
    means = centroids.refine(table, centroids.first_centroids(table, 8, F.col("vec_id")), 3)
    assert means.tolist() == [[512, 1024]] * 2
    assert [(r.cluster, r.distance) for r in centroids.assign(table, means).collect()] == [(0, 0)] * 2
    none = table.limit(0)
    means = centroids.refine(none, centroids.first_centroids(none, 8, F.col("vec_id")), 3)
    assert centroids.assign(none, means).count() == 0


@pytest.fixture(scope="module")
def definition():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(9)
    bits = ["a", "b", " ", "  ", "\n", "\t", "'", "'l", "ll", "1", "é", "漢字", " ", "　", "\x85", "\x1c", "<|endoftext|>", "<|endof", "text|>", "!", "ё "]
    shared = " ".join(f"word{i}" for i in range(300))
    return ["".join(rng.choices(bits, k=k)) + shared * (k % 3) for k in range(0, 600, 4)] + ["x" * 70_000, " " * 70_000 + "end", "ab cd " * 9000]


def test_chunked_tokens_are_those_of_the_whole_text(spark, definition, monkeypatch):
    texts = [*odd_texts(), None, ""]
    library = Tokenizer.from_file(definition)
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    coded = chunk_tokens.encode(table, definition)
    assert coded.columns == ["doc_id", "ids"]
    for r in chunk_tokens.decode(coded, definition).collect():
        assert r.ids == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.text == library.decode(r.ids, skip_special_tokens=False) == (texts[r.doc_id] or "")
    assert chunk_tokens.encode(table.limit(0), definition).count() == 0


def test_short_chunks_agree_and_shared_ones_are_encoded_once(definition, monkeypatch):
    monkeypatch.setattr(chunk_tokens, "CHUNK_BYTES", 8)
    monkeypatch.setattr(chunk_tokens, "CHUNK_LEAST", 2)
    with open(definition, encoding="utf-8") as f:
        encoder = chunk_tokens.ChunkEncoder(f.read())
    library, texts = Tokenizer.from_file(definition), odd_texts()
    assert encoder.encode(pa.array(texts)).to_pylist() == [library.encode(t, add_special_tokens=False).ids for t in texts]
    passage = " ".join(f"passage{i}" for i in range(200))
    encoded = []
    monkeypatch.setattr(encoder, "tokens", lambda part, run=encoder.tokens: encoded.append(len(part)) or run(part))
    encoder.encode(pa.array([f"one {passage} two", f"another start, {passage}", passage + " end"]))
    assert sum(encoded) < 1.2 * len(passage)


def plain_audit(docs, labels):
    failed = {}
    for i, (key, text, source) in enumerate(docs):
        text, words = text or "", re.findall(r"[^\x20\x09-\x0D]+", text or "")
        rules = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": key is not None and any(k is not None and k < key and (t or "") == text for k, t, _ in docs),
        }
        failed[i] = (source or "", {f for f, fails in rules.items() if fails}, labels.get(key, (0, 0)))
    out = {}
    for part in {p for p, _, _ in failed.values()}:
        own = [(f, l) for p, f, l in failed.values() if p == part]
        total = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[0]]
                left = [x for x in left if name not in x[0]]
                total[name] += len(gone)
                redundant = sum(name in f for f, _ in own) - len(gone)
                out[part, order, step] = [len(left), len(gone), redundant, sum(f == {name} for f, _ in own), sum(q == 1 for _, (q, _) in gone), sum(t == 1 for _, (_, t) in gone)]
        for (p, order, step), figures in out.items():
            if p == part:
                figures.append(total[order[step - 1]])
    return out


def test_audit_matches_running_all_orders(spark):
    rng = random.Random(2)
    kinds = ["few words", "word " * 60, " ".join(f"w{i}" for i in range(60)), " ".join(f"W{i}" for i in range(60)), " ".join(f"w{i}$" for i in range(60)), "", None]
    docs = [(i, rng.choice(kinds) if i % 3 else " ".join(f"{i}-{k}" for k in range(rng.choice([10, 80]))), rng.choice(["a", "b", None, ""])) for i in range(200)]
    docs += [docs[5], docs[5], (None, kinds[1], "a"), (None, kinds[1], "a")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 200, 2)}
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, source string, failed string")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(2, *labels[2]), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(filter_audit.failures(table, marks)).collect()
    assert {(r.part, r.filter_order, r.step): [*r[3:]] for r in found} == plain_audit(docs, labels)
    assert len(found) == 3 * 120 * 5
    assert filter_audit.audit(filter_audit.failures(table.limit(0), marks)).count() == 0


def test_least_squares_give_the_average_over_all_orders():
    rng = np.random.default_rng(1)
    removed = filter_audit.coalition_removals(rng.integers(0, 9, 16))
    for i in range(4):
        added = [removed[sum(1 << k for k in p[: p.index(i) + 1])] - removed[sum(1 << k for k in p[: p.index(i)])] for p in permutations(range(4))]
        assert (filter_audit.shapley_weights(4) @ removed)[i] == sum(added)
