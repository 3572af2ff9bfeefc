"""The tree-based searches against brute force, on small made-up tables with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from loanbook.llm import hard_negatives, ranked_search, simhash

DRAW = random.Random(5)
WORDS = ["".join(DRAW.choices("abcdefghé", k=DRAW.randint(2, 7))) for _ in range(400)]


def _text(length: int) -> str:
    return " ".join(DRAW.choices(WORDS, k=length))


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


@pytest.fixture(scope="module")
def documents(spark):
    bases = [_text(DRAW.randint(40, 300)) for _ in range(40)]
    texts = [base + " " + _text(extra) for base in bases for extra in (0, 0, 1, 2, 6)]
    # Made-up odd texts: none, blanks, other white space, capitals outside ASCII, and a very long one.
    texts += [None, "", " \t\r\n", "one", "One\vtwo", "É A É b c-d 7,8", "same " * 5000, _text(30_000), bases[0].upper()]
    rows = [(i, text) for i, text in enumerate(texts)] + [(None, "no id"), (3, texts[3])]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"id": F.lit("clashing"), "fingerprint": F.lit(0), "length": F.lit(1)}
    )


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def _components(prints: dict[int, int], reach: int) -> dict[int, int]:
    least = {key: key for key in prints}
    while True:
        after = {a: min(least[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= reach) for a in prints}
        if after == least:
            return least
        least = after


@pytest.mark.parametrize("small_shards", [False, True])
def test_fingerprint_components_equal_brute_force(documents, monkeypatch, small_shards):
    if small_shards:
        monkeypatch.setattr(simhash, "SHARD", 20)
    monkeypatch.setattr(simhash, "PIECE", 500)  # long texts are then cut many times
    found = simhash.similar_fingerprints(documents, reach=3).collect()
    rows = [(row["doc_id"], row["text"]) for row in documents.collect() if row["doc_id"] is not None]
    prints = {key: _fingerprint(text) for key, text in rows}
    least = _components(prints, 3)
    assert len(set(least.values())) < len(set(prints.values()))
    assert Counter((r["id"], r["fingerprint"] % 2**64, r["component_id"]) for r in found) == Counter(
        (key, prints[key], least[key]) for key, _ in rows
    )


def test_vantage_tree_keeps_near_pairs_together():
    random_bits = np.random.default_rng(1)
    points = random_bits.integers(0, 2**63, 3000, dtype=np.uint64)
    near = points ^ (np.uint64(1) << random_bits.integers(0, 63, 3000, dtype=np.uint64)) ^ np.uint64(1)
    both = np.concatenate([points, near])
    tree = simhash.VantageTree(points[:500], 2, 20)
    leaves = [set(rows.tolist()) for _, rows in tree.deal(both)]
    assert tree.leaves > 10
    assert max(map(len, leaves)) < 3000
    assert all(any({i, i + 3000} <= leaf for leaf in leaves) for i in range(3000))


def test_unsplittable_fingerprints_still_link():
    ids = np.arange(5000, 0, -1)
    assert (simhash._least_linked(np.zeros(5000, np.uint64), ids, 2) == 1).all()


def test_ranked_documents_equal_brute_force(spark, documents, monkeypatch):
    monkeypatch.setattr(ranked_search, "LEAF", 4)
    monkeypatch.setattr(ranked_search, "TREE_DOCUMENTS", 50)
    monkeypatch.setattr(ranked_search, "QUERY_CHARACTERS", 200)  # several blocks
    texts = [_text(12) for _ in range(12)] + [None, "", "?!", "É", "same same SAME", "unknownterm"]
    queries = [(i, text) for i, text in enumerate(texts)] + [(None, "same")]
    asked = spark.createDataFrame(queries, "item_id long, text string").withColumn("doc_id", F.lit(1))
    found = ranked_search.rank_documents(documents, asked, k=7).collect()

    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [
        (row["doc_id"], Counter(word.findall(_lower(row["text"]))))
        for row in documents.collect()
        if row["doc_id"] is not None
    ]
    filled = sum(1 for _, terms in held if terms)
    total = sum(sum(terms.values()) for _, terms in held)
    spread = Counter(term for _, terms in held for term in terms)
    want = []
    for item, text in queries[:-1]:
        scores = []
        for key, terms in held:
            m = 75 + 25 * sum(terms.values()) * filled // total
            score = sum(
                math.floor(1000 * math.log((2 * filled + 2) / (2 * spread[term] + 1)))
                * (10**9 * terms[term] // (1000 * terms[term] + 12 * m))
                for term in word.findall(_lower(text))
                if term in terms
            )
            scores += [(-score, key)] if score else []
        want += [(item, rank, key, -loss) for rank, (loss, key) in enumerate(sorted(scores)[:7], 1)]
    assert len(want) > 80
    assert sorted((r["query_id"], r["rank"], r["id"], r["score"]) for r in found) == sorted(want)


def _vectors() -> list[tuple]:
    rows = [
        (i, [DRAW.gauss(0, 0.3) + 0.4 * (j == i % 3) for j in range(8)], DRAW.choice([1, 1, 1, 2, 3])) for i in range(400)
    ]
    rows += [(1000 + i, rows[7][1], DRAW.choice([1, 2])) for i in range(60)]  # equal vectors, so equal scores
    # Made-up odd rows: missing parts, no number, a shorter, an empty and a very long vector.
    rows += [(600, None, 1), (601, rows[0][1], None), (602, [0.1, None], 1), (603, [math.nan] * 8, 2)]
    rows += [(604, [math.inf] + [0.0] * 7, 2), (605, [0.5, 0.5], 1), (606, [], 2), (None, rows[0][1], 1)]
    return rows + [(607, [3e6, -3e6] * 4, 1), (610, [2e6, -2e6] * 4, 2), rows[20], rows[21]]


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF", 8)
    monkeypatch.setattr(hard_negatives, "TREE", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 15)
    monkeypatch.setattr(hard_negatives, "GROUP", 6)
    rows = _vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("id", F.lit("x"))
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()

    whole = []
    for key, vector, label in rows:
        if None not in (key, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            parts = [math.floor(256 * float(np.float32(x))) for x in vector]
            whole.append((key, label, parts + [0] * (8 - len(parts))))
    want = []
    for anchor, label, vector in whole:
        if anchor % 10:
            continue
        scored = sorted((-sum(map(int.__mul__, vector, other)), key, kind) for key, kind, other in whole if key != anchor)
        for loss, positive, _ in [row for row in scored if row[2] == label][:5]:
            able = [(key, -x) for x, key, kind in scored if kind != label and 50 * -loss <= 100 * -x <= 95 * -loss]
            want += [(anchor, positive, rank, key, -loss, score) for rank, (key, score) in enumerate(able[:3], 1)]
    assert len(want) > 100
    assert sorted(map(tuple, found)) == sorted(want)


def test_empty_tables_give_no_rows(spark, documents):
    none = documents.where("false")
    assert simhash.similar_fingerprints(none).count() == 0
    queries = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert ranked_search.rank_documents(none, queries).count() == 0
    assert ranked_search.rank_documents(documents, queries.where("false")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(vectors, F.lit(True)).count() == 0
