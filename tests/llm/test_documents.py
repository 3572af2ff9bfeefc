"""Operators on documents against brute force, on small made-up tables with odd rows."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanbook.llm import decontamination, near_duplicates, personal_data, toxicity
from loanbook.llm.components import connected_components

DRAW = random.Random(8)
WORDS = ["".join(DRAW.choices("abcdefghijklmnop", k=DRAW.randint(2, 9))) for _ in range(3000)]


def _text(length: int) -> str:
    return " ".join(DRAW.choices(WORDS, k=length))


def _changed(text: str, share: float) -> str:
    return " ".join(DRAW.choice(WORDS) if DRAW.random() < share else word for word in text.split(" "))


def _grams(text: str) -> set:
    words = re.findall(r"\w+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def documents(spark):
    bases = [_text(DRAW.randint(30, 200)) for _ in range(12)]
    texts = [_changed(base, share) for base in bases for share in (0, 0, 0.005, 0.01, 0.02, 0.03, 0.1)]
    texts += [None, "", "", "!!", "!!", "one two", "One two.", _text(20_000)]
    rows = [(i, text) for i, text in enumerate(texts)] + [(None, "no id"), (0, texts[0])]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("clashing"))


def test_near_duplicate_links_equal_brute_force(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 3)  # groups then span several blocks
    found = near_duplicates.near_duplicates(documents).collect()
    source = [(row["doc_id"], row["text"] or "") for row in documents.collect() if row["doc_id"] is not None]
    assert len(found) == len(source)
    first: dict[str, int] = {}
    for key, text in sorted(source):
        first.setdefault(text, key)
    grams = {key: _grams(text) for text, key in first.items()}
    links, parent = Counter(), {key: key for key in grams}
    for a, b in combinations(sorted(grams), 2):
        common = len(grams[a] & grams[b])
        if common and common >= 0.8 * (len(grams[a]) + len(grams[b]) - common):
            links.update((a, b))
            low, high = sorted((parent[a], parent[b]))
            parent = {key: low if root == high else root for key, root in parent.items()}
    assert sum(links.values()) > 20
    of = dict(source)
    for row in found:
        own = first[of[row["id"]]]
        assert (row["class_id"], row["n_links"]) == (parent[own], links[own])


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (5, 5), (200, 200), (101, 100)]
    found = {row["id"]: row["component"] for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_benchmark_items_are_found_also_reworded(spark):
    items = [(i, _text(DRAW.randint(20, 60))) for i in range(30)] + [(90, None), (91, "")]
    clean = [_text(150) for _ in range(60)]
    rows = [(i, f"{clean[i]} {text} {clean[i + 1]}") for i, text in items[:30]]
    rows += [(100 + i, f"{clean[i]} {_changed(text, 0.1)} {clean[i + 1]}") for i, text in items[:30]]
    rows += [(200 + i, text) for i, text in enumerate(clean)] + [(500, None), (501, ""), (None, items[0][1])]
    found = decontamination.find_contamination(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    pairs = {(row["id"], row["item_id"]) for row in found.collect()}
    assert {(i, i) for i in range(30)} <= pairs
    assert len(pairs & {(100 + i, i) for i in range(30)}) >= 28
    assert all(key < 200 and key % 100 == item for key, item in pairs)


def test_words_are_numbered_as_the_pattern_finds_them_in_less_time():
    names = list(dict.fromkeys(["straße", "ab_c", "été", "οδος", "οδός", "i", "中文", "x1", *WORDS[::2]]))
    known = {word: i for i, word in enumerate(names)}

    def one_by_one(texts):
        return [[known.get(word, -1) for word in re.findall(r"\w+", text.lower())] for text in texts]

    def at_once(texts):
        return decontamination.word_numbers(texts, pa.array(names, pa.large_string()))

    def seconds(number):
        begin = time.process_time()
        number(texts)
        return time.process_time() - begin

    # Made-up texts with odd letters, marks and spaces.
    odd = ["", " ", "--", "Straße,AB_c\u00a0ÉTÉ  x1\n", "ΟΔΟΣ ΟΔΌΣ. İ i", "中文。x1 e\u0301 \U0001f600", "\tx1"]
    draw = random.Random(4)
    texts = odd + [" ".join(draw.choices(WORDS, k=2000)) for _ in range(100)]
    assert [np.frombuffer(row, np.int32).tolist() for row in at_once(texts).to_pylist()] == one_by_one(texts)
    assert min(seconds(at_once) for _ in range(5)) < 0.8 * min(seconds(one_by_one) for _ in range(5))


def test_sums_of_runs_are_those_of_numpy():
    draw = np.random.default_rng(5)
    sizes = np.array([1, 100, *range(1, 40), 3, 300])
    begins = np.cumsum(sizes) - sizes
    which, vectors = draw.integers(0, 50, sizes.sum()), draw.standard_normal((50, 7)).astype(np.float32)
    for some in (len(begins), 1):  # with long runs and without
        end = int(sizes[:some].sum())
        expected = np.add.reduceat(vectors[which[:end]], begins[:some], axis=0)
        assert (decontamination.sums_of_runs(vectors, which[:end], begins[:some]) == expected).all()
    assert decontamination.sums_of_runs(vectors, which[:0], begins[:0]).shape == (0, 7)


def test_no_benchmark_or_no_documents(spark):
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert decontamination.find_contamination(documents, items.limit(0)).count() == 0
    assert decontamination.find_contamination(documents.limit(0), items).count() == 0


# Made-up personal data.
@pytest.mark.parametrize("text, kinds", [
    ("write to a.b@mail.example.org, or c@d", ["email"]),
    ("10.0.0.255 but not 10.0.0.256 or 1.2.3", ["ip"]),
    ("4111 1111 1111 1111 passes, 4111 1111 1111 1112 fails", ["card"]),
    ("+1 (555) 010-9999 and +12", ["phone"]),
    ("", []),
])
def test_known_formats(text, kinds):
    assert [kind for _, _, kind in personal_data.known_formats(text)] == kinds


def test_patterns_find_unseen_identifiers(spark):
    # Made-up keys: most look like secrets, one is short and is known by its pattern only.
    keys = [f"{i:04d}ab{i * 7919:08d}cdef" for i in range(20)]
    rows = [(f"{_text(10)} secret={key} {_text(5)} 2024x{i:03d}",) for i, key in enumerate(keys)]
    rows += [("the secret=tiny99 here",), (None,), ("",)]
    table = spark.createDataFrame(rows, "text string")
    patterns = personal_data.learn_patterns(table)
    assert patterns == {"secret="}
    clean = [row[0] for row in table.select(personal_data.redacted(F.col("text"), patterns)).collect()]
    assert clean[-3:] == ["the secret=<IDENTIFIER> here", None, ""]
    assert personal_data.learn_patterns(table.limit(0)) == frozenset()


# Made-up passwords and PINs.
@pytest.mark.parametrize("text, clean", [
    ("password=swordfish, pin: 0417.", "password=<IDENTIFIER>, pin: <IDENTIFIER>."),
    ("Password=x", "Password=<IDENTIFIER>"),
    ("password=a.b@mail.example.org", "password=<EMAIL>"),
    ("the password is long, a pin 0417, mypassword=no, password= ", None),
    ("pin:\n\n\n\n\n\n\n0417 password=", None),
])
def test_trusted_patterns_mark_values_of_any_form(text, clean):
    spans = personal_data.all_spans(text, frozenset({"password=", "pin: "}))
    assert personal_data.redact(text, spans) == (clean or text)


# Made-up words before made-up values.
@pytest.mark.parametrize("patterns", [
    [],
    ["password=", "\u0130d: ", "\u03bf\u03b4\u03bf\u03a3. ", "k (\\|*\n", "\u212a=", "x\u0307 "],
    [f"{word}{sign}" for word in WORDS for sign in ("=", ": ")],
])
def test_only_texts_with_a_pattern_are_searched_for_it(monkeypatch, patterns):
    cases = product(patterns[:50], (str, str.upper, str.title))
    texts = [f"before {change(pattern)}value after" for pattern, change in cases]
    texts += [None, "", "plain words only", "password", "pass word=1, I\u0307d: 7", "\u03bf\u03b4\u03bf\u03a3. \u0391"]
    known = frozenset(map(str.lower, patterns))
    expected = [(text, personal_data.all_spans(text or "", known)) for text in texts]
    searched, search_all = [], personal_data.trusted_values
    monkeypatch.setattr(personal_data, "trusted_values", lambda text, known: searched.append(text) or search_all(text, known))
    found = personal_data.spans_of_texts(pa.array(texts, pa.string()), known, personal_data.ends_expression(known))
    assert [*found] == expected
    assert "plain words only" not in searched and len(searched) >= sum(bool(spans) for _, spans in expected)


def test_long_names_introduce_values():
    # A made-up key after a name that is far longer than usual.
    name = "very_" * 30 + "long_key"
    assert [*personal_data.introduced_values(f"x {name} = ab12345")] == [(len(name) + 5, len(name) + 12, name + " = ")]
    assert [*personal_data.introduced_values("ab12345, =======cd12345 e\tf12345")] == [(26, 32, "e\t")]


def test_patterns_are_lowered_word_by_word():
    signs = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    texts = ["".join(f"a{sign}b {sign}=" for sign in signs[at : at + 50]) for at in range(0, len(signs), 50)]
    for text in [*texts, "\u0391\u03a3.\u0392 THE \u0130d=7", "", "one", "one.", "one       two"]:
        expected = [pattern.lower() for pattern in re.findall(r"(?<!\w)\w+\W{1,6}(?!\W)", text)]
        assert personal_data.patterns_in(text) == expected


@pytest.mark.parametrize("most_sent", [0, 100_000])
def test_patterns_are_the_same_however_many_are_sent(spark, monkeypatch, most_sent):
    # Made-up keys: "code" mostly stands before other words, also in capitals, and so isn't trusted.
    monkeypatch.setattr(personal_data, "_MOST_SENT", most_sent)
    keys = [f"{i:04d}ab{i * 7919:08d}cdef" for i in range(6)]
    rows = [(f"Token: {key} token: {key} code {key} CODE word code word",) for key in keys]
    rows += [(None,), ("",), rows[0]]
    assert personal_data.learn_patterns(spark.createDataFrame(rows, "text string")) == {"token: "}


def test_rare_patterns_are_learned_among_many(spark):
    # Made-up keys after a rare name, among more frequent words before numbers.
    names = ["".join(pair) for pair in product(WORDS[:110], WORDS[110:220])]
    rows = [(" ".join(f"{name} {number}" for name in names),) for number in range(202000, 202004)]
    rows += [(f"rarekey={i:04d}ab{i * 7919:08d}cdef",) for i in range(3)]
    assert personal_data.learn_patterns(spark.createDataFrame(rows, "text string")) == {"rarekey="}


def test_toxicity_on_unseen_texts(spark):
    # Made-up insults stand for abusive language.
    def texts(count, toxic):
        return [(" ".join([_text(20), *(["you", DRAW.choice(["zzonkel", "zzonkels", "brumpf"])] if toxic else []), _text(20)]), int(toxic)) for _ in range(count)]

    schema = "text string, toxic int"
    model = toxicity.fit_toxicity(spark.createDataFrame([*texts(150, True), *texts(450, False), (None, 0), ("x", None)], schema), trees=5)
    table = spark.createDataFrame([*texts(40, True), *texts(40, False), (None, 0), ("", 0)], schema).withColumn("score", F.lit("old"))
    rows = model.score(table).collect()
    assert sum((row["score"] >= 0.3) == bool(row["toxic"]) for row in rows) >= 78
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_toxicity_without_labels_is_zero(spark):
    none = spark.createDataFrame([("clean", 0), (None, None)], "text string, toxic int")
    for table in (none, none.where("false")):
        assert {row["score"] for row in toxicity.fit_toxicity(table).score(none).collect()} == {0.0}
    assert toxicity.fit_toxicity(none).score(none.where("false")).count() == 0


def test_disguised_words_of_any_length():
    # Made-up disguises.
    assert toxicity.disguised_words("an id10t, a.b-c! --d0 x (s-h) 5e5 i.e. $a$b$") == ["id10t", "a.b-c!", "s-h", "i.e.", "$a$b$"]
    assert toxicity.disguised_words("a" * 1_000_000) == []
    assert toxicity.disguised_words("1" * 1_000_000 + "a1b") == ["1" * 1_000_000 + "a1b"]
