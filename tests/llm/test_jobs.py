"""The jobs over a whole corpus and the pipeline's stages, on a small folder of tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from loanbook.llm import byte_bpe, queries
from loanbook.llm.shared import new_shared_path, tokenizer_file

DRAW = random.Random(21)
WORDS = ["".join(DRAW.choices("abcdefghijklmnop", k=DRAW.randint(3, 9))) for _ in range(2000)]
# Made-up contact data, a made-up key and made-up insults.
CONTACT = "write to a.b@mail.example.org or +1 (555) 010-9999 from 10.0.0.255, card 4111 1111 1111 1111"
INSULTS = ["zzonkel", "brumpf", "quarzig"]
LEAK, COPY, PRIVATE, LONG = 300, 310, 320, 330
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, score string, class_id long"


def _text(length: int) -> str:
    return " ".join(DRAW.choices(WORDS, k=length))


def _rows() -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Documents, labels and benchmark items."""
    items = [(i, _text(40)) for i in range(5)] + [(8, None), (9, "")]
    texts = {i: _text(60) for i in range(200)}
    texts |= {i: f"{_text(25)} you {DRAW.choice(INSULTS)} you {DRAW.choice(INSULTS)} {_text(25)}" for i in range(200, 300)}
    texts |= {LEAK + i: f"{_text(50)} {text} {_text(50)}" for i, (_, text) in enumerate(items[:5])}
    base = _text(150)
    texts |= {COPY: base, COPY + 1: base, COPY + 2: base + " more"}
    texts |= {PRIVATE: f"{_text(20)} {CONTACT}", LONG: _text(30_000), 340: None, 341: "", -1: "one two"}
    rows = [(key, text, None, "web", len(text or ""), 7, "old", 7) for key, text in texts.items()]
    labels = [(i, 1, int(i >= 200)) for i in range(300)] + [(None, None, None), (3, None, None)]
    return rows + [rows[0], (None, "no id", None, None, None, None, None, None)], labels, items


@pytest.fixture(scope="module")
def folder(spark):
    path = new_shared_path(spark, "corpus")
    documents, labels, items = _rows()
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def _same(found: list[tuple], expected: list[tuple]) -> bool:
    return sorted(found, key=str) == sorted(expected, key=str)


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def _library() -> tiktoken.Encoding:
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_digests_of_token_ids(spark, folder, docs):
    library, expected = _library(), []
    for row in docs.collect():
        text = row["text"] or ""
        ids = library.encode_ordinary(text)
        digests = (hashlib.sha256(content).hexdigest() for content in (_packed(ids), text.encode()))
        expected.append((row["doc_id"], len(ids), *digests))
    assert _same([tuple(row) for row in queries.encode_and_decode(spark, folder).collect()], expected)


def test_places_and_checksums_of_stored_tokens(spark, folder, docs):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    source = [(row["doc_id"] is not None, row["doc_id"] or 0, row["text"] or "") for row in docs.collect()]
    expected, start = [], 0
    for named, key, text in sorted(source):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        expected.append((key if named else None, start, len(ids), zlib.crc32(_packed(ids))))
        start += len(ids)
    assert _same([tuple(row) for row in queries.store_tokens(spark, folder).collect()], expected)


def test_sizes_and_token_counts(spark, folder, docs):
    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    expected = []
    for row in docs.collect():
        text = row["text"] or ""
        count = len(model.encode(text))
        expected.append((row["doc_id"], len(text.encode()), count, count > 4096))
    assert any(row[3] for row in expected)
    assert _same([tuple(row) for row in queries.count_tokens(spark, folder).collect()], expected)


def test_spans_of_personal_data(spark, folder, docs):
    found = {row["doc_id"]: row for row in queries.find_personal_data(spark, folder).collect()}
    text = docs.where(F.col("doc_id") == PRIVATE).first()["text"]
    values = [("email", "a.b@mail.example.org"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    spans = ",".join(f"{kind}:{text.index(value)}:{text.index(value) + len(value)}" for kind, value in values)
    row = found[PRIVATE]
    assert (row["n_email"], row["n_ip"], row["n_card"], row["n_phone"]) == (1, 1, 1, 1)
    assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
    assert row["spans"] == spans
    for key in (340, 341, LONG):
        assert (found[key]["spans"], found[key]["base_sha256"]) == ("", hashlib.sha256(b"").hexdigest())


def test_toxicity_of_held_out_documents(spark, folder, docs):
    rows = queries.score_toxicity(spark, folder).collect()
    assert len(rows) == docs.count()
    for row in rows:
        if row["doc_id"] is not None:
            assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= 0.3)
    judged = [row for row in rows if row["held_out"] and 0 <= row["doc_id"] < 300]
    assert sum(row["predicted"] == int(row["doc_id"] >= 200) for row in judged) >= 0.95 * len(judged) > 30


def test_classes_and_leaks(spark, folder):
    classes = {row["doc_id"]: row for row in queries.find_near_duplicates(spark, folder).collect()}
    assert [classes[COPY + i]["class_id"] for i in range(3)] == [COPY] * 3
    assert [classes[COPY + i]["n_links"] for i in range(3)] == [1, 1, 1]
    assert classes[341]["class_id"] == 340 and classes[5]["class_id"] == 5
    leaks = {(row["doc_id"], row["item_id"]) for row in queries.find_benchmark_leaks(spark, folder).collect()}
    assert leaks == {(LEAK + i, i) for i in range(5)}


def _ids(table) -> set:
    return {row["doc_id"] for row in table.select("doc_id").collect()}


def test_stages_drop_only_what_they_should(spark, folder, docs):
    everything = _ids(docs)
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    dropped = everything - _ids(kept)
    assert len(dropped & {*range(200, 300)}) >= 95 and len(dropped - {*range(200, 300)}) <= 5
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, folder)
    assert kept.columns == docs.columns and everything - _ids(kept) == {COPY + 1, COPY + 2, 341}
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert kept.columns == docs.columns and everything - _ids(kept) == {LEAK + i for i in range(5)}


def test_stages_that_change_texts_keep_all_rows(spark, folder, docs):
    clean = corpus_pipeline.remove_personal_data(spark, docs, folder)
    assert clean.schema == docs.schema and clean.count() == docs.count()
    row = clean.where(F.col("doc_id") == PRIVATE).first()
    assert row["text"].endswith("write to <EMAIL> or <PHONE> from <IP>, card <CARD>") and row["n_chars"] == len(row["text"])
    assert _ids(docs.select("doc_id", "text").exceptAll(clean.select("doc_id", "text"))) == {PRIVATE}
    library = _library()
    coded = {row["doc_id"]: row for row in corpus_pipeline.encode(spark, docs, folder).collect()}
    for row in docs.collect():
        ids = library.encode_ordinary(row["text"] or "")
        assert (coded[row["doc_id"]]["ids"], coded[row["doc_id"]]["n_tokens"]) == (_packed(ids), len(ids))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, folder, docs, name, stage):
    assert stage(spark, docs.where("false"), folder).count() == 0
