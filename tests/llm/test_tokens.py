"""Token encoders against the libraries they stand for, and the shard format's round trip."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loanbook.llm import byte_bpe, token_shards
from loanbook.llm.chunks import safe_chunks
from loanbook.llm.shared import new_shared_path, tokenizer_file
from loanbook.llm.token_counts import token_count
from loanbook.llm.word_table import WordTable
from pyspark.sql import functions as F

RANKS, JSON, PIECES = "byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"
PARTS = ["a", "the", "'", "ll", "'re", " ", " ", "  ", "\n", "\t", "é", "日本", "1", "23", "!!", "\xa0", "🙂", "\x85", "▁", "<s>",
         "<|endoftext|>", "\x00", "aaaa"]


def _made_up_texts(count: int) -> list[str]:
    draw = random.Random(4)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 25))) for _ in range(count)]


@pytest.fixture(scope="module")
def library():
    with open(tokenizer_file(RANKS), "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    return byte_bpe.PrefixEncoder(ranks), known


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text) for i, text in enumerate([*_made_up_texts(300), "x" * 50_000, "word " * 20_000], 3)]
    rows += [(1, None), (2, ""), (7, "repeated"), (None, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clashing"))


def test_encoder_equals_library(library):
    encoder, known = library
    for text in _made_up_texts(2000):
        ids = known.encode_ordinary(text)
        assert encoder.encode(text) == ids
        assert encoder.decode(ids) == text.encode()
        assert encoder.append(ids, "'ll b") == known.encode_ordinary(text + "'ll b")


def test_edits_are_exact_and_local(library):
    encoder, known = library
    draw = random.Random(5)
    for text in _made_up_texts(1000):
        edited = byte_bpe.EditableText(encoder, text)
        start = draw.randint(0, len(text))
        edited.replace(start, min(len(text), start + draw.randint(0, 4)), draw.choice(PARTS))
        assert edited.ids() == known.encode_ordinary(edited.text)
    long = byte_bpe.EditableText(encoder, "some words here " * 5000)
    assert long.replace(40_000, 40_004, "new") < 10


def test_chunks_join_to_the_text():
    texts = _made_up_texts(500)
    assert [" ".join(chunks) for chunks in safe_chunks(texts)] == texts


def test_ids_and_bytes_of_documents(spark, documents, library):
    path = tokenizer_file(RANKS)
    coded = documents.select("text", byte_bpe.token_ids(spark, F.col("text"), path).alias("packed"))
    rows = coded.withColumn("back", byte_bpe.decoded(spark, F.col("packed"), path)).collect()
    assert len(rows) == documents.count()
    for row in rows:
        text = row["text"] or ""
        assert np.frombuffer(row["packed"], "<u4").tolist() == library[1].encode_ordinary(text)
        assert row["back"] == text.encode()


def test_token_counts_equal_library(spark, documents):
    model = SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    for row in documents.select("text", token_count(spark, F.col("text"), tokenizer_file(PIECES)).alias("n")).collect():
        assert row["n"] == len(model.encode(row["text"] or ""))


def test_shards_give_documents_back_in_order(spark, documents):
    folder = new_shared_path(spark, "tokens")
    token_shards.write_token_shards(documents, tokenizer_file(JSON), folder, shard_tokens=5000)
    rows = sorted(token_shards.read_token_shards(spark, folder).collect(), key=lambda row: row["start"])
    tokenizer = Tokenizer.from_file(tokenizer_file(JSON))
    source = sorted(((row["doc_id"] is not None, row["doc_id"], row["text"] or "") for row in documents.collect()), key=str)
    source.sort(key=lambda row: (row[0], row[1] or 0, row[2]))
    start = 0
    for row, (_, key, text) in zip(rows, source, strict=True):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4").tobytes()
        assert (row["doc_id"], row["start"], zlib.crc32(row["ids"])) == (key, start, zlib.crc32(ids))
        start += len(ids) // 4


def test_odd_words_leave_the_others_encoded_together(monkeypatch):
    given = []

    class Counting:
        """The library's tokenizer; notes how many texts it is given."""

        def __init__(self, real):
            self.real = real

        @classmethod
        def from_str(cls, content):
            return cls(Tokenizer.from_str(content))

        def __getattr__(self, name):
            return getattr(self.real, name)

        def encode_batch_fast(self, texts, **options):
            given.append(len(texts))
            return self.real.encode_batch_fast(texts, **options)

    monkeypatch.setattr("tokenizers.Tokenizer", Counting)
    with open(tokenizer_file(JSON), "rb") as file:
        table = token_shards._words.__wrapped__(file.read())
    given.clear()
    # Made-up words: one in ten has a line break inside, one in a hundred spaces that aren't safe to part at.
    words = [f" w{i}" + (".\n\nNext" if i % 10 == 0 else "  x " if i % 100 == 1 else "") for i in range(5000)]
    sizes, ids = table.encode(words)
    known = Tokenizer.from_file(tokenizer_file(JSON))
    expected = [known.encode(word, add_special_tokens=False).ids for word in words]
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == expected
    assert sum(given) < 1000


def test_words_stay_known_over_many_groups():
    given = []

    def encode(words):
        given.extend(words)
        return np.array([len(word) for word in words], np.int64), np.frombuffer("".join(words).encode("ascii"), np.uint8)

    def read(table, text):
        (ids,) = table.ids(pa.array([text]), 0)
        assert bytes(ids[:-1].astype(np.uint8)).decode() == text

    table, texts = WordTable(encode), [" ".join(f"w{i}" for i in range(n, n + 100_000)) for n in (0, 350_000, 700_000, 0)]
    for text in [*texts[:3], " ".join(f"v{i}" for i in range(500_000)), texts[0]]:
        read(table, text)
    assert len(given) == 800_000 and len(set(given)) == len(given)

    few, given[:] = WordTable(encode, limit=10, longest=5), []
    for text in ("a b c", "a b longer-word", "a b longer-word", " ".join("defghijklm"), "x", "a b c"):
        read(few, text)
    assert given.count(" longer-word") == 2 and given.count(" b") == 1 and given.count(" c") == 2


def test_empty_table_gives_no_shards(spark, documents):
    folder = new_shared_path(spark, "tokens")
    token_shards.write_token_shards(documents.limit(0), tokenizer_file(JSON), folder)
    assert token_shards.read_token_shards(spark, folder).count() == 0


@pytest.mark.parametrize("most", [1, 300, 70_000, 2**32])
def test_blocks_of_any_width(most):
    ids = np.random.default_rng(1).integers(0, most, 3 * token_shards.BLOCK, dtype=np.uint64).astype("<u4")
    ids[5] = 2**32 - 1
    packed, sizes = token_shards.pack_blocks(ids)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    assert (token_shards.unpack_blocks(packed, starts) == ids).all()
