"""Token counts of texts, without their tokens leaving the workers.

Texts are taken in groups balanced by size, cut where no token can cross, and only lengths are
returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.chunks import TextEncoder
from loanbook.llm.shared import read_small_file


@lru_cache(maxsize=2)
def _counter(content: bytes) -> TextEncoder:
    """Token counts of words by a sentencepiece model, which puts a word mark before each."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    if any("▁" in piece.lstrip("▁") for piece in pieces) or (
        model.encode("a b") != model.encode("a") + model.encode("b")
    ):
        raise ValueError("tokens of this model cross the spaces between words")

    def count(chunks: list[str]) -> list[int]:
        return list(map(len, model.encode(chunks, num_threads=1)))

    return TextEncoder(count, mark="", limit=400_000)


def token_count(spark: SparkSession, text: Column, model_path: str) -> Column:
    """How many tokens a sentencepiece model gives each whole text; 0 for null and empty texts."""
    content = spark.sparkContext.broadcast(read_small_file(spark, model_path))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _counter(content.value)
        for batch in batches:
            # The model takes its own word mark in a text for a space.
            texts = ((value.as_py() or "").replace("▁", " ") for value in batch)
            yield pa.array(map(sum, words.results(texts)), pa.int64())

    return count(text)
