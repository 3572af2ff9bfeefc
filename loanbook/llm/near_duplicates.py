"""Documents whose sets of word n-grams overlap, found by MinHash banding and verified in full.

Copies of a text count once. Texts that agree in a band of MinHash values are candidates; groups
of candidates are cut into blocks, and each pair of blocks is verified on the full n-gram sets in
one task. That task returns each text's number of links and its place in the group, never the
links themselves, so a group of thousands of near copies stays cheap.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.components import connected_components
from loanbook.llm.grams import word_grams
from loanbook.llm.shared import free_memory, stored
from loanbook.llm.skew import join_counted

#: Texts and characters in a block of a candidate group.
BLOCK_TEXTS, BLOCK_CHARACTERS = 512, 8_000_000
_GROUP_CHARACTERS = 500_000


def choose_bands(threshold: float, recall: float, rows: int = 8) -> int:
    """Bands of `rows` values that find a pair at the threshold with probability `recall`.

    More rows make unlike pairs rarer, but need more bands.
    """
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)))


def band_hashes(texts: list[str | None], size: int, bands: int, rows: int) -> list[np.ndarray]:
    """For each text, a hash for each band; none for a text without words."""
    grams, starts = word_grams(texts, size)
    filled = np.flatnonzero(np.diff(starts))
    out = [np.zeros(0, np.int64)] * len(texts)
    if not len(filled):
        return out
    low = (grams >> np.uint64(32)).astype(np.uint32) ^ grams.astype(np.uint32)
    random = np.random.default_rng(11)
    factors = random.integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 2**32, bands * rows, dtype=np.uint32)
    found = np.zeros((len(filled), bands), np.uint64)
    with np.errstate(over="ignore"):
        for i in range(bands * rows):
            values = low * factors[i]
            values ^= values >> np.uint32(15)
            values *= shifts[i] | np.uint32(1)
            least = np.minimum.reduceat(values, starts[filled]).astype(np.uint64)
            band = found[:, i // rows]
            band *= np.uint64(0x9E3779B97F4A7C15)
            band += least + np.uint64(i)
            band ^= band >> np.uint64(29)
    for row, text in enumerate(filled):
        out[text] = found[row].view(np.int64)
    return out


def _grouped(batch: pa.RecordBatch, column: int):
    """Slices of a batch with a bounded number of characters, and their texts."""
    begin, held = 0, 0
    texts: list[str | None] = []
    for value in batch.column(column):
        text = value.as_py()
        texts.append(text)
        held += len(text or "")
        if held >= _GROUP_CHARACTERS:
            yield begin, texts
            begin, held, texts = begin + len(texts), 0, []
    if texts:
        yield begin, texts


def count_links(ids: np.ndarray, blocks: np.ndarray | None, sets: list[np.ndarray], threshold: float) -> tuple:
    """Ids with links, how many, and the least id they lead to; only across `blocks` if given.

    Grams become columns of a matrix of texts, whose product with itself counts common grams.
    """
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    grams, column, repeats = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A gram of one text alone is in no intersection.
    kept = repeats[column] > 1
    owner, column = owner[kept], (np.cumsum(repeats > 1) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        first, last = np.searchsorted(column, [begin, begin + 4096])
        matrix = np.zeros((len(sets), 4096), np.float32)
        matrix[owner[first:last], column[first:last] - begin] = 1
        common += matrix @ matrix.T
    union = sizes[:, None] + sizes[None, :] - common
    # In whole numbers, so that a pair exactly at the threshold is a link.
    linked = common * 1000 >= round(threshold * 1000) * union
    linked &= ids[:, None] != ids[None, :]
    if blocks is not None:
        linked &= blocks[:, None] != blocks[None, :]
    links = linked.sum(axis=1)
    least = ids.copy()
    while True:
        lower = np.minimum(least, np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == least).all():
            break
        least = lower
    some = links > 0
    return ids[some], links[some], least[some]


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.8,
    size: int = 5,
    recall: float = 0.9999,
    rows: int = 8,
) -> DataFrame:
    """`id`, `class_id`, `n_copies` and `n_links` for every document with an id.

    Documents of one class are connected by links: equal texts, or n-gram sets with a Jaccard
    similarity of at least `threshold`. The class id is its least document id; `n_copies` counts
    rows with the same text, `n_links` other texts that are similar. Null and empty texts are
    copies of each other; texts without words are only like their copies. Rows without an id are
    left out, since nothing could refer to them. Repeated rows all return; rows that share an id
    count as one document.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).where("id IS NOT NULL")
    signed = stored(_signatures(texts, size, choose_bands(threshold, recall, rows), rows))
    copies = signed.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n_copies"))
    # One of each text's copies stands for all.
    first = signed.join(copies.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
    links = _links(texts, first, threshold, size)
    classes = connected_components(links.select(F.col("id").alias("a"), F.col("least").alias("b")))
    linked = classes.join(links.groupBy("id").agg(F.sum("links").alias("n_links")), "id")
    described = stored(
        copies.join(linked.withColumnRenamed("id", "first"), "first", "left").select(
            "digest",
            F.coalesce("component", "first").alias("class_id"),
            "n_copies",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )
    # One text, such as the empty one, may have a large share of all rows.
    return join_counted(signed.select("id", "digest"), described, "digest", "n_copies").drop("digest")


def _signatures(texts: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Each text's digest, length and band hashes."""

    def sign(batches):
        for batch in batches:
            for begin, some in _grouped(batch, 1):
                found = band_hashes(some, size, bands, rows)
                lengths = pa.array(map(len, some), pa.int64())
                digests = pa.array([hashlib.md5(text.encode("utf-8", "replace")).digest() for text in some], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[begin : begin + len(some)], digests, lengths, pa.array(found, pa.list_(pa.int64()))],
                    ["id", "digest", "characters", "bands"],
                )
        free_memory()

    return texts.mapInArrow(sign, "id long, digest binary, characters long, bands array<long>")


def _links(texts: DataFrame, signed: DataFrame, threshold: float, size: int) -> DataFrame:
    """Each text's links in each pair of blocks (`links`), and the least id they lead to (`least`)."""
    banded = signed.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    candidates = connected_components(banded.join(shared, "band").select(F.col("id").alias("a"), F.col("low").alias("b")))

    groups = candidates.join(signed.select("id", "characters"), "id")
    blocks = groups.groupBy("component").agg(
        F.greatest(
            F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("characters") / BLOCK_CHARACTERS), F.lit(1)
        ).alias("blocks")
    )
    placed = candidates.join(blocks, "component").withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))

    def gather(batches):
        for batch in batches:
            for begin, some in _grouped(batch, 0):
                grams, starts = word_grams(some, size)
                sets = [np.unique(grams[i:j]).tobytes() for i, j in zip(starts, starts[1:])]
                rest = [column[begin : begin + len(some)] for column in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), *rest], ["grams", *names])
        free_memory()

    names = ["id", "component", "block", "blocks"]
    sets = texts.join(placed, "id").select("text", *names).mapInArrow(
        gather, "grams binary, id long, component long, block long, blocks long"
    )
    pairs = sets.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "id", "block", "grams",
    )

    def verify(table: pa.Table) -> pa.Table:
        # Repeated rows count once.
        table = table.take(np.unique(table["id"].to_numpy(), return_index=True)[1])
        ids, block = table["id"].to_numpy(), table["block"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["grams"]]
        across = table["low"][0].as_py() != table["high"][0].as_py()
        found = count_links(ids, block if across else None, sets, threshold)
        return pa.table(dict(zip(("id", "links", "least"), (pa.array(x, pa.int64()) for x in found))))

    return stored(pairs.groupBy("component", "low", "high").applyInArrow(verify, "id long, links long, least long"))
