"""Documents whose SimHash fingerprints differ in a few bits, found exactly by vantage-point trees.

A vantage-point tree splits fingerprints by their Hamming distance from a chosen one. By the
triangle inequality, a fingerprint inside the radius can only have a partner outside it if it is
itself near the edge, so only those near the edge go to both sides. One small tree, grown from a
sample, deals all fingerprints to shards; in each shard, a tree of its own cuts them down to groups
that are compared in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.components import connected_components
from loanbook.llm.shared import stored
from loanbook.llm.skew import join_counted

SEED = 42
#: Fingerprints that a shard should have, and that are compared in full.
SHARD, GROUP = 10_000, 200
#: The dealing tree has at most this many levels, and is grown from some fingerprints a shard.
LEVELS, SAMPLE = 16, 16
#: Bytes of a text that are cut into words at once.
PIECE = 1 << 20

_SPACE = re.compile(rb"[ \t-\r]")


def _word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lower case, a bounded number at a time."""
    begin = 0
    while begin < len(text):
        space = _SPACE.search(text, begin + PIECE)
        end = space.start() if space else len(text)
        yield text[begin:end].lower().split()
        begin = end


def _shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(begins[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    return np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in spans], np.uint64)


def fingerprint(text: bytes | None, size: int = 3) -> int:
    """The SimHash of a text's shingles of `size` words: a bit is set if most hashes have it.

    Only A to Z are put in lower case, and only ASCII white space parts words. Repeated shingles
    count each time. A text of fewer words is one shingle; one without words has fingerprint zero.
    """
    bits, total = np.zeros(64, np.int64), 0
    last: list[bytes] = []
    for words in _word_lists(text or b""):
        words = last + words
        if len(words) >= size:
            hashes = _shingle_hashes(words, size)
            for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
                bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
            total += len(hashes)
        last = words[-(size - 1) :] if size > 1 else []
    if not total and last:
        return xxhash.xxh64_intdigest(b" ".join(last), SEED)
    return int(np.packbits(2 * bits > total, bitorder="little").view(np.uint64)[0])


class VantageTree:
    """A tree over fingerprints that gives each pair within `reach` bits a common leaf."""

    def __init__(self, some: np.ndarray, reach: int, most: int, levels: int = 64):
        """Grown from `some` fingerprints, until a leaf has at most `most` of them."""
        self.reach = reach
        self.leaves = 0
        self.root = self._grow(some, most, levels, np.random.default_rng(len(some)))

    def _grow(self, some: np.ndarray, most: int, levels: int, random: np.random.Generator):
        best = None
        if len(some) > most and levels:
            for point in random.choice(some, 8):
                # By distance: how many are within it, and how many of them are near its edge.
                spread = np.bincount(np.bitwise_count(some ^ point), minlength=65)
                inside = np.cumsum(spread)
                before = np.concatenate([np.zeros(self.reach, np.int64), inside[: -self.reach]]) if self.reach else inside
                larger = np.maximum(inside, len(some) - before)
                radius = int(np.argmin(larger))
                if best is None or larger[radius] < best[0]:
                    best = larger[radius], point, radius
        # Where nearly all would go to one side, a split is no help.
        if best is None or best[0] > 0.9 * len(some):
            self.leaves += 1
            return self.leaves - 1
        _, point, radius = best
        distance = np.bitwise_count(some ^ point)
        return (
            point,
            radius,
            self._grow(some[distance <= radius], most, levels - 1, random),
            self._grow(some[distance > radius - self.reach], most, levels - 1, random),
        )

    def deal(self, fingerprints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The number of each leaf, and which fingerprints are in it; those near an edge are in several."""
        waiting = [(self.root, np.arange(len(fingerprints)))]
        while waiting:
            node, rows = waiting.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            point, radius, inside, outside = node
            distance = np.bitwise_count(fingerprints[rows] ^ point).astype(np.int64)
            waiting += [(inside, rows[distance <= radius]), (outside, rows[distance > radius - self.reach])]


def _least_linked(fingerprints: np.ndarray, ids: np.ndarray, reach: int) -> np.ndarray:
    """For each fingerprint, the least id that links within `reach` bits lead to."""
    least, block = ids.copy(), max(1, (1 << 20) // len(ids))
    while True:
        before = least.copy()
        for i in range(0, len(ids), block):
            near = np.bitwise_count(fingerprints[i : i + block, None] ^ fingerprints) <= reach
            least[i : i + block] = np.where(near, least, np.iinfo(np.int64).max).min(axis=1)
        if (before == least).all():
            return least


def fingerprints(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 3
) -> DataFrame:
    """`id` and `fingerprint` (the 64 bits as a long) for every row with an id."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), size) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return (
        documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
        .where("id IS NOT NULL")
        .mapInArrow(sign, "id long, fingerprint long")
    )


def _links(distinct: DataFrame, reach: int) -> DataFrame:
    """Links (`a`, `b`) that connect what pairs within `reach` bits connect."""
    shards = max(1, distinct.count() // SHARD)
    levels = min(LEVELS, int(np.ceil(np.log2(shards))))
    wanted = SAMPLE << levels
    share = min(1.0, wanted / (shards * SHARD))
    sample = distinct.select("fingerprint").sample(share, seed=SEED).toArrow()["fingerprint"].to_numpy().view(np.uint64)
    tree = VantageTree(np.sort(sample), reach, max(1, len(sample) >> levels), levels)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, own = batch["id"].to_numpy(), batch["fingerprint"].to_numpy()
            for shard, rows in tree.deal(own.view(np.uint64)):
                columns = np.full(len(rows), shard, np.int32), ids[rows], own[rows]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["shard", "id", "fingerprint"])

    def compare(table: pa.Table) -> pa.Table:
        ids, own = table["id"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, rows in VantageTree(own, reach, GROUP).deal(own):
            least = _least_linked(own[rows], ids[rows], reach)
            linked = least != ids[rows]
            a.append(ids[rows][linked])
            b.append(least[linked])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    dealt = distinct.select("id", "fingerprint").mapInArrow(deal, "shard int, id long, fingerprint long")
    return dealt.groupBy("shard").applyInArrow(compare, "a long, b long")


def similar_fingerprints(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = 3,
    reach: int = 2,
) -> DataFrame:
    """`id`, `fingerprint` (a long) and `component_id` for every row with an id.

    Fingerprints that differ in at most `reach` bits are linked; no link is missed. The component
    id is the least document id that links lead to, the document's own included. Null and empty
    texts, and those without words, have fingerprint zero and are linked like any other. Rows
    without an id are left out; repeated rows all return.
    """
    signed = stored(fingerprints(documents, id_column, text_column, size))
    # Equal fingerprints are one node, named after its least document.
    distinct = stored(signed.groupBy("fingerprint").agg(F.min("id").alias("id"), F.count("*").alias("n_rows")))
    components = connected_components(_links(distinct, reach))
    named = stored(
        distinct.join(components, "id", "left").select(
            "fingerprint", "n_rows", F.coalesce("component", "id").alias("component_id")
        )
    )
    return join_counted(signed, named, "fingerprint", "n_rows").select("id", "fingerprint", "component_id")
