"""Documents that contain items of a benchmark, also reworded ones.

Passages of documents and benchmark items are compared in a latent space: the leading singular
vectors of the corpus' TF-IDF passages, found by a randomised decomposition whose products are
summed over all documents by Spark. Passages near an item are then checked word by word: their
longest common subsequence with the item, and the item's answer.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.chunks import GROUP_CHARACTERS, by_bytes
from loanbook.llm.shared import free_memory, stored

#: Words in half a passage; passages overlap by half.
HALF = 32
#: Telling words that each item has at least, if it has so many words.
LEAST_WORDS = 6
_GROUP_WORDS = 100_000
#: Numpy adds the vectors of runs up to this length one by one, those of longer runs in another order.
_SHORT_RUN = 8
_WORD = re.compile(r"\w+")


class Benchmark:
    """Items as word numbers, cut into parts no longer than a passage."""

    def __init__(self, items: list[tuple[int, str, str | None]]):
        self.vocabulary: dict[str, int] = {}
        self.parts: list[tuple[int, np.ndarray, np.ndarray | None]] = []
        number = lambda text: np.array(
            [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in _WORD.findall((text or "").lower())], np.int32
        )
        for item, text, answer in items:
            words, wanted = number(text), number(answer)
            for begin in range(0, max(len(words) - HALF // 2, 1), 2 * HALF):
                # A short rest belongs to the part before it.
                end = begin + 2 * HALF if len(words) - begin > 2 * HALF + HALF // 2 else len(words)
                if end > begin:
                    self.parts.append((item, words[begin:end], wanted if len(wanted) else None))

    def weights(self, frequencies: np.ndarray, passages: int) -> np.ndarray:
        """Inverse passage frequencies of the telling words: the rarer half of each part's.

        The others would only make passages alike; a part keeps words even if it is frequent itself.
        """
        rarity = np.log((passages + 2) / (frequencies + 1))
        telling = np.zeros(len(rarity), bool)
        for _, words, _ in self.parts:
            own = np.unique(words)
            telling[own[np.argsort(-rarity[own], kind="stable")][: max(LEAST_WORDS, len(own) // 2)]] = True
        return np.where(telling, rarity, 0.0)


@cache
def _spaced_characters() -> np.ndarray:
    """Every code point, with a space in place of those that no word has."""
    spaced = np.full(sys.maxunicode + 1, ord(" "), np.uint32)
    for run in _WORD.finditer("".join(map(chr, range(len(spaced))))):
        spaced[run.start() : run.end()] = np.arange(run.start(), run.end())
    return spaced


def word_numbers(texts: list[str], vocabulary: pa.Array) -> pa.Array:
    """Each text as its words' places in the vocabulary, packed as 32-bit integers; -1 for other words.

    The words are those of `_WORD` in the lower-cased text, looked up for all texts at once.
    """
    spaced = _spaced_characters()
    codes = (np.frombuffer(text.lower().encode("utf-32-le"), np.uint32) for text in texts)
    plain = pa.array([spaced[code].tobytes().decode("utf-32-le") for code in codes], pa.large_string())
    lists = pc.split_pattern(plain, " ")
    words = lists.flatten()
    numbers = pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()
    # Neighbouring spaces have an empty word between them.
    full = pc.binary_length(words).to_numpy() > 0
    ends = np.concatenate([[0], np.cumsum(full)])[lists.offsets.to_numpy()] * numbers.itemsize
    buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(numbers[full])]
    return pa.BinaryArray.from_buffers(pa.binary(), len(texts), buffers)


def _number_words(documents: DataFrame, vocabulary, id_column: str, text_column: str) -> DataFrame:
    """Each document as the numbers of its words, -1 for words that no item has."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary.value, pa.large_string())
        for batch in batches:
            done = 0
            for texts in by_bytes((text.as_py() for text in batch.column(1)), GROUP_CHARACTERS):
                ids = batch.column(0).slice(done, len(texts))
                yield pa.RecordBatch.from_arrays([ids, word_numbers(texts, known)], ["id", "words"])
                done += len(texts)
        free_memory()

    return stored(
        documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .where("id IS NOT NULL AND text IS NOT NULL")
        .mapInArrow(number, "id long, words binary")
    )


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Several documents at once: ids, where their words and half passages begin, and each word's half.

    Every document has one half passage more than it fills, so that passages never join documents.
    """
    ids: list[int] = []
    rows: list[np.ndarray] = []

    def group():
        lengths = np.array([len(x) for x in rows])
        starts = np.concatenate([[0], np.cumsum(lengths)])
        halves = np.concatenate([[0], np.cumsum(lengths // HALF + 2)])
        place = np.arange(starts[-1]) - np.repeat(starts[:-1], lengths)
        return np.array(ids), starts, np.concatenate(rows), np.repeat(halves[:-1], lengths) + place // HALF, halves

    held = 0
    for batch in batches:
        for key, words in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = np.frombuffer(words.as_buffer(), np.int32)
            ids.append(key)
            rows.append(words)
            held += len(words)
            if held >= _GROUP_WORDS:
                yield group()
                ids, rows, held = [], [], 0
    if held:
        yield group()


def _begins(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.diff(values, prepend=values[:1] - 1))


def _passage_frequencies(numbered: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """In how many half passages of the corpus each word occurs, and how many there are."""

    def count(batches):
        found, total = np.zeros(size, np.int64), 0
        for _, _, words, half, halves in _groups(batches):
            kept = words >= 0
            pairs = np.sort(half[kept] * np.int64(size) + words[kept])
            found += np.bincount(pairs[_begins(pairs)] % size, minlength=size)
            total += int(halves[-1])
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*some, -1], pa.int64()), pa.array([*found[some], total], pa.int64())], ["word", "n"]
        )

    rows = numbered.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = dict(zip(rows["word"], rows["n"]))
    return np.array([counts.get(i, 0) for i in range(size)], np.float64), int(counts.get(-1, 0))


def sums_of_runs(vectors: np.ndarray, which: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """What `np.add.reduceat(vectors[which], begins)` gives, to the last bit, but fast for short runs.

    Of these, the second vectors of all runs are added at once, then the third ones, and so on.
    """
    sizes = np.diff(begins, append=len(which))
    sums = vectors[which[begins]]
    rest = np.zeros_like(sums)
    for place in range(1, min(int(sizes.max(initial=0)), _SHORT_RUN)):
        some = np.flatnonzero((sizes > place) & (sizes <= _SHORT_RUN))
        rest[some] += vectors[which[begins[some] + place]]
    sums += rest
    long = sizes > _SHORT_RUN
    if long.any():
        rows = vectors[which[np.repeat(long, sizes)]]
        sums[long] = np.add.reduceat(rows, np.cumsum(sizes[long]) - sizes[long], axis=0)
    return sums


def _passages(words: np.ndarray, half: np.ndarray, count: int, vectors: np.ndarray) -> np.ndarray:
    """The sum of the words' vectors in each passage, which is two neighbouring halves."""
    sums = np.zeros((count, vectors.shape[1]), np.float32)
    begins = _begins(half)
    sums[half[begins]] = sums_of_runs(vectors, words, begins)
    sums[:-1] += sums[1:]
    return sums


def _gram_product(numbered: DataFrame, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """A'A times the basis, for the matrix A of all unit-length TF-IDF passages."""
    rank, size = basis.shape[1], len(weights)
    # The last column sums squares, for the passages' lengths.
    vectors = np.hstack([weights[:, None] * basis, weights[:, None] ** 2]).astype(np.float32)

    def multiply(batches):
        total = np.zeros((size, rank), np.float32)
        for _, _, words, half, halves in _groups(batches):
            kept = (words >= 0) & (weights[words] > 0)
            words, half = words[kept], half[kept]
            sums = _passages(words, half, int(halves[-1]), vectors)
            scaled = sums[:, :-1] / np.maximum(sums[:, -1:], 1e-9)
            scaled[1:] += scaled[:-1].copy()  # a word is in two passages
            order = np.argsort(words, kind="stable")
            words, half = words[order], half[order]
            begins = _begins(words)
            total[words[begins]] += sums_of_runs(scaled, half, begins)
        some = np.flatnonzero(total.any(axis=1))
        total = total[some] * weights[some, None]
        yield pa.RecordBatch.from_arrays(
            [pa.array(some, pa.int64()), *(pa.array(column, pa.float64()) for column in total.T)], names
        )
        free_memory()

    names = ["word", *(f"c{i}" for i in range(rank))]
    rows = (
        numbered.mapInArrow(multiply, ", ".join(["word long", *(f"{name} double" for name in names[1:])]))
        .groupBy("word")
        .agg(F.array(*(F.sum(name) for name in names[1:])).alias("row"))
        .collect()
    )
    out = np.zeros((size, rank))
    for row in rows:
        out[row["word"]] = row["row"]
    return out


def latent_space(numbered: DataFrame, weights: np.ndarray, items: np.ndarray, rank: int) -> np.ndarray:
    """The leading right singular vectors of corpus passages and items, one row a word.

    The random start is mixed from the items, so that their own directions are not missed.
    """
    rank = min(rank, int((weights > 0).sum()), len(items) + 16)
    random = np.random.default_rng(3)
    start = items.T @ random.standard_normal((len(items), rank)) + 0.01 * random.standard_normal((len(weights), rank))
    product = lambda basis: _gram_product(numbered, weights, basis) + items.T @ (items @ basis)
    basis = np.linalg.qr(product(np.linalg.qr(start)[0]) + start)[0]
    values, turn = np.linalg.eigh(basis.T @ product(basis))
    return (basis @ turn)[:, values > 1e-9 * max(values.max(), 1e-9)]


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence of two word sequences."""
    row = np.zeros(len(b) + 1, np.int64)
    for word in a:
        grown = np.where(b == word, row[:-1] + 1, 0)
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], grown))
    return int(row[-1])


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    answer_column: str | None = None,
    rank: int = 256,
    nearness: float = 0.45,
    shared_words: float = 0.6,
    shared_answer: float = 0.5,
) -> DataFrame:
    """`id`, `item_id`, `nearness` and `shared` for each document that contains an item.

    A passage is a candidate if its cosine with an item is at least `nearness`. It contains the
    item if a subsequence of at least `shared_words` of the item's words runs through it and the
    words around it have `shared_answer` of the answer. Without an answer column, the item's
    telling words (the rarer half) stand for the answer. Null and empty texts and
    items are in nothing. The benchmark must fit in memory; documents can be any number.
    """
    spark = documents.sparkSession
    columns = [F.col(item_column), F.col(item_text_column), F.col(answer_column) if answer_column else F.lit(None)]
    known = Benchmark([tuple(row) for row in benchmark.select(*columns).where(columns[0].isNotNull()).collect()])
    schema = "id long, item_id long, nearness double, shared double"
    if not known.parts:
        return spark.createDataFrame([], schema)
    numbered = _number_words(documents, spark.sparkContext.broadcast(list(known.vocabulary)), id_column, text_column)
    frequencies, total = _passage_frequencies(numbered, len(known.vocabulary))
    weights = known.weights(frequencies, total)
    items = np.zeros((len(known.parts), len(weights)))
    for row, (_, words, _) in enumerate(known.parts):
        np.add.at(items[row], words, weights[words])
    items /= np.maximum(np.linalg.norm(items, axis=1, keepdims=True), 1e-9)
    space = latent_space(numbered, weights, items, rank)
    latent = items @ space
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    # The answer check needs so many telling words of any item.
    least = min(LEAST_WORDS // 2, *(int((weights[words] > 0).sum() * shared_answer) for _, words, _ in known.parts))
    least = 1 if answer_column else max(least, 1)
    shipped = spark.sparkContext.broadcast(
        ((weights[:, None] * space).astype(np.float32), latent.astype(np.float32).T, weights, known.parts)
    )

    def search(batches):
        vectors, targets, weights, parts = shipped.value
        telling = [set((answer if answer is not None else words[weights[words] > 0]).tolist()) for _, words, answer in parts]
        for ids, starts, words, half, halves in _groups(batches):
            kept = (words >= 0) & (weights[words] > 0)
            sums = _passages(words[kept], half[kept], int(halves[-1]), vectors)
            lengths = np.linalg.norm(sums, axis=1)
            hits = np.bincount(half[kept], minlength=int(halves[-1]))
            hits[:-1] += hits[1:].copy()
            some = np.flatnonzero((lengths > 1e-6) & (hits >= least))
            near = sums[some] @ targets / lengths[some, None]
            at, part = np.nonzero(near >= nearness)
            found: dict[tuple[int, int], tuple[float, float]] = {}
            passages = some[at]
            rows = np.searchsorted(halves, passages, "right") - 1
            for passage, row, which, cosine in zip(
                passages.tolist(), rows.tolist(), part.tolist(), near[at, part].tolist()
            ):
                begin = starts[row] + (passage - halves[row]) * HALF
                item, wanted, _ = parts[which]
                around = words[max(begin - HALF, starts[row]) : min(begin + 3 * HALF, starts[row + 1])]
                # The cheap check comes first; few passages need the other.
                if len(telling[which].intersection(around.tolist())) < shared_answer * len(telling[which]):
                    continue
                share = common_subsequence(wanted, around) / len(wanted)
                if share >= shared_words:
                    key = (int(ids[row]), item)
                    found[key] = max(found.get(key, (0.0, 0.0)), (share, cosine))
            columns = zip(*((*key, cosine, share) for key, (share, cosine) in found.items())) if found else [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "item_id", "nearness", "shared"]
            )

    return numbered.mapInArrow(search, schema)
