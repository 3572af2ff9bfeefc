"""Exact ranking of all documents for a set of short queries, by ball trees over sparse vectors.

A document's score is the inner product of its term shares with a query's term weights. A ball
holds documents near a centre, so none of them can score more than the centre does plus the
radius times the query's length. Each query visits balls from the highest bound down, until no
bound reaches its k-th best score; documents in the last balls are scored in whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from loanbook.llm.shared import stored

#: Documents in a leaf, and documents and terms in a tree.
LEAF, TREE_DOCUMENTS, TREE_TERMS = 64, 20_000, 2_000_000
#: Characters of queries that are searched for at once.
QUERY_CHARACTERS = 4_000_000

#: Letters and digits in lower case and all bytes of other characters stay; the rest parts terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: bytes | None) -> list[bytes]:
    """A text's terms with repeats: runs of ASCII letters and digits and of all other characters."""
    return (text or b"").translate(_TERM_BYTES).split()


def _term_counts(documents: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """Each document's length in terms, and how often it has which of the terms in `places`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found = [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                lengths.append(len(words))
                found.append(Counter(map(places.get, words)))
                found[-1].pop(None, None)
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            lists = [
                pa.ListArray.from_arrays(ends, pa.array(chain.from_iterable(part(each) for each in found), kind))
                for part, kind in ((Counter.keys, pa.int32()), (Counter.values, pa.int64()))
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], names)

    names = ["id", "length", "terms", "counts"]
    return documents.mapInArrow(count, "id long, length long, terms array<int>, counts array<long>")


def _frequencies(counted: DataFrame, number: int) -> np.ndarray:
    """In how many documents each of `number` terms occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(number, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=number)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there, pa.int32()), pa.array(total[there])], ["term", "n"])

    rows = counted.select("terms").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    out = np.zeros(number, np.int64)
    for row in rows.collect():
        out[row["term"]] = row["n"]
    return out


class Queries:
    """Queries as sparse vectors: the places of their terms, and how much each counts."""

    def __init__(self, counts: list[Counter], weights: np.ndarray):
        """From how often each query has which term, and the terms' weights."""
        self.weights = weights
        self.starts = np.cumsum([0, *map(len, counts)])
        self.terms = np.fromiter(chain.from_iterable(counts), np.int64, self.starts[-1])
        self.repeats = np.fromiter(chain.from_iterable(each.values() for each in counts), np.int64, self.starts[-1])

    def __len__(self) -> int:
        return len(self.starts) - 1


class BallTree:
    """Documents in nested balls, with an upper bound for each ball and query."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, shares: np.ndarray, queries: Queries):
        """From each document's id, where its terms start (one more than ids), and its share of each term."""
        # With a root of the weight on either side, frequent terms add little to the radii.
        self.roots = np.sqrt(queries.weights)
        self.scaled = np.append(queries.repeats * self.roots[queries.terms], 0.0)
        self.norms = np.sqrt(np.add.reduceat(self.scaled**2, queries.starts[:-1]) * (np.diff(queries.starts) > 0))
        self.queries = queries
        self.starts, self.terms, self.values = starts, terms, shares * self.roots[terms]
        self.squares = np.add.reduceat(self.values**2, starts[:-1])
        self.bounds: list[np.ndarray] = []
        self.children: list[tuple[int, int] | None] = []
        self.spans: list[tuple[int, int]] = []
        self.order = np.arange(len(ids))
        self._split(0, len(ids))
        # Documents of a leaf lie side by side.
        place = _ranges(starts[self.order], starts[self.order + 1])
        self.ids, self.terms, self.shares = ids[self.order], terms[place], shares[place]
        self.starts = np.concatenate([[0], np.cumsum(np.diff(starts)[self.order])])

    def _split(self, begin: int, end: int) -> int:
        """Make a ball of these documents and those inside it."""
        docs = self.order[begin:end]
        lengths = self.starts[docs + 1] - self.starts[docs]
        place, first = _ranges(self.starts[docs], self.starts[docs + 1]), np.cumsum(lengths) - lengths
        terms, values = self.terms[place], self.values[place]

        def distances(centre: np.ndarray) -> np.ndarray:
            return self.squares[docs] - 2 * np.add.reduceat(values * centre[terms], first) + centre @ centre

        centre = np.bincount(terms, values, len(self.roots)) / len(docs)
        away = distances(centre)
        # Rounding can make a sum a little too small, so both parts of the bound are widened.
        radius = math.sqrt(max(float(away.max()), 0.0) + 1e-9 * float(self.squares[docs].max()))
        near = np.add.reduceat(np.append(centre, 0.0)[np.append(self.queries.terms, -1)] * self.scaled, self.queries.starts[:-1])
        node = len(self.bounds)
        self.bounds.append((near + radius * self.norms) * (1 + 1e-9) + 1e-3)
        self.children.append(None)
        self.spans.append((begin, end))
        if len(docs) > LEAF:
            one = self._vector(docs[np.argmax(away)])
            from_one = distances(one)
            other = self._vector(docs[np.argmax(from_one)])
            nearer = np.argsort(from_one - distances(other), kind="stable")
            self.order[begin:end] = docs[nearer]
            middle = (begin + end) // 2
            self.children[node] = self._split(begin, middle), self._split(middle, end)
        return node

    def _vector(self, doc: int) -> np.ndarray:
        out = np.zeros(len(self.roots))
        out[self.terms[self.starts[doc] : self.starts[doc + 1]]] = self.values[self.starts[doc] : self.starts[doc + 1]]
        return out

    def search(self, query: int, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple:
        """The k best scores and ids of `best` and this tree; `weights` has the query's whole weight of each term."""
        scores, ids = best
        waiting = [(-self.bounds[0][query], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if len(scores) == k and -bound < scores[-1]:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(waiting, (-self.bounds[child][query], child))
                continue
            begin, end = self.spans[node]
            first, last = self.starts[begin], self.starts[end]
            found = np.add.reduceat(weights[self.terms[first:last]] * self.shares[first:last], self.starts[begin:end] - first)
            good = found >= max(scores[-1] if len(scores) == k else 1, 1)
            if good.any():
                scores, ids = np.append(scores, found[good]), np.append(ids, self.ids[begin:end][good])
                kept = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[kept], ids[kept]
        return scores, ids


def _ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    sizes = ends - begins
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _trees(batches: Iterator[pa.RecordBatch], queries: Queries, filled: int, total: int) -> Iterator[BallTree]:
    """Trees over the documents that have any of the terms, each of a bounded size."""
    for batch in batches:
        length, sizes = batch["length"].to_numpy(), batch["terms"].value_lengths().to_numpy()
        ends = np.cumsum(sizes)
        terms, counts = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
        # A long document's term counts for less: 100 stands for one of mean length.
        m = 75 + (25 * length * filled) // max(total, 1)
        shares = (1_000_000_000 * counts) // (1000 * counts + 12 * np.repeat(m, sizes))
        some = np.flatnonzero(sizes)
        part = np.maximum(np.arange(len(some)) // TREE_DOCUMENTS, ends[some] // TREE_TERMS)
        for docs in np.split(some, np.flatnonzero(np.diff(part)) + 1):
            if len(docs):
                first, last = ends[docs[0]] - sizes[docs[0]], ends[docs[-1]]
                starts = np.concatenate([[0], np.cumsum(sizes[docs])])
                yield BallTree(batch["id"].to_numpy()[docs], starts, terms[first:last], shares[first:last], queries)


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_text_column: str = "text",
) -> DataFrame:
    """`query_id`, `rank`, `id` and `score` of the k best documents for each query.

    A term's weight falls with the number of documents that have it, and its share in a document
    rises with its count there and falls with the document's length, all in whole numbers. Only
    scores above zero count, and of equal scores lower ids come first. A query asks for its terms
    as often as it has them. Null and empty texts have no terms; as queries, they have no results.
    Rows without an id are left out. Repeated documents are ranked each, and repeated queries
    answered each. Queries are taken in blocks of a bounded size, and each block reads the documents.
    """
    rows = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text")
    ).where("id IS NOT NULL")
    asked = queries.select(
        F.col(query_id_column).cast("long").alias("id"), F.col(query_text_column).cast("binary").alias("text")
    ).where("id IS NOT NULL AND text IS NOT NULL")
    found = None
    for block in _blocks(asked.toLocalIterator()):
        some = _rank_block(rows, block, k)
        found = some if found is None else found.unionByName(some)
    if found is None:
        return documents.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    return found


def _blocks(rows: Iterator[Row]) -> Iterator[list[Row]]:
    block, held = [], 0
    for row in rows:
        block.append(row)
        held += len(row["text"])
        if held >= QUERY_CHARACTERS:
            yield block
            block, held = [], 0
    if block:
        yield block


def _rank_block(documents: DataFrame, block: list[Row], k: int) -> DataFrame:
    words = [terms(row["text"]) for row in block]
    places = {term: place for place, term in enumerate(dict.fromkeys(chain.from_iterable(words)))}
    counted = stored(_term_counts(documents, places))
    filled, total = counted.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    frequencies = _frequencies(counted, len(places))
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in frequencies.tolist()], np.int64)
    asked = Queries([Counter(map(places.get, each)) for each in words], weights)
    query_ids = np.array([row["id"] for row in block], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        whole = np.zeros(len(weights), np.int64)
        for tree in _trees(batches, asked, filled, total):
            for query, (first, last) in enumerate(zip(asked.starts, asked.starts[1:])):
                own = asked.terms[first:last]
                whole[own] = asked.repeats[first:last] * weights[own]
                best[query] = tree.search(query, whole, best[query], k)
                whole[own] = 0
        number = np.repeat(np.arange(len(best)), [len(ids) for _, ids in best])
        scores, ids = (np.concatenate(part) for part in zip(*best))
        yield pa.RecordBatch.from_arrays(
            list(map(pa.array, (number, query_ids[number], ids, scores))), ["number", "query_id", "id", "score"]
        )

    found = counted.mapInArrow(search, "number long, query_id long, id long, score long")
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "id"))
    return stored(found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score"))
