"""Hard negatives for contrastive training: near misses of each anchor and positive, found exactly.

Vectors of whole numbers are packed into R-trees: sorted by one coordinate, cut into slabs, each
sorted by the next, so that neighbours share a box. A box's sides bound every coordinate's product
with an anchor, so they bound the whole inner product. Anchors visit boxes from the highest bound
down and leave out those outside their score window or below their k-th best score.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.shared import stored

#: Vectors in a leaf and in a tree, boxes in a box, and anchors that are searched for at once.
LEAF, TREE, FANOUT, ANCHORS = 128, 8192, 8, 10_000
#: Anchors that go through a tree together.
GROUP = 512
#: Coordinates by which vectors are sorted.
SORTED_BY = 3

#: The score of nothing; its negative is a whole number of 64 bits, too.
_NONE = -np.iinfo(np.int64).max
_MOST = np.iinfo(np.int64).max
_FOUND = "number long, id long, score long"


def _usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    return vector.isNotNull() & F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)
    )


def _matrix(lists: pa.Array, width: int, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers; missing components at the end are zero."""
    sizes = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(values * scale)
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two matrices, exact unless they exceed 64 bits."""
    if len(a) and len(b) and np.abs(a).max() * np.abs(b).max() * max(a.shape[1], 1) < 2.0**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class BoxTree:
    """Vectors with ids and labels, packed into nested boxes; a leaf has one label only."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        leaves: list[np.ndarray] = []
        for label in np.unique(labels):
            own = np.flatnonzero(labels == label)
            # The most spread coordinates part the vectors best.
            leaves += _packed(vectors, own, np.argsort(-vectors[own].var(axis=0), kind="stable")[:SORTED_BY].tolist())
        self.leaves = leaves
        self.ids, self.vectors = ids, vectors
        self.low = [vectors[rows].min(axis=0) for rows in leaves]
        self.high = [vectors[rows].max(axis=0) for rows in leaves]
        #: Of each box, its label, or None if it holds several.
        self.labels = [labels[rows[0]] for rows in leaves]
        self.children: list[list[int]] = [[]] * len(leaves)
        level = list(range(len(leaves)))
        while len(level) > 1:
            above = []
            for i in range(0, len(level), FANOUT):
                some = level[i : i + FANOUT]
                self.low.append(np.min([self.low[node] for node in some], axis=0))
                self.high.append(np.max([self.high[node] for node in some], axis=0))
                kinds = {self.labels[node] for node in some}
                self.labels.append(kinds.pop() if len(kinds) == 1 else None)
                self.children.append(some)
                above.append(len(self.low) - 1)
            level = above

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest product that each anchor can have with a vector of each box."""
        low, high = np.array(self.low), np.array(self.high)
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        # Sums beyond 2**53 are rounded, by far less than this.
        slack = 1e-12 * (np.abs(anchors) @ np.maximum(np.abs(low), np.abs(high)).T)
        return up @ low.T + down @ high.T - slack, up @ high.T + down @ low.T + slack


def _packed(vectors: np.ndarray, rows: np.ndarray, axes: list[int]) -> list[np.ndarray]:
    """Rows in leaves: sorted by the first axis, cut into slabs, each packed by the other axes."""
    if len(rows) <= LEAF:
        return [rows]
    rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
    leaves = -(-len(rows) // LEAF)
    slabs = leaves if len(axes) == 1 else round(leaves ** (1 / len(axes)))
    return [
        leaf
        for slab in np.array_split(rows, max(slabs, 1))
        for leaf in (_packed(vectors, slab, axes[1:]) if len(axes) > 1 else [slab])
    ]


class Wanted:
    """What is searched for: for each number an anchor, its label, and a window of scores."""

    def __init__(self, ids, labels, vectors, owner, low, high, same_label: bool):
        """Anchors, and for each window the position of its anchor and its least and greatest score."""
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.owner, self.low, self.high, self.same_label = owner, low, high, same_label


class Best:
    """The k best scores found for each window so far, lower ids first among equal ones."""

    def __init__(self, windows: int, k: int):
        self.k = k
        self.scores = np.full((windows, k), _NONE)
        self.ids = np.full((windows, k), _MOST)

    def add(self, window: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        some = np.unique(window)
        window = np.concatenate([np.repeat(some, self.k), window])
        scores = np.concatenate([self.scores[some].ravel(), scores])
        ids = np.concatenate([self.ids[some].ravel(), ids])
        order = np.lexsort((ids, -scores, window))
        first = np.searchsorted(window[order], some)
        kept = order[first[:, None] + np.arange(self.k)]
        self.scores[some], self.ids[some] = scores[kept], ids[kept]


def _search(tree: BoxTree, wanted: Wanted, windows: np.ndarray, best: Best) -> None:
    """Add to `best` what the tree has for some windows."""
    anchors, owner = np.unique(wanted.owner[windows], return_inverse=True)
    vectors, labels, own_ids = wanted.vectors[anchors], wanted.labels[anchors], wanted.ids[anchors]
    low, high = wanted.low[windows], wanted.high[windows]
    least, most = tree.bounds(vectors)

    def asking(node: int) -> np.ndarray:
        """The windows that the box may have something for."""
        able = (most[owner, node] >= np.maximum(low, best.scores[windows, -1])) & (least[owner, node] <= high)
        if tree.labels[node] is not None:
            able &= (labels[owner] == tree.labels[node]) == wanted.same_label
        return np.flatnonzero(able)

    waiting = [(0.0, len(tree.low) - 1)]
    while waiting:
        _, node = heapq.heappop(waiting)
        some = asking(node)
        if not len(some):
            continue
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(waiting, (-most[:, child].max(), child))
            continue
        rows = tree.leaves[node]
        needed, of = np.unique(owner[some], return_inverse=True)
        scores = _products(vectors[needed], tree.vectors[rows])[of]
        good = (scores >= np.maximum(low[some], best.scores[windows[some], -1])[:, None]) & (scores <= high[some, None])
        good &= own_ids[owner[some], None] != tree.ids[rows]
        window, row = np.nonzero(good)
        if len(window):
            best.add(windows[some[window]], scores[window, row], tree.ids[rows[row]])


def _best_rows(rows: DataFrame, wanted: Wanted, k: int, width: int, scale: int) -> DataFrame:
    """`number`, `id`, `score` and `rank` of the k best rows for each window, from all trees."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(wanted.owner), k)
        # Anchors of one label want the same boxes.
        order = np.argsort(wanted.labels[wanted.owner], kind="stable")
        for batch in batches:
            for begin in range(0, len(batch), TREE):
                part = batch.slice(begin, TREE)
                ids, labels = part["id"].to_numpy(), part["label"].to_numpy()
                tree = BoxTree(ids, labels, _matrix(part["vector"], width, scale))
                for windows in np.split(order, range(GROUP, len(order), GROUP)):
                    _search(tree, wanted, windows, best)
        number, place = np.nonzero(best.scores > _NONE)
        columns = number, best.ids[number, place], best.scores[number, place]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["number", "id", "score"])

    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "id"))
    return rows.mapInArrow(search, _FOUND).withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
    scale: int = 256,
) -> DataFrame:
    """The best rows of other labels that score a little lower than each positive of an anchor.

    Gives `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.
    Components are multiplied by `scale` and rounded down; a score is the inner product with the
    anchor. An anchor's positives are its best other rows of the same label. A negative scores
    from `lowest` to `highest` percent of its positive. Of equal scores, lower ids come first.

    Rows without an id or label take no part, nor do those whose vector is null or has a null or
    non-finite component. Missing components at the end of a shorter vector count as zero. Rows
    that share an id are never each other's partners; otherwise repeated rows count each. Anchors
    are taken in blocks of a bounded size, and each block reads all rows, so the work grows with
    anchors times rows.
    """
    table = stored(
        rows.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(label_column).cast("long").alias("label"),
            F.col(vector_column).alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("vector")))
    )
    anchors, width = table.agg(F.count_if("is_anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks = -(-anchors // ANCHORS)
    found = None
    for block in range(blocks):
        own = table.where("is_anchor").where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        some = _negatives_of(table.drop("is_anchor"), own, positives, negatives, (lowest, highest), width, scale)
        found = some if found is None else found.unionByName(some)
    if found is None:
        names = ("anchor_id long", "positive_id long", "rank int", "negative_id long", "positive_score long", "negative_score long")
        return rows.sparkSession.createDataFrame([], ", ".join(names))
    return found


def _negatives_of(
    table: DataFrame, anchors: pa.Table, positives: int, negatives: int, window: tuple[int, int], width: int, scale: int
) -> DataFrame:
    """The hard negatives of a block of anchors."""
    spark = table.sparkSession
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    vectors = _matrix(pa.concat_arrays(anchors["vector"].chunks), width, scale)
    every = np.arange(len(ids))
    wanted = Wanted(ids, labels, vectors, every, np.full(len(ids), _NONE + 1), np.full(len(ids), _MOST), True)
    # At most a few rows for each anchor of the block.
    best = _best_rows(table, wanted, positives, width, scale).select("number", "id", "score").toArrow()
    owner, positive, score = (best[name].to_numpy() for name in ("number", "id", "score"))
    # 100 * negative lies between these multiples of the positive's score.
    low, high = -(-window[0] * score // 100), window[1] * score // 100
    wanted = Wanted(ids, labels, vectors, owner, low, high, False)
    pairs = spark.createDataFrame(
        pa.table({"number": np.arange(len(owner)), "anchor_id": ids[owner], "positive_id": positive, "positive_score": score})
    )
    return stored(
        _best_rows(table, wanted, negatives, width, scale)
        .join(F.broadcast(pairs), "number")
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
