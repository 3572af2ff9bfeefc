"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

The lexicon of abusive words is learned from labelled texts: words and beginnings of words that
are much more frequent in toxic ones, so that inflected forms count too. The trees see how dense
such words are, how near they stand to someone being addressed, and how the text is written.
Isotonic regression turns the trees' output into probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.shared import free_memory, stored

#: Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself yourselves tu te toi ton ta tes vous votre vos du dich dir dein deine deiner "
    "euch euer eure tú ti usted ustedes vosotros vosotras vuestro vuestra tuyo tuya".split()
)
#: Look-alike characters that stand for letters in disguised words.
LOOK_ALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
FEATURES = (
    "strong_density", "strong_count", "mild_density", "mild_count", "highest_weight", "mean_weight",
    "near_second_person", "second_person", "capitals", "shouted_words", "exclamations", "punctuation",
    "disguised_words", "disguised_weight", "length",
)
_WORD = re.compile(r"\w+")
#: Signs between letters, as in disguised words, and the rest of such a word.
_SIGNS_INSIDE = re.compile(r"[a-zA-Z][0-9@$!.*-]++[a-zA-Z]")
_DISGUISED = re.compile(r"[a-zA-Z0-9@$!.*-]++")
_STEMS = (4, 5, 6, 7)
_SHRINKAGE = 10.0


def forms(word: str) -> list[str]:
    """The word and its beginnings, which end in an asterisk."""
    return [word, *(word[:length] + "*" for length in _STEMS if len(word) > length)]


class Lexicon:
    """How many toxic and clean texts hold each form; gives words their weights."""

    def __init__(self, counts: dict[str, tuple[int, int]], toxic: int, clean: int):
        self.counts, self.odds = counts, toxic / max(clean, 1)
        self.known: dict[int, dict[str, float]] = {0: {}, 1: {}, -1: {}}

    def weight(self, word: str, label: int = -1) -> float:
        """Log odds of a text with this word being toxic, against any text; 0 if not raised.

        A labelled text is left out of the counts for its own words, so that training sees the
        weights that an unknown text would get.
        """
        known = self.known[label]
        if word not in known:
            if len(known) > 300_000:
                known.clear()
            best = 0.0
            for form in forms(word):
                if form in self.counts:
                    toxic, clean = self.counts[form]
                    toxic, clean = toxic - (label == 1), clean - (label == 0)
                    share = self.odds / (1 + self.odds)
                    ratio = (toxic + _SHRINKAGE * share) / (clean + _SHRINKAGE * (1 - share)) / max(self.odds, 1e-9)
                    best = max(best, math.log(max(ratio, 1e-9)))
            known[word] = best
        return known[word]


def disguised_words(text: str) -> list[str]:
    """Words with digits or signs between their letters; takes time in proportion to the text."""
    found, at = [], 0
    while signs := _SIGNS_INSIDE.search(text, at):
        start = signs.start()
        while start > at and _DISGUISED.match(text, start - 1, start):
            start -= 1
        found.append(_DISGUISED.match(text, start)[0])
        at = start + len(found[-1])
    return found


def features(text: str, lexicon: Lexicon, label: int = -1) -> list[float]:
    """The values of FEATURES; an empty text has zeros."""
    words = _WORD.findall(text.lower())
    known, weigh = lexicon.known[label], lexicon.weight
    weights = np.fromiter(
        (known[word] if word in known else weigh(word, label) for word in words), np.float64, len(words)
    )
    count, size = max(len(words), 1), max(len(text), 1)
    strong, mild = np.flatnonzero(weights > 3), np.flatnonzero(weights > 1.2)
    addressed = np.array([i for i, word in enumerate(words) if word in SECOND_PERSON], np.int64)
    near = 0
    if len(addressed) and len(mild):
        at = np.searchsorted(addressed, mild)
        after = np.abs(addressed[np.minimum(at, len(addressed) - 1)] - mild)
        before = np.abs(addressed[np.maximum(at - 1, 0)] - mild)
        near = int((np.minimum(after, before) <= 5).sum())
    capitals = sum(map(str.isupper, text)) if not text.islower() else 0
    shouted = len(re.findall(r"\b[^\W\d_a-z]{3,}\b", text)) if capitals > 2 else 0
    disguised = disguised_words(text)
    hidden = [weigh(re.sub(r"[.*-]", "", word.lower().translate(LOOK_ALIKES)), label) for word in disguised]
    letters = sum(map(len, words))
    return [
        len(strong) / count, math.log1p(len(strong)), len(mild) / count, math.log1p(len(mild)),
        float(weights.max(initial=0)), float(weights.sum()) / count,
        near / count, len(addressed) / count, capitals / size, shouted / count, text.count("!") / size,
        1 - (letters + text.count(" ")) / size if text else 0.0,
        len(disguised) / count, max(hidden, default=0.0), math.log1p(len(words)),
    ]


@dataclass
class ToxicityModel:
    """A fitted lexicon, its trees and their calibration; `score` applies them to a table.

    Without trees, nothing is known of toxic texts, and every text scores 0.
    """

    lexicon: Lexicon
    trees: object | None
    calibration: object | None

    def score(self, documents: DataFrame, text_column: str = "text", score_column: str = "score") -> DataFrame:
        """The table with a score from 0 to 1 for each whole text; null texts count as empty.

        A column that has the score's name is replaced.
        """
        if self.trees is None:
            return documents.withColumn(score_column, F.lit(0.0))
        counts = documents.sparkSession.sparkContext.broadcast(
            (self.lexicon.counts, self.lexicon.odds)
        )
        own = "_toxicity"
        row = documents.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
        described = row.select("row", array_to_vector(_features_of(counts)("text")).alias("features"))
        judged = self.trees.transform(described).withColumn(own, vector_to_array("probability")[1])
        scored = self.calibration.transform(judged.select("row", own))
        kept = [F.col("row").getField(name).alias(name) for name in documents.columns if name != score_column]
        return scored.select(*kept, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias(score_column))


def _features_of(counts) -> Callable:
    """The features as a column function over texts, with the lexicon built once a task."""

    @F.arrow_udf("array<double>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(counts.value[0], 0, 1)
        lexicon.odds = counts.value[1]
        for batch in batches:
            yield pa.array([features(text.as_py() or "", lexicon) for text in batch], pa.list_(pa.float64()))
        del lexicon
        free_memory()

    return describe


def _form_counts(texts: DataFrame, wanted=None) -> DataFrame:
    """In how many texts each form occurs; of the `wanted` forms only, if given."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def table():
            return pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["form", "texts"]
            )

        for batch in batches:
            for text in batch.column(0):
                own = {form for word in set(_WORD.findall((text.as_py() or "").lower())) for form in forms(word)}
                found.update(own if wanted is None else own.intersection(wanted.value))
                if len(found) > 500_000:
                    yield table()
                    found.clear()
        yield table()

    return texts.select("text").mapInArrow(count, "form string, texts long").groupBy("form").agg(
        F.sum("texts").alias("texts")
    )


def fit_toxicity(
    labelled: DataFrame,
    text_column: str = "text",
    label_column: str = "toxic",
    trees: int = 20,
    seed: int = 5,
) -> ToxicityModel:
    """Fit on a bounded table of labelled texts (0 clean, 1 toxic; other labels are left out).

    The lexicon looks at all forms that three toxic texts share. Repeated texts count once, null
    texts as empty. Without texts of both labels there is nothing to learn, and the model scores 0.
    """
    spark = labelled.sparkSession
    rows = stored(
        labelled.select(
            F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.col(label_column).cast("double").alias("label")
        )
        .where("label IN (0, 1)")
        .dropDuplicates()
    )
    totals = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(totals) < 2:
        return ToxicityModel(Lexicon({}, 0, 1), None, None)
    shared = _form_counts(rows.where("label = 1")).where("texts >= 3")
    toxic = dict(shared.toPandas().itertuples(index=False, name=None))
    wanted = spark.sparkContext.broadcast(set(toxic))
    clean = dict(_form_counts(rows.where("label = 0"), wanted).toPandas().itertuples(index=False, name=None))
    odds = totals[1.0] / totals[0.0]
    raised = {form: (n, clean.get(form, 0)) for form, n in toxic.items() if n > 2 * odds * clean.get(form, 0)}
    counts = spark.sparkContext.broadcast(raised)

    @F.arrow_udf("array<double>")
    def describe(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lexicon = Lexicon(counts.value, totals[1.0], totals[0.0])
        for text, label in texts:
            yield pa.array(
                [features(a.as_py(), lexicon, int(b.as_py())) for a, b in zip(text, label)], pa.list_(pa.float64())
            )

    table = stored(rows.select("label", describe("text", "label").alias("values"), F.xxhash64("text").alias("key")))
    table = table.select("label", array_to_vector("values").alias("features"), "key").coalesce(8).cache()
    # A fifth is kept from the trees, for the calibration.
    classifier = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.2, subsamplingRate=0.8, seed=seed, maxBins=64)
    fitted = classifier.fit(table.where("pmod(key, 5) > 0"))
    rest = fitted.transform(table.where("pmod(key, 5) = 0")).select("label", vector_to_array("probability")[1].alias("_toxicity"))
    calibration = IsotonicRegression(featuresCol="_toxicity").fit(rest)
    table.unpersist()
    return ToxicityModel(Lexicon(raised, totals[1.0], totals[0.0]), fitted, calibration)


def bounded_sample(labels: DataFrame, rows: int, id_column: str = "doc_id") -> DataFrame:
    """About `rows` of the labels at most, always the same ones."""
    total = labels.count()
    if total <= rows:
        return labels
    return labels.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < int(1_000_000 * rows / total))
