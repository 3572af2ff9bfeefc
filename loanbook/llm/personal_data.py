"""Personal data in texts: known formats, and identifiers found by the words that introduce them.

Known formats (e-mail, IP address, payment card, phone) and long random-looking keys are the seeds
of a bootstrap. What stands before them gives lexical patterns such as `password=`. A graph of
patterns and the values that follow them is scored in rounds: a pattern is as good as the share
of its occurrences that lead to trusted values, and a value as good as its best pattern. Patterns
that end up trusted then point out identifiers of any format.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.chunks import by_bytes
from loanbook.llm.shared import stored

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "identifier")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_VALUE = re.compile(r"\w[\w.@+/-]*+")
#: Every word with the signs after it, which are six at most.
_PATTERN = re.compile(r"(?<!\w)\w++\W{1,6}+(?!\W)")
#: Slots for check sums of patterns; more patterns than slots only make the filter let more through.
_SLOTS = 1 << 22
#: Up to this many patterns are sent to the tasks that count them, which takes each some 10 MB.
_MOST_SENT = 100_000
#: Arrow searches for this many short strings at once in one fast pass; thousands are far slower.
_MOST_ENDS = 500
#: Keys long and mixed enough to be secrets wherever they stand.
_KEY = re.compile(r"(?=.*[0-9].*[0-9])(?=.*[A-Za-z].*[A-Za-z])[0-9A-Za-z]{16,}")


def passes_luhn(digits: str) -> bool:
    """The check sum of payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def known_formats(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every e-mail address, IP address, card and phone number.

    Matches of one kind don't overlap and are taken from the left; one that fails its check is
    dropped as a whole. Spans of different kinds may overlap.
    """
    spans, at, free = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            spans.append((start, domain.end(), "email"))
        # Only another @ can start the next domain.
        free = domain.end() if domain else free
        at = text.find("@", max(at + 1, free))
    if _DIGIT.search(text):
        for match in _IP.finditer(text):
            parts = [part.lstrip("0") for part in match[0].split(".")]
            if all(len(part) < 3 or (len(part) == 3 and part <= "255") for part in parts):
                spans.append((*match.span(), "ip"))
        for match in _CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((*match.span(), "card"))
        for match in _PHONE.finditer(text):
            if 10 <= len(_DIGIT.findall(match[0])) <= 15:
                spans.append((*match.span(), "phone"))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def pattern_before(text: str, at: int) -> str | None:
    """The whole word before a place and the one to six signs between; None if it isn't so."""
    is_word = lambda place: text[place] == "_" or text[place].isalnum()
    end = at
    while end and at - end < 6 and not is_word(end - 1):
        end -= 1
    begin = end
    while begin and is_word(begin - 1):
        begin -= 1
    return text[begin:at].lower() if begin < end < at else None


def patterns_in(text: str) -> list[str]:
    """Every word with the one to six signs after it, in lower case."""
    # Only for I with a dot and sigma does the lower case of a text differ from that of its words.
    if "\u0130" in text or "\u03a3" in text:
        return [pattern.lower() for pattern in _PATTERN.findall(text)]
    return _PATTERN.findall(text.lower())


def introduced_values(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and pattern of each value with a digit: the word and the signs before it.

    Patterns are learned from these; shorter values and plain words say too little about them.
    """
    if not _DIGIT.search(text):
        return
    for match in _VALUE.finditer(text):
        value = match[0].rstrip(".@+/-")
        if len(value) >= 6 and _DIGIT.search(value):
            before = pattern_before(text, match.start())
            if before:
                yield match.start(), match.start() + len(value), before


def trusted_values(text: str, patterns: frozenset[str]) -> Iterator[tuple[int, int]]:
    """Start and end of each value of any form that one of the patterns introduces."""
    if patterns.isdisjoint(map(str.lower, _PATTERN.findall(text))):
        return
    starts = {match.end() for match in _PATTERN.finditer(text) if match[0].lower() in patterns}
    for match in _VALUE.finditer(text):
        if match.start() in starts:
            yield match.start(), match.start() + len(match[0].rstrip(".@+/-"))


def all_spans(text: str, patterns: frozenset[str]) -> list[tuple[int, int, str]]:
    """Known formats, and the values that trusted patterns introduce outside of them."""
    spans = known_formats(text)
    if patterns:
        taken = [span[:2] for span in spans]
        found = [
            (start, end, "identifier") for start, end in trusted_values(text, patterns)
            if not any(start < b and a < end for a, b in taken)
        ]
        if found:
            spans = sorted(spans + found, key=lambda span: (span[0], KINDS.index(span[2])))
    return spans


def ends_expression(patterns: frozenset[str]) -> str:
    """An expression for Arrow that, ignoring case, is in every text with one of the patterns.

    It may be in others too: it has only the patterns' ends, which are shorter the more there are.
    """
    for length in (16, 8, 4, 3, 2, 1):
        ends = {pattern[-length:] for pattern in patterns}
        if len(ends) <= _MOST_ENDS:
            break
    # The lower case of the capital I with a dot is two characters, an i and this dot.
    return "|".join(map(re.escape, sorted(ends))).replace("i\u0307", "\u0307").replace("\u0307", "[\u0307\u0130]")


def spans_of_texts(texts: pa.Array, patterns: frozenset[str], ends: str) -> Iterator[tuple[str | None, list]]:
    """Each text with all its spans; `ends` is the patterns' expression. Null has none."""
    possible = pc.match_substring_regex(texts, ends, ignore_case=True)
    for text, has_end in zip(texts, possible.to_pylist()):
        text = text.as_py()
        yield text, all_spans(text or "", patterns if has_end else frozenset())


def learn_patterns(
    documents: DataFrame,
    text_column: str = "text",
    confidence: float = 0.6,
    support: int = 3,
    rounds: int = 3,
) -> frozenset[str]:
    """The patterns that introduce personal data or secrets in these documents.

    A pattern needs `support` different values; all that have them are scored, however many. A
    corpus without seeds gives no patterns. Null and empty texts have no part in it.
    """
    spark, texts = documents.sparkSession, documents.select(F.col(text_column).alias("text"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0):
                text = text.as_py() or ""
                known = None
                for start, end, pattern in introduced_values(text):
                    known = known_formats(text) if known is None else known
                    value = text[start:end]
                    seed = bool(_KEY.fullmatch(value)) or any(a <= start and end <= b for a, b, _ in known)
                    rows.append((pattern, value, seed))
            patterns, values, seeds = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(patterns, pa.string()), pa.array(values, pa.string()), pa.array(seeds, pa.bool_())],
                ["pattern", "value", "seed"],
            )

    graph = stored(
        texts.mapInArrow(link, "pattern string, value string, seed boolean")
        .groupBy("pattern", "value")
        .agg(F.count("*").alias("n"), F.max("seed").alias("seed"))
    )
    frequent = stored(
        graph.groupBy("pattern").agg(F.count("*").alias("values")).where(F.col("values") >= support).select("pattern")
    )
    used = frequent.select((F.crc32("pattern") % _SLOTS).alias("slot")).distinct().toArrow()["slot"].to_numpy()
    if not len(used):
        return frozenset()
    slots = np.zeros(_SLOTS, np.uint8)
    slots[used] = 1
    sent = frequent.limit(_MOST_SENT + 1).toArrow()["pattern"].to_pylist()
    wanted = spark.sparkContext.broadcast((slots.tobytes(), frozenset(sent) if len(sent) <= _MOST_SENT else None))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, known = wanted.value
        for batch in batches:
            for group in by_bytes((text.as_py() for text in batch.column(0)), 4_000_000):
                found: Counter = Counter()
                for text in group:
                    patterns = patterns_in(text)
                    found.update(patterns if known is None else filter(known.__contains__, patterns))
                rows = [row for row in found.items() if slots[crc32(row[0].encode()) % _SLOTS]]
                patterns, numbers = zip(*rows) if rows else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(patterns, pa.string()), pa.array(numbers, pa.int64())], ["pattern", "n"]
                )

    totals = stored(
        texts.mapInArrow(count, "pattern string, n long").groupBy("pattern").agg(F.sum("n").alias("total"))
    )
    edges = graph.join(frequent, "pattern").join(totals, "pattern")
    trust = F.col("seed").cast("double")
    scored = edges.withColumn("trust", trust)
    for step in range(rounds):
        patterns = scored.groupBy("pattern").agg(
            (F.sum(F.col("n") * F.col("trust")) / F.greatest(F.max("total"), F.sum("n"))).alias("score")
        )
        patterns = stored(patterns)
        if step < rounds - 1:
            values = edges.join(patterns, "pattern").groupBy("value").agg(F.max("score").alias("best"))
            scored = edges.join(values, "value").withColumn("trust", F.greatest(trust, "best"))
    return frozenset(row["pattern"] for row in patterns.where(F.col("score") >= confidence).collect())


def personal_data(text: Column, patterns: frozenset[str]) -> Column:
    """All spans of each whole text as an array of kind, start and end, in code points.

    They are ordered by start, then by kind as in KINDS; null and empty texts have none.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    ends = ends_expression(patterns)

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = (spans for _, spans in spans_of_texts(batch, patterns, ends))
            yield pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in row] for row in rows], pa.list_(kind))

    return find(text)


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each span replaced by its kind in capitals; overlapping spans become one."""
    parts, free = [], 0
    for start, end, kind in spans:
        if start >= free:
            parts += [text[free:start], f"<{kind.upper()}>"]
        free = max(free, end)
    return "".join([*parts, text[free:]])


def redacted(text: Column, patterns: frozenset[str]) -> Column:
    """Each text without its personal data; null stays null."""
    ends = ends_expression(patterns)

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = spans_of_texts(batch, patterns, ends)
            yield pa.array([t if t is None else redact(t, spans) for t, spans in found], pa.string())

    return clean(text)
