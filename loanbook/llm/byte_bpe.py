"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For every prefix of a piece there is exactly one token that can end its encoding. Storing that
token per prefix makes encoding linear in the length of the piece, allows exact appends (the
stored prefixes stay valid) and re-encodes only the surroundings of an edit.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.chunks import TextEncoder
from loanbook.llm.shared import read_small_file

#: How texts are split into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A piece of the pattern is settled by at most this many characters beyond its end.
_LOOK_AHEAD = 3
#: Tested pairs of tokens that are remembered.
_PAIRS = 300_000


class PrefixEncoder:
    """Encodes bytes with ranked tokens; `tokens[i]` is the text of token i."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks), default=1)
        self.pattern = regex.compile(pattern)
        self._fits: dict[tuple[int, int], bool] = {}
        self._edges: dict[tuple[int, int], list[tuple[bytes, int]] | None] = {}

    def _merged(self, piece: bytes, down_to: int = 1) -> list[bytes]:
        """The encoding by its definition: join the lowest-ranked neighbours until none can be."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > down_to:
            joined = [self.ranks.get(a + b, len(self.tokens)) for a, b in zip(parts, parts[1:])]
            lowest = min(joined)
            if lowest == len(self.tokens):
                break
            at = joined.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]] | None:
        """The parts that stand at one edge (0 left, -1 right) while the token is being joined.

        Each comes with the rank at which it is joined into the next larger part. None marks a
        token that joining never produces.
        """
        key = (token, side)
        if key not in self._edges:
            text, edge, until = self.tokens[token], [], len(self.tokens)
            while text:
                edge.append((text, until))
                if len(text) == 1:
                    break
                halves = self._merged(text, 2)
                if len(halves) != 2:
                    edge = None
                    break
                until, text = self.ranks[text], halves[side]
            self._edges[key] = edge
        return self._edges[key]

    def _can_follow(self, before: int, token: int) -> bool:
        """Whether the two tokens stay as they are when their bytes are encoded together.

        They don't if a join across their border has a lower rank than the joins that take its
        two parts away; of equal ranks, the one further left comes first. An encoding is right
        exactly if all its neighbours pass this test. `before` is -1 at the start of a piece.
        """
        left = [] if before < 0 else self._edge(before, -1)
        right = self._edge(token, 0)
        fits = left is not None and right is not None
        if fits:
            rank_of = self.ranks.get
            for a, a_until in left:
                for b, b_until in right:
                    rank = rank_of(a + b)
                    if rank is not None and rank < a_until and rank <= b_until:
                        fits = False
                        break
                if not fits:
                    break
        if len(self._fits) >= _PAIRS:
            self._fits.clear()
        self._fits[before, token] = fits
        return fits

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix, by prefix length (entry 0 is -1).

        `known` holds the entries of a shared beginning, which are taken over unchanged.
        """
        last = list(known) if known else [-1]
        ranks, fits, can_follow = self.ranks, self._fits, self._can_follow
        for end in range(len(last), len(piece) + 1):
            for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                token = ranks.get(piece[start:end])
                if token is not None:
                    before = last[start]
                    ok = fits.get((before, token))
                    if ok or (ok is None and can_follow(before, token)):
                        last.append(token)
                        break
            else:
                raise ValueError("the vocabulary lacks single bytes")
        return last

    def tokens_of(self, piece: bytes, last: list[int]) -> list[int]:
        """The encoding of the whole piece, read backwards from its last token."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        ids, end = [], len(piece)
        while end:
            ids.append(last[end])
            end -= len(self.tokens[last[end]])
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for piece in self.pattern.findall(text):
            piece = piece.encode("utf-8", "replace")
            whole = self.ranks.get(piece)
            ids += [whole] if whole is not None else self.tokens_of(piece, self.last_tokens(piece))
        return ids

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of many distinct words, in their order.

        Words are taken in sorted order, so that the last tokens of a beginning shared with the
        word before are taken over.
        """
        out, before, table = {}, b"", [-1]
        for word in sorted(words):
            ids: list[int] = []
            for piece in self.pattern.findall(word):
                piece = piece.encode("utf-8", "replace")
                whole = self.ranks.get(piece)
                if whole is not None:
                    ids.append(whole)
                    continue
                shared, most = 0, min(len(piece), len(before))
                while shared < most and piece[shared] == before[shared]:
                    shared += 1
                last = self.last_tokens(piece, table[: shared + 1])
                ids += self.tokens_of(piece, last)
                if len(piece) > 3:
                    before, table = piece, last
            out[word] = pack("<%dI" % len(ids), *ids)
        return [out[word] for word in words]

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def append(self, ids: list[int], added: str) -> list[int]:
        """The encoding of the decoded ids followed by `added`, re-encoding only the last words."""
        tail, keep = b"", len(ids)
        while keep:
            keep -= 1
            tail = self.tokens[ids[keep]] + tail
            # A token " x..." after a visible character starts a word that no change behind it
            # can reach, once the word is longer than the pattern's look-ahead.
            if keep and tail[:1] == b" " and len(tail) > 4 * _LOOK_AHEAD and tail[1:2].isalnum() \
                    and self.tokens[ids[keep - 1]][-1:].isalnum():
                break
        return ids[:keep] + self.encode(tail.decode("utf-8", "replace") + added)


class EditableText:
    """A text that keeps the last-token tables of its pieces, so that edits are cheap and exact."""

    def __init__(self, encoder: PrefixEncoder, text: str = ""):
        self.encoder, self.text = encoder, ""
        self.starts: list[int] = []
        self.tables: list[tuple[bytes, list[int]]] = []
        self.replace(0, 0, text)

    def ids(self) -> list[int]:
        return [i for piece, last in self.tables for i in self.encoder.tokens_of(piece, last)]

    def append(self, added: str) -> None:
        self.replace(len(self.text), len(self.text), added)

    def replace(self, start: int, end: int, new: str) -> int:
        """Replace text[start:end]; returns how many pieces were encoded anew."""
        old_starts, old_tables = self.starts, self.tables
        ends = [*old_starts[1:], len(self.text)]
        shift = len(new) - (end - start)
        self.text = self.text[:start] + new + self.text[end:]
        keep = bisect_left(ends, start - _LOOK_AHEAD + 1) if old_starts else 0
        at = old_starts[keep] if keep < len(old_starts) else (len(self.text) if old_starts else 0)
        self.starts, self.tables = old_starts[:keep], old_tables[:keep]
        changed = 0
        for match in self.encoder.pattern.finditer(self.text, at):
            begin = match.start()
            if begin >= start + len(new):
                same = bisect_left(old_starts, begin - shift)
                if same < len(old_starts) and old_starts[same] == begin - shift:
                    self.starts += [s + shift for s in old_starts[same:]]
                    self.tables += old_tables[same:]
                    break
            piece, known = match[0].encode("utf-8", "replace"), None
            before = bisect_left(old_starts, begin)
            if begin <= start and before < len(old_starts) and old_starts[before] == begin:
                old, last = old_tables[before]
                shared = next((i for i, (a, b) in enumerate(zip(old, piece)) if a != b), min(len(old), len(piece)))
                known = last[: shared + 1]
            self.starts.append(begin)
            self.tables.append((piece, self.encoder.last_tokens(piece, known)))
            changed += 1
        return changed


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """The tokens of a rank file: one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


@lru_cache(maxsize=2)
def _encoder(content: bytes, pattern: str) -> tuple[PrefixEncoder, TextEncoder]:
    """One encoder a worker, and its cache of words."""
    encoder = PrefixEncoder(parse_ranks(content), pattern)
    return encoder, TextEncoder(encoder.encode_words)


def token_ids(spark: SparkSession, text: Column, ranks_path: str, pattern: str = PATTERN) -> Column:
    """The token ids of each whole text, as little-endian unsigned 32-bit integers in one binary.

    A null or empty text has an empty binary. `pattern` must start a new piece at a single space
    between visible characters, as the usual patterns do.
    """
    content = spark.sparkContext.broadcast(read_small_file(spark, ranks_path))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _encoder(content.value, pattern)[1]
        for batch in batches:
            found = words.results(value.as_py() for value in batch)
            yield pa.array([b"".join(ids) for ids in found], pa.binary())

    return encode(text)


def decoded(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """The bytes that packed token ids stand for; null ids give empty bytes."""
    content = spark.sparkContext.broadcast(read_small_file(spark, ranks_path))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(content.value, PATTERN)[0]
        for batch in batches:
            yield pa.array(
                [encoder.decode(np.frombuffer(value.as_py() or b"", dtype="<u4").tolist()) for value in batch],
                pa.binary(),
            )

    return decode(ids)


def round_trip(spark: SparkSession, text: Column, ranks_path: str, pattern: str = PATTERN) -> Column:
    """Each text's packed token `ids` and the bytes `decoded` from them, both by one worker.

    It gives what `token_ids` and `decoded` give one after the other, with half the workers.
    """
    content = spark.sparkContext.broadcast(read_small_file(spark, ranks_path))
    kind = pa.struct([("ids", pa.binary()), ("decoded", pa.binary())])

    @F.arrow_udf("ids binary, decoded binary")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, words = _encoder(content.value, pattern)
        for batch in batches:
            ids = [b"".join(parts) for parts in words.results(value.as_py() for value in batch)]
            texts = [encoder.decode(np.frombuffer(x, dtype="<u4").tolist()) for x in ids]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(texts, pa.binary())], fields=list(kind))

    return code(text)


def appended_ids(spark: SparkSession, ids: Column, added: Column, ranks_path: str) -> Column:
    """Packed ids of each text with `added` behind it, from the stored ids alone."""
    content = spark.sparkContext.broadcast(read_small_file(spark, ranks_path))

    @F.arrow_udf("binary")
    def append(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = _encoder(content.value, PATTERN)[0]
        for old, new in batches:
            out = []
            for a, b in zip(old, new):
                stored = np.frombuffer(a.as_py() or b"", dtype="<u4").tolist()
                out.append(np.array(encoder.append(stored, b.as_py() or ""), dtype="<u4").tobytes())
            yield pa.array(out, pa.binary())

    return append(ids, added)
