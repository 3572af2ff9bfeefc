"""Texts as chunks that every word-aware tokenizer encodes independently, and a cache of them.

A single space between two visible characters always starts a new word for the split patterns of
byte-level tokenizers and for the word marks of piece tokenizers, so no token crosses it. Cutting
there keeps results exact, lets equal words be encoded once, and bounds the work on long texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken in groups of about this many characters, so that new words are encoded together.
GROUP_CHARACTERS = 2_000_000

_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_BLANK = r"[\s\pZ\x{1c}-\x{1f}\x{85}]"
#: A visible character, for Arrow's patterns.
VISIBLE = _BLANK.replace("[", "[^")
#: A space that isn't between two visible characters.
_OTHER_SPACE = rf" {_BLANK}|{_BLANK} |\A | \z"


def has_other_spaces(texts: pa.Array) -> pa.Array:
    """Whether each text has a space that isn't between two visible characters."""
    return pc.match_substring_regex(texts, _OTHER_SPACE)


def safe_chunks(texts: list[str]) -> list[list[str]]:
    """Each text cut at its single spaces between visible characters; the spaces are left out.

    Joining a text's chunks with spaces gives the text back. An empty text is one empty chunk.
    """
    mixed = has_other_spaces(pa.array(texts, pa.large_string())).to_pylist()
    return [_SAFE_SPACE.split(text) if other else text.split(" ") for text, other in zip(texts, mixed)]


class ChunkCache:
    """Results by chunk, filled by `encode` for many new chunks at once.

    When `limit` chunks are held, they become the old ones, and those that are asked for again
    move back. So a worker's memory stays bounded however many words the corpus has, and
    frequent words stay. Chunks over `longest` characters are not kept for long.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], limit: int, longest: int = 64):
        self.known: dict[str, object] = {}
        self.old: dict[str, object] = {}
        self.long: set[str] = set()
        self.encode, self.limit, self.longest = encode, limit, longest

    def prepare(self, lists: Iterable[list[str]]) -> None:
        """Have the results of all these chunks ready; new ones are encoded in one call."""
        for chunk in self.long:
            self.known.pop(chunk, None)
        if len(self.known) >= self.limit:
            self.old, self.known = self.known, {}
        new = set().union(*lists).difference(self.known)
        again = new.intersection(self.old)
        self.known.update((chunk, self.old[chunk]) for chunk in again)
        new = list(new - again)
        self.known.update(zip(new, self.encode(new), strict=True))
        self.long = {chunk for chunk in new if len(chunk) > self.longest}


class TextEncoder:
    """Encodes texts by their chunks; `encode` gets chunks as they stand at the start of a text.

    `mark` is put before the later chunks: the space that was cut off, or nothing for tokenizers
    that put a word mark before every text.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], mark: str = " ", limit: int = 250_000):
        self.first = ChunkCache(encode, limit // 10)
        self.later = ChunkCache(lambda new: encode([mark + chunk for chunk in new]), limit)

    def results(self, texts: Iterable[str | None]) -> Iterator[list]:
        """The results of each text's chunks, in order; a null text counts as empty."""
        for group in by_bytes(texts, GROUP_CHARACTERS):
            cut = safe_chunks(group)
            heads = [chunks.pop(0) for chunks in cut]
            self.first.prepare([heads])
            self.later.prepare(cut)
            first, later = self.first.known, self.later.known.__getitem__
            for head, chunks in zip(heads, cut):
                yield [first[head], *map(later, chunks)]


def by_bytes(texts: Iterable[str | None], most: int) -> Iterable[list[str]]:
    """Consecutive texts in groups of about `most` characters; a null text counts as empty."""
    group, held = [], 0
    for text in texts:
        text = text or ""
        if group and held + len(text) > most:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group
