"""Token ids of whole texts from a table of their words, looked up for many texts at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanbook.llm.chunks import by_bytes, has_other_spaces, safe_chunks

#: Texts are taken in groups of about this many characters, and their words in slices.
GROUP_CHARACTERS, SLICE = 8_000_000, 1_000_000
_NONE, _SPACE = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())


def ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def picked(flat: np.ndarray, sizes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the words at these places, one after the other, and how many each has."""
    return flat[ranges((np.cumsum(sizes) - sizes)[place], sizes[place])], sizes[place]


class WordTable:
    """Encodes each different word of a group of texts once, and remembers words.

    `encode` gives how many ids each word has, and all of them in order. When more than `limit`
    words are held, only those met in several groups stay, up to half as many, so that memory is
    bounded however many words a corpus has. Words over `longest` characters are not remembered.
    Words stay in Arrow arrays, which hold many times as many as a dictionary of the same size.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 2_000_000, longest: int = 64):
        self.encode, self.limit, self.longest = encode, limit, longest
        self.words = pa.array([], pa.large_string())
        self.flat, self.sizes, self.groups = np.zeros(0, np.uint32), np.zeros(0, np.int32), np.zeros(0, np.int32)

    def ids(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """Each text's ids, with `end_id` after them; a null text counts as empty."""
        for group in by_bytes((text.as_py() for text in texts), GROUP_CHARACTERS):
            ids, ends = self._group(group)
            for begin, end in zip([0, *ends], ends):
                yield np.append(ids[begin:end], np.uint32(end_id))

    def _group(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text ends."""
        column = pa.array(texts, pa.large_string())
        if pc.any(has_other_spaces(column)).as_py():
            lists = pa.array(safe_chunks(texts), pa.list_(pa.large_string()))
        else:
            lists = pc.split_pattern(column, " ")
        bounds = lists.offsets.to_numpy()
        words = lists.flatten().dictionary_encode()
        codes = words.indices.to_numpy().copy()
        # A text's first word has no space before it, so it is another piece.
        heads = lists.flatten().take(pa.array(bounds[:-1])).dictionary_encode()
        later = np.ones(len(codes), bool)
        later[bounds[:-1]] = False
        used = np.zeros(len(words.dictionary), bool)
        used[codes[later]] = True
        spaced = pc.binary_join_element_wise(_NONE, words.dictionary.filter(pa.array(used)), _SPACE)
        codes = (np.cumsum(used) - 1)[codes]
        codes[bounds[:-1]] = heads.indices.to_numpy() + len(spaced)
        flat, sizes = self._pieces(pa.concat_arrays([spaced, heads.dictionary]))
        begins = np.cumsum(sizes) - sizes
        parts = (codes[first : first + SLICE] for first in range(0, len(codes), SLICE))
        ids = np.concatenate([flat[ranges(begins[part], sizes[part])] for part in parts])
        return ids, np.cumsum(sizes[codes])[bounds[1:] - 1]

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after the other, and how many each has."""
        if len(self.words) > self.limit:
            self._keep(np.flatnonzero(self.groups > 1)[: self.limit // 2])
        # The table is looked up in the pieces, as there are fewer of them to hash.
        asked = pc.index_in(self.words, value_set=pieces)
        known = np.flatnonzero(asked.is_valid().to_numpy(zero_copy_only=False))
        self.groups[known] += 1
        place = np.full(len(pieces), -1)
        place[asked.drop_null().to_numpy()] = known
        new = np.flatnonzero(place < 0)
        names = pieces.take(pa.array(new))
        sizes, flat = self.encode(names.to_numpy(zero_copy_only=False).tolist())  # faster than to_pylist
        place[new] = np.arange(len(self.words), len(self.words) + len(new))
        found = picked(np.append(self.flat, flat), np.append(self.sizes, sizes), place)
        short = np.flatnonzero(pc.utf8_length(names).to_numpy() <= self.longest)
        flat, sizes = picked(flat, sizes, short)
        self.words = pa.concat_arrays([self.words, names.take(pa.array(short))])
        self.flat, self.sizes = np.append(self.flat, flat), np.append(self.sizes, sizes.astype(np.int32))
        self.groups = np.append(self.groups, np.ones(len(short), np.int32))
        return found

    def _keep(self, place: np.ndarray) -> None:
        self.words, self.groups = self.words.take(pa.array(place)), self.groups[place]
        self.flat, self.sizes = picked(self.flat, self.sizes, place)
