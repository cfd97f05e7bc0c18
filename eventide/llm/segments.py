"""Fast exact encoding with byte-level BPE vocabularies.

The split pattern of these vocabularies never lets a pre-token run from a
letter, digit or mark into following white space, nor from a letter or digit
into following punctuation.  Cutting texts at such places gives segments that
encode independently, and most segments repeat, so each worker encodes a
distinct segment once and looks the others up.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from eventide.llm.words import IS_SPACE, Ranges

#: Bytes of distinct segments that a worker remembers before it starts afresh.
REMEMBERED = 40 << 20

ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = True
PRINTED = np.zeros(256, dtype=bool)
PRINTED[33:127] = True
PUNCTUATION = PRINTED & ~ALNUM
PUNCTUATION[39] = False  # an apostrophe may open a contraction


def segment_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the segments of the rows start; no segment spans two rows."""
    letter = np.zeros(len(data), bool)  # at the last byte of a Latin or Cyrillic letter
    letter[1:] = ((data[:-1] >= 0xC3) & (data[:-1] <= 0xC9)) | (data[:-1] == 0xD0) | (data[:-1] == 0xD1)
    letter[1:] &= ~((data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7)))
    starts = np.zeros(len(data), bool)
    wide = np.flatnonzero(data >= 0xE3)  # Chinese characters, kana, and their stops
    wide = wide[wide < len(data) - 2]
    if len(wide):
        a, b, c = data[wide], data[wide + 1], data[wide + 2]
        kana = (a == 0xE3) & (((b == 0x81) & (c >= 0x81)) | ((b == 0x83) & (c <= 0xBA)))
        letter[wide[((a >= 0xE5) & (a <= 0xE8)) | kana] + 2] = True
        stops = wide[((a == 0xE3) & (b == 0x80) & ((c == 0x81) | (c == 0x82))) | ((a == 0xEF) & (b == 0xBC) & (c == 0x8C))]
        stops = stops[stops > 0]
        starts[stops[letter[stops - 1]]] = True
    starts[1:] = IS_SPACE[data[1:]] & (PRINTED[data] | letter)[:-1]
    starts[1:] |= PUNCTUATION[data[1:]] & (ALNUM[data] | letter)[:-1]
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(starts)


def ragged(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``pool[start:start + size]`` end to end."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return pool[np.repeat(starts - (ends - sizes), sizes) + np.arange(total)]


class SegmentEncoder:
    """Encodes byte ranges with ``encode`` (texts to lists of ids)."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, names: np.ndarray, texts: list[str]) -> None:
        coded = self.encode(texts)
        size = np.fromiter(map(len, coded), np.int64, len(coded))
        first = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in coded for i in ids), np.uint32, int(size.sum()))])
        known = np.concatenate([self.known, names])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.first = np.concatenate([self.first, first])[order]
        self.size = np.concatenate([self.size, size])[order]

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all rows end to end, each row's offsets in them, and each
        segment's start and number of ids."""
        starts = segment_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64), starts, starts
        ends = np.append(starts[1:], len(data))
        names, index, back = np.unique(Ranges(data)(starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, names)
        new = np.ones(len(names), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != names[inside]
        if new.any():
            if 3 * self.known.nbytes + self.ids.nbytes > REMEMBERED:
                self.forget()
                new[:] = True
            raw = data.tobytes()
            self.learn(names[new], [raw[starts[i]:ends[i]].decode() for i in index[new]])
            at = np.searchsorted(self.known, names)
        own = at[back]
        sizes = self.size[own]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return ragged(self.ids, self.first[own], sizes), total[np.searchsorted(starts, offsets)], starts, sizes
