"""Splitting texts where tokenizers never join, to encode each word once.

A token can begin with a space but never holds one after a visible character.
So the tokens of a text are those of its parts, if it is cut at single spaces
between visible characters; and most parts have been seen before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_OTHER_SPACE = re.compile(r" (?:(?!\S)|(?<!\S ))")
#: Characters of a text that are split at a time.
SEGMENT_CHARS = 1 << 20
#: Characters of the words that a Python worker remembers before it starts afresh.
REMEMBERED_CHARS = 1 << 22


def segments(text: str) -> Iterator[list[str]]:
    """The words of a text, which joined by single spaces give it back, in
    lists of bounded length.  A word can hold white space; only a text that is
    empty has an empty one."""
    start = 0
    while True:
        cut = _SINGLE_SPACE.search(text, start + SEGMENT_CHARS)
        part = text[start:cut.start() if cut else len(text)]
        yield _SINGLE_SPACE.split(part) if _OTHER_SPACE.search(part) else part.split(" ")
        if not cut:
            return
        start = cut.end()


class Runs:
    """Many short arrays kept in one and taken by number."""

    def __init__(self, kind: type):
        self.values = np.empty(0, kind)
        self._begins = np.zeros(1, np.int64)

    def append(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.values = np.concatenate([self.values, values.astype(self.values.dtype, copy=False)])
        self._begins = np.concatenate([self._begins, self._begins[-1] + np.cumsum(sizes, dtype=np.int64)])

    def take(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arrays at some places, one after the other, and their sizes."""
        begins = self._begins[places]
        sizes = self._begins[places + 1] - begins
        return self.values[np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())], sizes


def totals(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each run of values, given how many belong to each."""
    sums, ends = np.concatenate([[0], np.cumsum(values, dtype=np.int64)]), np.cumsum(sizes, dtype=np.int64)
    return sums[ends] - sums[ends - sizes]
