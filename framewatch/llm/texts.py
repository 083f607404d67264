"""Words of whole texts as bytes and NumPy arrays.

A word is a run of bytes other than the ASCII white space ``\\x20\\x09-\\x0D``.
``bytes.split()`` cuts at exactly those bytes, so the helpers work on UTF-8
bytes and never decode.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: One word, as a regular expression for Spark's and Python's engines.
WORD = r"[^\x20\x09-\x0D]+"


def spaced(text: bytes | None) -> bytes:
    """The words of a text joined by single spaces; empty for null."""
    return b" ".join((text or b"").split())


def word_bounds(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offset of every word of :func:`spaced` text."""
    if not joined:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    return np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(joined)]))


def slices(column: pa.Array, max_bytes: int = 8 << 20) -> Iterator[tuple[int, int]]:
    """Cut a column of texts into row ranges of about ``max_bytes`` each.

    NumPy work on a batch needs many times the text's size, so it goes through
    a batch in ranges; a longer text is a range of its own.
    """
    sizes = np.array([len(x) if x is not None else 0 for x in column.to_pylist()], np.int64)
    start, total = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if i > start and total + n > max_bytes:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield start, len(sizes)
