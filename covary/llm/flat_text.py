"""Words, word hashes and shingles of a whole Arrow text column at once.

The texts of a batch lie one behind the other in one byte buffer.  Everything
here works on that buffer with NumPy, in pieces of a few megabytes that end
between two texts, so no step loops over words in Python and a task's memory
does not grow with its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 21
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_rng = np.random.default_rng(20240229)
_STEP = np.uint64(0x9E3779B97F4A7C15 | 3)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
#: One odd factor for each word of a shingle.
_PLACES = _rng.integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Lower-cases A-Z byte by byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: A random code for each byte, the same for both cases of A-Z.
_CODES = _rng.integers(0, 1 << 63, 256, dtype=np.uint64)[LOWER]

#: Bytes that belong to a word: all but white space.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
#: Bytes that belong to a word: ASCII letters and everything beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
#: The same with digits.
ALNUM = LETTERS.copy()
ALNUM[48:58] = True


def limit_batches(spark, size: int = 1 << 26) -> None:
    """Keep the Arrow batches of very long texts within ``size`` bytes."""
    spark.conf.set(BATCH_BYTES_KEY, str(size))


def pieces(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole texts in turn: first row, row after the last, their bytes, where each text starts.

    A null counts as an empty text.  A text longer than a piece makes a piece of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of ``letters`` bytes; no run goes beyond its text."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = letters[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    here = inside[1:-1]
    return np.flatnonzero(here & (~inside[:-2] | cut[:-1])), np.flatnonzero(here & (~inside[2:] | cut[1:])) + 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers(dict):
    """Powers of each factor, as far as they were needed; goes to executors empty."""

    def __reduce__(self):
        return Powers, ()


def _powers(factor: np.uint64, n: int, known: dict = Powers()) -> np.ndarray:
    if len(known.get(factor, ())) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), factor)
        steps[0] = 1
        known[factor] = np.cumprod(steps, dtype=np.uint64)
    return known[factor][:n]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word, blind to the case of A-Z.

    A word's polynomial hash is the difference of two running sums over the buffer, moved back to
    power zero by the inverse of the step.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers(_STEP, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_STEP_BACK, len(data) + 1)[starts])


def shingles(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words, and where the runs of each text start.

    A text of fewer words gives one hash of all its words, one without words gives none.
    """
    starts, ends = word_spans(data, offsets, letters)
    words = np.concatenate([word_hashes(data, starts, ends), np.zeros(width, np.uint64)])
    first = np.searchsorted(starts, offsets)
    counts = np.diff(first)
    total = np.zeros(len(starts), np.uint64)
    for k in range(width):
        total += words[k : k + len(starts)] * _PLACES[k]
    for k in range(1, width):  # a short text ends before place k
        at = first[:-1][(counts > 0) & (counts <= k)]
        total[at] -= words[at + k] * _PLACES[k]
    runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(runs)])
    chosen = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], runs)
    return mix(total[chosen]), bounds


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
