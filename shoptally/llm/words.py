"""Words and their hashes for a batch of texts, as flat arrays inside one task."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Texts are worked on about this many bytes at a time, which keeps the arrays in the CPU's cache.
_CHUNK_BYTES = 1 << 18

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_alphabet(*classes: bytes) -> bytes:
    """A table for `Words`: a word is a run of bytes of one of these character classes."""
    return bytes(
        next(
            (
                n
                for n, members in enumerate(classes, 1)
                if re.match(members, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NON_WHITESPACE = build_alphabet(rb"[^\x20\x09-\x0D]")


class Words:
    """All words of some texts, numbered through from the first text to the last.

    `counts` and `first` have an entry per text: its number of words, and its first word's number.
    The other arrays have one per word: `row` is its text, `position` its place there, and
    `remaining` the number of words from it to the end of that text.
    """

    def __init__(
        self, texts: pa.Array, table: bytes = NON_WHITESPACE, lower: bool = False
    ) -> None:
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        joined = b" ".join([b"", *raw, b" " * 8])
        self._data = joined.lower() if lower else joined
        kinds = np.frombuffer(self._data.translate(table), np.uint8)
        self._cuts = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
        self._runs = np.flatnonzero(kinds[self._cuts])
        self._starts = self._cuts[self._runs]

        bounds = np.searchsorted(
            self._starts, np.cumsum([0, *(len(text) + 1 for text in raw)])
        )
        self.first = bounds[:-1]
        self.counts = np.diff(bounds)
        self.row = np.repeat(np.arange(len(raw)), self.counts)
        self.position = concat_aranges(self.counts)
        self.remaining = self.counts[self.row] - self.position

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        lanes = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        lengths = self._cuts[self._runs + 1] - self._starts
        hashes = mix64(lanes[self._starts] & _BYTE_MASKS[np.minimum(lengths, 8)])

        long = np.flatnonzero(lengths > 8)
        more = (lengths[long] - 1) // 8
        word = np.repeat(long, more)
        offset = 8 * (concat_aranges(more) + 1)
        masks = _BYTE_MASKS[np.minimum(lengths[word] - offset, 8)]
        rest = chain(
            offset.astype(np.uint64), lanes[self._starts[word] + offset] & masks
        )
        np.add.at(hashes, word, rest)
        return hashes + lengths.astype(np.uint64) * _GOLDEN_RATIO_64

    def strings(self, numbers: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """The words with these numbers, cut into lists of the given sizes."""
        cuts = self._cuts if len(self._cuts) else np.zeros(1, np.int64)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(self._data)]
        runs = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, buffers)
        return to_list_array(runs.take(self._runs[numbers]), sizes)

    def phrases(self, numbers: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Like `strings`, with each list joined by single spaces."""
        return pc.binary_join(
            self.strings(numbers, sizes), pa.scalar(" ", pa.large_string())
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of each ordered pair of hashes."""
    return mix64(left * _GOLDEN_RATIO_64 + right)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the `length` words from each word on; valid where `remaining >= length`."""
    return _sliding_reduce(chain, hashes, length)


def find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """The index of the least of the `width` hashes from each one on; the leftmost of equals."""
    low = _BYTE_MASKS[4]
    ranked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    return (_sliding_reduce(np.minimum, ranked, width) & low).astype(np.int64)


def concat_aranges(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ..., size - 1 for each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` places lie in any of the ranges from a start up to its end."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0


def to_list_array(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    """`values` cut into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def iter_chunks(*texts: pa.Array) -> Iterator[slice]:
    """Row ranges with a bounded amount of text. A text is never cut, however long."""
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy() + 1 for column in texts
    )
    changes = np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK_BYTES, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*changes.tolist(), len(sizes)])
    )


def map_chunks(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Mapping[str, Any]], schema: str
) -> DataFrame:
    """Run `work` on bounded chunks of rows with text; it returns the columns of `schema`."""
    struct = StructType.fromDDL(schema)
    arrow = to_arrow_schema(struct)
    texts = [name for name, kind in rows.dtypes if kind == "string"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(*(batch[name] for name in texts)):
                yield pa.RecordBatch.from_pydict(work(batch[chunk]), arrow)

    return rows.mapInArrow(run, struct)


def _sliding_reduce(combine: Callable, values: np.ndarray, length: int) -> np.ndarray:
    """Combine each run of `length` values, doubling the stretch covered at every step."""
    reach = 1
    result = np.concatenate([values, np.zeros(length - 1, values.dtype)])
    while reach < length:
        step = min(reach, length - reach)
        reach = reach + step
        result = combine(result[:-step], result[step:])
    return result
