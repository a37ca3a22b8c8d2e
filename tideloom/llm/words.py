"""The words of a batch of texts as flat arrays, for work inside a task.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the stretch that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each stretch of integers or flags."""
    return np.diff(counts_to_offsets(values)[offsets])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Flag the elements that differ from the one before."""
    flags = np.ones(len(values), bool)
    flags[1:] = values[1:] != values[:-1]
    return flags


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. For hashes, sorting is many times faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


def find_duplicates(values: np.ndarray) -> np.ndarray:
    """The values that occur more than once, in order."""
    ordered = np.sort(values)
    later = ordered[~run_starts(ordered)]
    return later[run_starts(later)]


def is_in(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(wanted)).to_numpy(zero_copy_only=False)


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flag the positions that lie in any of some half-open ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def splitmix64(values: np.ndarray) -> np.ndarray:
    """One step of the SplitMix64 generator: a one-to-one map of 64-bit integers that looks random."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def unpack_token_ids(packed: Iterable[bytes]) -> pa.ListArray:
    """Lists of token ids from their little-endian 32-bit form."""
    rows = list(packed)
    offsets = counts_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)) // 4)
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.frombuffer(b"".join(rows), "<i4")
    )


class BoundedCache(dict):
    """Remembers a function of short strings. It starts afresh when full, so its memory is bounded."""

    MAX_ENTRIES, MAX_KEY_LENGTH = 1_000_000, 48

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self.compute(key)
        if len(key) <= self.MAX_KEY_LENGTH:
            if len(self) >= self.MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value


@dataclass(frozen=True)
class Words:
    """All words in text order as ``ids`` into the batch's ``vocabulary``; ``offsets`` separates the texts."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        parts = pc.ascii_split_whitespace(texts)
        words = parts.flatten()
        filled = pc.binary_length(words).to_numpy() > 0
        coded = (words if filled.all() else words.filter(filled)).dictionary_encode()
        offsets = counts_to_offsets(filled)[
            counts_to_offsets(pc.list_value_length(parts).to_numpy())
        ]
        return cls(coded.dictionary, coded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def total(self, per_word: pa.Array) -> np.ndarray:
        """Sum, for each text, a count or flag given for every entry of the vocabulary."""
        return segment_sums(
            per_word.to_numpy(zero_copy_only=False)[self.ids], self.offsets
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in every batch."""
        spellings = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )[self.ids]

    def windows(
        self, width: int, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text, first word and 64-bit hash of every run of ``width`` words within one text."""
        offsets = counts_to_offsets(np.maximum(self.counts - width + 1, 0))
        owners = offsets_to_segment_ids(offsets)
        starts = np.arange(offsets[-1]) + (self.offsets - offsets)[owners]
        fitting = max(len(hashes) - width + 1, 0)
        sums = np.zeros(fitting, np.uint64)
        for place, factor in enumerate(splitmix64(np.arange(width)) | 1):
            sums += hashes[place : place + fitting] * factor
        return owners, starts, splitmix64(sums[starts])

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> Iterable[bytes]:
        """The words of some half-open ranges, joined by single spaces, in UTF-8."""
        everything = pa.ListArray.from_arrays(
            [0, len(self.ids)], self.vocabulary.take(self.ids)
        )
        line = (
            pc.binary_join(everything, pa.scalar(" ", self.vocabulary.type))[0]
            .as_buffer()
            .to_pybytes()
        )
        places = counts_to_offsets(
            pc.binary_length(self.vocabulary).to_numpy()[self.ids] + 1
        )
        return (
            line[start : end - 1]
            for start, end in zip(places[starts].tolist(), places[ends].tolist())
        )
