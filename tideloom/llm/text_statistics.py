"""Document-level counts and ratios, computed over batches of texts."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tideloom.llm.words import (
    Words,
    is_in,
    coverage_mask,
    distinct,
    counts_to_offsets,
    offsets_to_segment_ids,
    find_duplicates,
    run_starts,
    segment_sums,
)

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide counts, clamping the denominator to at least 1 so that 0 / 0 returns 0."""
    return numerator / np.maximum(denominator, 1)


def term_frequencies(
    term_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and occurrence count for each distinct (document, term id) pair."""
    pairs = np.sort(offsets_to_segment_ids(offsets) << 32 | term_ids)
    group_starts = np.flatnonzero(run_starts(pairs))
    return pairs[group_starts] >> 32, np.diff(group_starts, append=len(pairs))


class CharacterClassCounter:
    """Counts the characters in each text by class, assigning each character to the first matching class."""

    def __init__(self, patterns: Sequence[str]):
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self.size = len(patterns)
        self.table = np.full(len(all_chars), self.size, np.uint8)
        for class_id, pattern in reversed(list(enumerate(patterns))):
            for match in regex.finditer(f"{pattern}+", all_chars):
                self.table[match.start() : match.end()] = class_id

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return a count matrix with one row per text and one column per class."""
        class_ids_per_text = (
            self.table[np.frombuffer(text.encode("utf-32-le"), "<u4")]
            for text in texts.to_pylist()
        )
        counts = [
            np.bincount(class_ids, minlength=self.size + 1)
            for class_ids in class_ids_per_text
        ]
        return np.array(counts, np.int64).reshape(-1, self.size + 1)[:, :-1]


def line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of non-blank lines in each text, and how many of those duplicate an earlier line."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_nonblank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    doc_indices = offsets_to_segment_ids(
        counts_to_offsets(pc.list_value_length(lines_per_text).to_numpy())
    )[is_nonblank]
    distinct_line_doc_indices = (
        distinct(
            doc_indices << 32
            | lines.dictionary_encode().indices.to_numpy()[is_nonblank]
        )
        >> 32
    )
    n_lines = np.bincount(doc_indices, minlength=len(texts))
    return n_lines, n_lines - np.bincount(
        distinct_line_doc_indices, minlength=len(texts)
    )


def count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by an n-gram that repeats in that text, including its first occurrence."""
    doc_indices, starts, ngram_hashes = words.windows(
        REPEAT_WINDOW, words.ids.astype(np.uint64)
    )
    ngram_hashes += doc_indices.astype(np.uint64)
    starts = starts[is_in(ngram_hashes, find_duplicates(ngram_hashes))]
    return segment_sums(
        coverage_mask(len(words.ids), starts, starts + REPEAT_WINDOW), words.offsets
    )


def base_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(pc.count_substring_regex(words.vocabulary, SYMBOLS)),
        "n_dup_lines": line_counts(texts)[1],
        "n_repeat_words": count_repeated_words(words),
    }
