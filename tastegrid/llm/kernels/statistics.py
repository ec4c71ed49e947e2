"""Language-independent document statistics used as features by the quality classifier."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tastegrid.kernels import arrays
from tastegrid.llm.kernels.words import PADDING, RollingHash, Words

SYMBOL, LOWER, UPPER, DIGIT, STOP, PAUSE, LINE_BREAK, SPACE = range(8)

STATISTICS = (
    "symbol_share",
    "lower_case_share",
    "upper_case_share",
    "digit_share",
    "stop_share",
    "pause_share",
    "line_break_share",
    "log_words",
    "log_word_length",
    "short_word_share",
    "symbol_first_share",
    "symbol_last_share",
    "capitalised_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_trigram_share",
)


def _byte_classes() -> np.ndarray:
    """Build a lookup table from byte to character class. Non-ASCII bytes are treated as lower-case letters."""
    chars_by_class = {
        LOWER: string.ascii_lowercase,
        UPPER: string.ascii_uppercase,
        DIGIT: string.digits,
        STOP: ".?",
        PAUSE: ",;:'\"()-",
        SPACE: string.whitespace,
        LINE_BREAK: "\n",
    }
    classes = np.repeat(np.uint8([SYMBOL, LOWER]), 128)
    for char_class, characters in chars_by_class.items():
        classes[list(characters.encode())] = char_class
    return classes


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. Empty texts get all zeros."""
    words = Words(texts)
    n_texts = len(texts)
    text_ids = arrays.run_ids(words.counts)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, n_texts) / np.maximum(words.counts, 1)

    classes = _byte_classes()[words.data]
    padded_sizes = np.diff(words.text_ends, prepend=-len(PADDING))
    bin_ids = np.repeat(np.arange(n_texts, dtype=np.int32) * 8, padded_sizes) + classes
    class_counts = np.bincount(bin_ids, minlength=8 * n_texts).reshape(n_texts, 8)[
        :, :SPACE
    ]

    hashes = words.hashes()
    lengths = words.ends - words.starts
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    n_trigrams = np.maximum(words.counts - 2, 0)
    trigrams = RollingHash(hashes)(
        arrays.concat_ranges(arrays.run_offsets(words.counts), n_trigrams), 3
    )
    return np.column_stack(
        [
            class_counts / np.maximum(padded_sizes - len(PADDING), 1)[:, None],
            np.log1p(words.counts),
            np.log1p(mean_over_words(lengths)),
            mean_over_words(lengths <= 3),
            mean_over_words(classes[words.starts] == SYMBOL),
            mean_over_words(classes[words.ends - 1] == SYMBOL),
            mean_over_words(classes[words.starts] == UPPER),
            mean_over_words(repeats_previous),
            _duplicate_fraction(hashes, words.counts),
            _duplicate_fraction(trigrams, n_trigrams),
        ]
    )


def _duplicate_fraction(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier hash in the same text."""
    text_id_bits = len(counts).bit_length()
    keys = np.sort(
        arrays.run_ids(counts).view(np.uint64) << (64 - text_id_bits)
        | hashes >> text_id_bits
    )
    duplicate_text_ids = keys[1:][keys[1:] == keys[:-1]] >> (64 - text_id_bits)
    return np.bincount(
        duplicate_text_ids.view(np.int64), minlength=len(counts)
    ) / np.maximum(counts, 1)
