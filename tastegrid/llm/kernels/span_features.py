"""Candidate segment generation and span-level feature extraction for detecting PII in lines of text."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

from tastegrid.kernels import arrays
from tastegrid.llm.kernels.semi_markov import Segments
from tastegrid.llm.kernels.words import BASE, RollingHash

TOKEN = re.compile(r"[^\W_]+|\S")

# Every entity contains a digit, an at sign (literal or spelt out), or a capitalised word that is not sentence-initial.
PREFILTER_PATTERN = (
    r"[0-9@]|[\[(]at[\])]|(?:[a-zß-ÿ:]|(?:Mr|Mrs|Ms|Dr|Prof)\.) [A-ZÀ-Þ][a-zß-ÿ]"
)

MAX_ENTITY_TOKENS = 16
CONTEXT_TOKENS = 3
N_FEATURES = 1 << 17

# Extract features for this many start tokens at a time to bound memory use on very long lines.
STARTS_PER_BATCH = 4096

PUNCTUATION = "@.:-+()"


class TokenisedLines:
    """The concatenated tokens of a batch of lines, with ``CONTEXT_TOKENS`` padding tokens around each line."""

    def __init__(self, lines: Sequence[str]):
        padding = [(-1, 0, 0, 0, *_token_features(""))] * CONTEXT_TOKENS
        featurise = cache(_token_features)
        rows, match_keys = list(padding), []
        for line_id, line in enumerate(lines):
            rows += [
                (line_id, i, *token.span(), *featurise(token[0]))
                for i, token in enumerate(TOKEN.finditer(line))
            ]
            rows += padding
            match_keys += [
                line_id << 32 | match.end() - 1
                for match in re.finditer(PREFILTER_PATTERN, line)
            ]
        columns = np.array(rows, np.int64).T.copy()
        self._line, self._place, self._start, self._end = columns[:4]
        self._word, self._shape, self._outline, n_digits, packed_counts = columns[4:]
        self._gap = (
            (self._start != np.roll(self._end, 1)) | (self._place == 0)
        ).astype(np.int64)

        non_padding = np.flatnonzero(self._line >= 0)
        matched_tokens = non_padding[
            np.searchsorted(
                self._line[non_padding] << 32 | self._start[non_padding],
                match_keys,
                side="right",
            )
            - 1
        ]
        self._clues, self._digits, self._tally, self._gaps = (
            np.append(0, np.cumsum(counts))
            for counts in (
                np.bincount(matched_tokens, minlength=len(rows)),
                n_digits,
                packed_counts,
                self._gap,
            )
        )
        self._shapes, self._outlines = (
            RollingHash(arrays.hash_int64(2 * hashes + self._gap))
            for hashes in (self._shape, self._outline)
        )

    def candidates(self) -> Iterator[tuple[Segments, np.ndarray, np.ndarray]]:
        """Yield all bounded-length, single-line segments with a prefilter match, and their code-point offsets."""
        for offset in range(0, len(self._line), STARTS_PER_BATCH):
            starts = offset + np.flatnonzero(
                self._line[offset : offset + STARTS_PER_BATCH] >= 0
            )
            lasts = np.minimum(
                starts[:, None] + np.arange(MAX_ENTITY_TOKENS), len(self._line) - 1
            ).ravel()
            starts = np.repeat(starts, MAX_ENTITY_TOKENS)
            valid = (self._line[starts] == self._line[lasts]) & (
                self._clues[lasts + 1] > self._clues[starts]
            )
            starts, lasts = starts[valid], lasts[valid]
            features = self._features(starts, lasts)
            segments = Segments(
                self._line[starts], self._place[starts], lasts - starts + 1, features
            )
            yield segments, self._start[starts], self._end[lasts]

    def _features(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        word = self._word
        shape = self._shape
        coarse_shape = self._outline
        gap = self._gap
        size = last - first + 1
        second = np.minimum(first + 1, last)
        penultimate = np.maximum(last - 1, first)
        n_digits = np.minimum(self._digits[last + 1] - self._digits[first], 24)
        packed_counts = self._tally[last + 1] - self._tally[first]
        n_gaps = self._gaps[last + 1] - self._gaps[first + 1]
        n_words = packed_counts >> (8 * len(PUNCTUATION))
        capped_size = np.minimum(size, 3)
        templates = [
            (size,),
            (shape[first], self._shapes(first + 1, size - 1).view(np.int64)),
            (coarse_shape[first], self._outlines(first + 1, size - 1).view(np.int64)),
            (n_digits, np.minimum(n_words, 2)),
            (packed_counts, np.minimum(n_gaps, 1)),
            (n_words, n_gaps, np.minimum(packed_counts & 0xFF, 2)),
            (word[first],),
            (word[second], capped_size),
            (word[last],),
            (shape[first], shape[second], gap[second], capped_size),
            (shape[penultimate], shape[last], gap[last], capped_size),
            (coarse_shape[first - 1], gap[first], coarse_shape[first]),
            (
                coarse_shape[first - 2],
                gap[first - 1],
                coarse_shape[first - 1],
                gap[first],
            ),
            (coarse_shape[last], gap[last + 1], coarse_shape[last + 1]),
            (
                gap[last + 1],
                gap[last + 2],
                coarse_shape[last + 2] * (1 - gap[last + 1]) * (1 - gap[last + 2]),
            ),
            (word[last + 1],),
            *(
                (word[first - lag], coarse_shape[first])
                for lag in range(1, CONTEXT_TOKENS + 1)
            ),
        ]
        features = np.empty((len(templates), len(first)), np.int32)
        for template_id, values in enumerate(templates):
            hashes = np.full(len(first), template_id + 1, np.uint64)
            for value in values:
                hashes = hashes * BASE + value.view(np.uint64)
            features[template_id] = arrays.hash_int64(hashes) % N_FEATURES
        return features.T


def _token_features(token: str) -> tuple[int, int, int, int, int]:
    """Return a token's word, shape and coarse shape hashes, its digit count, and its packed counts.

    The packed counts use one byte per ``PUNCTUATION`` character and one for alphabetic words.
    """
    n_digits = sum(map(str.isdecimal, token))
    if token.isdecimal():
        coarse_shape, shape = (
            "0",
            f"{min(len(token), 20)} digits {len(token) <= 3 and int(token) <= 255} {token[0] == '0'}",
        )
    elif n_digits:
        is_hex = re.fullmatch("[0-9a-f]+", token)
        is_account = re.match("[A-Z]{2}[0-9]{2}", token)
        coarse_shape, shape = (
            "a0",
            f"{min(len(token) // 5, 5)} mixed {bool(is_hex)} {bool(is_account)}",
        )
    elif token.isalnum():
        coarse_shape = shape = (
            "Aa" if token.istitle() else "AA" if token.isupper() else "a"
        )
    else:
        coarse_shape = shape = token
    packed_counts = (
        1 << 8 * PUNCTUATION.index(token)
        if token and token in PUNCTUATION
        else token.isalpha() << 8 * len(PUNCTUATION)
    )
    word = shape if n_digits else token.lower()
    return (
        *(zlib.crc32(text.encode()) for text in (word, shape, coarse_shape)),
        n_digits,
        packed_counts,
    )
