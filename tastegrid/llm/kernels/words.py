"""Tokenisation and hashing of text batches, using flat arrays of bytes, words and hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.kernels import arrays

# Texts are processed in slices of roughly this size to bound the memory used by a task's temporary arrays.
SLICE_BYTES = 512 << 10
MAX_SLICE_ROWS = 4096

# Appended to every text so that words never cross text boundaries and can be read eight bytes at a time.
PADDING = " " * 8

# Base of the polynomial hash modulo 2^64. Any large odd number works.
BASE = 0xD6E8FEB86659FD93


def slices(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``n_bytes`` of ``text``. Longer texts are not split."""
    for batch in batches:
        sizes = arrays.numbers(pc.binary_length(batch["text"])).astype(np.int64)
        slice_ids = (
            arrays.run_offsets(np.maximum(sizes, -(-n_bytes // MAX_SLICE_ROWS)))
            // n_bytes
        )
        for start, size in zip(*arrays.runs(slice_ids)):
            yield batch.slice(start, size)


def code_points(utf8: np.ndarray) -> np.ndarray:
    """Decode an array of UTF-8 bytes into Unicode code points."""
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), np.uint32)


def covered(starts: np.ndarray, sizes: np.ndarray | int, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking the positions covered by any interval."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        starts + sizes, minlength=length + 1
    )
    return np.cumsum(deltas[:-1]) > 0


class Words:
    """A tokenised batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has ``counts[t]`` words."""

    def __init__(self, texts: pa.Array):
        self.data, sizes = arrays.unpack(
            pc.binary_join_element_wise(texts.cast(pa.string()), PADDING, ""), np.uint8
        )
        is_space = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        self.starts, self.ends = (
            np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T.copy()
        )
        self.text_ends = np.cumsum(sizes) - len(PADDING)
        self.counts = np.diff(np.searchsorted(self.starts, self.text_ends), prepend=0)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Words of any length are hashed in full."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(offsets: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = (ends - offsets).view(np.uint64)
            return arrays.hash_int64(
                (uint64_view[offsets] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * BASE
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        n_extra = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        idx = np.repeat(long_words, n_extra)
        np.add.at(
            hashes,
            idx,
            hash_chunks(
                self.starts[idx] + 8 * arrays.concat_ranges(1, n_extra), self.ends[idx]
            ),
        )
        return hashes

    def rejoin(self, keep_mask: np.ndarray, separator: str | None) -> pa.Array:
        """Join each text's selected words with ``separator``, or keep their trailing whitespace if it is None."""
        text_ids = arrays.run_ids(self.counts)
        ends = self.ends
        if separator is None:
            ends = np.minimum(
                np.append(self.starts, len(self.data))[1:], self.text_ends[text_ids]
            )
        boundaries = np.column_stack([self.starts[keep_mask], ends[keep_mask]]).ravel()
        gaps_and_words = arrays.pack(self.data, np.diff(boundaries, prepend=0))
        words = gaps_and_words.take(np.arange(1, len(boundaries), 2)).view(pa.string())
        word_lists = arrays.to_lists(
            words, np.bincount(text_ids[keep_mask], minlength=len(self.counts))
        )
        return pc.binary_join(word_lists, separator or "")


class RollingHash:
    """Hashes any window of a hash sequence in constant time. Equal windows have equal hashes across tasks."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.append(
            np.uint64(0),
            np.cumsum(hashes * np.full(len(hashes), BASE, np.uint64).cumprod()),
        )
        self._unshift = np.full(
            len(hashes) + 1, pow(BASE, -1, 1 << 64), np.uint64
        ).cumprod()

    def __call__(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return arrays.hash_int64(
            (self._sums[starts + sizes] - self._sums[starts]) * self._unshift[starts]
        )
