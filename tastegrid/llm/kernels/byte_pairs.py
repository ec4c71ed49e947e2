"""Vectorised byte-level byte-pair encoding (BPE) of a batch of texts, using rank-synchronous array merging.

The batch's pre-tokens are deduplicated and concatenated into one symbol array. In each round, every pre-token merges
all occurrences of its lowest-ranked pair, or is removed if it has no merges left. No step loops over texts or tokens.
"""

from __future__ import annotations

import json
import re
import sys
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.kernels import arrays
from tastegrid.llm.kernels.words import code_points

OTHER, LETTER, NUMBER, SPACE = range(4)

# English contraction suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

NO_MERGE = np.iinfo(np.int32).max


class EncodedBatch(NamedTuple):
    """Pre-token ``i`` is ``symbols[starts[i]:starts[i] + sizes[i]]``; text ``t`` has ``counts[t]`` tokens."""

    symbols: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    def ids(self) -> np.ndarray:
        """Return the concatenated token ids of all texts."""
        return self.symbols[arrays.concat_ranges(self.starts, self.sizes)]


@dataclass(frozen=True)
class BytePairEncoder:
    """A BPE vocabulary stored in a few megabytes of arrays. ``pair_keys`` is sorted and ends with a max sentinel."""

    n_ids: int
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    joinable_bytes: np.ndarray
    character_classes: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def from_json(cls, content: str) -> BytePairEncoder:
        """Load a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""
        spec = json.loads(content)
        _validate_byte_level_bpe(spec)
        vocab = spec["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }

        alphabet = _byte_alphabet()
        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        joinable = np.zeros((256, 256), bool)
        joinable[
            [char_to_byte[left[-1]] for left, _ in merges],
            [char_to_byte[right[0]] for _, right in merges],
        ] = True
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        return cls(
            n_ids=max([*vocab.values(), *special_ids.values()]) + 1,
            byte_ids=np.int32([vocab[character] for character in alphabet]),
            pair_keys=np.append(np.sort(keys), np.iinfo(np.int64).max),
            pair_ranks=np.append(np.argsort(keys), NO_MERGE).astype(np.int32),
            merged_ids=np.int32([vocab[left + right] for left, right in merges]),
            joinable_bytes=joinable,
            character_classes=_character_classes(),
            special_ids=special_ids,
        )

    def without_specials(self) -> BytePairEncoder:
        """Return a copy of the encoder that treats special token strings as ordinary text."""
        return replace(self, special_ids={})

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode texts in full without inserting extra tokens. Special token strings map to their token ids."""
        data, text_sizes = arrays.unpack(texts, np.uint8)
        text_ends = np.cumsum(text_sizes)
        special_starts, special_ends, special_ids = self._find_specials(data, text_ends)
        boundaries = self._pre_token_edges(
            data, np.concatenate([[0], text_ends, special_starts, special_ends])
        )
        boundaries[
            arrays.concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        boundaries = np.flatnonzero(boundaries)

        pre_tokens = arrays.pack(data, np.diff(boundaries)).dictionary_encode()
        symbols, sizes = self._merge(*arrays.unpack(pre_tokens.dictionary, np.uint8))
        dict_indices = arrays.numbers(pre_tokens.indices).astype(np.int64)
        dict_indices[np.searchsorted(boundaries, special_starts)] = len(
            sizes
        ) + np.arange(len(special_ids))
        symbols = np.append(symbols, special_ids.astype(np.int32))
        sizes = np.append(sizes, np.ones_like(special_ids))
        starts = arrays.run_offsets(sizes)[dict_indices]
        sizes = sizes[dict_indices]
        cumulative_counts = np.append(0, np.cumsum(sizes))[
            np.searchsorted(boundaries, text_ends)
        ]
        return EncodedBatch(
            symbols, starts, sizes, np.diff(cumulative_counts, prepend=0)
        )

    def _find_specials(self, data: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        """Return the starts, ends and ids of special tokens, using leftmost-longest matching."""
        content, matches = data.tobytes(), []
        if present := [special for special in self.special_ids if special in content]:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(present, key=len, reverse=True)))
            )
            for start, end in zip([0, *text_ends], text_ends):
                matches += [
                    (*m.span(), self.special_ids[m[0]])
                    for m in pattern.finditer(content, start, end)
                ]
        return np.array(matches, np.int64).reshape(-1, 3).T

    def _pre_token_edges(
        self, data: np.ndarray, split_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a pre-token boundary mask over all byte offsets and the end, always splitting at ``split_offsets``.

        A pre-token is a contraction; a run of letters, numbers or other symbols with an optional leading space; or a
        run of whitespace. The last character of a whitespace run is split off and tokenised with the text after it.
        """
        classes = self.character_classes[data]
        is_multibyte = data > 0x7F
        points = code_points(data[is_multibyte])
        classes[is_multibyte] = np.repeat(
            self.character_classes[points], 2 + (points > 0x7FF) + (points > 0xFFFF)
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[split_offsets] = True

        is_last_space = (
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_split[1:-1]
        )
        is_boundary = is_split.copy()
        is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != 0x20)
        is_boundary[: len(is_last_space)] |= is_last_space & ~is_multibyte[:-1]
        last_bytes = np.flatnonzero(is_last_space & is_multibyte[:-1])
        is_boundary[last_bytes - np.where(data[last_bytes - 1] >= 0xC0, 1, 2)] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for suffix in CONTRACTIONS:
            starts = apostrophes
            for offset, byte in enumerate(suffix, 1):
                starts = starts[~is_split[starts + offset]]
                starts = starts[data[starts + offset] == byte]
            is_boundary[starts + 1], is_boundary[starts + 1 + len(suffix)] = False, True
        return is_boundary

    def _merge(
        self, data: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to concatenated byte sequences. Return the token ids and the token count per sequence."""
        # No token spans an unmergeable byte pair. Splitting there limits the rounds needed, even for very long words.
        is_first = np.ones(len(data), bool)
        is_first[1:] = ~self.joinable_bytes[data[:-1], data[1:]]
        is_first[arrays.run_offsets(sizes)] = True
        symbols = self.byte_ids[data]
        offsets = np.arange(len(data), dtype=np.int32)
        ranks = self._ranks(self.byte_ids[:, None], self.byte_ids)[
            data, np.roll(data, -1)
        ]
        ranks[np.roll(is_first, -1)] = NO_MERGE

        token_ids = np.full(len(data), -1, np.int32)
        while len(symbols):
            starts = np.flatnonzero(is_first)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
            )
            is_active = min_ranks != NO_MERGE
            done = np.flatnonzero(~is_active)
            token_ids[offsets[done]] = symbols[done]

            to_merge = _non_overlapping_positions(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[to_merge], is_active[to_merge + 1], ranks[to_merge] = (
                self.merged_ids[ranks[to_merge]],
                False,
                -1,
            )
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            offsets = offsets[active]
            ranks = ranks[active]
            is_first = is_first[active]

            merged = np.flatnonzero(ranks < 0)
            left = np.concatenate([merged - 1, merged])
            right = (left + 1) % max(len(symbols), 1)
            ranks[left], same_chunk = NO_MERGE, ~is_first[right]
            ranks[left[same_chunk]] = self._ranks(
                symbols[left[same_chunk]], symbols[right[same_chunk]]
            )
        token_starts = np.flatnonzero(token_ids >= 0)
        return token_ids[token_starts], np.diff(
            np.searchsorted(token_starts, np.cumsum(sizes)), prepend=0
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], NO_MERGE
        )


def _non_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third, ... of each run of consecutive positions, since overlapping pairs merge left to right."""
    _, sizes = arrays.runs(positions - np.arange(len(positions)))
    return positions[arrays.concat_ranges(0, sizes) % 2 == 0]


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE without a normaliser, prefixes or suffixes is supported."
        )


def _byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 is unchanged, and the rest map to U+0100 onwards."""
    placeholders = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(placeholders)
        for byte in range(256)
    ]


def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class using Arrow's Unicode tables."""
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    points[0xD800:0xE000] = 0
    utf8 = np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = arrays.pack(
        utf8, 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
    ).view(pa.string())
    classes = np.full(len(points), OTHER, np.uint8)
    for char_class, predicate in (
        (LETTER, pc.utf8_is_alpha),
        (NUMBER, pc.utf8_is_numeric),
        (SPACE, pc.utf8_is_space),
    ):
        classes[arrays.numbers(predicate(characters))] = char_class
    # Arrow treats the four information separators as whitespace, but Unicode does not.
    classes[0x1C:0x20] = OTHER
    return classes
