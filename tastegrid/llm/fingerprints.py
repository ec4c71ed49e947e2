"""Document fingerprinting with Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Standard MinHash treats a text as a set of k-mers, so it cannot detect reordered or repeated paragraphs. Order MinHash
tags each k-mer with its occurrence number, selects the smallest few tagged k-mers under each hash function, and hashes
them together in document order. Two signatures match in a slot only if content, repetition and order all match, so
signature similarity tracks edit distance.

The signature is a single expression of Spark built-in functions, so fingerprinting needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tastegrid.llm.documents import sanitize_text
from tastegrid.llm.expressions import (
    POSITION_BITS,
    unpack_hash,
    let,
    pack_hash_position,
    positional_gram_hashes,
    unpack_position,
)

# Match whole words, or single characters in East Asian scripts that are written without spaces.
WORD_TOKEN_PATTERN = r"[^\s\x{2E80}-\x{9FFF}]+|\S"
CHARACTER_TOKEN_PATTERN = r"(?s)."


@dataclass(frozen=True)
class OrderMinHash:
    """Builds signatures of ``n_hashes`` slots, each hashed from ``tuple_size`` k-mers of ``k`` tokens."""

    k: int = 2
    tuple_size: int = 2
    n_hashes: int = 64
    token_pattern: str = WORD_TOKEN_PATTERN
    seed: int = 0

    def signature(self, text: Column) -> Column:
        """Compute the signature of the full text as an array of integers."""
        tokens = regexp_extract_all(sanitize_text(text), lit(self.token_pattern), 0)
        return let(
            let(sort_array(positional_gram_hashes(tokens, self.k)), self._numbered),
            self._tuple_hashes,
        )

    def _numbered(self, kmers: Column) -> Column:
        """Rehash each packed k-mer with its occurrence number. ``kmers`` must be sorted."""
        run_boundaries = F.filter(
            sequence(lit(0), F.size(kmers)),
            lambda i: ~unpack_hash(get(kmers, i)).eqNullSafe(
                unpack_hash(get(kmers, i - 1))
            ),
        )
        run_sizes = let(
            run_boundaries,
            lambda bounds: transform(
                bounds, lambda start, i: get(bounds, i + 1) - start
            ),
        )
        occurrences = flatten(
            transform(array_compact(run_sizes), lambda size: sequence(lit(1), size))
        )
        return zip_with(
            kmers,
            occurrences,
            lambda kmer, occurrence: pack_hash_position(
                xxhash64(unpack_hash(kmer), occurrence, lit(self.seed)),
                unpack_position(kmer) + 1,
            ),
        )

    def _tuple_hashes(self, kmers: Column) -> Column:
        """Compute one hash per signature slot.

        Hash function ``j`` ranks the k-mers in bucket ``j`` of the hash range first, and the rest by a separate hash.
        Each ordering is uniformly random, but a single sort finds the smallest k-mers for all of them; only buckets
        with too few k-mers need a full scan. Sentinels with position 0 mark the start of each bucket.
        """
        lower_bounds = [-(-(j << 32) // self.n_hashes) for j in range(self.n_hashes)]
        sentinels = expr(
            f"array({', '.join(f'{bound << POSITION_BITS}L' for bound in lower_bounds)})"
        )

        def hash_slots(sorted_kmers: Column) -> Column:
            def hash_slot(starts: Column, start: Column, j: Column) -> Column:
                bucket_size = (
                    coalesce(get(starts, j + 1), F.size(sorted_kmers)) - start - 1
                )
                bucket_head = array(
                    *(get(sorted_kmers, start + 1 + i) for i in range(self.tuple_size))
                )
                smallest = when(bucket_size >= self.tuple_size, bucket_head).otherwise(
                    self._smallest(kmers, j)
                )
                return F.hash(j, _hashes_by_position(smallest))

            starts = F.filter(
                sequence(lit(0), F.size(sorted_kmers) - 1),
                lambda i: unpack_position(get(sorted_kmers, i)) == 0,
            )
            return let(
                starts,
                lambda starts: transform(
                    starts, lambda start, j: hash_slot(starts, start, j)
                ),
            )

        return let(sort_array(concat(kmers, sentinels)), hash_slots)

    def _smallest(self, kmers: Column, j: Column) -> Column:
        """Find the smallest k-mers under hash function ``j`` when its bucket has fewer than ``tuple_size``."""

        def sort_key(kmer: Column, index: Column) -> Column:
            in_bucket = shiftright(unpack_hash(kmer) * self.n_hashes, 32) == j
            return when(in_bucket, index).otherwise(
                pack_hash_position(xxhash64(unpack_hash(kmer), j), index)
            )

        smallest_keys = F.slice(
            sort_array(transform(kmers, sort_key)), 1, self.tuple_size
        )
        return transform(smallest_keys, lambda key: get(kmers, unpack_position(key)))


def _hashes_by_position(kmers: Column) -> Column:
    by_position = transform(
        kmers,
        lambda kmer: struct(
            unpack_position(kmer).alias("at"), unpack_hash(kmer).alias("hash")
        ),
    )
    return sort_array(by_position)["hash"]


def fingerprint_documents(
    docs: DataFrame, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a ``signature`` column computed from ``text``, replacing any existing column of that name.

    Signatures depend only on the tokens, so duplicate rows and identical texts get the same signature regardless of
    ids or other columns. Null, empty and blank texts share one signature. Texts with fewer than ``tuple_size`` k-mers
    use all of them, and long texts are never truncated. Empty input returns an empty DataFrame.
    """
    return docs.withColumn("signature", sketch.signature(col("text")))


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of slots in which two signatures match, from 0 to 1."""
    return F.size(
        F.filter(zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match)
    ) / F.size(left)


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as a hex string with eight digits per slot."""
    digits = transform(
        signature,
        lambda value: lpad(F.hex(value.cast("bigint").bitwiseAND(0xFFFFFFFF)), 8, "0"),
    )
    return lower(array_join(digits, ""))
