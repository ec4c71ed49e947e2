"""Token counts and token ids for whole documents, exactly matching a byte-level BPE tokenizer.

Each operation is a single pass with no shuffle. The vocabulary is a few megabytes and is shipped in the task closure.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tastegrid.kernels import arrays
from tastegrid.llm.documents import DOCUMENT_KEY, select_keyed_texts, select_texts
from tastegrid.llm.kernels.byte_pairs import BytePairEncoder
from tastegrid.llm.kernels.words import slices

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# BPE merges run once per distinct pre-token in a slice, so larger slices reduce repeated work.
SLICE_BYTES = 3 << 20


def load_encoder(path: str | None = None) -> BytePairEncoder:
    """Load an encoder from a ``tokenizer.json`` file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return BytePairEncoder.from_json(vocab_path.read_text(encoding="utf-8"))


def token_id_dtype(encoder: BytePairEncoder) -> np.dtype:
    """Return the little-endian unsigned dtype used to store the encoder's token ids."""
    return np.dtype("<u2" if encoder.n_ids <= 1 << 16 else "<u4")


def count_tokens(docs: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row, without added tokens, truncation or padding.

    A special token in the text counts as one token. Null and empty texts have zero bytes and tokens, and very long
    texts are counted in full. Duplicate rows are counted separately; ids and other columns may hold any value.
    Empty input produces empty output.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE_BYTES):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = encoder.encode(batch["text"]).counts
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return select_texts(docs).mapInArrow(
        count_partition, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def encode_documents(
    docs: DataFrame, encoder: BytePairEncoder, eos_token_id: int
) -> DataFrame:
    """Tokenize every row into ``(doc_id, text_hash, n_tokens, tokens)``.

    ``tokens`` holds the token ids followed by ``eos_token_id``, packed as :func:`token_id_dtype`. Special tokens in
    the input are encoded as plain text, so a document cannot inject an end-of-document marker.
    """
    dtype, encoder = token_id_dtype(encoder), encoder.without_specials()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE_BYTES):
            encoded = encoder.encode(batch["text"])
            ids = np.insert(
                encoded.ids().astype(dtype), np.cumsum(encoded.counts), eos_token_id
            )
            sizes = encoded.counts + 1
            keys = {name: batch[name] for name in DOCUMENT_KEY}
            yield pa.record_batch(
                {**keys, "n_tokens": sizes, "tokens": arrays.pack(ids, sizes)}
            )

    return select_keyed_texts(docs).mapInArrow(
        encode_partition,
        "doc_id bigint, text_hash bigint, n_tokens bigint, tokens binary",
    )
