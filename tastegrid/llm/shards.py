"""Write a corpus as binary token shards that are already in training order.

Documents, each followed by an end token, are concatenated into one stream and split into fixed-length sequences. A
keyed Feistel permutation assigns each sequence a slot in the training order, and each range of slots is stored as one
file of fixed-stride records. A trainer reads the files sequentially and can resume at any step with a single seek.

The output directory contains ``shard-<number>.bin`` files of little-endian token ids, a Parquet ``index`` with one row
per sequence, and ``manifest.json``, which is written last and marks the output as complete.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, sort_array, struct, xxhash64

from tastegrid.kernels import arrays
from tastegrid.llm.documents import DOCUMENT_KEY
from tastegrid.llm.kernels.byte_pairs import BytePairEncoder
from tastegrid.llm.kernels.feistel import FeistelPermutation
from tastegrid.llm.tokens import encode_documents, token_id_dtype
from tastegrid.operators.relational import (
    repartition_round_robin,
    with_global_row_number,
    with_offsets,
)
from tastegrid.session import get_task_count, get_task_count_for_groups
from tastegrid.sources import folders
from tastegrid.sources.workspace import (
    LARGE_ROW_OPTIONS,
    ScratchSpace,
    releasing_shuffles,
)

END_OF_TEXT = "<|endoftext|>"
MANIFEST = "manifest.json"

DOCUMENTS_PER_FILE = 100_000
DOCUMENTS_PER_BATCH = 512

FRAGMENT_SCHEMA = "shard bigint, position bigint, doc_id bigint, tokens binary"
INDEX_SCHEMA = (
    "slot bigint, sequence bigint, shard bigint, byte_offset bigint, n_tokens bigint, crc32 bigint, "
    "doc_ids array<bigint>"
)


@dataclass(frozen=True)
class ShardManifest:
    """The metadata stored in the manifest, sufficient to locate any sequence."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the stream to its slot in the training order."""
        return FeistelPermutation(self.n_sequences, self.key)


def write_shards(
    docs: DataFrame,
    folder: str,
    encoder: BytePairEncoder,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    key: str = "epoch-1",
    end_token: str = END_OF_TEXT,
    n_waves: int = 3,
) -> DataFrame:
    """Write the shards to a new or empty ``folder`` that Arrow can access from every executor; return the index.

    The index has ``(slot, sequence, shard, byte_offset, n_tokens, crc32, doc_ids)``. The files depend only on the
    rows and ``key``, not on partitioning or retries. Tokens are shuffled once, in ``n_waves`` shard ranges processed
    sequentially, so shuffle files hold only one wave's share of the corpus at a time.

    Every row is written, and duplicate rows are scattered across the stream. Null or empty text produces only an end
    token, long text spans as many sequences as needed, and a null id is listed as null. The last sequence is padded
    with end tokens, which its ``n_tokens`` excludes. Other columns are ignored. Empty input produces no shards.
    """
    spark = docs.sparkSession
    end_id = encoder.special_ids[end_token.encode()]
    if folders.glob_paths(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty.")
    with ScratchSpace(spark, "tokens") as scratch, releasing_shuffles(spark):
        encoded_path = scratch.new_path()
        options = {**LARGE_ROW_OPTIONS, "maxRecordsPerFile": DOCUMENTS_PER_FILE}
        encode_documents(docs, encoder, end_id).write.options(**options).parquet(
            encoded_path, compression="zstd"
        )
        stream_offsets = scratch.table(
            _compute_stream_offsets(spark.read.parquet(encoded_path), key)
        )
        n_tokens = stream_offsets.agg(F.sum("n_tokens")).first()[0] or 0
        manifest = ShardManifest(
            n_tokens,
            sequence_length,
            sequences_per_shard,
            token_id_dtype(encoder).str,
            end_id,
            key,
        )

        n_waves = max(1, min(n_waves, manifest.n_shards))
        n_tasks = get_task_count_for_groups(spark, manifest.n_shards // n_waves + 1)
        for wave in range(n_waves):
            shards = range(
                manifest.n_shards * wave // n_waves,
                manifest.n_shards * (wave + 1) // n_waves,
            )
            fragments = repartition_round_robin(
                _build_fragments(
                    stream_offsets,
                    folders.get_qualified_uri(spark, encoded_path),
                    manifest,
                    shards,
                ),
                "shard",
                n_tasks,
            )
            _assemble_shards(
                fragments, folders.get_qualified_uri(spark, folder), manifest
            ).write.mode("append").parquet(f"{folder}/index")
    folders.write_text(
        spark, f"{folder}/{MANIFEST}", json.dumps(asdict(manifest), indent=2)
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sequence index of a shard directory."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_sequences(
    folder: str, first_slot: int = 0, step: int = 1
) -> Iterator[np.ndarray]:
    """Yield every ``step``-th sequence from a URI or absolute path, in training order starting at ``first_slot``.

    With ``n`` data-parallel trainers that have read ``consumed`` sequences in total, rank ``i`` resumes with
    ``read_sequences(folder, consumed + i, n)``. No Spark session is required. A truncated shard raises ``EOFError``.
    """
    file_system, path = FileSystem.from_uri(folder)
    with file_system.open_input_stream(f"{path}/{MANIFEST}") as manifest_file:
        manifest = ShardManifest(**json.loads(manifest_file.read()))
    requested_slots = range(first_slot, manifest.n_sequences, step)
    for shard, slots in groupby(
        requested_slots, lambda slot: slot // manifest.sequences_per_shard
    ):
        with file_system.open_input_file(f"{path}/{shard_name(shard)}") as file:
            for slot in slots:
                offset = slot % manifest.sequences_per_shard * manifest.stride
                if offset + manifest.stride > file.size():
                    raise EOFError(f"{shard_name(shard)} ends before slot {slot}.")
                yield np.frombuffer(
                    file.read_at(manifest.stride, offset), manifest.dtype
                )


def find_corrupt_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(shard, slot)`` for sequences that are missing or fail their checksum, e.g. to verify a copy."""
    stride = ShardManifest(
        **json.loads(folders.read_text(spark, f"{folder}/{MANIFEST}"))
    ).stride
    folder_uri = folders.get_qualified_uri(spark, folder)

    def find_checksum_mismatches(index: pa.Table) -> pa.Table:
        content = _read_bytes_or_empty(
            folder_uri, shard_name(index["shard"][0].as_py())
        )
        checksums = np.int64(
            [
                zlib.crc32(content[offset : offset + stride])
                for offset in index["byte_offset"].to_pylist()
            ]
        )
        return index.select(["shard", "slot"]).filter(
            checksums != arrays.numbers(index["crc32"])
        )

    index = read_index(spark, folder).select("shard", "slot", "byte_offset", "crc32")
    return (
        index.repartition(get_task_count(spark), "shard")
        .groupBy("shard")
        .applyInArrow(find_checksum_mismatches, "shard long, slot long")
    )


def shard_name(shard: int) -> str:
    """Return the file name for a shard."""
    return f"shard-{shard:08d}.bin"


def _compute_stream_offsets(encoded_docs: DataFrame, key: str) -> DataFrame:
    """Return ``(file, starts, n_tokens)`` per encoded file, with each document's start offset in the token stream.

    Rows are numbered first so that duplicates hash differently and are scattered across the stream.
    """
    sizes = encoded_docs.selectExpr(
        *DOCUMENT_KEY,
        "n_tokens",
        "_metadata.file_name AS file",
        "_metadata.row_index AS row",
    )
    numbered = with_global_row_number(
        sizes, [*DOCUMENT_KEY, "file", "row"], "number"
    ).drop(*DOCUMENT_KEY)
    doc_offsets = with_offsets(
        numbered, [xxhash64(lit(key), "number"), "number"], "n_tokens", "start"
    )
    starts = sort_array(collect_list(struct("row", "start")))["start"]
    return doc_offsets.groupBy("file").agg(
        starts.alias("starts"), F.sum("n_tokens").alias("n_tokens")
    )


def _build_fragments(
    stream_offsets: DataFrame, encoded_uri: str, manifest: ShardManifest, shards: range
) -> DataFrame:
    """Split documents at sequence boundaries and return the fragments that belong to ``shards``.

    Tasks receive a file's offsets and read its tokens directly; a join would shuffle all tokens a second time.
    """

    def read_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(encoded_uri)
        for batch in batches:
            for file_name, offsets in zip(batch["file"].to_pylist(), batch["starts"]):
                offsets = arrays.numbers(offsets.values)
                with pq.ParquetFile(
                    f"{path}/{file_name}", filesystem=file_system
                ) as file:
                    for docs in file.iter_batches(
                        DOCUMENTS_PER_BATCH,
                        columns=["doc_id", "tokens"],
                        use_threads=False,
                    ):
                        yield _split_documents(
                            docs, offsets[: len(docs)], manifest, shards
                        )
                        offsets = offsets[len(docs) :]

    return stream_offsets.repartition(
        get_task_count(stream_offsets.sparkSession)
    ).mapInArrow(read_fragments, FRAGMENT_SCHEMA)


def _split_documents(
    docs: pa.RecordBatch, starts: np.ndarray, manifest: ShardManifest, shards: range
) -> pa.RecordBatch:
    (tokens, sizes), seq_len = (
        arrays.unpack(docs["tokens"], manifest.dtype),
        manifest.sequence_length,
    )
    n_fragments = (starts + sizes - 1) // seq_len - starts // seq_len + 1
    doc_indices = arrays.run_ids(n_fragments)
    sequences = arrays.concat_ranges(starts // seq_len, n_fragments)
    fragment_starts = np.maximum(starts[doc_indices], sequences * seq_len)
    fragment_ends = np.minimum((starts + sizes)[doc_indices], (sequences + 1) * seq_len)
    shard, record_index = np.divmod(
        manifest.order.forward(sequences), manifest.sequences_per_shard
    )
    fragments = {
        "shard": shard,
        "position": record_index * seq_len + fragment_starts % seq_len,
        "doc_id": docs["doc_id"].take(doc_indices),
        "tokens": arrays.pack(tokens, fragment_ends - fragment_starts),
    }
    return pa.record_batch(fragments).filter(
        (shard >= shards.start) & (shard < shards.stop)
    )


def _assemble_shards(
    fragments: DataFrame, folder: str, manifest: ShardManifest
) -> DataFrame:
    """Write each shard from its fragments and return the index rows for its sequences."""

    def write_shard(fragments: pa.Table) -> pa.Table:
        fragments, shard = fragments.sort_by("position"), fragments["shard"][0].as_py()
        tokens, sizes = arrays.unpack(fragments["tokens"], manifest.dtype)
        record_indices = (
            arrays.numbers(fragments["position"]) // manifest.sequence_length
        )
        n_tokens = np.bincount(record_indices, sizes).astype(np.int64)
        records = np.full(
            (len(n_tokens), manifest.sequence_length), manifest.end_id, manifest.dtype
        )
        records[np.arange(manifest.sequence_length) < n_tokens[:, None]] = tokens
        _write_atomically(records, folder, shard_name(shard))

        slots = shard * manifest.sequences_per_shard + np.arange(len(records))
        index = {
            "slot": slots,
            "sequence": manifest.order.inverse(slots),
            "shard": np.full(len(records), shard),
            "byte_offset": np.arange(len(records)) * manifest.stride,
            "n_tokens": n_tokens,
            "crc32": np.int64([zlib.crc32(record) for record in records]),
            "doc_ids": arrays.to_lists(
                fragments["doc_id"].combine_chunks(), np.bincount(record_indices)
            ),
        }
        return pa.table(index)

    return fragments.groupBy("task", "shard").applyInArrow(write_shard, INDEX_SCHEMA)


def _write_atomically(records: np.ndarray, folder: str, file_name: str) -> None:
    """Write a file atomically by renaming a temporary file. A retry overwrites it with the same bytes."""
    file_system, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as file:
        file.write(records)
    file_system.move(temp_path, f"{path}/{file_name}")


def _read_bytes_or_empty(folder: str, file_name: str) -> bytes:
    """Return the contents of a file, or empty bytes if it does not exist."""
    file_system, path = FileSystem.from_uri(folder)
    if file_system.get_file_info(f"{path}/{file_name}").type == FileType.NotFound:
        return b""
    with file_system.open_input_file(f"{path}/{file_name}") as file:
        return file.read()
