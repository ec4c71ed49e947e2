import shutil
import zlib
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from tastegrid.llm import shards
from tastegrid.llm.kernels.feistel import FeistelPermutation
from tests.faults import stop_before_commit
from tests.llm.corpora import sort_rows, make_edge_case_rows, generate_text, table

ROWS = [(n, generate_text(n, 20 + n)) for n in range(60)] * 3 + [
    *make_edge_case_rows(),
    (99, "forged <|endoftext|> end"),
]
SHARD_CONFIG = {"sequence_length": 128, "sequences_per_shard": 300}


@pytest.fixture(scope="module")
def written(spark, encoder, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards") / "with space"
    return shard_dir, sorted(
        shards.write_shards(
            table(spark, ROWS), str(shard_dir), encoder, **SHARD_CONFIG
        ).collect()
    )


def read_shard_bytes(shard_dir):
    return {file.name: file.read_bytes() for file in shard_dir.glob("*.bin")}


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 256, 1025])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert (permutation.inverse(permutation.forward(indices)) == indices).all()


def test_permutations_are_uncorrelated_across_keys_and_sizes():
    indices = np.arange(5000)
    orderings = [
        indices,
        *(
            FeistelPermutation(size, key).forward(indices)
            for size in (5000, 10**13)
            for key in "ab"
        ),
    ]
    assert np.abs(np.corrcoef(orderings) - np.eye(5)).max() < 0.06


def test_unshuffling_sequences_recovers_all_documents(written, vocabulary):
    shard_dir, index = written
    sequences = list(shards.read_sequences(str(shard_dir)))
    assert (
        [row.slot for row in index]
        == list(range(len(sequences)))
        != [row.sequence for row in index]
    )
    in_stream_order = sorted(index, key=lambda row: row.sequence)
    stream = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in in_stream_order]
    )
    tokenizer = Tokenizer.from_file(vocabulary)
    documents = np.split(
        stream, np.flatnonzero(stream == tokenizer.token_to_id(shards.END_OF_TEXT)) + 1
    )
    texts = [tokenizer.decode(ids[:-1].tolist()) for ids in documents[:-1]]
    assert sorted(texts) == sorted(text or "" for _, text in ROWS) and not len(
        documents[-1]
    )
    assert sum(a == b for a, b in pairwise(texts)) < 10, "copies must be scattered"
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in ROWS
    }


def test_index_locates_fixed_stride_records(written):
    shard_dir, index = written
    files = read_shard_bytes(shard_dir)
    assert {len(files[name]) for name in sorted(files)[:-1]} == {300 * 128 * 2}
    assert all(
        zlib.crc32(files[shards.shard_name(r.shard)][r.byte_offset :][:256]) == r.crc32
        for r in index
    )
    assert sum(row.n_tokens < 128 for row in index) <= 1


@pytest.mark.parametrize("step", [1, 7, 700])
@pytest.mark.parametrize("first_slot", [1, 300, 451, 10**9])
def test_reading_resumes_at_any_slot_with_any_number_of_readers(
    written, first_slot, step
):
    shard_dir, index = written
    resumed = shards.read_sequences(str(shard_dir), first_slot, step)
    assert [zlib.crc32(sequence) for sequence in resumed] == [
        row.crc32 for row in index[first_slot::step]
    ]


def test_detects_modified_truncated_and_missing_shards(spark, written, tmp_path):
    assert shards.find_corrupt_sequences(spark, str(written[0])).collect() == []
    modified, truncated, missing = map(shards.shard_name, range(3))
    files = read_shard_bytes(written[0])
    copy_dir = tmp_path / "copy"
    shutil.copytree(written[0], copy_dir, ignore=shutil.ignore_patterns(missing))
    (copy_dir / modified).write_bytes(
        files[modified][:256] + bytes(8) + files[modified][264:]
    )
    (copy_dir / truncated).write_bytes(files[truncated][:-256])
    corrupt_df = shards.find_corrupt_sequences(spark, str(copy_dir))
    assert sort_rows(corrupt_df) == sort_rows(
        [(0, 1), (1, 599), *((2, slot) for slot in range(600, 900))]
    )
    with pytest.raises(EOFError, match="slot 599"):
        list(shards.read_sequences(str(copy_dir)))


def test_shard_files_are_independent_of_partitioning_and_wave_count(
    spark, encoder, written, tmp_path
):
    shards.write_shards(
        table(spark, ROWS[::-1]).repartition(5),
        str(tmp_path),
        encoder,
        n_waves=1,
        **SHARD_CONFIG
    )
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])
    with pytest.raises(FileExistsError):
        shards.write_shards(table(spark, ROWS), str(tmp_path), encoder)


def test_uncommitted_write_is_not_readable(spark, encoder, tmp_path):
    with stop_before_commit(shards.MANIFEST):
        shards.write_shards(table(spark, ROWS[:3]), str(tmp_path), encoder)
    with pytest.raises(FileNotFoundError):
        next(shards.read_sequences(str(tmp_path)))


def test_empty_input_produces_no_shards(spark, encoder, tmp_path):
    assert shards.write_shards(table(spark, []), str(tmp_path), encoder).collect() == []
    assert list(shards.read_sequences(str(tmp_path))) == []
