import json
import string
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastegrid.llm import tokens
from tastegrid.llm.kernels.byte_pairs import BytePairEncoder
from tests.llm.corpora import sort_rows, make_edge_case_rows, table

TEXT_FRAGMENTS = [
    *"  \n\t\x1c\x85\xa0 　''stmdAé漢🙂٣½19!.́",
    "re",
    "ve",
    "ll",
    "the",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


def assert_same_token_ids(encoder, reference_tokenizer, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    actual = [
        ids.tolist() for ids in np.split(encoded.ids(), np.cumsum(encoded.counts)[:-1])
    ]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(encoder, library, texts):
    assert_same_token_ids(encoder, library, texts)


def test_token_ids_match_reference_across_unicode_scripts(encoder, library):
    characters = [
        chr(code_point) for code_point in [*range(0x3400), *range(0xE000, 0x20000, 7)]
    ]
    assert_same_token_ids(
        encoder, library, ["".join(f"{c}'s 1{c}'d  {c}" for c in characters)]
    )


def test_token_ids_match_reference_for_long_words_and_overlapping_pairs(
    encoder, library
):
    long_word = "".join(Random(1).choices(string.ascii_lowercase, k=30_000))
    assert_same_token_ids(
        encoder,
        library,
        [long_word, "a" * 1001, "=" * 777, " " * 300 + "x", "ab" * 501, "0" * 99],
    )


def test_count_tokens_handles_edge_cases(spark, encoder, library):
    rows = [*make_edge_case_rows(), (1, "a<|endoftext|>b")]
    expected = [
        (n, len((text or "").encode()), len(library.encode(text or "").ids))
        for n, text in rows
    ]
    assert sort_rows(tokens.count_tokens(table(spark, rows), encoder)) == sort_rows(
        expected
    )
    assert tokens.count_tokens(table(spark, []), encoder).collect() == []


def test_rejects_unsupported_tokenizer_config(vocabulary):
    spec = json.loads(Path(vocabulary).read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder.from_json(json.dumps(spec))
