import os

import pytest

from tastegrid.llm import tokens


@pytest.fixture(scope="session")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return os.path.join(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_VOCABULARY)


@pytest.fixture(scope="session")
def encoder(vocabulary):
    return tokens.load_encoder(vocabulary)
