import os

import pytest

from gapatlas.llm.queries import TOKENIZER
from gapatlas.llm.tokenizer import TokenizerFile


@pytest.fixture(scope="session")
def tokenizer() -> TokenizerFile:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "TOKENIZER_DIR must name the folder of tokenizer files.", pytrace=False
        )
    return TokenizerFile.load(TOKENIZER)


@pytest.fixture(scope="session")
def corpus(sample_tables) -> str:
    """Return the directory containing 1,000 generated documents and their related tables."""
    return str(sample_tables / "sf0.01")
