import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from lootlens.llm.bpe import DEFAULT_VOCABULARY, BytePairEncoder


@pytest.fixture(scope="session")
def encoder() -> BytePairEncoder:
    return BytePairEncoder()


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to reference token IDs with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
