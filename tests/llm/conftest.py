import os
from collections.abc import Iterator
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from tests.support import configured
from weirstone.llm import production


@pytest.fixture(scope="session")
def piece_library():
    path = Path(os.environ["TOKENIZER_DIR"], production.COUNTING_VOCABULARY)
    return sentencepiece.SentencePieceProcessor(model_file=str(path)).encode


@pytest.fixture(scope="session")
def byte_library():
    tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], production.PACKING_VOCABULARY))
    )
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture
def secret(spark) -> Iterator[None]:
    # Dummy key for tests only.
    with configured(spark, {production.SURROGATE_KEY_SETTING: "not a real key"}):
        yield
