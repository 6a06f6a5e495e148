import os

import pytest
from tokenizers import Tokenizer

from matchform.llm.tokenizing import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenize():
    """Return a reference function that encodes a whole text to token ids using ``tokenizers`` directly."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
