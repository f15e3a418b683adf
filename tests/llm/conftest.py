import os

import pytest

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="session")
def tokenizer_dir():
    if not TOKENIZERS:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    return TOKENIZERS
