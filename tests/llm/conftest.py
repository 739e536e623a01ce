import pytest

from skyhex.llm.plans import BYTE_BPE_FILE, SENTENCEPIECE_FILE, tokenizer_path


@pytest.fixture(scope="session")
def bpe_file() -> str:
    return tokenizer_path(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def piece_file() -> str:
    return tokenizer_path(SENTENCEPIECE_FILE)
