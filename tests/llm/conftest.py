import pytest
import tokenizers

from tallyhouse.llm.batches import BATCH_BYTES_CONFIG_KEY
from tallyhouse.llm.bpe import Tokenizer
from tallyhouse.llm.queries import BYTE_BPE_FILE, resolve_vocabulary_path


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_vocabulary_path(BYTE_BPE_FILE))


@pytest.fixture(scope="session")
def library_tokenizer() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(resolve_vocabulary_path(BYTE_BPE_FILE))


@pytest.fixture
def small_batches(configure):
    """Reduce the batch size so that a few documents span several batches."""
    configure({BATCH_BYTES_CONFIG_KEY: "2k"})
