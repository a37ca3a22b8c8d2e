import pytest
from tokenizers import Tokenizer

from tideloom.llm.bpe import BYTE_VOCABULARY, BytePairCodec, read_vocabulary


@pytest.fixture(scope="session", params=[False, True], ids=["queue", "compiled"])
def codec(request):
    return BytePairCodec.load(compiled=request.param)


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_buffer(read_vocabulary(BYTE_VOCABULARY))
