from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from tripdock.llm.tokenizer import default_tokenizer_file


@pytest.fixture(scope="session")
def tokenize() -> Callable[[str | None], list[int]]:
    """Return a function that encodes an entire text into token IDs in a single call."""
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
