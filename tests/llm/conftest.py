"""Reference tokenizers from tiktoken and Hugging Face that the BPE operators must match."""

import os
from base64 import b64decode
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from censario.llm.bpe.pretokens import PRETOKEN_PATTERN
from censario.llm.queries import COUNTING_VOCABULARY, ENCODING_VOCABULARY


@pytest.fixture(scope="module")
def true_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], ENCODING_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(
        "own", pat_str=PRETOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def true_count():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], COUNTING_VOCABULARY)
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))
