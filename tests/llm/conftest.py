import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from poolstay.llm.vocabulary import BYTE_BPE, WORD_BPE, read_tokenizer


@pytest.fixture(scope="session")
def byte_tokenizer():
    return Tokenizer.from_str(read_tokenizer(BYTE_BPE))


@pytest.fixture(scope="session")
def word_tokenizer():
    return Tokenizer.from_str(read_tokenizer(WORD_BPE))


@pytest.fixture(scope="session")
def corpus(samples) -> str:
    """Path to a sample corpus of 200 documents."""
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> dict[int, str]:
    table = pq.read_table(f"{corpus}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
