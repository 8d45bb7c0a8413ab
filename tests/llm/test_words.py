from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from poolstay.llm.batches import select_texts
from poolstay.llm.storage import materialize, temporary_tables
from poolstay.llm.words import ngram_hashes, split_words
from tests.llm.support import words_of

FRAGMENTS = st.sampled_from(
    [" ", "\t", "\r", "\x08", "\x0e", "\0", "\xa0", "a", "é", "abcdefgh", "x" * 31]
)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(FRAGMENTS).map("".join), max_size=5))
def test_split_words_matches_regex_and_hashes_without_collisions(texts):
    words = split_words(pa.array(["sliced off", *texts])[1:])
    expected = [word.encode() for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.strings(np.arange(len(expected))).to_pylist() == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_ngram_hash_depends_on_exactly_the_words_in_its_window():
    hashes = np.random.default_rng(0).integers(0, 1 << 63, 80, np.uint64)
    modified_hashes = np.where(np.arange(80) == 40, hashes + np.uint64(1), hashes)
    for size in (1, 2, 5, 34):
        changed_indices = np.flatnonzero(
            ngram_hashes(hashes, size) != ngram_hashes(modified_hashes, size)
        )
        assert changed_indices.tolist() == list(range(41 - size, 41))
    assert len(ngram_hashes(hashes[:3], 34)) == 0


def test_replaces_invalid_utf8_bytes(spark):
    malformed_df = spark.sql(
        "SELECT 1 AS doc_id, cast(X'61FF62' AS string) AS text"
    )  # Deliberately invalid UTF-8
    assert select_texts(malformed_df).first().text == "a\ufffdb"


def test_deletes_temporary_tables_and_keeps_materialized_tables(spark):
    with temporary_tables(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(3))
        result_df = materialize(temp_df)
        temp_files = temp_df.inputFiles()
    assert result_df.count() == 3
    assert temp_files and not any(
        Path(urlparse(file).path).exists() for file in temp_files
    )
