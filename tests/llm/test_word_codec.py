import os
import secrets
from hashlib import sha256
from types import SimpleNamespace

import pytest

from poolstay.llm import queries, word_codec
from poolstay.llm.vocabulary import BYTE_BPE
from poolstay.llm.word_codec import decode_documents, encode_documents, build_word_table
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_prose,
    assert_rows_equal,
)
from tests.support import settings


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("broadcast_words", [0, 40])
def test_edge_case_rows_match_reference_tokenizer_for_any_broadcast_size(
    spark, word_tokenizer, broadcast_words
):
    texts, ids = make_edge_case_rows()
    texts, ids = [*texts, generate_prose(1, 500)], [*ids, 99]
    decoded_df = decode_documents(
        encode_documents(
            make_documents(spark, texts, ids), broadcast_words=broadcast_words
        )
    )
    assert_rows_equal(
        decoded_df,
        [(i, *round_trip(word_tokenizer, text)) for i, text in zip(ids, texts)],
    )


@pytest.mark.parametrize("broadcast_words", [40, 1 << 20])
def test_uses_one_python_worker_per_task_regardless_of_rare_word_count(
    spark, word_tokenizer, broadcast_words
):
    texts = [generate_prose(1, 500), generate_prose(1, 500), generate_prose(2, 50)]
    decoded_df = word_codec.round_trip(
        make_documents(spark, texts), broadcast_words=broadcast_words
    )
    assert_rows_equal(
        decoded_df,
        [(i, *round_trip(word_tokenizer, text)) for i, text in enumerate(texts)],
    )
    _, between_python_steps, _ = (
        get_executed_plan(decoded_df).partition("Initial Plan")[0].split("MapInArrow")
    )
    assert "ShuffleQueryStage" in between_python_steps


def test_worker_reuses_tokenizer_across_tasks(spark, monkeypatch):
    class FakeTokenizer:
        """Tokenizer stub that returns its process ID and a random instance ID as the token IDs."""

        def encode_batch_fast(self, words, add_special_tokens):
            instance_id = vars(self).setdefault("copy", secrets.randbits(31))
            return [SimpleNamespace(ids=[os.getpid(), instance_id])] * len(words)

    monkeypatch.setattr(word_codec, "_load", lambda tokenizer: FakeTokenizer())
    many_tasks_conf = {
        "spark.sql.shuffle.partitions": str(8 * spark.sparkContext.defaultParallelism),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_tasks_conf):
        instances = {
            tuple(row.ids)
            for row in build_word_table(
                make_documents(spark, [generate_prose(1, 2000)])
            ).collect()
        }
    assert len(instances) == len({pid for pid, _ in instances}) > 0


def test_empty_input_returns_no_rows(spark):
    assert decode_documents(encode_documents(make_documents(spark, []))).count() == 0


def test_decode_skips_unknown_and_null_ids(spark, word_tokenizer):
    encoded_df = spark.sql(
        "SELECT * FROM VALUES (1, array(320, NULL, -1, 999999, 49407)), (2, NULL) AS t(doc_id, ids)"
    )
    expected = word_tokenizer.decode([320, 49407], skip_special_tokens=False)
    assert_rows_equal(
        decode_documents(encoded_df).drop("ids"), [(1, expected), (2, "")]
    )


def test_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        build_word_table(make_documents(spark, []), BYTE_BPE)


def test_query_digests_match_reference_round_trip(
    spark, corpus, corpus_texts, word_tokenizer
):
    expected = []
    for doc_id, text in corpus_texts.items():
        ids, decoded = round_trip(word_tokenizer, text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(queries.bpe_round_trip(spark, corpus), expected)
