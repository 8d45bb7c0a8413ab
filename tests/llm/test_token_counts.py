import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from poolstay.llm import queries
from poolstay.llm.byte_bpe import ByteBpe
from poolstay.llm.token_counts import count_tokens, longest_prefix, tokens_in_prefix
from poolstay.llm.vocabulary import BYTE_BPE, WORD_BPE, read_tokenizer
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    get_executed_plan,
    assert_rows_equal,
)

FRAGMENTS = [
    "'",
    "'s",
    "'re",
    "'ll",
    "l",
    " ",
    "\n",
    "\n\n",
    "\xa0",
    "the",
    "ing",
    "12",
    "<|endoftext|>",
]
FRAGMENTS += ["a" * 40, "=" * 70]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=8
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe(read_tokenizer(BYTE_BPE))


def reference_prefix_token_counts(tokenizer, text):
    return [
        len(tokenizer.encode(text[:end], add_special_tokens=False))
        for end in range(len(text) + 1)
    ]


@settings(deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_prefix_counts_match_encoding_each_prefix_separately(
    vocabulary, byte_tokenizer, texts
):
    for text, prefix_counts, ids in zip(
        texts, vocabulary.prefix_counts(texts), vocabulary.encode(texts), strict=True
    ):
        assert prefix_counts.tolist() == reference_prefix_token_counts(
            byte_tokenizer, text
        )
        assert ids.tolist() == byte_tokenizer.encode(text, add_special_tokens=False).ids


def test_edge_case_counts_match_reference_tokenizer(spark, byte_tokenizer):
    texts, ids = make_edge_case_rows()
    counts = [
        len(byte_tokenizer.encode(text or "", add_special_tokens=False))
        for text in texts
    ]
    expected = [
        (i, len((text or "").encode()), count, count > 1)
        for i, text, count in zip(ids, texts, counts)
    ]
    assert_rows_equal(
        count_tokens(make_documents(spark, texts, ids), 1).drop(
            "fit_chars", "fit_tokens"
        ),
        expected,
    )
    assert count_tokens(make_documents(spark, []), 1).count() == 0


def test_stored_prefix_counts_support_other_token_budgets(spark, byte_tokenizer):
    text = "An extraordinarily  long word\n\nwe'll count"
    prefix_counts = reference_prefix_token_counts(byte_tokenizer, text)
    assert prefix_counts != sorted(prefix_counts)
    max_prefix_lengths = [
        max(end for end, count in enumerate(prefix_counts) if count <= budget)
        for budget in range(6)
    ]
    lookup_exprs = [
        *(longest_prefix(str(budget)) for budget in range(6)),
        tokens_in_prefix("9"),
        tokens_in_prefix("999"),
    ]
    counts_df = count_tokens(make_documents(spark, [text]), 2, keep_table=True)
    row = counts_df.selectExpr(
        "prefix_tokens", "fit_chars", "fit_tokens", *lookup_exprs
    ).first()
    assert list(row) == [
        prefix_counts,
        max_prefix_lengths[2],
        2,
        *max_prefix_lengths,
        prefix_counts[9],
        prefix_counts[-1],
    ]


def test_query_counts_tokens_without_shuffle(
    spark, corpus, corpus_texts, byte_tokenizer
):
    counts_df = queries.token_counts(spark, corpus)
    assert "Exchange" not in get_executed_plan(counts_df)
    counts = map(
        len,
        byte_tokenizer.encode_batch(
            list(corpus_texts.values()), add_special_tokens=False
        ),
    )
    expected = [
        (doc_id, count, count > 512) for doc_id, count in zip(corpus_texts, counts)
    ]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens", "over_limit"), expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(read_tokenizer(WORD_BPE))
