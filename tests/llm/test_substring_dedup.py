import random
from collections import Counter
from hashlib import sha256

import pytest

from poolstay.llm import queries
from poolstay.llm.substring_dedup import remove_repeated_spans
from tests.llm.support import (
    make_documents,
    make_near_duplicate,
    make_edge_case_rows,
    generate_prose,
    assert_rows_equal,
    words_of,
)


def reference_substring_dedup(texts, window):
    """Yield (word count, removed count, kept words) per text, removing words covered by any repeated n-gram."""
    tokenized_texts = [tuple(words_of(text)) for text in texts]
    ngram_counts = Counter(
        words[i : i + window]
        for words in tokenized_texts
        for i in range(len(words) - window + 1)
    )
    for words in tokenized_texts:
        starts = [
            i
            for i in range(len(words) - window + 1)
            if ngram_counts[words[i : i + window]] > 1
        ]
        covered = {start + offset for start in starts for offset in range(window)}
        yield len(words), len(covered), [
            word for i, word in enumerate(words) if i not in covered
        ]


def assert_matches_reference(spark, texts, ids, window):
    rows = remove_repeated_spans(make_documents(spark, texts, ids), window).collect()
    actual = [
        (row.document.doc_id, row.n_words, row.n_removed, words_of(row.text))
        for row in rows
    ]
    expected = [
        (i, *result) for i, result in zip(ids, reference_substring_dedup(texts, window))
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(row.text == row.document.text for row in rows if not row.n_removed)


def test_handles_edge_case_rows(spark):
    assert_matches_reference(spark, *make_edge_case_rows(), window=3)


@pytest.mark.parametrize(
    ("window", "alphabet"), [(2, "abcdefghijklmnopqrstuvwxyz0123456789"), (11, "ab")]
)
def test_handles_ngram_graph_with_branches_and_cycles(spark, window, alphabet):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(60)
    ] + ["z " * 50, "x y " * 30]
    assert_matches_reference(spark, texts, range(len(texts)), window)


def test_handles_frequent_passage_and_spans_at_length_threshold(spark):
    passage = generate_prose(0, 80)
    at_threshold = generate_prose(1, 35)
    below_threshold = generate_prose(2, 34)
    texts = [
        f"{generate_prose(100 + n, n % 7)} {make_near_duplicate(passage, n, n % 3)} {generate_prose(-n, 3)}"
        for n in range(150)
    ]
    texts += [
        f"{padding} {span} {padding}"
        for span in (at_threshold, below_threshold)
        for padding in "pq"
    ]
    assert_matches_reference(spark, texts, range(len(texts)), 35)


def test_preserves_whitespace_outside_removed_spans(spark):
    cleaned_df = remove_repeated_spans(
        make_documents(spark, [" one\n\ntwo a  b\tc \nthree\n", "a b c"]), 3
    )
    assert_rows_equal(
        cleaned_df.select("document.doc_id", "text"),
        [(0, " one\n\ntwo three\n"), (1, "")],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents(spark, [])).count() == 0


def test_query_matches_brute_force_reference(spark, corpus, corpus_texts):
    expected = [
        (doc_id, n_words, n_removed, sha256(" ".join(kept_words).encode()).hexdigest())
        for doc_id, (n_words, n_removed, kept_words) in zip(
            corpus_texts, reference_substring_dedup(corpus_texts.values(), 35)
        )
    ]
    assert_rows_equal(queries.repeats_removed(spark, corpus), expected)
