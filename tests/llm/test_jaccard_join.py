import random
from collections import Counter
from itertools import combinations

import pytest

from poolstay.llm import jaccard_join, queries
from poolstay.llm.jaccard_join import drop_near_duplicates, find_similar_documents
from tests.llm.support import (
    make_documents,
    make_near_duplicate,
    make_edge_case_rows,
    generate_prose,
    assert_rows_equal,
    reference_connected_components,
    words_of,
)
from tests.support import settings


def brute_force_jaccard_join(texts, ids, shingle_size=5, percent=75):
    """Compute the expected rows by comparing the shingle sets of every pair of documents."""
    tokenized = [[word.encode().lower() for word in words_of(text)] for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    valid_indices = [
        i for i, shingles in enumerate(shingle_sets) if shingles and ids[i] is not None
    ]
    pairs = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if (100 + percent) * len(shingle_sets[a] & shingle_sets[b])
        >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    return list(
        zip(ids, map(len, shingle_sets), reference_connected_components(ids, pairs))
    )


def test_handles_edge_case_rows_case_folding_and_exact_threshold(spark):
    texts, ids = make_edge_case_rows()
    extra_texts = [
        "ONE",
        "É",
        "é",
        "a b",
        "A\nB",
        "a b c",
        "nobody's text",
        make_near_duplicate(texts[9], 0, 100),
    ]
    for prefix, n_shingles in (("p", 75), ("p", 100), ("q", 74), ("q", 100)):
        extra_texts.append(" ".join(f"{prefix}{i}" for i in range(n_shingles + 4)))
    same_id_texts = [
        generate_prose(7, 200),
        make_near_duplicate(generate_prose(7, 200), 0, 1),
    ]
    texts = [*texts, *extra_texts, *same_id_texts]
    ids = [*ids, *range(-20, -20 + len(extra_texts)), 50, 50]
    assert_rows_equal(
        find_similar_documents(make_documents(spark, texts, ids)),
        brute_force_jaccard_join(texts, ids),
    )


def test_handles_clusters_transitive_matches_and_shared_passages(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK_TOKENS", 500)
    texts = [
        make_near_duplicate(generate_prose(0, 120), seed, seed % 5)
        for seed in range(150)
    ]
    texts += [
        make_near_duplicate(generate_prose(1, 120), seed, 1 + seed % 3)
        for seed in range(60)
    ]
    texts += [
        f"{generate_prose(2, 60)} {generate_prose(1000 + seed, 5 + seed % 30)}"
        for seed in range(90)
    ]
    texts += [
        " ".join(generate_prose(3, 600).split()[start : start + 100])
        for start in range(0, 500, 12)
    ]
    ids = random.Random(0).sample(range(10_000), len(texts))
    assert_rows_equal(
        find_similar_documents(make_documents(spark, texts, ids)),
        brute_force_jaccard_join(texts, ids),
    )


@pytest.mark.parametrize("percent", [50, 75])
def test_random_sets_near_threshold_match_brute_force(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"t{number}" for number in range(70 if percent == 50 else 20)]
    texts = [" ".join(rng.sample(vocabulary, rng.randint(1, 14))) for _ in range(300)]
    result_df = find_similar_documents(make_documents(spark, texts), 1, percent / 100)
    assert_rows_equal(
        result_df, brute_force_jaccard_join(texts, range(300), 1, percent)
    )


def test_drop_near_duplicates_avoids_null_id_skew_and_dedups_shared_ids_by_text(spark):
    null_id_rows = [(None, f"text {number}") for number in range(400)]
    expected = [
        (1, generate_prose(0, 100)),
        (2, generate_prose(1, 100)),
        (3, "a repeated row"),
        *null_id_rows,
    ]
    ids, texts = zip(
        *expected,
        (2, make_near_duplicate(generate_prose(0, 100), 0, 1)),
        *[(3, "a repeated row")] * 400,
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        deduplicated_df = drop_near_duplicates(make_documents(spark, texts, ids))
        rows = deduplicated_df.selectExpr(
            "doc_id", "text", "spark_partition_id() AS task"
        ).collect()
    assert Counter(row[:2] for row in rows) == Counter(expected)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4


def test_empty_input_returns_no_rows(spark):
    assert find_similar_documents(make_documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, corpus, corpus_texts):
    assert_rows_equal(
        queries.near_duplicate_documents(spark, corpus),
        brute_force_jaccard_join(corpus_texts.values(), list(corpus_texts)),
    )
