import math
import random
from collections import Counter
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest

from poolstay.llm import queries
from poolstay.llm.quality_rules import (
    LanguageProfile,
    QualityThresholds,
    evaluate_documents,
    filter_documents,
    build_language_profiles,
)
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_prose,
    assert_rows_equal,
    words_of,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def distance(first, second):
    terms = [
        x * math.log2(2 * x / (p + q))
        for p, q in zip(first, second, strict=True)
        for x in (p, q)
        if x
    ]
    return math.sqrt(sum(terms) / 2)


def to_synthetic_language(seed, text):
    """Convert the text to a synthetic language by applying a seeded letter permutation."""
    letters = "".join(random.Random(seed).sample(ascii_lowercase, 26))
    return text.translate(
        str.maketrans(
            ascii_lowercase + ascii_lowercase.upper(), letters + letters.upper()
        )
    )


def make_labelled_documents(spark, rows):
    return spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, lang string, text string",
    )


@pytest.fixture(scope="module")
def references(spark):
    return build_language_profiles(
        make_documents(spark, [generate_prose(seed, 300) for seed in range(90)])
    )


def test_base_counts_match_reference_on_edge_case_rows(spark, references):
    texts, ids = make_edge_case_rows()
    extra_texts = [
        "a b",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n\n \nx\nx\r\n \nx",
        "#*$%&|<>!",
        generate_prose(1, 49),
        generate_prose(1, 50),
    ]
    texts, ids = texts + extra_texts, ids + list(range(100, 100 + len(extra_texts)))
    evaluated_df = evaluate_documents(make_documents(spark, texts, ids), references)
    assert_rows_equal(
        evaluated_df.select(*BASE_COLUMNS),
        [(i, *reference_base_counts(text)) for i, text in zip(ids, texts)],
    )
    assert evaluated_df.where(
        "kept IS NULL OR kept AND base_failed OR n_words < 50 AND word_distance IS NOT NULL"
    ).isEmpty()


def test_computes_jensen_shannon_distance_to_nearest_language(spark):
    char_shares = (0.7, 0.04, 0.01, 0.2, 0.04, 0.01)
    word_shares = {"de": {"der": 0.3}, "en": {"the": 0.3, "it's": 0.1}}
    profiles = [
        LanguageProfile(lang, char_shares, words) for lang, words in word_shares.items()
    ]
    row = evaluate_documents(
        make_documents(spark, ["the Cat,\nthe é #7"], lang="de"),
        profiles,
        QualityThresholds(min_words=1),
    ).first()
    assert row.nearest_lang == "en"
    assert row.word_distance == pytest.approx(distance([0.4, 0, 0.6], [0.3, 0.1, 0.6]))
    assert row.char_distance == pytest.approx(
        distance([count / 17 for count in (9, 1, 1, 4, 1, 1)], char_shares)
    )


def test_keeps_prose_and_drops_low_quality_text_that_passes_base_rules(
    spark, references
):
    # The low-quality texts are synthetic, made by corrupting generated prose.
    text = generate_prose(500, 400)
    corrupted_texts = [
        text.upper(),
        text.replace(" ", "### "),
        " ".join(word for word in text.split() if len(word) > 5),
    ]
    evaluated_df = evaluate_documents(
        make_documents(
            spark,
            [
                *corrupted_texts,
                *(generate_prose(-seed, 50 + seed) for seed in range(200)),
            ],
        ),
        references,
    )
    assert [(row.base_failed, row.kept) for row in evaluated_df.collect()] == [
        (False, False)
    ] * 3 + [(False, True)] * 200


def test_language_without_profile_uses_only_character_distance(spark, references):
    foreign_text = " ".join(
        word for word in generate_prose(1, 3000).split() if len(word) > 4
    )
    for lang, expected_kept in (
        ("en", [False, False]),
        ("xx", [True, False]),
        (None, [True, False]),
    ):
        evaluated_df = evaluate_documents(
            make_documents(spark, [foreign_text, foreign_text.upper()], lang=lang),
            references,
        )
        assert [row.kept for row in evaluated_df.collect()] == expected_kept


def test_evaluates_each_of_seventy_languages_by_its_common_words(spark):
    langs = [f"l{number:02d}" for number in range(70)]
    texts = [
        (lang, to_synthetic_language(n, generate_prose(seed, 300)))
        for n, lang in enumerate(langs)
        for seed in range(7)
    ]
    corpus_df = make_labelled_documents(spark, texts)
    # The word list is synthetic: generated prose with the common words removed.
    good_text = generate_prose(500, 400)
    word_list = " ".join(
        word for word in generate_prose(501, 1000).split() if len(word) > 5
    )
    rows = [
        (lang, to_synthetic_language(n, text))
        for text in (good_text, word_list)
        for n, lang in enumerate(langs)
    ]
    mislabelled = [
        (lang, to_synthetic_language(69, good_text)) for lang in ("l00", "l68")
    ]
    docs_df = make_labelled_documents(
        spark, [*rows, *mislabelled, ("unknown", word_list), ("l69", None)]
    )
    results = sorted(
        evaluate_documents(
            docs_df, profiles := build_language_profiles(corpus_df)
        ).collect()
    )
    assert [row.kept for row in results] == [True] * 70 + [False] * 70 + [
        True,
        True,
        True,
        False,
    ]
    assert [row.nearest_lang for row in results[:70] + results[140:142]] == [
        *langs,
        "l69",
        "l69",
    ]
    assert_rows_equal(
        filter_documents(docs_df, profiles),
        [tuple(row) for row in docs_df.collect() if results[row.doc_id].kept],
    )
    inlined_results = sorted(
        evaluate_documents(
            docs_df, build_language_profiles(corpus_df, max_inlined=70)
        ).collect()
    )
    assert [row.kept for row in results] == [row.kept for row in inlined_results]
    assert [row.asDict() for row in results[:142]] == [
        pytest.approx(row.asDict()) for row in inlined_results[:142]
    ]


def test_common_words_can_have_any_length(spark):
    word_counts = {"because": 30, "long" * 25: 20, "the": 10, "of": 5}
    texts = [
        " ".join([*Counter(word_counts).elements(), *[f"own{letter}"] * 35])
        for letter in ascii_lowercase
    ]
    (profile,) = build_language_profiles(make_documents(spark, texts), common_words=3)
    assert profile.word_shares == pytest.approx(
        {"because": 0.3, "long" * 25: 0.2, "the": 0.1}
    )


def test_duplicate_documents_do_not_skew_profile(spark, references):
    texts = [generate_prose(seed, 300) for seed in range(90)] + [
        "spam eggs ham " * 40
    ] * 500
    (profile,), (baseline_profile,) = (
        build_language_profiles(make_documents(spark, texts, lang=None)),
        references,
    )
    assert "spam" not in profile.word_shares
    assert profile.word_shares["the"] == pytest.approx(
        baseline_profile.word_shares["the"], rel=0.1
    )


def test_missing_lang_column_produces_single_profile(spark, references):
    docs_df = make_documents(
        spark, [generate_prose(seed, 300) for seed in range(90)]
    ).drop("lang")
    (default_profile,), (english_profile,) = (
        build_language_profiles(docs_df),
        references,
    )
    assert default_profile.lang == "" and default_profile.word_shares == pytest.approx(
        english_profile.word_shares, abs=2e-6
    )
    assert evaluate_documents(docs_df, [default_profile]).where("kept").count() == 90


def test_falls_back_to_base_rules_without_profiles(spark):
    assert build_language_profiles(make_documents(spark, [])) == []
    assert evaluate_documents(make_documents(spark, []), []).count() == 0
    evaluated_df = evaluate_documents(
        make_documents(spark, ["short", generate_prose(1, 60)]), []
    )
    assert [row.kept for row in evaluated_df.collect()] == [False, True]


def test_query_runs_in_jvm_and_matches_labels(spark, corpus, corpus_texts):
    evaluated_df = queries.quality_verdicts(spark, corpus)
    assert not any(
        operator in get_executed_plan(evaluated_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    assert_rows_equal(
        evaluated_df.select(*BASE_COLUMNS),
        [(i, *reference_base_counts(text)) for i, text in corpus_texts.items()],
    )
    labelled_pdf = (
        evaluated_df.where("n_words >= 50")
        .toPandas()
        .merge(pq.read_table(f"{corpus}/labels.parquet").to_pandas())
    )
    assert labelled_pdf[labelled_pdf.quality == 1].kept.all()
    assert labelled_pdf[labelled_pdf.quality == 0].kept.mean() < 0.2
