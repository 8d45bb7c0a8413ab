import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from poolstay.llm.storage import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents,
    make_near_duplicate,
    make_edge_case_rows,
    generate_prose,
    assert_rows_equal,
    words_of,
)
from tests.llm.test_jaccard_join import brute_force_jaccard_join
from tests.llm.test_packing import get_contiguous_loads
from tests.llm.test_quality_rules import reference_base_counts
from tests.llm.test_substring_dedup import reference_substring_dedup


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, corpus, name, stage):
    texts, ids = make_edge_case_rows()
    docs_df = make_documents(spark, texts, ids, lang=None)
    result_df = materialize(stage(spark, docs_df, corpus))
    assert stage(spark, make_documents(spark, []), corpus).count() == 0
    if name == "packing":
        assert result_df.filter("piece = 0").count() == len(texts)
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert all(
            tuple(row) == CONFLICTING_COLUMNS
            for row in result_df.select(*CONFLICTING_COLUMNS).collect()
        )
        expected_counts = {
            "quality_rules": 1,
            "near_duplicates": len(texts) - 1,
            "repeated_passages": len(texts),
        }
        assert name not in expected_counts or result_df.count() == expected_counts[name]


def test_keeps_one_document_per_cluster_then_removes_repeated_passages(spark, corpus):
    passage = generate_prose(0, 60)
    body = generate_prose(1, 200)
    other_body = generate_prose(2, 200)
    texts = [
        f"{body} {passage}",
        f"{body} {passage}",
        f"{make_near_duplicate(body, 0, 2)} {passage}",
        f"{passage}\n{other_body}",
    ]
    docs_df = make_documents(spark, texts, [7, 5, 6, 8]).selectExpr(
        "*", "cast(length(text) AS bigint) AS n_chars"
    )
    deduplicated_df = materialize(
        corpus_pipeline.near_duplicates(spark, docs_df, corpus)
    )
    cleaned_df = corpus_pipeline.repeated_passages(spark, deduplicated_df, corpus)
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "n_chars"),
        [(5, f"{body} ", len(body) + 1), (8, other_body, len(other_body))],
    )


def test_packed_tokens_decode_to_filtered_deduplicated_text(
    spark, corpus, corpus_texts, byte_tokenizer
):
    chunks = sorted(corpus_pipeline.run(spark, corpus).collect())
    assert (
        max(
            get_contiguous_loads(
                (chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks
            )
        )
        <= 1024
    )
    tokens_by_doc = {}
    for chunk in chunks:
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            memoryview(chunk.ids).cast("I")
        )
    texts = [corpus_texts[doc_id] for doc_id in tokens_by_doc]
    assert not any(reference_base_counts(text)[-1] for text in texts)
    assert all(
        doc_id == cluster_id
        for doc_id, _, cluster_id in brute_force_jaccard_join(
            texts, list(tokens_by_doc)
        )
    )
    for ids, (_, _, kept_words) in zip(
        tokens_by_doc.values(), reference_substring_dedup(texts, 35)
    ):
        assert ids[-1] == 2 and words_of(byte_tokenizer.decode(ids[:-1])) == kept_words

    cluster_by_doc = {
        doc_id: cluster_id
        for doc_id, _, cluster_id in brute_force_jaccard_join(
            corpus_texts.values(), list(corpus_texts)
        )
    }
    for label in pq.read_table(f"{corpus}/labels.parquet").to_pylist():
        doc_id = label["doc_id"]
        if not label["quality"]:
            assert doc_id not in tokens_by_doc
        elif not reference_base_counts(corpus_texts[doc_id])[-1]:
            assert cluster_by_doc[doc_id] in map(cluster_by_doc.get, tokens_by_doc)
