import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from poolstay.llm import queries
from poolstay.llm.quality_classifier import (
    TrainingConfig,
    score_documents,
    train_classifier,
)
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    generate_prose,
    make_df_with_conflicting_columns,
)

FAST_TRAINING_CONFIG = TrainingConfig(examples_per_shard=20, min_updates=100, passes=2)


def make_labels(spark, pairs):
    ids, values = zip(*pairs) if pairs else ((), ())
    return make_df_with_conflicting_columns(
        spark, doc_id=pa.array(ids, pa.int64()), label=pa.array(values, pa.int32())
    )


def test_classifies_held_out_documents_correctly(spark, sample):
    true_labels = (
        pq.read_table(f"{sample}/labels.parquet")
        .to_pandas()
        .set_index("doc_id")
        .quality
    )
    rows = queries.quality_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_model_is_invariant_to_partitioning_duplicates_and_invalid_labels(spark):
    # Each low-quality text is synthetic: a single repeated word.
    texts = [
        generate_prose(seed, 80) if seed % 2 else f"junk{seed} " * 80
        for seed in range(64)
    ]
    docs_df = make_documents(spark, texts)
    valid_labels = [(i, i % 2) for i in range(60)]
    model = train_classifier(
        docs_df, make_labels(spark, valid_labels), FAST_TRAINING_CONFIG
    )
    invalid_labels = [(60, None), (61, 7), (62, 0), (62, 1), (None, 1), (999, 0)]
    retrained_model = train_classifier(
        docs_df.union(docs_df).repartition(5),
        make_labels(spark, valid_labels * 2 + invalid_labels),
        FAST_TRAINING_CONFIG,
    )
    assert np.array_equal(model.weights, retrained_model.weights)
    assert np.count_nonzero(model.weights) < len(model.weights) / 10
    good_score, bad_score = model.scores(
        pa.array([generate_prose(99, 80), "unseen9 " * 80])
    )
    assert good_score > 0.7 > bad_score

    texts, ids = make_edge_case_rows()
    scored_rows = score_documents(
        make_documents(spark, texts, ids), model, 0.7
    ).collect()
    assert [row.doc_id for row in scored_rows] == ids
    assert [row.score for row in scored_rows] == [
        model.scores(pa.array([text or ""]))[0] for text in texts
    ]


def test_empty_training_set_scores_one_half(spark):
    model = train_classifier(
        make_documents(spark, []), make_labels(spark, []), FAST_TRAINING_CONFIG
    )
    assert score_documents(make_documents(spark, []), model, 0.5).count() == 0
    assert score_documents(make_documents(spark, ["a"]), model, 0.5).collect() == [
        (0, 0.5, 1)
    ]
