import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from poolstay.llm import queries
from poolstay.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_packing,
)
from tests.llm.support import make_documents, make_edge_case_rows, assert_rows_equal


def reference_packing_loads(lengths, capacity):
    """Return the sorted sequence loads from running the bin-packing algorithm one chunk at a time."""
    large = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large:
        loads.append(large.pop())
        if best_fit_length := max(
            (other for other in large if loads[-1] + other <= capacity), default=0
        ):
            large.remove(best_fit_length)
            loads[-1] += best_fit_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit_load := max(
            (load for load in loads if load + length <= capacity), default=0
        ):
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def get_contiguous_loads(placements):
    """Return the sorted sequence loads for (sequence, offset, length) placements, asserting there are no gaps."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


def split_into_chunks(tokenizer, text, capacity):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
        start = max(0, end - capacity)
        yield chunk_index, start, end - start, np.array(ids[start:end], "<u4").tobytes()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_histogram_plan_matches_reference_packing(lengths):
    ranks, placements = [], []
    for run in plan_packing(Counter(lengths), 24):
        for index in range(run.n_pieces):
            sequence, slot = divmod(index, run.per_sequence)
            ranks.append((run.length, run.first_rank + index))
            placements.append(
                (
                    run.first_sequence + sequence,
                    run.first_offset + slot * run.length,
                    run.length,
                )
            )
    assert sorted(ranks) == sorted(
        (length, rank) for length, n in Counter(lengths).items() for rank in range(n)
    )
    assert get_contiguous_loads(placements) == reference_packing_loads(lengths, 24)


def test_edge_case_rows_preserve_all_tokens(spark, byte_tokenizer):
    texts, ids = make_edge_case_rows()
    chunks_df = chunk_documents(make_documents(spark, texts, ids), 64, 2)
    packed_df = pack_chunks(chunks_df.selectExpr("*", "0 AS lane", "0 AS offset"), 64)
    rows = packed_df.collect()
    expected = [
        (i, *chunk)
        for i, text in zip(ids, texts)
        for chunk in split_into_chunks(byte_tokenizer, text, 64)
    ]
    assert Counter(row[:5] for row in rows) == Counter(expected)
    loads = get_contiguous_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads == reference_packing_loads([row.length for row in rows], 64)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in rows
    )


def test_empty_input_returns_no_chunks(spark):
    assert pack_chunks(chunk_documents(make_documents(spark, []), 8, 2), 8).count() == 0


def test_rejects_chunk_larger_than_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_packing({9: 1}, 8)


def test_query_packs_corpus_with_high_utilization(
    spark, corpus, corpus_texts, byte_tokenizer
):
    packed_df = queries.packed_pieces(spark, corpus)
    expected = [
        (i, chunk_index, start, length, zlib.crc32(ids))
        for i, text in corpus_texts.items()
        for chunk_index, start, length, ids in split_into_chunks(
            byte_tokenizer, text, 1024
        )
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    loads = get_contiguous_loads(
        packed_df.select("sequence_id", "offset", "length").collect()
    )
    assert max(loads) <= 1024 and sum(loads) > 0.95 * 1024 * len(loads)
