"""Exact substring deduplication using a compacted De Bruijn graph.

Each window of ``k`` words is an edge from the node of its first ``k - 1`` words to the node of its
last ``k - 1``, so a text is a walk. A node is a *junction* if the walks through it do not all use the
same incoming and outgoing edges. No walk merges or branches between two junctions, so that segment
repeats either in full or not at all and is compacted into one path (Minkin, Pham and Medvedev, "TwoPaCo", 2017).
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from poolstay.functions import alias_exprs
from poolstay.llm.batches import (
    TEXT_SQL,
    BatchColumns,
    lengths_to_offsets,
    from_binary_array,
    from_list_array,
    select_keyed_texts,
    map_batches,
    ranges,
    to_binary_array,
    to_list_array,
)
from poolstay.llm.storage import materialize, temporary_tables
from poolstay.llm.words import Words, ngram_hashes, mix64, split_words
from poolstay.operators.joins import lookup_join

_DIGEST_BYTES = 16


def find_repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Find the spans covered by sequences of ``window`` words that occur more than once in the corpus.

    Returns ``doc_id``, ``key`` (see :func:`select_keyed_texts`) and ``spans``, the sorted word ranges
    ``(first, end)``, for documents with at least one span. Ranges may overlap.

    The graph is built only from deduplicated candidate segments that may contain a repeat.
    Nodes use partial aggregation, so a passage shared by most documents does not become a hot key.
    Hashes only generate candidates: a path counts as repeated when the words at two of its source
    positions have the same SHA-256 digest.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    with temporary_tables(docs.sparkSession) as materialize_temp:
        segments = materialize_temp(
            _find_candidate_segments(select_keyed_texts(docs), window)
        )
        walks = segments.groupBy("digest").agg(
            *alias_exprs(copies="count(*)", text="any_value(text)")
        )
        walks = materialize_temp(
            walks.select("*", *alias_exprs(walk="monotonically_increasing_id()"))
        )
        paths = materialize_temp(_compact_paths(walks, window))
        repeated_paths = (
            paths.groupBy("path")
            .agg(*alias_exprs(uses="sum(copies)"))
            .filter("uses > 1")
            .select("path")
        )
        # Consecutive paths share a junction, so the unshared endpoints are the boundaries of the merged spans.
        merged_spans_sql = (
            "zip_with(sort_array(array_except(firsts, lasts)), sort_array(array_except(lasts, firsts)), "
            f"(first, last) -> struct(first AS first, last + {window - 1} AS end))"
        )
        spans_by_walk = (
            lookup_join(paths, repeated_paths, ["path"], "left_semi")
            .groupBy("walk")
            .agg(*alias_exprs(firsts="collect_list(first)", lasts="collect_list(last)"))
            .join(walks.select("walk", "digest"), "walk")
            .select("digest", *alias_exprs(spans=merged_spans_sql))
        )
        segment_spans = lookup_join(
            segments.drop("text"), spans_by_walk, ["digest"]
        ).selectExpr("*", "inline(spans)")
        doc_spans_sql = "sort_array(collect_set(struct(origin + first AS first, origin + end AS end)))"
        return materialize(
            segment_spans.groupBy("doc_id", "key").agg(
                *alias_exprs(spans=doc_spans_sql)
            )
        )


def remove_repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every occurrence of the spans found by :func:`find_repeated_spans`.

    Returns ``document`` (the input row as a struct, regardless of its column names), ``n_words``,
    ``n_removed`` and the remaining ``text``. Each span is removed with its trailing whitespace; all other
    whitespace is preserved. Repeats are detected on the original input, including within one document.

    Produces one row per input row; empty input gives empty output. Null text stays null, text with fewer
    than ``window`` words is unchanged, and long text is not truncated. Duplicate rows and rows with a
    null ID are treated as ordinary documents, so duplicate rows all have their text removed.
    """
    keyed_docs = select_keyed_texts(docs, document="struct(*)").drop("text")
    docs_with_spans = lookup_join(
        keyed_docs, find_repeated_spans(docs, window), ["key", "doc_id"], "left"
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "n_words long, n_removed long, text string"
    )
    result = docs_with_spans.select("document", "document.text", "spans")
    result = result.select(
        "document", remove_spans_udf(expr(TEXT_SQL), "spans").alias("cut")
    )
    return result.select(
        "document",
        "cut.n_words",
        "cut.n_removed",
        *alias_exprs(text="coalesce(cut.text, document.text)"),
    )


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the text segments whose windows have a minimizer that occurs more than once.

    Identical windows have identical minimizers, so no repeat is missed, and only about one row per
    fifteen words is shuffled (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
    """
    schema = "doc_id long, key long, minimizer long, first int, end int, uses int"
    runs = map_batches(texts, partial(_find_minimizer_runs, window), schema)
    repeated_minimizers = (
        runs.groupBy("minimizer")
        .agg(*alias_exprs(uses="sum(uses)"))
        .filter("uses > 1")
        .select("minimizer")
    )
    spans = (
        lookup_join(runs.drop("uses"), repeated_minimizers, ["minimizer"], "left_semi")
        .repartition("key")
        .groupBy("key", "doc_id")
        .agg(*alias_exprs(spans="sort_array(collect_set(struct(first, end)))"))
    )
    schema = "doc_id long, key long, origin int, digest binary, text string"
    return map_batches(
        lookup_join(texts, spans, ["key", "doc_id"]), _extract_segments, schema
    )


def _compact_paths(walks: DataFrame, window: int) -> DataFrame:
    """Split each ``walk`` at its junctions, returning each ``path`` digest and its ``first`` and ``last`` node positions."""
    schema = "walk long, position int, node long, passage long"
    visits = map_batches(
        walks.select("walk", "text"), partial(_extract_node_visits, window), schema
    )
    nodes = visits.groupBy("node").agg(
        *alias_exprs(branches="min(passage) != max(passage)")
    )
    junction_positions = (
        lookup_join(
            visits.drop("passage"),
            nodes.filter("branches").select("node"),
            ["node"],
            "left_semi",
        )
        .repartition("walk")
        .groupBy("walk")
        .agg(*alias_exprs(cuts="collect_list(position)"))
    )
    walks_with_junctions = walks.drop("digest").join(junction_positions, "walk", "left")
    schema = "walk long, copies long, first int, last int, path binary"
    return map_batches(walks_with_junctions, partial(_extract_paths, window), schema)


def _find_minimizer_runs(window: int, batch: pa.RecordBatch) -> BatchColumns:
    """Find runs of consecutive windows that share a minimizer (their smallest n-gram hash)."""
    words = split_words(batch["text"])
    ngram_size = max(1, window // 4)
    gram_hashes = ngram_hashes(words.hashes(), ngram_size)
    rolling_min = gram_hashes
    covered_words = ngram_size
    while covered_words < window:
        step = min(covered_words - ngram_size + 1, window - covered_words)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered_words = covered_words + step
    _, starts = words.windows(window)
    minimizers = rolling_min[starts]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (minimizers[1:] != minimizers[:-1]) | (np.diff(starts) > 1)
    firsts = starts[is_boundary[:-1]]
    lasts = starts[is_boundary[1:]]
    # If the minimum is unchanged after its n-gram slides out of the window, the minimizer repeats within the run.
    repeat_positions = starts[(gram_hashes[starts] == minimizers) > is_boundary[1:]]
    doc_indices = words.text_of(firsts)
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "key": batch["key"].take(doc_indices),
        "minimizer": minimizers[is_boundary[:-1]].view(np.int64),
        "first": firsts - words.bounds[doc_indices],
        "end": lasts + window - words.bounds[doc_indices],
        "uses": 1
        + np.searchsorted(repeat_positions, lasts)
        - np.searchsorted(repeat_positions, firsts),
    }


def _extract_segments(batch: pa.RecordBatch) -> BatchColumns:
    words = split_words(batch["text"])
    doc_indices, firsts, ends = _merge_spans(words, batch["spans"])
    texts = pc.binary_join(
        to_list_array(
            lengths_to_offsets(ends - firsts),
            words.strings(ranges(firsts, ends - firsts)),
        ),
        b" ",
    )
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "key": batch["key"].take(doc_indices),
        "origin": firsts - words.bounds[doc_indices],
        "digest": [sha256(text).digest()[:_DIGEST_BYTES] for text in texts.to_pylist()],
        "text": texts,
    }


def _extract_node_visits(window: int, batch: pa.RecordBatch) -> BatchColumns:
    """Emit one row per node visit, with a hash of the preceding and following words in the walk."""
    words = split_words(batch["text"])
    hashes = words.hashes()
    offsets, starts = words.windows(window - 1)
    prev_hashes = hashes[starts - 1]
    next_hashes = hashes.take(starts + window - 1, mode="clip")
    prev_hashes[offsets[:-1]], next_hashes[offsets[1:] - 1] = 0, 0
    walk_indices = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
    return {
        "walk": batch["walk"].take(walk_indices),
        "position": starts - words.bounds[walk_indices],
        "node": ngram_hashes(hashes, window - 1)[starts].view(np.int64),
        "passage": (mix64(prev_hashes) + next_hashes).view(np.int64),
    }


def _extract_paths(window: int, batch: pa.RecordBatch) -> BatchColumns:
    words = split_words(batch["text"])
    offsets, junction_positions = from_list_array(batch["cuts"])
    junctions = (
        np.repeat(words.bounds[:-1], np.diff(offsets)) + junction_positions.to_numpy()
    )
    endpoints = np.unique(
        np.concatenate([words.bounds[:-1], junctions, words.bounds[1:] - window + 1])
    )
    walk_indices = words.text_of(endpoints)
    same_walk = walk_indices[:-1] == walk_indices[1:]
    walk_indices = walk_indices[:-1][same_walk]
    firsts = endpoints[:-1][same_walk]
    lasts = endpoints[1:][same_walk]
    data = words.data.tobytes()
    byte_ranges = zip(
        words.starts[firsts].tolist(), words.ends[lasts + window - 2].tolist()
    )
    return {
        "walk": batch["walk"].take(walk_indices),
        "copies": batch["copies"].take(walk_indices),
        "first": firsts - words.bounds[walk_indices],
        "last": lasts - words.bounds[walk_indices],
        "path": [
            sha256(data[start:end]).digest()[:_DIGEST_BYTES]
            for start, end in byte_ranges
        ],
    }


def _merge_spans(
    words: Words, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlaps in each text's sorted spans, returning text indices and batch-level start and end word indices."""
    offsets, flat_spans = from_list_array(spans)
    word_offsets = np.repeat(words.bounds[:-1], np.diff(offsets))
    firsts = word_offsets + flat_spans.field("first").to_numpy()
    ends = np.maximum.accumulate(word_offsets + flat_spans.field("end").to_numpy())
    is_boundary = np.ones(len(firsts) + 1, bool)
    is_boundary[1:-1] = firsts[1:] >= ends[:-1]
    return (
        words.text_of(firsts[is_boundary[:-1]]),
        firsts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text's total and removed word counts and its remaining text (null if nothing was removed)."""
    words = split_words(texts)
    doc_indices, firsts, ends = _merge_spans(words, spans)
    text_offsets, _ = from_binary_array(texts)
    byte_starts = words.starts[firsts]
    byte_ends = np.where(
        ends < words.bounds[doc_indices + 1],
        words.starts.take(ends, mode="clip"),
        text_offsets[doc_indices + 1],
    )
    removed_bytes, removed_words = np.zeros((2, len(texts)), np.int64)
    np.add.at(removed_bytes, doc_indices, byte_ends - byte_starts)
    np.add.at(removed_words, doc_indices, ends - firsts)
    remaining = to_binary_array(
        text_offsets - lengths_to_offsets(removed_bytes),
        np.delete(words.data, ranges(byte_starts, byte_ends - byte_starts)),
    )
    changed_texts = pc.if_else(removed_words > 0, remaining.cast(pa.string()), None)
    return pa.StructArray.from_arrays(
        [words.counts, removed_words, changed_texts], ["n_words", "n_removed", "text"]
    )
