"""Pack documents into fixed-capacity training sequences.

Chunks of equal length are interchangeable, so bin packing is planned on the length histogram, which
has at most ``capacity`` rows. Each chunk is then assigned a position from its rank among the chunks
of the same length. The result is equivalent to packing the whole corpus at once, regardless of partitioning.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolstay.functions import alias_exprs
from poolstay.llm.batches import (
    BatchColumns,
    lengths_to_offsets,
    broadcast,
    map_batches,
    ranges,
    select_texts,
    to_binary_array,
)
from poolstay.llm.byte_bpe import ByteBpe
from poolstay.llm.storage import materialize
from poolstay.llm.vocabulary import BYTE_BPE, read_tokenizer

_MAX_BROADCAST_RUNS = 1 << 18


class PackingRun(NamedTuple):
    """A rank range of equal-length chunks, assigned to consecutive sequences ``per_sequence`` at a time."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    count: int


def chunk_documents(
    docs: DataFrame, capacity: int, end_id: int, tokenizer: str = BYTE_BPE
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split it into chunks of ``capacity`` tokens; only the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32 bytes, the format trainers memory-map).

    A null or empty text yields only the end token, and long texts are not truncated. Duplicate rows and
    rows with a null id are treated as ordinary documents. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_bc = broadcast(docs.sparkSession, ByteBpe(read_tokenizer(tokenizer)))

    def chunk_batch(batch: pa.RecordBatch) -> BatchColumns:
        encoded = tokenizer_bc.value.encode(batch["text"].to_pylist())
        token_counts = np.array([len(ids) + 1 for ids in encoded])
        ids = np.concatenate(
            [part for ids in encoded for part in (ids, [end_id])],
            dtype="<u4",
            casting="unsafe",
        )
        n_chunks = -(-token_counts // capacity)
        doc_idx = np.repeat(np.arange(len(token_counts)), n_chunks)
        chunk_idx = ranges(np.zeros_like(token_counts), n_chunks)
        ends = token_counts[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity
        lengths = np.minimum(ends, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": chunk_idx,
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(lengths_to_offsets(lengths) * ids.itemsize, ids),
        }

    return map_batches(
        select_texts(docs),
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, replacing any columns with those names.

    ``chunks`` must have ``doc_id``, ``piece`` and ``length``; other columns are passed through. Sequences
    are numbered from 0 and filled contiguously. Equal-length chunks are ordered by a hash of the id, and
    duplicate rows each get their own position. Raises if a length is null or outside 1 to ``capacity``.
    """
    spark = chunks.sparkSession
    n_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Salt the ranking window to avoid skew: no single task has to sort all chunks of a common length.
    salt_sql = f"pmod(xxhash64(doc_id, piece, spark_partition_id()), {n_salts})"
    salted = materialize(
        chunks.drop("sequence_id", "offset").select(
            "length", *alias_exprs(lane=salt_sql, given="struct(*)")
        )
    )
    counts = salted.groupBy("length", "lane").count()
    runs = plan_packing(dict(counts.groupBy("length").sum("count").collect()), capacity)
    plan = spark.createDataFrame(
        pa.table(
            list(np.array(runs, np.int64).reshape(-1, len(PackingRun._fields)).T),
            PackingRun._fields,
        )
    )

    rank_offset_sql = "sum(count) OVER (PARTITION BY length ORDER BY lane) - count"
    rank_sql = "earlier - 1 + row_number() OVER (PARTITION BY length, lane ORDER BY given.doc_id, given.piece)"
    with_offsets = salted.join(
        counts.select("length", "lane", *alias_exprs(earlier=rank_offset_sql)),
        ["length", "lane"],
    )
    assigned = (
        with_offsets.select("length", "given", *alias_exprs(rank=rank_sql))
        .join(F.broadcast(plan) if len(runs) <= _MAX_BROADCAST_RUNS else plan, "length")
        .filter("rank >= first_rank AND rank < first_rank + n_pieces")
    )
    return assigned.select(
        "given.*",
        *alias_exprs(
            sequence_id="first_sequence + (rank - first_rank) DIV per_sequence",
            offset="first_offset + (rank - first_rank) % per_sequence * length",
        ),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into rows of ``sequence_id``, ``ids``, and the chunks' ``doc_ids`` and ``offsets``."""
    grouped = packed_chunks.groupBy("sequence_id").agg(
        *alias_exprs(parts="sort_array(collect_list(struct(offset, doc_id, ids)))")
    )
    ids_sql = "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more))"
    return grouped.select(
        "sequence_id",
        *alias_exprs(ids=ids_sql, doc_ids="parts.doc_id", offsets="parts.offset"),
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingRun]:
    """Compute a bin-packing plan for ``histogram[length]`` chunks of each length.

    At most two chunks longer than a third of the capacity fit in one sequence. In descending order of
    length, each opens a sequence and is paired with the longest other one that fits. Smaller chunks are then
    packed best-fit decreasing: each goes into the smallest gap that holds it, or else into a new sequence.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    remaining, runs, n_sequences = dict(histogram), [], 0
    open_groups: list[_SequenceGroup] = []

    def allocate_sequences(count: int) -> _SequenceGroup:
        nonlocal n_sequences
        n_sequences += count
        return _SequenceGroup(capacity, n_sequences - count, count)

    def assign_chunks(
        length: int, per_sequence: int, group: _SequenceGroup
    ) -> _SequenceGroup:
        n_chunks = per_sequence * group.count
        runs.append(
            PackingRun(
                length,
                histogram[length] - remaining[length],
                n_chunks,
                group.first,
                per_sequence,
                capacity - group.gap,
            )
        )
        remaining[length] -= n_chunks
        return group._replace(gap=group.gap - per_sequence * length)

    lengths = sorted(histogram, reverse=True)
    large_lengths = [length for length in lengths if 3 * length > capacity]
    for length in large_lengths:
        for pair_length in (
            other for other in large_lengths if other <= min(length, capacity - length)
        ):
            if n_pairs := (
                remaining[length] // 2
                if pair_length == length
                else min(remaining[length], remaining[pair_length])
            ):
                insort(
                    open_groups,
                    assign_chunks(
                        pair_length,
                        1,
                        assign_chunks(length, 1, allocate_sequences(n_pairs)),
                    ),
                )
        if remaining[length]:
            insort(
                open_groups,
                assign_chunks(length, 1, allocate_sequences(remaining[length])),
            )

    for length in lengths[len(large_lengths) :]:
        while remaining[length]:
            best_fit_idx = bisect_left(open_groups, (length,))
            if best_fit_idx < len(open_groups):
                target = open_groups.pop(best_fit_idx)
            else:
                target = allocate_sequences(
                    max(1, remaining[length] // (capacity // length))
                )
            # A sequence that just received a chunk remains the best fit until no more chunks of this length fit.
            per_sequence = min(target.gap // length, remaining[length])
            n_used = min(target.count, remaining[length] // per_sequence)
            insort(
                open_groups,
                assign_chunks(length, per_sequence, target._replace(count=n_used)),
            )
            if n_used < target.count:
                insort(
                    open_groups,
                    _SequenceGroup(
                        target.gap, target.first + n_used, target.count - n_used
                    ),
                )
    return runs
