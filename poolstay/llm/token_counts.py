"""Exact token counts for every prefix of a text, with SQL helpers for token budget lookups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from poolstay.llm.batches import BatchColumns, broadcast, map_batches, select_texts
from poolstay.llm.byte_bpe import ByteBpe
from poolstay.llm.vocabulary import BYTE_BPE, read_tokenizer


def count_tokens(
    docs: DataFrame, limit: int, tokenizer: str = BYTE_BPE, keep_table: bool = False
) -> DataFrame:
    """Count the tokens in each text and all of its prefixes, in one pass and without a shuffle.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``, and the length of the longest prefix that
    encodes to at most ``limit`` tokens as ``fit_chars`` and ``fit_tokens``. A longer prefix can have
    fewer tokens, so this prefix may extend beyond the first ``limit`` tokens of the full text.

    ``keep_table`` adds ``prefix_tokens``, where element ``n`` is the token count of the first ``n``
    characters. Persist it to query other lengths or budgets with :func:`tokens_in_prefix` and
    :func:`longest_prefix` without tokenizing again.

    Produces one row per input row, including duplicates and null IDs; empty input gives empty output.
    Null or empty text has zero tokens, long text is not truncated, and a special token counts as one token.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    bpe_broadcast = broadcast(docs.sparkSession, ByteBpe(read_tokenizer(tokenizer)))

    def count_batch(batch: pa.RecordBatch) -> BatchColumns:
        prefix_counts = bpe_broadcast.value.prefix_counts(batch["text"].to_pylist())
        prefix_lengths = [
            len(counts) - 1 - np.argmax((counts <= limit)[::-1])
            for counts in prefix_counts
        ]
        totals = np.array([counts[-1] for counts in prefix_counts], np.int64)
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]),
            "n_tokens": totals,
            "over_limit": totals > limit,
            "fit_chars": prefix_lengths,
            "fit_tokens": [
                counts[length] for counts, length in zip(prefix_counts, prefix_lengths)
            ],
            "prefix_tokens": prefix_counts,
        }

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long, fit_tokens long"
    return map_batches(
        select_texts(docs),
        count_batch,
        f"{schema}, prefix_tokens array<int>" if keep_table else schema,
    )


def tokens_in_prefix(n_chars: str, counts_col: str = "prefix_tokens") -> str:
    """Return SQL for the token count of a text truncated to ``n_chars`` characters."""
    return f"{counts_col}[cast(greatest(0, least({n_chars}, size({counts_col}) - 1)) AS int)]"


def longest_prefix(budget: str, counts_col: str = "prefix_tokens") -> str:
    """Return SQL for the character length of the longest prefix within ``budget`` tokens (null for a negative budget)."""
    return f"array_max(transform({counts_col}, (_tokens, _chars) -> if(_tokens <= {budget}, _chars, NULL)))"
