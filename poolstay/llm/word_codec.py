"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a table of subword pieces.

Intended for tokenizers that discard whitespace and mark word endings, so that a text's token IDs
are the concatenated token IDs of its words.
"""

from __future__ import annotations

import json
import os
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from poolstay.functions import alias_exprs
from poolstay.llm.batches import (
    BatchColumns,
    BatchFunction,
    lengths_to_offsets,
    broadcast,
    from_list_array,
    select_keyed_texts,
    map_batches,
    select_texts,
    to_list_array,
)
from poolstay.llm.storage import materialize, temporary_tables
from poolstay.llm.vocabulary import WORD_BPE, read_tokenizer
from poolstay.llm.words import WORDS_SQL, Words, split_words
from poolstay.operators.joins import lookup_join

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"
_RARE_WORD_INDEX = -1
_WORDS_PER_CALL = 4096
# Bucket words by log2 frequency, four levels per doubling. Long words get the lowest level regardless of frequency.
_FREQUENCY_LEVEL_SQL = "if(octet_length(word) <= 32, cast(4 * log2(uses) AS int), -1)"


def build_word_table(docs: DataFrame, tokenizer: str = WORD_BPE) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its frequency (``uses``) and token ``ids``."""
    # Workers reuse a broadcast across tasks. Each new tokenizer copy would leak megabytes of cache.
    encoder = broadcast(docs.sparkSession, _load(tokenizer))

    def encode_batch(batch: pa.RecordBatch) -> BatchColumns:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Each task has only one core.
        ids = []
        for start in range(0, batch.num_rows, _WORDS_PER_CALL):
            words = (
                batch["word"]
                .slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = encoder.value.encode_batch_fast(words, add_special_tokens=False)
            ids.append(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return {
            "word": batch["word"],
            "uses": batch["uses"],
            "ids": pa.concat_arrays(ids),
        }

    words = select_texts(docs).select(*alias_exprs(word=f"explode({WORDS_SQL})"))
    word_counts = words.groupBy("word").agg(*alias_exprs(uses="count(*)"))
    return map_batches(
        word_counts, encode_batch, "word string, uses long, ids array<int>"
    )


def encode_documents(
    docs: DataFrame, tokenizer: str = WORD_BPE, broadcast_words: int = 1 << 20
) -> DataFrame:
    """Encode each distinct word once and join its token IDs back by position, returning ``(doc_id, ids)``.

    The join is split by frequency. Up to ``broadcast_words`` of the most frequent words, each at most 32
    bytes, use a map-side broadcast join, which covers the would-be hot keys. The remaining words use a
    shuffle join and are merged back by position. The resulting IDs do not depend on the split.

    Produces one row per input row, including duplicates and null IDs; empty input gives empty output.
    Null or blank text has no token IDs, and long text is not truncated. No special tokens are added.
    """
    return map_batches(
        *_prepare_encoding(docs, tokenizer, broadcast_words), _ENCODED_SCHEMA
    )


def decode_documents(encoded: DataFrame, tokenizer: str = WORD_BPE) -> DataFrame:
    """Look up the vocabulary pieces for ``ids`` and concatenate them, returning ``(doc_id, ids, text)``.

    The piece table is only as large as the vocabulary, so it is broadcast to avoid a shuffle. As in
    the ``tokenizers`` library without a decoder, pieces are space-separated, special tokens are kept,
    and null or out-of-vocabulary IDs are skipped. A null or empty list decodes to an empty string.
    """
    token_ids = encoded.select(
        *alias_exprs(doc_id="cast(doc_id AS bigint)", ids="cast(ids AS array<int>)")
    )
    return map_batches(
        token_ids,
        partial(_decode_batch, _broadcast_piece_table(encoded.sparkSession, tokenizer)),
        _DECODED_SCHEMA,
    )


def round_trip(
    docs: DataFrame, tokenizer: str = WORD_BPE, broadcast_words: int = 1 << 20
) -> DataFrame:
    """Encode as in :func:`encode_documents` and decode in the same Python worker, which halves worker memory usage."""
    pieces = _broadcast_piece_table(docs.sparkSession, tokenizer)
    indexed_docs, concat_ids = _prepare_encoding(docs, tokenizer, broadcast_words)
    return map_batches(
        indexed_docs,
        lambda batch: _decode_batch(pieces, concat_ids(batch)),
        _DECODED_SCHEMA,
    )


def _prepare_encoding(
    docs: DataFrame, tokenizer: str, broadcast_words: int
) -> tuple[DataFrame, BatchFunction]:
    """Return each document's word indices and rare-word token IDs, plus the batch function that assembles all its IDs."""
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    with temporary_tables(spark) as materialize_temp:
        word_table = materialize_temp(
            build_word_table(docs, tokenizer).select(
                "word", "ids", *alias_exprs(level=_FREQUENCY_LEVEL_SQL)
            )
        )
        is_frequent = _frequent_word_predicate(word_table, broadcast_words)
        frequent = broadcast(
            spark, _FrequentWords(word_table.where(is_frequent).toArrow())
        )
        rare_words = map_batches(
            texts,
            partial(_extract_rare_words, frequent),
            "doc_id long, key long, position int, word string",
        )
        encoded_rare_words = rare_words.join(
            word_table.where(f"NOT ({is_frequent})"), "word"
        ).select("doc_id", "key", "position", "ids")
        rare_ids_by_doc = materialize(
            encoded_rare_words.repartition("key")
            .groupBy("key", "doc_id")
            .agg(
                *alias_exprs(
                    rare_ids="sort_array(collect_set(struct(position, ids))).ids"
                )
            )
        )
    # Dictionary-encode the documents: frequent-word indices are much smaller to shuffle than raw text.
    indexed_docs = map_batches(
        texts,
        partial(_index_words, frequent),
        "doc_id long, key long, numbers array<int>",
    )
    # Use a sort-merge join. A broadcast join would run both Python steps in one task: two workers, each holding all frequent words.
    joined = lookup_join(
        indexed_docs, rare_ids_by_doc.hint("merge"), ["key", "doc_id"], "left"
    ).drop("key")
    return joined, partial(_concat_token_ids, frequent)


def _broadcast_piece_table(spark: SparkSession, tokenizer: str) -> Broadcast:
    """Broadcast an array of pieces indexed by token ID, with a trailing null for out-of-range IDs."""
    tokenizer_json = read_tokenizer(tokenizer)
    if json.loads(tokenizer_json)["decoder"] is not None:
        raise ValueError("the tokenizer must have no decoder of its own")
    id_to_piece = {
        token_id: piece
        for piece, token_id in Tokenizer.from_str(tokenizer_json).get_vocab().items()
    }
    return broadcast(
        spark, pa.array(map(id_to_piece.get, range(max(id_to_piece) + 2)), pa.string())
    )


def _load(tokenizer: str) -> Tokenizer:
    encoder = Tokenizer.from_str(read_tokenizer(tokenizer))
    encoder.no_truncation()
    encoder.no_padding()
    combined, first, second = encoder.encode_batch(
        [" one \t\n\v\f\r two ", "one", "two"], add_special_tokens=False
    )
    if combined.ids != first.ids + second.ids:
        raise ValueError(
            "the tokenizer must encode words without regard to the white space around them"
        )
    return encoder


def _frequent_word_predicate(word_table: DataFrame, word_budget: int) -> str:
    """Return a SQL predicate selecting the highest frequency levels that total at most ``word_budget`` words."""
    for level, count in sorted(
        word_table.where("level >= 0").groupBy("level").count().collect(), reverse=True
    ):
        word_budget -= count
        if word_budget < 0:
            return f"level > {level}"
    return "level >= 0"


class _FrequentWords:
    """Build side of a hash join on words, indexed in descending order of frequency level."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("level", "descending")])
        self.words = table["word"].combine_chunks().cast(pa.binary())
        self.ids = table["ids"].combine_chunks()

    @cached_property
    def _index(self) -> tuple[pd.Index, np.ndarray]:
        hashes = pd.Index(split_words(self.words).hashes())
        return hashes.drop_duplicates(), np.flatnonzero(~hashes.duplicated())

    def numbers_of(self, words: Words) -> np.ndarray:
        """Return each word's index, or ``_RARE_WORD_INDEX`` if absent. Hash collisions are resolved by comparing bytes."""
        hashes, first_with_hash = self._index
        indices = hashes.get_indexer(words.hashes())
        hits = np.flatnonzero(indices != _RARE_WORD_INDEX)
        indices[hits] = first_with_hash[indices[hits]]
        probe_words = words.strings(hits)
        for collision in pc.indices_nonzero(
            pc.not_equal(probe_words, self.words.take(indices[hits]))
        ).to_pylist():
            indices[hits[collision]] = self.words.index(probe_words[collision]).as_py()
        return indices


def _extract_rare_words(frequent: Broadcast, batch: pa.RecordBatch) -> BatchColumns:
    words = split_words(batch["text"])
    rare_positions = np.flatnonzero(
        frequent.value.numbers_of(words) == _RARE_WORD_INDEX
    )
    doc_indices = words.text_of(rare_positions)
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "key": batch["key"].take(doc_indices),
        "position": rare_positions - words.bounds[doc_indices],
        "word": words.strings(rare_positions),
    }


def _index_words(frequent: Broadcast, batch: pa.RecordBatch) -> BatchColumns:
    words = split_words(batch["text"])
    word_indices = frequent.value.numbers_of(words).astype(np.int32)
    return {
        "doc_id": batch["doc_id"],
        "key": batch["key"],
        "numbers": to_list_array(words.bounds, word_indices),
    }


def _concat_token_ids(frequent: Broadcast, batch: pa.RecordBatch) -> BatchColumns:
    word_offsets, word_indices = from_list_array(batch["numbers"])
    is_rare = word_indices.to_numpy() == _RARE_WORD_INDEX
    frequent_ids = frequent.value.ids.take(word_indices.filter(~is_rare))
    rare_ids = batch["rare_ids"].flatten()
    lengths = _interleave(
        is_rare, rare_ids.value_lengths(), frequent_ids.value_lengths()
    )
    ids = _interleave(
        np.repeat(is_rare, lengths), rare_ids.flatten(), frequent_ids.flatten()
    )
    return {
        "doc_id": batch["doc_id"],
        "ids": to_list_array(lengths_to_offsets(lengths)[word_offsets], ids),
    }


def _interleave(is_rare: np.ndarray, rare: pa.Array, frequent: pa.Array) -> np.ndarray:
    values = np.empty(len(is_rare), np.int32)
    values[is_rare], values[~is_rare] = rare.to_numpy(), frequent.to_numpy()
    return values


def _decode_batch(pieces: Broadcast, batch: BatchColumns) -> BatchColumns:
    offsets, ids = from_list_array(batch["ids"])
    null_index = len(pieces.value) - 1
    tokens = pieces.value.take(
        np.minimum(ids.fill_null(null_index).to_numpy().view(np.uint32), null_index)
    )
    if tokens.null_count:
        offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
        tokens = tokens.drop_null()
    return {
        "doc_id": batch["doc_id"],
        "ids": batch["ids"],
        "text": pc.binary_join(to_list_array(offsets, tokens), " "),
    }
