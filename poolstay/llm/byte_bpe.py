"""Byte-level BPE encoding using dynamic programming over prefixes.

Removing the last token from the encoding of a byte string gives the encoding of a shorter prefix.
A single left-to-right pass that records the last token of every prefix therefore yields the token
count of every prefix, and backtracking from the end recovers the tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from poolstay.llm.batches import (
    lengths_to_offsets,
    from_binary_array,
    ranges,
    to_binary_array,
)

_UNSEEN, _LETTER, _NUMBER, _OTHER, _BLANK = range(5)
# Contraction suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Up to this length, processing is vectorized across all chunks in a batch, one byte position per step.
_MAX_VECTORIZED_CHUNK_BYTES = 48


class ByteBpe:
    """A byte-level BPE encoder that matches the ``tokenizers`` library, without adding special tokens.

    A *chunk* is a span of text produced by the pre-tokenizer. Tokens never cross chunk boundaries.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        unsupported += [
            model.get(name)
            for name in ("dropout", "end_of_word_suffix", "ignore_merges")
        ]
        unsupported += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ]
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported)
        ):
            raise ValueError(
                "the tokenizer must be plain byte-level BPE without a normalizer"
            )

        # Tokens are indexed internally by rank: the 256 bytes first, then one token per merge.
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        alphabet = sorted(ByteLevel.alphabet())
        substitute_chars = iter(char for char in alphabet if ord(char) > 255)
        tokens = [
            chr(byte) if chr(byte) in alphabet else next(substitute_chars)
            for byte in range(256)
        ]
        tokens += map("".join, merges)
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if len(ranks) < len(tokens) or any(
            max(ranks[a], ranks[b]) > ranks[a + b] for a, b in merges
        ):
            raise ValueError(
                "every token must come from exactly one merge of earlier tokens"
            )
        self._merged = {ranks[a] << 32 | ranks[b]: ranks[a + b] for a, b in merges}
        self._right_part = [-1] * 256 + [ranks[b] for _, b in merges]
        self._sizes = np.array([len(token) for token in tokens])
        self._ids = np.array([model["vocab"][token] for token in tokens], np.int32)
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        self._classes = np.zeros(0, np.uint8)
        self._grown: dict[int, int] = {}

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        split_texts = self._split_at_special(texts)
        chunks = self._cut([plain for parts in split_texts for plain in parts[::2]])
        chunk_ids, offsets, last_tokens, counts = self._solve(chunks.strings())
        totals = counts[offsets[1:] - 1]
        token_offsets = lengths_to_offsets(totals)
        tokens = np.empty(token_offsets[-1], np.int32)
        token_pos = token_offsets[1:] - 1
        byte_pos = offsets[1:] - 1
        remaining = totals
        while len(token_pos):
            token = last_tokens[byte_pos]
            active = remaining > 1
            tokens[token_pos] = self._ids[token]
            token_pos = token_pos[active] - 1
            byte_pos = (byte_pos - self._sizes[token])[active]
            remaining = remaining[active] - 1
        ids = tokens[ranges(token_offsets[chunk_ids], totals[chunk_ids])]
        plain_ids = iter(
            np.split(
                ids,
                lengths_to_offsets(totals[chunk_ids])[
                    np.searchsorted(chunks.cuts, chunks.text_bounds[1:])
                ],
            )
        )
        return [
            np.concatenate(
                [
                    [self._special_ids[part]] if i % 2 else next(plain_ids)
                    for i, part in enumerate(parts)
                ]
            )
            for parts in split_texts
        ]

    def prefix_counts(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return, for each text, the token count of ``text[:n]`` for every ``n`` from 0 to its length."""
        split_texts = self._split_at_special(texts)
        # A prefix that ends partway through a special token encodes that part as plain text.
        segments = [
            plain + special[:-1]
            for parts in split_texts
            for plain, special in zip(parts[::2], [*parts[1::2], ""])
        ]
        plain_counts = iter(self._plain_prefix_counts(segments))
        results = []
        for parts in split_texts:
            segment_counts, running_total = [[0]], 0
            for plain in parts[:-1:2]:
                counts = next(plain_counts) + running_total
                running_total = (counts[len(plain) - 1] if plain else running_total) + 1
                segment_counts += [counts, [running_total]]
            results.append(
                np.concatenate(
                    [*segment_counts, next(plain_counts) + running_total],
                    dtype=np.int32,
                )
            )
        return results

    def _plain_prefix_counts(self, texts: Sequence[str]) -> list[np.ndarray]:
        chunks = self._cut(texts)
        chunk_ids, offsets, _, counts = self._solve(chunks.strings())
        token_offsets = lengths_to_offsets(counts[offsets[chunk_ids + 1] - 1]).astype(
            np.int32
        )
        lengths = np.diff(chunks.cuts)
        last_byte_pos = np.repeat(
            offsets[chunk_ids] - chunks.byte_at[chunks.cuts[:-1]] - 1, lengths
        )
        last_byte_pos += chunks.byte_at[1:]
        totals = np.zeros(len(last_byte_pos) + 1, np.int32)
        totals[1:] = counts[last_byte_pos] + np.repeat(token_offsets[:-1], lengths)

        # Two kinds of prefix are pre-tokenized differently from the full text: a contraction missing its
        # last letter is split at the apostrophe, and a trailing whitespace run keeps its last character.
        totals[chunks.long_contractions + 2] = totals[chunks.long_contractions] + 2
        ends = chunks.last_blanks + 1
        starts = chunks.cuts[np.searchsorted(chunks.cuts, chunks.last_blanks) - 1]
        whitespace_runs = pa.array(
            [chunks.text[start:end] for start, end in zip(starts, ends)], pa.string()
        )
        chunk_ids, offsets, _, counts = self._solve(whitespace_runs)
        base_totals, totals = totals, totals.copy()
        totals[ends] = base_totals[starts] + counts[offsets[chunk_ids + 1] - 1]
        spans = zip(chunks.text_bounds, chunks.text_bounds[1:])
        return [
            totals[start + 1 : end + 1] - base_totals[start] for start, end in spans
        ]

    def _solve(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Evaluate the recurrence once per distinct chunk.

        Returns each chunk's index among the distinct chunks, the byte offsets of the distinct chunks,
        and, for each byte position, the last token and the token count of the prefix ending there.
        """
        distinct = chunks.dictionary_encode()
        offsets, data = from_binary_array(distinct.dictionary)
        last_tokens = data.astype(np.int64)
        counts = np.ones(len(data), np.int32)
        starts, ends = offsets[:-1], offsets[1:]
        for step in range(1, _MAX_VECTORIZED_CHUNK_BYTES):
            active = ends - starts > step
            starts, ends = starts[active], ends[active]
            pos = starts + step
            token, prev_pos = last_tokens[pos], pos - 1
            while len(pos):
                counts[pos] = counts[prev_pos] + 1
                pairs = pa.array(
                    last_tokens[prev_pos] << 32 | token
                ).dictionary_encode()
                merged = np.fromiter(
                    map(self._grow, pairs.dictionary.to_numpy().tolist()), np.int64
                )
                token = merged[pairs.indices.to_numpy()]
                merged_indices = np.flatnonzero(token)
                pos = pos[merged_indices]
                token = token[merged_indices]
                last_tokens[pos], counts[pos] = token, 1
                extendable = np.flatnonzero(self._sizes[token] <= step)
                pos, token = pos[extendable], token[extendable]
                prev_pos = pos - self._sizes[token]
        for start, end in zip(starts.tolist(), ends.tolist()):
            for pos in range(start + _MAX_VECTORIZED_CHUNK_BYTES, end):
                token, prev_pos = last_tokens.item(pos), pos - 1
                while prev_pos >= start and (
                    merged := self._grow(last_tokens.item(prev_pos) << 32 | token)
                ):
                    token = merged
                    prev_pos = pos - self._sizes.item(merged)
                last_tokens[pos], counts[pos] = token, (
                    counts.item(prev_pos) + 1 if prev_pos >= start else 1
                )
        return (
            distinct.indices.to_numpy().astype(np.int64),
            offsets,
            last_tokens,
            counts,
        )

    def _grow(self, pair: int) -> int:
        """Return the token that a pair's right token merges into when preceded by its left token, or 0 if none.

        While the left token is being built, each token on the right spine of its merge tree is in turn
        adjacent to the right token. The earliest one that can merge with the right token before being
        consumed by its own parent merge determines the result.
        """
        result = self._grown.get(pair)
        if result is None:
            result = 0
            left = pair >> 32
            right = pair & 0xFFFFFFFF
            parent_rank = len(self._right_part)
            while left >= 0:
                if (
                    merged := self._merged.get(left << 32 | right, parent_rank)
                ) < parent_rank:
                    result = merged
                left, parent_rank = self._right_part[left], left
            self._grown[pair] = result
        return result

    def _split_at_special(self, texts: Sequence[str]) -> list[list[str]]:
        """Split each text into alternating plain-text segments and special tokens."""
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        pattern = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
        return [pattern.split(text) for text in texts]

    def _cut(self, texts: Sequence[str]) -> _Chunks:
        if len(self._grown) > 8 * len(self._sizes):
            self._grown.clear()
        text = "".join(texts)
        chars = np.frombuffer(text.encode("utf-32-le"), "<u4")
        self._classes = np.pad(
            self._classes,
            (0, max(0, int(chars.max(initial=0)) + 1 - len(self._classes))),
        )
        classes = self._classes.take(chars)
        if not classes.all():
            for char in np.unique(chars[classes == _UNSEEN]):
                self._classes[char] = _classify_char(chr(char))
            classes = self._classes.take(chars)
        return _Chunks(
            text,
            chars,
            classes,
            lengths_to_offsets(np.fromiter(map(len, texts), np.int64)),
        )


def _classify_char(char: str) -> int:
    """Classify a character using the library's pre-tokenizer, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    samples = {"a": _LETTER, "1": _NUMBER, "!": _OTHER}
    return next(
        (
            kind
            for sample, kind in samples.items()
            if len(pre_tokenizer.pre_tokenize_str(sample + char)) == 1
        ),
        _BLANK,
    )


class _Chunks:
    """Concatenated texts, split where the character class changes. A space attaches to the following chunk."""

    def __init__(
        self, text: str, chars: np.ndarray, classes: np.ndarray, text_bounds: np.ndarray
    ):
        is_text_boundary = np.zeros(len(chars) + 1, bool)
        is_text_boundary[text_bounds] = True
        is_whitespace = classes == _BLANK
        is_split = is_text_boundary.copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]
        is_last_whitespace = (
            is_whitespace[:-1] > is_whitespace[1:]
        ) > is_text_boundary[1:-1]
        self.last_blanks = np.flatnonzero(is_last_whitespace > is_split[:-2])
        is_split[self.last_blanks] = True
        is_split[1:-1] &= ~(is_last_whitespace & (chars[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((chars == ord("'")) & is_split[:-1])
        long_contractions = []
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[chars[matches + offset] == ord(letter)]
            is_split[matches + 1], is_split[matches + len(suffix) + 1] = False, True
            if len(suffix) > 1:
                long_contractions.append(matches)

        self.text = text
        self.text_bounds = text_bounds
        self.cuts = np.flatnonzero(is_split)
        self.long_contractions = np.concatenate(long_contractions)
        self._data = np.frombuffer(text.encode(), np.uint8)
        self.byte_at = np.flatnonzero(np.append(self._data & 0xC0 != 0x80, True))

    def strings(self) -> pa.BinaryArray:
        return to_binary_array(self.byte_at[self.cuts], self._data)
