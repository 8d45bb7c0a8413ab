"""Extract the main text of web pages by diffing each page against its neighbours on the same host.

Pages that are adjacent in path order usually share a template but not an article, so the lines in
their longest common subsequence are treated as boilerplate. Menus and adverts that vary between
pages match no neighbour; they are detected from their markup during line extraction instead.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from poolstay.functions import alias_exprs
from poolstay.llm.batches import BatchColumns, from_list_array, map_batches
from poolstay.llm.html_lines import Line, extract_lines
from poolstay.llm.storage import materialize
from poolstay.llm.urls import extract_host, extract_path_and_query
from poolstay.operators.joins import lookup_join
from poolstay.operators.scans import WindowFrame, max_of, scan_sliced

_LINE_SCHEMA = "struct<hash long, standing byte, size int>"
# A line's content score (the `standing` field): +1 if inside a prose element, +1 if inside an article.
_LOOSE, _DOUBTFUL, _ARTICLE_PROSE = range(3)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Convert ``(page_id, url, html)`` rows to ``(page_id, url, text, n_chars)``, with one line per block.

    Each page is aligned with the previous and next page of its host, in path order. A non-prose line
    is removed if either neighbour shares it; a paragraph is removed if every neighbour with any overlap
    shares it. Paragraphs inside an ``article`` element are always kept, because articles can legitimately
    repeat each other. For the same reason, duplicates of a page do not count as neighbours. Only line
    hashes are sorted, and the sort is split into slices, so large hosts do not cause skew.

    Returns one row per input row, including duplicates and null ids; empty input produces empty output.
    Other columns are ignored. Null or empty HTML yields empty text, and long HTML is not truncated. A page
    with no host or no neighbour keeps all its lines. Pages with the same path are ordered by digest.
    """
    normalized = pages.select(
        *alias_exprs(
            page_id="cast(page_id AS bigint)",
            url="cast(url AS string)",
            html="make_valid_utf8(coalesce(html, ''))",
        )
    )
    schema = f"page_id long, url string, text string, digest binary, lines array<{_LINE_SCHEMA}>"
    parsed = materialize(
        map_batches(normalized, _parse_pages, schema).select(
            "*", *alias_exprs(host=extract_host("url"))
        )
    )
    template_lines = materialize(_find_template_lines(parsed))

    # Join only the pages that have removable lines, to avoid shuffling the text of the rest.
    skip_join_sql = f"host IS NULL OR forall(lines.standing, standing -> standing = {_ARTICLE_PROSE})"
    content_indices_sql = (
        "array_except(sequence(0, size(lines) - 1), coalesce(template, array()))"
    )
    candidate_pages = lookup_join(
        parsed.filter(f"NOT ({skip_join_sql})"),
        template_lines,
        ["host", "digest"],
        "left",
    )
    text_sql = rf"transform(array(split(text, '\n')), all -> concat_ws('\n', transform({content_indices_sql}, at -> all[at])))[0]"
    texts = candidate_pages.select("page_id", "url", *alias_exprs(text=text_sql))
    texts = texts.unionByName(
        parsed.filter(skip_join_sql).select("page_id", "url", "text")
    )
    return texts.select("*", *alias_exprs(n_chars="cast(length(text) AS bigint)"))


def longest_common_subsequence(
    left: Sequence[int], right: Sequence[int]
) -> list[tuple[int, int]]:
    """Return the index pairs of a longest common subsequence, using linear memory (Hirschberg, 1975)."""
    shared = set(left) & set(right)
    left_idx, right_idx = (
        [i for i, item in enumerate(items) if item in shared] for items in (left, right)
    )
    pairs, stack = [], [(left_idx, right_idx)]
    while stack:
        left_idx, right_idx = stack.pop()
        for _ in range(2):
            while left_idx and right_idx and left[left_idx[-1]] == right[right_idx[-1]]:
                pairs.append((left_idx.pop(), right_idx.pop()))
            left_idx, right_idx = left_idx[::-1], right_idx[::-1]
        if len(left_idx) == 1:
            pairs += [
                (left_idx[0], i) for i in right_idx if right[i] == left[left_idx[0]]
            ][:1]
        elif left_idx and right_idx:
            mid = len(left_idx) // 2
            left_items = [left[i] for i in left_idx]
            right_items = np.array([right[i] for i in right_idx])
            split = np.argmax(
                _lcs_lengths(left_items[:mid], right_items)
                + _lcs_lengths(left_items[mid:][::-1], right_items[::-1])[::-1]
            )
            stack += [
                (left_idx[:mid], right_idx[:split]),
                (left_idx[mid:], right_idx[split:]),
            ]
    return sorted(pairs)


def _lcs_lengths(left: Sequence[int], right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == item)))
    return row


def _find_template_lines(parsed: DataFrame) -> DataFrame:
    """Return the boilerplate line indices (``template``) for each distinct ``(host, digest)`` that has any."""
    distinct_pages = (
        parsed.filter("host IS NOT NULL AND size(lines) > 0")
        .groupBy("host", "digest")
        .agg(
            *alias_exprs(
                path=f"min({extract_path_and_query('url')})", lines="any_value(lines)"
            )
        )
    )
    previous_page = max_of("struct(path, digest, lines)", WindowFrame.BEFORE)
    page_pairs = scan_sliced(
        distinct_pages, ["host"], ["path", "digest"], {"before": previous_page}
    ).filter("before IS NOT NULL")
    page_pairs = page_pairs.select(
        "host",
        *alias_exprs(
            digests="array(before.digest, digest)", lines="array(before.lines, lines)"
        ),
    )
    shared_lines = map_batches(
        page_pairs,
        _align_page_pairs,
        "host string, digest binary, loose array<int>, doubtful array<int>",
    )
    agg_exprs = alias_exprs(
        loose="collect_list(loose)", doubtful="collect_list(doubtful)"
    )
    grouped = shared_lines.groupBy("host", "digest").agg(*agg_exprs)
    template_sql = "array_union(flatten(loose), array_intersect(doubtful[0], element_at(doubtful, -1)))"
    return grouped.select("host", "digest", *alias_exprs(template=template_sql)).filter(
        "size(template) > 0"
    )


def _parse_pages(batch: pa.RecordBatch) -> BatchColumns:
    pages = [extract_lines(html) for html in batch["html"].to_pylist()]
    texts = ["\n".join([line.text for line in lines]) for lines in pages]
    line_summaries = [[_summarize_line(line) for line in lines] for lines in pages]
    digests = [
        xxhash.xxh3_128_digest(np.array(summary, np.int64).tobytes())
        for summary in line_summaries
    ]
    return {
        "page_id": batch["page_id"],
        "url": batch["url"],
        "text": texts,
        "digest": digests,
        "lines": line_summaries,
    }


def _summarize_line(line: Line) -> tuple[int, int, int]:
    return (
        xxhash.xxh3_64_intdigest(line.text.encode()) >> 1,
        line.in_prose + line.in_article,
        len(line.text),
    )


def _align_page_pairs(batch: pa.RecordBatch) -> BatchColumns:
    """Return the indices of the lines each page shares with the other page in its pair, grouped by content score."""
    offsets, lines = from_list_array(batch["lines"].flatten())
    hashes, scores, sizes = (
        np.split(field.to_numpy(), offsets[1:-1]) for field in lines.flatten()
    )
    matched_pages = []
    non_prose_lines = []
    ambiguous_lines = []
    for first in range(0, len(hashes), 2):
        pair = (first, first + 1)
        aligned = np.array(
            longest_common_subsequence(
                hashes[first].tolist(), hashes[first + 1].tolist()
            )
        ).T
        is_near_duplicate = all(
            _shares_main_content(shared, scores[page], sizes[page])
            for page, shared in zip(pair, aligned)
        )
        if len(aligned) and not is_near_duplicate:
            for page, shared in zip(pair, aligned):
                matched_pages.append(page)
                non_prose_lines.append(shared[scores[page][shared] == _LOOSE].tolist())
                ambiguous_lines.append(
                    shared[scores[page][shared] == _DOUBTFUL].tolist()
                )
    page_indices = np.array(matched_pages, np.int64)
    digests = batch["digests"].flatten().take(page_indices)
    return {
        "host": batch["host"].take(page_indices // 2),
        "digest": digests,
        "loose": non_prose_lines,
        "doubtful": ambiguous_lines,
    }


def _shares_main_content(
    shared_indices: np.ndarray, scores: np.ndarray, sizes: np.ndarray
) -> bool:
    """Return whether the shared lines cover over two thirds of a page's top-scoring text, as in near-duplicates."""
    content_sizes = np.where(scores == scores.max(), sizes, 0)
    return 3 * content_sizes[shared_indices].sum() > 2 * content_sizes.sum()
