"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Similar sets are grouped, and a sparse matrix records which groups contain each token. A set is
compared with a group's members only if its overlap with the whole group is large enough to allow a
match (Li, Yu and Koudas, "LES3", 2021). Here every member matches its group's leader, so a group is
already connected, and a family of near duplicates takes a linear rather than quadratic number of
comparisons.

A *token* is the 64-bit hash of a shingle, and a *node* is the token set of a distinct text.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from poolstay.functions import alias_exprs
from poolstay.llm.batches import (
    BatchColumns,
    lengths_to_offsets,
    map_batches,
    ranges,
    select_texts,
)
from poolstay.llm.classes import assign_component_ids
from poolstay.llm.storage import Materializer, materialize, temporary_tables
from poolstay.llm.words import ngram_hashes, split_words
from poolstay.operators.joins import lookup_join, union_by_name

_BLOCK_TOKENS = 1 << 16
_DIGEST_SQL = "substr(unhex(sha2(text, 256)), 1, 16)"


def find_similar_documents(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Cluster documents connected, directly or transitively, by a Jaccard similarity of at least ``threshold``.

    Each document is represented by its distinct shingles of ``shingle_words`` words, after ASCII
    lowercasing. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the cluster.
    All pruning filters use proven bounds, so no match between clusters is missed. The threshold is
    inclusive.

    The output has one row per input row, so empty input gives empty output. A text shorter than
    ``shingle_words`` words forms one shingle, and long texts are not truncated. Null or blank texts have
    no shingles and match nothing. Rows with a null id also match nothing. Repeated rows are treated as
    duplicates of each other.
    """
    return _classes(docs, shingle_words, threshold)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the minimum id in each :func:`find_similar_documents` cluster, with all its columns.

    Rows with the same id and text are deduplicated. Rows that share an id but differ in text are each
    evaluated in their own cluster.

    Texts are shuffled once, keyed on both id and text and after partial deduplication, so large numbers
    of null ids or identical rows do not cause partition skew.
    """
    key_expr = {"key": "xxhash64(text)"}
    components = _classes(docs, shingle_words, threshold, **key_expr)
    representatives = (
        components.filter("doc_id = component_id").select("doc_id", "key").distinct()
    )
    rows = (
        select_texts(docs, **key_expr, document="struct(*)")
        .drop("text")
        .dropDuplicates(["doc_id", "key"])
    )
    flagged = rows.join(
        representatives.select("*", *alias_exprs(first="true")),
        ["doc_id", "key"],
        "left",
    )
    return flagged.filter("first OR doc_id IS NULL").select("document.*")


def _classes(
    docs: DataFrame, shingle_words: int, threshold: float, **carried: str
) -> DataFrame:
    """Compute the :func:`find_similar_documents` output, with the ``carried`` expressions as passthrough columns."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_texts(docs, **carried)
    with temporary_tables(docs.sparkSession) as store:
        nodes = store(_build_prefiltered_sets(texts, shingle_words, min_jaccard, store))
        sets = nodes.filter("tokens IS NOT NULL").drop("digest")
        prefixes = store(_build_prefixes(sets, min_jaccard))
        members = store(_assign_groups(sets, prefixes, min_jaccard))
        candidates = store(
            _find_candidate_groups(prefixes, members, min_jaccard, store)
        )
        leaders = members.select(*alias_exprs(node="group")).distinct()
        leader_edges = members.join(leaders, "node").select(
            *alias_exprs(a="node", b="group")
        )
        edges = store(
            _verify_candidate_groups(
                candidates, members, min_jaccard, store
            ).unionByName(leader_edges)
        )

        grouped = nodes.join(members.select("node", "group"), "node", "left")
        grouped = grouped.select(
            "digest", "size", *alias_exprs(node="coalesce(group, node)")
        )
        doc_digests = texts.select(
            *alias_exprs(first_id="doc_id", digest=_DIGEST_SQL), *carried
        )
        doc_nodes = store(lookup_join(doc_digests, grouped, ["digest"]).drop("digest"))
        component_sql = "if(size = 0 OR first_id IS NULL, first_id, component_id)"
        components = assign_component_ids(doc_nodes, edges)
        return materialize(
            components.select(
                *alias_exprs(
                    doc_id="first_id", n_shingles="size", component_id=component_sql
                ),
                *carried,
            )
        )


def _build_prefiltered_sets(
    texts: DataFrame, shingle_words: int, min_jaccard: Fraction, store: Materializer
) -> DataFrame:
    """Return each node with its text ``digest``, ``size`` and ``tokens``, which are null if it cannot match another.

    Each set is sampled by taking the ``sample_fraction`` of its tokens with the smallest hashes. The
    samples of two matching sets share at least ``min_jaccard + sample_fraction - 1`` of either set. This
    prunes most texts at the cost of one partial aggregation over the sampled tokens. A token that
    occurs in only one text is *private* to that text.
    """
    sample_fraction = min((1 - min_jaccard) * Fraction(4, 3), 1)
    min_shared_fraction = min_jaccard + sample_fraction - 1

    def sample_tokens(batch: pa.RecordBatch) -> BatchColumns:
        offsets, tokens = _build_token_sets(batch["text"], shingle_words)
        sample_sizes = _ceil_multiply(sample_fraction, np.diff(offsets))
        return {
            "owner": np.repeat(batch["owner"].to_numpy(), sample_sizes),
            "token": tokens[ranges(offsets[:-1], sample_sizes)],
        }

    def prefilter_batch(batch: pa.RecordBatch) -> BatchColumns:
        offsets, tokens = _build_token_sets(batch["text"], shingle_words)
        sizes = np.diff(offsets)
        passed = (
            _ceil_multiply(sample_fraction, sizes) - batch["private"].to_numpy()
            >= _ceil_multiply(min_shared_fraction, sizes)
        ) & (sizes > 0)
        passed &= batch["has_id"].to_numpy(zero_copy_only=False)
        sets = [
            tokens[start:end] if keep else None
            for keep, (start, end) in zip(passed, pairwise(offsets.tolist()))
        ]
        return {"digest": batch["digest"], "size": sizes, "tokens": sets}

    hashed_texts = texts.select(
        "text", *alias_exprs(owner="xxhash64(text)", has_id="doc_id IS NOT NULL")
    )
    by_token = map_batches(
        hashed_texts, sample_tokens, "owner long, token long"
    ).groupBy("token")
    private_tokens = by_token.agg(
        *alias_exprs(owner="min(owner)", last="max(owner)")
    ).filter("owner = last")
    private_counts = store(
        private_tokens.groupBy("owner").agg(*alias_exprs(private="count(*)"))
    )
    # One aggregation deduplicates the texts and attaches their private counts. Texts with colliding hashes all pass.
    agg_exprs = alias_exprs(
        texts="collect_set(text)",
        private="coalesce(max(private), 0)",
        has_id="bool_or(has_id)",
    )
    distinct = (
        union_by_name([hashed_texts, private_counts]).groupBy("owner").agg(*agg_exprs)
    )
    distinct = distinct.select(
        "has_id",
        *alias_exprs(private="if(size(texts) > 1, 0, private)", text="explode(texts)"),
    )
    schema = "digest binary, size long, tokens array<long>"
    prefiltered = map_batches(
        distinct.select("*", *alias_exprs(digest=_DIGEST_SQL)), prefilter_batch, schema
    )
    return prefiltered.select("*", *alias_exprs(node="monotonically_increasing_id()"))


def _build_prefixes(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Build the prefix filter: enough of each node's rarest tokens that matching nodes share a prefix token.

    The ``private`` tokens sort first and are only counted. Nodes whose prefix is entirely private are
    dropped. Frequent tokens sort last, so they rarely appear in a prefix.
    """
    postings = sets.select("node", *alias_exprs(token="explode(tokens)"))
    shared_tokens = postings.groupBy("token").count().filter("count > 1")
    prefixes = (
        lookup_join(postings, shared_tokens, ["token"])
        .repartition("node")
        .groupBy("node")
        .agg(*alias_exprs(shared="sort_array(collect_list(struct(count, token)))"))
        .join(sets.select("node", "size"), "node")
        .select(
            "*",
            *alias_exprs(
                private="size - size(shared)",
                length=f"size - {_ceil_multiply_sql(min_jaccard, 'size')} + 1",
            ),
        )
        .filter("private < length")
        .select(
            "*", *alias_exprs(prefix="slice(shared, 1, cast(length - private AS int))")
        )
    )
    # Among edited copies of a document, the original is the node whose prefix tokens are the most frequent.
    centrality_sql = "aggregate(prefix.count, 0D, (sum, count) -> sum + ln(count)) / length + xxhash64(node) * 1e-28"
    return prefixes.select(
        "node",
        "size",
        "private",
        *alias_exprs(prefix="prefix.token", centrality=centrality_sql),
    )


def _assign_groups(
    sets: DataFrame, prefixes: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Set each node's ``group`` to the most central node sharing a prefix token if they match, else to itself."""
    entries = prefixes.select(
        "node", "centrality", *alias_exprs(token="explode(prefix)")
    )
    token_hubs = entries.groupBy("token").agg(
        *alias_exprs(hub="max_by(node, centrality)", pull="max(centrality)")
    )
    node_hubs = (
        lookup_join(entries.drop("centrality"), token_hubs, ["token"])
        .groupBy("node")
        .agg(*alias_exprs(hub="max_by(hub, pull)"))
    )
    pairs = lookup_join(
        sets.join(node_hubs, "node"),
        sets.select(*alias_exprs(hub="node", hub_tokens="tokens")),
        ["hub"],
    )
    group_sql = f"if(hub = node OR {_jaccard_match_sql('tokens', 'hub_tokens', min_jaccard)}, hub, node)"
    return pairs.select("node", "size", "tokens", *alias_exprs(group=group_sql))


def _find_candidate_groups(
    prefixes: DataFrame, members: DataFrame, min_jaccard: Fraction, store: Materializer
) -> DataFrame:
    """Return ``(node, target)`` pairs where ``target`` is another group that may contain a match no larger than the node.

    For each group, the matrix indexes every token that could be the first one a member shares with a
    larger matching set. A positional filter then bounds the overlap by the number of tokens remaining
    on either side, starting at the first shared token.
    """
    grouped = prefixes.join(members.select("node", "group"), "node")
    entries = grouped.selectExpr("*", "posexplode(prefix) AS (at, token)")
    entries = entries.select(
        "node", "group", "size", "token", *alias_exprs(rest="size - private - at")
    )
    matrix = (
        entries.filter(
            f"rest >= {_ceil_multiply_sql(2 * min_jaccard / (1 + min_jaccard), 'size')}"
        )
        .groupBy("token", *alias_exprs(target="group"))
        .agg(*alias_exprs(smallest="min(size)", most_rest="max(rest)"))
    )
    min_overlap = _ceil_multiply_sql(
        min_jaccard / (1 + min_jaccard),
        f"size + greatest(smallest, {_ceil_multiply_sql(min_jaccard, 'size')})",
    )
    is_candidate = f"group != target AND smallest <= size AND least(rest, most_rest) >= {min_overlap}"
    return (
        lookup_join(entries, store(matrix), ["token"], where=is_candidate)
        .select("node", "target")
        .distinct()
    )


def _verify_candidate_groups(
    candidates: DataFrame,
    members: DataFrame,
    min_jaccard: Fraction,
    store: Materializer,
) -> DataFrame:
    """Return edges ``(a, b)`` from each candidate node's group to the target groups that contain a match.

    Each target group is split into blocks of bounded size. A node's overlap with a block's token union
    is an upper bound on its overlap with any member, and comparison short-circuits at the first match.
    """
    targets = members.select("node", "size", "tokens", *alias_exprs(target="group"))
    block_counts = targets.groupBy("target").agg(
        *alias_exprs(n_blocks=f"least(count(*), ceil(sum(size) / {_BLOCK_TOKENS}))")
    )
    block_counts = store(
        block_counts.join(candidates.select("target").distinct(), "target")
    )
    blocks = (
        lookup_join(targets, block_counts, ["target"])
        .groupBy("target", *alias_exprs(block="pmod(xxhash64(node), n_blocks)"))
        .agg(*alias_exprs(sets="collect_list(tokens)"))
        .select("*", *alias_exprs(token_union="array_distinct(flatten(sets))"))
    )
    probes = lookup_join(candidates, block_counts, ["target"]).join(members, "node")
    probes = probes.select(
        "group",
        "size",
        "tokens",
        "target",
        *alias_exprs(block="explode(sequence(0, n_blocks - 1))"),
    )
    may_match = f"size(array_intersect(token_union, tokens)) >= {_ceil_multiply_sql(min_jaccard, 'size')}"
    has_match = f"if({may_match}, exists(sets, other -> {_jaccard_match_sql('tokens', 'other', min_jaccard)}), false)"
    return lookup_join(probes, blocks, ["target", "block"], where=has_match).select(
        *alias_exprs(a="group", b="target")
    )


def _jaccard_match_sql(first: str, second: str, min_jaccard: Fraction) -> str:
    min_overlap = _ceil_multiply_sql(
        min_jaccard / (1 + min_jaccard), f"size({first}) + size({second})"
    )
    return f"size(array_intersect({first}, {second})) >= {min_overlap}"


def _ceil_multiply(share: Fraction, sizes: np.ndarray) -> np.ndarray:
    """Return ``ceil(share * sizes)`` using exact integer arithmetic."""
    return -(-sizes * share.numerator // share.denominator)


def _ceil_multiply_sql(share: Fraction, size: str) -> str:
    return f"((({size}) * {share.numerator}L + {share.denominator - 1}) DIV {share.denominator})"


def _build_token_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct tokens in ascending order, as offsets and flat values."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that one with fewer than shingle_words words still produces a shingle.
    padded_offsets = lengths_to_offsets(words.counts + shingle_words - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    offsets = lengths_to_offsets(counts)
    tokens = ngram_hashes(padded, shingle_words)[
        ranges(padded_offsets[:-1], counts)
    ].view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_first_occurrence = np.ones(len(tokens) + 1, bool)
    is_first_occurrence[1:-1] = tokens[1:] != tokens[:-1]
    is_first_occurrence[offsets] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return np.searchsorted(distinct_indices, offsets), tokens[distinct_indices]
