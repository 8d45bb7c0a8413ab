"""Point-in-time evaluation of web captures against the blocklists and allowlists in effect at fetch time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolstay.functions import alias_exprs
from poolstay.llm.storage import materialize, temporary_tables
from poolstay.llm.urls import extract_host, extract_path_segments
from poolstay.operators.joins import lookup_join, union_by_name
from poolstay.operators.scans import WindowFrame, max_of, min_of, scan_sliced

_RULE_KEY = ("pattern", "list_name")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert timestamped list entries into ``(list_name, pattern, action, valid_from, valid_to)`` intervals.

    An entry has a ``list_name``, a ``pattern``, an ``action`` (``block``, ``allow`` or ``remove``) and
    the timestamps ``effective_at`` and ``expires_at``. A pattern is a domain with an optional path, and
    also matches subdomains and subpaths. An entry is valid from ``effective_at`` up to, but not including,
    its expiry or the list's next entry for the same pattern; a null ``valid_to`` is open-ended.

    Entries with the same timestamp are resolved by action (``block``, then ``allow``, then ``remove``) and
    then by latest expiry. Entries without a pattern, an effective time or a known action are ignored.
    """
    valid_entries = entries.select(
        *alias_exprs(
            list_name="cast(list_name AS string)",
            host=extract_host("pattern"),
            segments=extract_path_segments("pattern"),
            strength="array_position(array('remove', 'allow', 'block'), action)",
            valid_from="cast(effective_at AS timestamp)",
            expiry="cast(expires_at AS timestamp)",
        ),
        "action",
    ).filter("host IS NOT NULL AND valid_from IS NOT NULL AND strength > 0")
    deduplicated = valid_entries.groupBy(
        "list_name",
        "valid_from",
        *alias_exprs(pattern="concat_ws('/', host, segments)"),
    ).agg(*alias_exprs(winner="max(struct(strength, expiry IS NULL, expiry, action))"))
    with_next_start = scan_sliced(
        deduplicated,
        _RULE_KEY,
        ["valid_from DESC"],
        {"next": min_of("valid_from", WindowFrame.BEFORE)},
    )
    valid_to = alias_exprs(valid_to="least(next, winner.expiry)")
    intervals = with_next_start.select(
        "list_name", "pattern", "winner.action", "valid_from", *valid_to
    )
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate each ``url`` against the rules in effect at its ``fetched_at`` (see :func:`build_validity_intervals`).

    Returns ``capture`` (the input row as a struct, regardless of its column names), ``blocked``,
    ``n_matches``, and the applied rule's ``list_name``, ``pattern``, ``action``, ``valid_from``
    and ``valid_to``. The most specific pattern takes precedence: the longest domain, then the longest path.
    Ties are broken in favour of ``block``, then by list name.

    Produces one row per input row, including duplicates; empty input gives empty output. A capture with a
    null URL, no host or a null fetch time matches nothing and is not blocked, nor is any capture when
    the lists are empty. The candidate patterns per URL are bounded by the deepest listed pattern.

    Captures and intervals are unioned into one timeline per rule and partitioned into time slices, so a
    high-traffic domain with a long history causes neither a join explosion nor a skewed task.
    """
    capture_rows = captures.select(
        *alias_exprs(
            capture="struct(*)",
            url="cast(url AS string)",
            at="cast(fetched_at AS timestamp)",
        )
    )
    with temporary_tables(captures.sparkSession) as materialize_temp:
        intervals = materialize_temp(build_validity_intervals(entries))
        candidates = _expand_candidate_patterns(
            capture_rows.select("url", "at").dropna().distinct(), intervals
        )
        matches = materialize_temp(
            lookup_join(
                candidates, intervals.select(*_RULE_KEY).distinct(), ["pattern"]
            )
        )
        interval_starts = intervals.select(
            *_RULE_KEY,
            *alias_exprs(
                at="valid_from", starting="struct(valid_from, valid_to, action)"
            ),
        )
        timeline = union_by_name([matches, interval_starts]).select(
            "*", *alias_exprs(is_capture="starting IS NULL")
        )
        active_matches = scan_sliced(
            timeline, _RULE_KEY, ["at", "is_capture"], {"latest": max_of("starting")}
        ).filter(
            "is_capture AND latest IS NOT NULL AND (latest.valid_to IS NULL OR at < latest.valid_to)"
        )
        top_rule_sql = "min(struct(-n_labels, -n_segments, latest.action != 'block', list_name, pattern, latest))"
        decisions = materialize(
            active_matches.groupBy("url", "at").agg(
                *alias_exprs(n_matches="count(*)", rule=top_rule_sql)
            )
        )
    return lookup_join(capture_rows, decisions, ["url", "at"], "left").select(
        "capture",
        *alias_exprs(
            blocked="rule.latest.action <=> 'block'", n_matches="coalesce(n_matches, 0)"
        ),
        *(
            f"rule.{name}"
            for name in (
                "list_name",
                "pattern",
                "latest.action",
                "latest.valid_from",
                "latest.valid_to",
            )
        ),
    )


def _expand_candidate_patterns(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each fetch into every pattern that could match its URL, up to the maximum depth used by the lists."""
    max_labels, max_segments = intervals.selectExpr(
        r"coalesce(max(size(split(substring_index(pattern, '/', 1), r'\.'))), 1)",
        "coalesce(max(size(split(pattern, '/'))) - 1, 0)",
    ).first()
    parsed_urls = fetches.select(
        "*",
        *alias_exprs(host=extract_host("url"), segments=extract_path_segments("url")),
    ).filter("host IS NOT NULL")
    pattern_sql = "concat_ws('/', substring_index(host, '.', -n_labels), slice(segments, 1, n_segments))"
    return (
        parsed_urls.select(
            "*",
            *alias_exprs(
                n_labels=rf"explode(sequence(1, least(size(split(host, r'\.')), {max_labels})))"
            ),
        )
        .select(
            "*",
            *alias_exprs(
                n_segments=f"explode(sequence(0, least(size(segments), {max_segments})))"
            ),
        )
        .select(
            "url", "at", "n_labels", "n_segments", *alias_exprs(pattern=pattern_sql)
        )
    )
