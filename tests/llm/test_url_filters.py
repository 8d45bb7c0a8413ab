import random

import pyarrow as pa

from poolstay.llm.url_filters import evaluate_captures, build_validity_intervals
from tests.llm.support import assert_rows_equal, make_df_with_conflicting_columns

TEXT, TIME = pa.string(), pa.timestamp("s", "UTC")
ENTRY_SCHEMA = {
    "list_name": TEXT,
    "pattern": TEXT,
    "action": TEXT,
    "effective_at": TIME,
    "expires_at": TIME,
}
CAPTURE_SCHEMA = {"number": pa.int64(), "url": TEXT, "fetched_at": TIME}


def frame(spark, schema, rows):
    columns = {
        name: pa.array([row[i] for row in rows], schema[name])
        for i, name in enumerate(schema)
    }
    return make_df_with_conflicting_columns(spark, **columns)


def run_url_filters(spark, captures, entries):
    numbered_captures = [(number, *capture) for number, capture in enumerate(captures)]
    return evaluate_captures(
        frame(spark, CAPTURE_SCHEMA, numbered_captures),
        frame(spark, ENTRY_SCHEMA, entries),
    )


def reference_url_filter(url, fetched_at, entries):
    """Replay the filter list entries up to the fetch time, then match the URL against every active rule."""
    rules = {}
    precedence = ["remove", "allow", "block"].index
    for name, pattern, action, start, end in sorted(
        entries, key=lambda e: (e[3], precedence(e[2]), e[4] or 10**9)
    ):
        if start <= fetched_at:
            rules[name, pattern] = action if fetched_at < (end or 10**9) else "remove"
    host, _, path = url.partition("/")
    matches = []
    for (name, pattern), action in rules.items():
        domain, _, prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and (
            not prefix or f"{path}/".startswith(f"{prefix}/")
        )
        if is_match and action != "remove":
            matches.append(
                (-len(domain), -len(prefix), action != "block", name, pattern)
            )
    *_, allowed, name, pattern = min(matches, default=(True, None, None))
    return not allowed, len(matches), name, pattern


def test_builds_validity_intervals_from_entries(spark):
    history = [
        ("block", 10, None),
        ("block", 10, 12),
        ("remove", 20, None),
        ("allow", 30, 35),
        ("block", 40, None),
    ]
    history += [
        ("remove", 40, None),
        ("purge", 50, None),
        (None, 50, None),
        ("remove", None, None),
    ]
    entries = [("list", "HTTP://Example.COM./a/", *entry) for entry in history] + [
        ("list", None, "block", 1, None)
    ]
    intervals_df = build_validity_intervals(frame(spark, ENTRY_SCHEMA, entries))
    expected = [
        ("example.com/a", *interval)
        for interval in (("block", 10, 20), ("allow", 30, 35), ("block", 40, None))
    ]
    assert_rows_equal(
        intervals_df.selectExpr(
            "pattern", "action", "unix_seconds(valid_from)", "unix_seconds(valid_to)"
        ),
        expected,
    )


def test_hot_domain_with_long_history_matches_reference(spark):
    rng = random.Random(0)
    urls = [
        host + path
        for host in ("a.test", "b.a.test", "ba.test")
        for path in ("", "/x", "/xy", "/x/y")
    ]
    entries = []
    for _ in range(300):
        action = rng.choice(["block", "allow", "remove"])
        expiry = rng.choice([None, rng.randint(1, 40)])
        entries.append(
            (rng.choice("pq"), rng.choice(urls), action, rng.randint(1, 30), expiry)
        )
    captures = [
        (rng.choice(["", "c."]) + rng.choice(urls), rng.randint(0, 40))
        for _ in range(500)
    ]
    result_df = run_url_filters(spark, captures, entries).select(
        "capture.number", "blocked", "n_matches", "list_name", "pattern"
    )
    assert_rows_equal(
        result_df,
        [
            (number, *reference_url_filter(*capture, entries))
            for number, capture in enumerate(captures)
        ],
    )


def test_handles_edge_case_rows(spark):
    # The username and password are dummy test values.
    cases = [
        ("https://user:pw@WWW.Bad.test.:8080/p?q#f", 5, True),
        ("//bad.test", 5, True),
        ("//bad.test", 5, True),
        ("http://[::1]:80/", 5, True),
        (f"http://{'a.' * 20_000}bad.test{'/b' * 20_000}", 5, True),
        ("http://bad.test@good.test/?to=bad.test", 5, False),
        ("http://bad.test", 4, False),
        ("http://bad.test", None, False),
        ("", 5, False),
        (None, 5, False),
    ]
    captures = [case[:2] for case in cases]
    entries = [(None, host, "block", 5, None) for host in ("bad.test", "[::1]")]
    result_df = run_url_filters(spark, captures, entries).select(
        "capture.number", "capture.at", "blocked"
    )
    assert_rows_equal(
        result_df, [(number, "at", case[2]) for number, case in enumerate(cases)]
    )


def test_handles_empty_input(spark):
    assert run_url_filters(spark, [], []).count() == 0
    assert run_url_filters(spark, [("a.test", 1)], []).select(
        "blocked", "n_matches"
    ).collect() == [(False, 0)]
