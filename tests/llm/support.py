"""Synthetic documents and pure-Python helpers for the corpus tests."""

import random
import re

import pyarrow as pa

# Nulls, blanks, unusual whitespace, special tokens, characters of every UTF-8 length and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  It's   we'll\n\nthey're 'r '' I'M  ",
    "no\u00a0break\u2028line\x1cfile\x85next\0nul",
    "e\u0301 \u0301x İstanbul ΟΔΟΣ 日本語のテキスト 😀😀 ٣٤",
    "a<|endoftext|>b <|endoftext|><|startoftext|> <|ENDOFTEXT|>",
    "ab" * 5_000,
    " ".join(f"w{number}" for number in range(30_000)),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "document",
    "carried",
    "given",
    "spans",
    "words",
    "score",
    "ids",
    "length",
    "kept",
    "node",
    "at",
)


def make_df_with_conflicting_columns(spark, **columns):
    """Build a DataFrame from Arrow columns, plus extra columns whose names collide with the operators' internal ones."""
    table = pa.table(columns)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(
            name, pa.array([name] * table.num_rows, pa.string())
        )
    return spark.createDataFrame(table)


def make_documents(spark, texts, ids=None, lang="en"):
    return make_df_with_conflicting_columns(
        spark,
        doc_id=pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        text=pa.array(texts, pa.string()),
        lang=pa.array([lang] * len(texts), pa.string()),
    )


def make_edge_case_rows():
    """The odd texts, then a repeated row, an id used for two texts, and two rows without an id."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    rows += [
        rows[4],
        (3, "another text under the same id"),
        (None, "nobody's text"),
        (None, None),
    ]
    return [text for _, text in rows], [doc_id for doc_id, _ in rows]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed, length):
    """Generate sentences that mix random words with English stop words."""
    rng = random.Random(seed)
    stop_words = "the the the the of of and and to a in is it was for on with as at by be".split()
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices("aeioustrnlm", k=rng.randint(4, 9)))
        )
        for _ in range(length)
    ]
    return " ".join(
        word.title() if i % 12 == 0 else word + "." * (i % 12 == 11)
        for i, word in enumerate(words)
    )


def make_near_duplicate(text, seed, n_edits):
    """Return a near-duplicate of ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def reference_connected_components(ids, edges):
    """Return the minimum id in each node's connected component. ``edges`` are pairs of indices into ``ids``."""
    component_ids = list(ids)
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def assert_rows_equal(df, expected):
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(expected, key=repr)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
