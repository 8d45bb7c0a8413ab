"""Quality rules that compare a text's character and word distributions with those of ordinary prose, in pure Spark SQL.

Each text is described by two histograms: its character classes, and the frequencies of a language's
most common words. A large Jensen-Shannon distance between either histogram and the language's profile
indicates lists, symbol runs, all-caps text or keyword stuffing.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import DataFrame

from poolstay.functions import sql_literal, sql_literal_list, alias_exprs
from poolstay.llm.batches import TEXT_SQL
from poolstay.llm.storage import materialize, temporary_tables
from poolstay.llm.words import WORDS_SQL
from poolstay.operators.joins import lookup_join, union_by_name, add_summary_columns

_NUM_FOLDS = 15
# Folds are aggregated in separate passes, so that only one pass's word shuffle is on disk at a time.
_NUM_PASSES = 2
# Strip spaces and lowercase or caseless letters; the remainder is short, so further regex scans are cheap.
# Java matches listed characters with one table lookup, so most are removed before any Unicode property check.
_STRIP_ASCII_LOWERCASE_SQL = f"regexp_replace(text, '[ {ascii_lowercase}]+', '')"
_STRIP_LOWERCASE_SQL = rf"regexp_replace({_STRIP_ASCII_LOWERCASE_SQL}, r'[\p{{Ll}}\p{{Lo}}\p{{Lm}}\p{{M}}]+', '')"
_CHAR_CLASS_PATTERNS = {
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "breaks": r"\s",
    "punctuation": r".,;:!?\x27\x22()\p{Pd}\p{Pi}\p{Pf}¡¿…、。，！？",
}
_DERIVED_CHAR_CLASSES = {
    "blanks": "length(text) - length(replace(text, ' ')) + breaks",
    "letters": "length(replace(text, ' ')) - length(marks)",
    "symbols": "length(marks) - capitals - digits - breaks - punctuation",
}
_CHAR_CLASSES = ("letters", "capitals", "digits", "blanks", "punctuation", "symbols")
# Words never contain spaces, so these keys let per-document metrics share an aggregation with words without colliding.
_METRIC_KEYS = {name: f" {name}" for name in ("documents", *_CHAR_CLASSES)}
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LanguageProfile:
    """The typical share of each character class and each common word in a language's prose."""

    lang: str
    class_shares: tuple[float, ...]
    word_shares: dict[str, float]

    @property
    def word_histogram(self) -> list[float]:
        """The shares of the common words, followed by the combined share of all other words."""
        return [
            *self.word_shares.values(),
            max(0.0, 1 - sum(self.word_shares.values())),
        ]


@dataclass(frozen=True)
class LanguageProfileTable:
    """Profiles too numerous to inline in a query: a list for the ``largest`` languages and a table of all ``others``.

    The table has columns ``lang``, ``classes`` (character class shares), ``common`` (common words) and ``words`` (their histogram).
    """

    largest: Sequence[LanguageProfile]
    others: DataFrame


LanguageProfiles = Sequence[LanguageProfile] | LanguageProfileTable


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a text.

    Histograms of short texts have more sampling noise, so the tolerance for word divergence is
    ``max_word_distance**2 + word_noise / n_words``, and likewise for characters. Each divergence is
    divided by its tolerance, and the two ratios must sum to at most 1.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.20
    max_word_distance: float = 0.31
    char_noise: float = 3.0
    word_noise: float = 8.0


def build_language_profiles(
    docs: DataFrame,
    common_words: int = 16,
    min_documents: int = 5,
    max_inlined: int = 64,
) -> LanguageProfiles:
    """Build a profile for each ``lang`` value from all words in all of its prose documents.

    Prose is any text of at least 200 characters that is mostly lowercase letters and has very few symbols.
    Each share is the median of its per-fold means. Duplicate texts hash to the same fold, so they cannot
    skew a profile, however many there are. A null or missing ``lang`` is treated as the empty string.
    Languages with fewer than ``min_documents`` get no profile, and empty input produces no profiles.

    Returns a list for up to ``max_inlined`` profiles, and otherwise a :class:`LanguageProfileTable` materialized
    in the shared folder. ``max_inlined`` does not affect which texts are kept.
    """
    with temporary_tables(docs.sparkSession) as store:
        share_sums = union_by_name(
            store(_sum_shares_by_fold(_select_prose(docs, pass_idx)))
            for pass_idx in range(_NUM_PASSES)
        )
        is_metric_sql = f"word IN ({sql_literal_list(*_METRIC_KEYS.values())})"
        pivot_exprs = {
            name: f"max(if(word = {sql_literal(key)}, total, NULL))"
            for name, key in _METRIC_KEYS.items()
        }
        fold_totals = store(
            share_sums.filter(is_metric_sql)
            .groupBy("lang", "fold")
            .agg(*alias_exprs(**pivot_exprs))
        )
        medians_sql = f"array({', '.join(f'round(median({name} / documents), 6)' for name in _CHAR_CLASSES)})"
        languages = (
            fold_totals.groupBy("lang")
            .agg(
                *alias_exprs(
                    size="sum(documents)",
                    n_folds="cast(count(*) AS int)",
                    class_shares=medians_sql,
                )
            )
            .filter(f"size >= {min_documents}")
        )
        languages = store(languages)
        shares = _compute_word_shares(
            share_sums.filter(f"NOT {is_metric_sql}"), fold_totals, languages
        )
        ranked = shares.select(
            "*",
            *alias_exprs(
                place="row_number() OVER (PARTITION BY lang ORDER BY share DESC, word)"
            ),
        )
        top_words = ranked.filter(f"place <= {common_words}").groupBy("lang")
        top_words = top_words.agg(
            *alias_exprs(found="sort_array(collect_list(struct(word, share)))")
        )
        profiles_df = lookup_join(languages, top_words, ["lang"], "left")
        profiles_df = profiles_df.select(
            "lang",
            "size",
            "class_shares",
            *alias_exprs(word_shares="coalesce(found, array())"),
        )
        return _to_language_profiles(store(profiles_df), max_inlined)


def evaluate_documents(
    docs: DataFrame,
    profiles: LanguageProfiles,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and apply the rules in one pass. A profile list needs no shuffle; a profile table needs one join.

    Returns ``doc_id`` and:

    * ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (any of ``#*$%&|<>``),
      ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in
      a trigram that occurs more than once in the text).
    * ``base_failed``: the text has too few words or too many repeated words.
    * ``nearest_lang`` with its ``char_distance`` and ``word_distance``, from 0 to 1. The nearest profile is
      used rather than the declared language, so a wrong ``lang`` never causes a rejection. The search of a
      :class:`LanguageProfileTable` stops early if one of its largest languages or the declared one is close enough.
    * ``kept``: the base rules pass and the distances are within the :class:`QualityThresholds`. If the declared
      language has no profile, its common words are unknown and only the character distance is used.

    Returns one row per input row, including duplicates and null ids; empty input produces empty output.
    A null or empty text has zero counts and fails, and long texts are not truncated. Distances are null for
    texts below the minimum length, and when there are no profiles, in which case only the base rules apply.
    Ties between profiles are broken by language name.
    """
    evaluated = _apply_quality_rules(
        docs, "cast(doc_id AS bigint)", profiles, thresholds
    )
    result_columns = (
        "base_failed",
        "kept",
        "nearest_lang",
        "char_distance",
        "word_distance",
    )
    return evaluated.select(
        *alias_exprs(doc_id="carried"), *_COUNT_COLUMNS, *result_columns
    )


def filter_documents(
    docs: DataFrame,
    profiles: LanguageProfiles,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that :func:`evaluate_documents` marks as ``kept``, with all columns unchanged."""
    return (
        _apply_quality_rules(docs, "struct(*)", profiles, thresholds)
        .filter("kept")
        .select("carried.*")
    )


def _to_language_profiles(profiles_df: DataFrame, max_inlined: int) -> LanguageProfiles:
    top_rows = (
        profiles_df.orderBy(["size", "lang"], ascending=[False, True])
        .drop("size")
        .take(max_inlined + 1)
    )
    largest = [
        LanguageProfile(lang, tuple(class_shares), dict(word_shares))
        for lang, class_shares, word_shares in sorted(top_rows[:max_inlined])
    ]
    if len(top_rows) <= max_inlined:
        return largest
    other_share_sql = "greatest(0D, 1 - aggregate(word_shares.share, 0D, (sum, share) -> sum + share))"
    columns = alias_exprs(
        classes="class_shares",
        common="word_shares.word",
        words=f"array_append(word_shares.share, {other_share_sql})",
    )
    other_profiles = profiles_df.filter(
        ~profiles_df.lang.isin([profile.lang for profile in largest])
    )
    return LanguageProfileTable(
        largest, materialize(other_profiles.select("lang", *columns))
    )


def _apply_quality_rules(
    docs: DataFrame,
    passthrough_sql: str,
    profiles: LanguageProfiles,
    thresholds: QualityThresholds,
) -> DataFrame:
    has_table = isinstance(profiles, LanguageProfileTable)
    inlined = profiles.largest if has_table else profiles
    vocabulary = sorted({word for profile in inlined for word in profile.word_shares})
    is_known_sql = (
        f"lang IN ({sql_literal_list(*(profile.lang for profile in inlined))})"
        if inlined
        else "false"
    )
    df = _with_char_class_shares(
        docs.select(
            *alias_exprs(carried=passthrough_sql, lang=_lang_sql(docs), text=TEXT_SQL)
        )
    )
    df = _with_base_counts(
        _select_with_optimizer_barrier(
            df, "carried", "lang", "text", "marks", "classes", words=WORDS_SQL
        )
    )
    required_columns = (
        ("classes", "uses", "lang", "words") if has_table else ("classes", "uses")
    )
    df = _select_with_optimizer_barrier(
        _with_word_counts(df, vocabulary),
        "carried",
        *required_columns,
        *_COUNT_COLUMNS,
        is_known=is_known_sql,
    )
    too_short_sql = f"n_words < {max(thresholds.min_words, 1)}"
    nearest_sql = f"if({too_short_sql}, NULL, {_nearest_inlined_profile_sql(inlined, vocabulary, thresholds)})"
    if has_table:
        df, nearest_sql = _search_profile_table(
            df, profiles.others, nearest_sql, too_short_sql, thresholds
        )
    base_failed_sql = f"{too_short_sql} OR 100 * n_repeat_words > {thresholds.max_repeat_percent} * n_words"
    df = _select_with_optimizer_barrier(
        df, "carried", *_COUNT_COLUMNS, nearest=nearest_sql, base_failed=base_failed_sql
    )
    return df.select(
        "*",
        "nearest.*",
        *alias_exprs(kept="NOT base_failed AND coalesce(nearest.excess <= 1, true)"),
    )


def _lang_sql(docs: DataFrame) -> str:
    return (
        "coalesce(cast(lang AS string), '')"
        if "lang" in map(str.lower, docs.columns)
        else "''"
    )


def _select_with_optimizer_barrier(
    df: DataFrame, *columns: str, **expressions: str
) -> DataFrame:
    """Select through a generator to stop the optimizer from inlining expensive expressions into downstream operators."""
    fields = [
        *columns,
        *(f"{expression} AS {name}" for name, expression in expressions.items()),
    ]
    return df.selectExpr(f"inline(array(struct({', '.join(fields)})))")


def _with_char_class_shares(df: DataFrame) -> DataFrame:
    count_exprs = {
        name: f"length(regexp_replace(marks, r'[^{pattern}]+', ''))"
        for name, pattern in _CHAR_CLASS_PATTERNS.items()
    }
    for exprs in (
        {"marks": _STRIP_LOWERCASE_SQL, "chars": "greatest(length(text), 1)"},
        count_exprs,
        _DERIVED_CHAR_CLASSES,
    ):
        df = df.select("*", *alias_exprs(**exprs))
    return df.select(
        "*",
        *alias_exprs(
            classes=f"array({', '.join(f'{name} / chars' for name in _CHAR_CLASSES)})"
        ),
    )


def _with_base_counts(df: DataFrame) -> DataFrame:
    """Add the base count columns. Word trigrams are sorted so that duplicates are adjacent."""
    slices_sql = ", ".join(
        f"slice(words, {start}, greatest(size(words) - 2, 0))" for start in (1, 2, 3)
    )
    same_trigram_sql = " AND ".join(f"a.`{field}` = b.`{field}`" for field in (2, 1, 0))
    positions_sql = ", ".join(
        f"{trigram}.`3` + {offset}" for trigram in "ab" for offset in range(3)
    )
    repeats_sql = f"zip_with(triples, slice(triples, 2, size(triples)), (a, b) -> if({same_trigram_sql}, array({positions_sql}), array()))"
    helper_columns = alias_exprs(
        triples=f"sort_array(arrays_zip({slices_sql}, sequence(0, greatest(size(words) - 3, 0))))",
        lines=r"filter(split(text, '\n'), line -> line RLIKE r'\S')",
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "length(regexp_replace(marks, '[^#*$%&|<>]+', ''))",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"size(array_distinct(flatten({repeats_sql})))",
    }
    return df.select("*", *helper_columns).select(
        "*", *alias_exprs(**{k: f"cast({v} AS bigint)" for k, v in count_exprs.items()})
    )


def _with_word_counts(df: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Add the count of each word in the sorted ``vocabulary``: its run length in the sorted matches, minus one sentinel."""
    if not vocabulary:
        return df.select("*", *alias_exprs(uses="array(0)"))
    vocabulary_sql = sql_literal_list(*vocabulary)
    run_ends_sql = "zip_with(hits, slice(hits, 2, size(hits)), (word, following) -> NOT word <=> following)"
    for exprs in (
        {
            "hits": f"sort_array(concat(filter(words, word -> word IN ({vocabulary_sql})), array({vocabulary_sql})))"
        },
        {
            "ends": f"array_compact(transform({run_ends_sql}, (change, at) -> if(change, at, NULL)))"
        },
        {
            "uses": "zip_with(ends, array_prepend(ends, -1), (last, before) -> last - before - 1)"
        },
    ):
        df = df.select("*", *alias_exprs(**exprs))
    return df


def _search_profile_table(
    df: DataFrame,
    profiles_df: DataFrame,
    nearest_inlined_sql: str,
    too_short_sql: str,
    thresholds: QualityThresholds,
) -> tuple[DataFrame, str]:
    """Extend the search to a profile table, returning the updated DataFrame and the SQL for the nearest profile.

    Each text is joined to its declared language's profile. Only texts that are still too far from every
    profile checked are compared with the whole table, since their ``lang`` may be wrong.
    """
    word_count_sql = "size(words) - size(array_remove(words, word))"
    df = lookup_join(
        df,
        profiles_df.select("lang", *alias_exprs(declared="struct(*)")),
        ["lang"],
        "left",
    )
    df = df.withColumn("is_known", df.is_known | df.declared.isNotNull())
    declared_sql = f"if({too_short_sql} OR declared IS NULL, NULL, {_nearest_profile_sql('array(declared)', word_count_sql, thresholds)})"
    best_candidate_sql = f"least({nearest_inlined_sql}, {declared_sql})"
    df = _select_with_optimizer_barrier(
        df,
        "carried",
        "is_known",
        "classes",
        "words",
        *_COUNT_COLUMNS,
        likely=best_candidate_sql,
    )
    df = add_summary_columns(
        df, profiles_df.agg(*alias_exprs(others="collect_list(struct(*))"))
    )
    df = df.select("*", *alias_exprs(remaining="if(likely.excess > 1, others, NULL)"))
    return (
        df,
        f"least(likely, {_nearest_profile_sql('remaining', word_count_sql, thresholds)})",
    )


def _nearest_inlined_profile_sql(
    profiles: Sequence[LanguageProfile],
    vocabulary: Sequence[str],
    thresholds: QualityThresholds,
) -> str:
    """Like :func:`_nearest_profile_sql`, with profiles inlined as literals and each word given as its index in ``uses``."""
    if not profiles:
        return "cast(NULL AS struct<excess double, nearest_lang string, char_distance double, word_distance double>)"
    word_to_index = {word: i for i, word in enumerate(vocabulary)}
    structs_sql = ", ".join(
        f"struct({sql_literal(profile.lang)} AS lang, {_array_literal(profile.class_shares, 'double')} AS classes, "
        f"{_array_literal(map(word_to_index.get, profile.word_shares), 'int')} AS common, "
        f"{_array_literal(profile.word_histogram, 'double')} AS words)"
        for profile in profiles
    )
    return _nearest_profile_sql(f"array({structs_sql})", "uses[word]", thresholds)


def _nearest_profile_sql(
    profiles_sql: str, word_count_sql: str, thresholds: QualityThresholds
) -> str:
    """Build SQL for the profile with the lowest divergence relative to the tolerances. ``word_count_sql`` counts a common ``word``."""
    with_counts_sql = (
        f"transform({profiles_sql}, own -> struct(own.lang AS lang, own.classes AS classes, own.words AS words, "
        f"transform(own.common, word -> {word_count_sql}) AS uses))"
    )
    other_count_sql = "n_words - aggregate(own.uses, 0, (total, used) -> total + used)"
    shares_sql = f"array_append(transform(own.uses, used -> used / n_words), ({other_count_sql}) / n_words)"
    divergences_sql = (
        f"transform({with_counts_sql}, own -> struct(own.lang AS lang, "
        f"{_js_divergence_sql('classes', 'own.classes')} AS chars, {_js_divergence_sql(shares_sql, 'own.words')} AS words))"
    )
    normalized_divergence_sql = (
        f"gap.chars / ({thresholds.max_char_distance**2!r}D + {thresholds.char_noise!r}D / n_words) + "
        f"int(is_known) * gap.words / ({thresholds.max_word_distance**2!r}D + {thresholds.word_noise!r}D / n_words)"
    )
    return (
        f"array_min(transform({divergences_sql}, gap -> struct({normalized_divergence_sql} AS excess, gap.lang AS nearest_lang, "
        "sqrt(gap.chars) AS char_distance, sqrt(gap.words) AS word_distance)))"
    )


def _js_divergence_sql(p_sql: str, q_sql: str) -> str:
    """Build SQL for the Jensen-Shannon divergence of two distributions, in bits. Its square root is the distance."""
    term_sql = "if(p > 0, p * log2(2 * p / (p + q)), 0D) + if(q > 0, q * log2(2 * q / (p + q)), 0D)"
    return f"greatest(0D, aggregate(zip_with({p_sql}, {q_sql}, (p, q) -> {term_sql}), 0D, (sum, term) -> sum + term) / 2)"


def _array_literal(values: Iterable[float], element_type: str) -> str:
    return f"cast(array({', '.join(f'{value!r}D' for value in values)}) AS array<{element_type}>)"


def _select_prose(docs: DataFrame, pass_idx: int) -> DataFrame:
    """Select the prose documents in one pass's folds, with their ``lang``, ``fold`` and ``classes``."""
    fold_sql = f"pmod(xxhash64(text), {_NUM_FOLDS})"
    texts = _select_with_optimizer_barrier(docs, lang=_lang_sql(docs), text=TEXT_SQL)
    texts = texts.filter(
        f"{fold_sql} % {_NUM_PASSES} = {pass_idx} AND length(text) >= 200"
    )
    with_classes = _select_with_optimizer_barrier(
        _with_char_class_shares(texts),
        "lang",
        "text",
        "marks",
        "symbols",
        "classes",
        fold=fold_sql,
    )
    return with_classes.filter(
        "50 * symbols < length(text) AND 4 * length(marks) < length(text)"
    )


def _sum_shares_by_fold(prose: DataFrame) -> DataFrame:
    """Sum each word's share and each metric over the texts in a fold, returning ``(lang, fold, word, total)`` rows."""
    tokenized = prose.select(
        "lang",
        "fold",
        *alias_exprs(measures="array_prepend(classes, 1D)", words=WORDS_SQL),
    )
    weighted = _select_with_optimizer_barrier(
        tokenized, *tokenized.columns, weight="1 / greatest(size(words), 1)"
    )
    explode_sql = f"posexplode(concat(array({sql_literal_list(*_METRIC_KEYS.values())}), words)) AS (at, word)"
    exploded = weighted.selectExpr("lang", "fold", "measures", "weight", explode_sql)
    return exploded.groupBy("lang", "fold", "word").agg(
        *alias_exprs(total="sum(coalesce(get(measures, at), weight))")
    )


def _compute_word_shares(
    share_sums: DataFrame, fold_totals: DataFrame, languages: DataFrame
) -> DataFrame:
    """Return ``(lang, word, share)`` rows for the words that occur in more than half of a language's folds."""
    means = lookup_join(share_sums, fold_totals, ["lang", "fold"]).select(
        "lang", "word", *alias_exprs(mean="total / documents")
    )
    ranked = means.select(
        "*",
        *alias_exprs(
            place="row_number() OVER (PARTITION BY word, lang ORDER BY mean DESC)"
        ),
    )
    medians = lookup_join(ranked, languages, ["lang"]).filter(
        "place = int(n_folds / 2) + 1"
    )
    return medians.select("lang", "word", *alias_exprs(share="round(mean, 6)")).filter(
        "share > 0"
    )
