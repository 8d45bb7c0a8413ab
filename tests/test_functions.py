"""Tests for scalar functions, using Python integers and ``math`` as the reference."""

import math
from decimal import Decimal
from random import Random

import pytest

from poolstay.functions import sql_literal, alias_exprs, parsing, wide, words
from tests.support import assert_same_rows, frame, to_sorted_tuples, word


def evaluate_expression(spark, expression, values, dtype="string"):
    df = frame(spark, enumerate(values), f"id int, x {dtype}").repartition(2)
    return [
        value
        for _, value in to_sorted_tuples(df.selectExpr("id", f"{expression} AS y"))
    ]


def assert_expression_results(spark, expression, cases):
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def test_parse_long_accepts_only_64_bit_decimal_or_hex(spark):
    valid_cases = {
        "31": 31,
        "0x1f": 31,
        "0x1F": 31,
        "-007": -7,
        "0x" + "0" * 70 + "a": 10,
        str(-(2**63)): -(2**63),
    }
    invalid_inputs = [
        None,
        "",
        "None",
        "18.0",
        " 7",
        "7\n",
        "+7",
        "0X1f",
        "-0x1",
        "0x",
        "0x1z",
        str(2**63),
        hex(2**63),
    ]
    assert_expression_results(
        spark, parsing.parse_long("x"), {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


def test_parse_wide_int_returns_canonical_form(spark):
    cases = {"007": "7", "-007": "-7", "-0": "0", "000": "0", "9" * 78: "9" * 78}
    assert_expression_results(
        spark,
        parsing.parse_wide_int("x"),
        {**cases, **dict.fromkeys(["9" * 79, "0x10", "1e3", "-", "5\n", ""])},
    )
    assert_expression_results(
        spark,
        parsing.is_positive_wide_int("x"),
        {"01": True, "00": False, "-1": False, "1" * 79: False},
    )


def test_parse_decimal_rounds_half_away_from_zero(spark):
    cases = {
        "0.0000005": Decimal("0.000001"),
        "-5e-7": Decimal("-0.000001"),
        "4.99e-7": 0,
        "1e-999999999": 0,
        "99999999999999.999999": Decimal("99999999999999.999999"),
    }
    invalid_inputs = ["99999999999999.9999995", "1e999999999", "NaN", " 1", "1d"]
    assert_expression_results(
        spark,
        parsing.parse_decimal("x", 20, 6),
        {**cases, **dict.fromkeys(invalid_inputs)},
    )


def test_sql_literal_escapes_quotes_and_backslashes(spark):
    text = "it's a \\ and a \\' and ${spark.app.name}"
    assert spark.range(1).selectExpr(sql_literal(text)).first()[0] == text


def test_abi_word_encoding_round_trips(spark):
    rng = Random(1)
    boundary_values = [
        2**bits + offset
        for bits in (0, 60, 63, 64, 128, 160, 254)
        for offset in (-1, 0, 1)
    ]
    magnitudes = [
        *boundary_values,
        2**255 - 1,
        *(rng.getrandbits(bits) for bits in range(1, 255)),
    ]
    values = [-(2**255), *magnitudes, *(-magnitude for magnitude in magnitudes)]
    for convert_case in (str.lower, str.upper):
        encoded = [convert_case(word(value)) for value in values]
        assert evaluate_expression(spark, words.signed("x"), encoded) == [
            str(value) for value in values
        ]
        assert evaluate_expression(spark, words.unsigned("x"), encoded) == [
            str(value % 2**256) for value in values
        ]


def test_short_abi_words_decode_as_non_negative(spark):
    assert_expression_results(
        spark, words.signed("x"), {"": "0", "ff": "255", "f" * 63: str(16**63 - 1)}
    )


def test_wide_sums_match_python_integers(spark):
    rng = Random(2)
    magnitudes = [0, 1, 10**26 - 1, 10**26, 10**38, 10**52 - 1, 10**52, 10**78 - 1]
    groups = [
        [
            rng.choice((1, -1))
            * rng.choice([*magnitudes, rng.getrandbits(rng.randrange(1, 256))])
            for _ in range(n)
        ]
        for n in [rng.randrange(1, 6) for _ in range(1500)]
    ]
    df = frame(
        spark,
        [(key, str(term)) for key, terms in enumerate(groups) for term in terms],
        "key int, x string",
    )
    sums = (
        df.select("key", *alias_exprs(v=wide.to_limbs("x")))
        .groupBy("key")
        .agg(*alias_exprs(v=wide.total("v")))
    )
    results = sums.select(
        "key",
        *alias_exprs(
            text=wide.to_text("v"), near=wide.to_double("v"), up=wide.is_positive("v")
        ),
    )
    totals = [sum(terms) for terms in groups]
    assert_same_rows(
        results,
        [
            (key, str(total), float(total), total > 0)
            for key, total in enumerate(totals)
        ],
        1e-14,
    )
    sorted_sums = sums.select("key", *alias_exprs(v=wide.normalize("v"))).orderBy(
        "v", "key"
    )
    assert [row.key for row in sorted_sums.collect()] == sorted(
        range(len(totals)), key=totals.__getitem__
    )


def test_limbs_stay_exact_after_summing_hundreds_of_billions_of_terms(spark):
    rng = Random(3)
    triples = [
        [rng.choice((0, 1, -1)) * rng.randrange(4 * 10**37) for _ in range(3)]
        for _ in range(300)
    ]
    limbs_expr = f"CAST(struct({', '.join(f'split_part(x, {sql_literal(' ')}, {n})' for n in (1, 2, 3))}) AS {wide.LIMBS_TYPE})"
    limb_strings = [" ".join(map(str, triple)) for triple in triples]
    values = [high * 10**52 + mid * 10**26 + low for high, mid, low in triples]
    assert evaluate_expression(spark, wide.to_text(limbs_expr), limb_strings) == [
        str(value) for value in values
    ]
    assert evaluate_expression(
        spark, wide.to_double(limbs_expr), limb_strings
    ) == pytest.approx([float(value) for value in values], rel=1e-14)
