"""Tests for parsing campaign service responses. All bodies are synthetic; some are intentionally malformed."""

from poolstay.operators.campaigns import flatten_campaigns
from tests.support import frame, to_sorted_tuples


def flatten(spark, bodies, *columns):
    responses = frame(
        spark,
        [{"response_id": n, "body": body} for n, body in enumerate(bodies)],
        "campaign_payloads",
    )
    return to_sorted_tuples(flatten_campaigns(responses).select(*columns))


def test_numeric_literals_are_preserved_verbatim(spark):
    numbers = ["1.10", "8.2e-05", "1E+2", "-0", "0.0", "-0.50", "9" * 1500]
    body = "[" + ",".join(f'{{"amount": {number}}}' for number in numbers) + "]"
    assert flatten(spark, [body], "pos", "amount") == list(enumerate(numbers))


def test_strings_are_unescaped_but_otherwise_unchanged(spark):
    body = r'[{"id": " 1, \"a\": 2 \\", "ID": "other", "params": {"symbolRewardToken": "₮$1 "}}]'
    assert flatten(spark, [body], "campaign_id", "symbol_reward_token") == [
        (' 1, "a": 2 \\', "₮$1 ")
    ]


def test_long_escaped_strings_are_not_truncated(spark):
    assert flatten(spark, ['[{"id": "' + "a\\n" * 50_000 + '"}]'], "campaign_id") == [
        ("a\n" * 50_000,)
    ]


def test_nested_fields_with_wrong_type_become_null(spark):
    body = '[{"params": "none", "dailyRewardsBreakdown": {"value": 1}, "id": 4}, {}]'
    columns = ("pos", "campaign_id", "symbol_reward_token", "daily_rewards_value")
    assert flatten(spark, [body], *columns) == [
        (0, "4", None, None),
        (1, None, None, None),
    ]


def test_only_json_arrays_of_objects_produce_rows(spark):
    not_arrays = [
        None,
        "",
        "[]",
        "null",
        '"[]"',
        '{"id": 1}',
        '[1, {"id": 1}]',
        '[null, {"id": 1}]',
        '[[{"id": 1}]]',
    ]
    not_json = [
        '[{"id": 1}',
        '[{"id": 1}] x',
        '[{"id": 1}]}',
        '[{"id": 1},]',
        "[{'id': 1}]",
        '[{"id": 1}], "a": 1',
    ]
    bad_numbers = [
        '[{"id": 01}]',
        '[{"id": 1.}]',
        '[{"id": NaN}]',
        '[{"id": 1, 2: 3}]',
        '[{"id": --1}]',
    ]
    assert flatten(spark, not_arrays + not_json + bad_numbers, "response_id") == []


def test_first_reward_is_parsed_when_later_reward_is_malformed(spark):
    reward = '{"value": 1.50, "token": {"symbol": "A"}}'
    bodies = [
        f'[{{"dailyRewardsBreakdown": [{entries}]}}]'
        for entries in (f"{reward}, 5", f"5, {reward}")
    ]
    rewards = flatten(
        spark,
        bodies,
        "response_id",
        "daily_rewards_value",
        "daily_rewards_token_symbol",
    )
    assert rewards == [(0, "1.50", "A"), (1, None, None)]
