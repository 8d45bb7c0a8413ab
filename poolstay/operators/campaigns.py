"""Transform tracked URLs and stored API responses into rows of the reward campaign table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, from_json, lit, regexp_replace

from poolstay.functions import alias_exprs
from poolstay.operators.joins import lookup_join
from poolstay.sources.schemas import CAMPAIGN_RESPONSE, DAILY_REWARD

# Matches the next unquoted JSON number (group 2) and the text before it (group 1), skipping string literals.
_NEXT_JSON_NUMBER = r"""(?x)
    \G ( (?: [^"\d-]++ | " (?: [^"\\]++ | \\. )*+ " )*+ )
    ( -? (?: 0 | [1-9]\d*+ ) (?: \.\d++ )?+ (?: [eE][+-]?\d++ )?+ ) (?! \s*: )
"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def flatten_campaigns(responses: DataFrame) -> DataFrame:
    """Explode each response into one row per campaign, with string fields and the array index ``pos``.

    A body that is not a JSON array of objects produces no rows. Only the first daily reward entry
    is read.
    """
    is_valid_array = "is_one_value AND envelope.read_to_end AND forall(envelope.items, item -> item IS NOT NULL)"
    exploded_df = _parse_bodies(responses).selectExpr(
        "*", f"posexplode(if({is_valid_array}, envelope.items, NULL)) AS (pos, item)"
    )
    # Parse the first entry separately so that a malformed later entry cannot null it out.
    first_entry = "get(item.dailyRewardsBreakdown, 0)"
    reward = f"from_json(if(startswith({first_entry}, '{{'), {first_entry}, NULL), '{DAILY_REWARD}')"
    return exploded_df.selectExpr(
        "response_id",
        "fetched_at",
        "pos",
        "item.id AS campaign_id",
        "opportunity_id",
        "item.startTimestamp AS start_timestamp",
        "item.endTimestamp AS end_timestamp",
        "item.amount AS amount",
        "item.params.symbolRewardToken AS symbol_reward_token",
        "item.params.decimalsRewardToken AS decimals_reward_token",
        f"{reward}.value AS daily_rewards_value",
        f"{reward}.token.symbol AS daily_rewards_token_symbol",
    )


def resolve_opportunities(
    tracked_pools: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Resolve each tracked URL, which ends in ``/<chain>/<type>/<address>``, to its opportunity.

    If several opportunities match, the first one listed is used. ``opportunity_id`` is null if none match.
    """

    def url_segment(index: int) -> str:
        return f"if(size(segments) >= 3, element_at(segments, {index}), NULL)"

    parsed_urls = (
        tracked_pools.filter("opportunity_url IS NOT NULL")
        .selectExpr(
            "chain_name", "lower(pool_address) AS pool_address", "opportunity_url"
        )
        .distinct()
        .select("*", *alias_exprs(segments="split(opportunity_url, '/')"))
        .select(
            "*",
            *alias_exprs(
                url_chain=url_segment(-3),
                url_type=url_segment(-2),
                url_address=url_segment(-1),
            ),
        )
        .select("*", *alias_exprs(address="lower(url_address)"))
    )
    opportunity_lookup = (
        opportunities.filter("explorer_address IS NOT NULL")
        .groupBy(
            *alias_exprs(
                url_chain="chain_name",
                url_type="type",
                address="lower(explorer_address)",
            )
        )
        .agg(*alias_exprs(opportunity_id="min(struct(pos, id)).id"))
    )
    return lookup_join(
        parsed_urls, opportunity_lookup, ["url_chain", "url_type", "address"], "left"
    ).drop("segments", "address")


def deduplicate_campaigns(
    campaigns: DataFrame, order: Sequence[str] = ("fetched_at", "response_id", "pos")
) -> DataFrame:
    """Keep the earliest row per campaign id. Spark applies the rank limit within each task before the shuffle."""
    row_number_expr = (
        f"row_number() OVER (PARTITION BY campaign_id ORDER BY {', '.join(order)})"
    )
    ranked_df = campaigns.filter("campaign_id IS NOT NULL").select(
        "*", *alias_exprs(_version=row_number_expr)
    )
    return ranked_df.filter("_version = 1").drop("_version")


def filter_new_campaigns(
    candidates: DataFrame, stored_campaigns: DataFrame
) -> DataFrame:
    """Return the candidates whose id is not already stored, comparing ids as exact strings."""
    return candidates.join(
        stored_campaigns.select("campaign_id").distinct(), "campaign_id", "left_anti"
    )


def _parse_bodies(responses: DataFrame) -> DataFrame:
    """Add each body's parsed ``envelope`` and an ``is_one_value`` flag for whether it is a single valid JSON value.

    ``from_json`` alone is too lenient. It normalises unquoted numbers (``1.10`` to ``1.1``), so they
    are quoted first. It accepts a single object as an array, so the body is parsed as a field of an
    envelope. It also ignores some syntax errors, so wrapping the body in an array must yield exactly
    one element.
    """
    quoted_df = responses.withColumn(
        "body", regexp_replace("body", _NEXT_JSON_NUMBER, '$1"$2"')
    )
    envelope = concat(lit('{"items":'), "body", lit(',"read_to_end":true}'))
    return quoted_df.select(
        "*",
        from_json(
            envelope,
            f"items {CAMPAIGN_RESPONSE}, read_to_end boolean",
            _STRICT_JSON_OPTIONS,
        ).alias("envelope"),
        *alias_exprs(is_one_value="json_array_length(concat('[', body, ']')) = 1"),
    )
