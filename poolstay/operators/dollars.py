"""USD prices of pool tokens, and USD valuation of fees, returns and total value locked (TVL).

Functions that take ``prices`` or ``periods`` may read them more than once, so pass materialised DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolstay.domain import DAY, LP_KEY, POOL_KEY, POSITION
from poolstay.functions import alias_exprs, wide
from poolstay.functions.dates import day_number
from poolstay.operators.incentives import PERIOD_KEY
from poolstay.operators.intervals import point_in_interval_join
from poolstay.operators.joins import lookup_join, union_by_name, add_summary_columns
from poolstay.operators.series import forward_fill_days, pack_daily_series
from poolstay.operators.staging import POSITION_KEY

UNIT_PRICE_COLUMNS = (*POOL_KEY, "event_date", "unit0_usd", "unit1_usd")

_TOKEN_KEY = ("chain_name", "token")
_TOKEN_INDEXES = (0, 1)
_YEAR = 365 * DAY


def pool_prices_usd(pool_tokens: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return both tokens' USD price, price age in days and USD value per raw unit, for each pool and UTC day.

    A day's price is the latest positive, finite quote as of the end of that day; timestamp ties go to the
    higher price. Each pool's series runs from its first quoted day to the last day with a quote for any token.

    Pools are joined to one array of closing prices per token, whose size is bounded by the number of days.
    The arrays are exploded into daily rows only after the last shuffle.
    """
    valid_quotes = quotes.filter(
        "quote_timestamp IS NOT NULL AND price_usd > 0 AND price_usd < double('inf')"
    )
    quotes_by_day = valid_quotes.groupBy(
        "chain_name",
        *alias_exprs(token="lower(token_address)", day=day_number("quote_timestamp")),
    )
    closing_prices = quotes_by_day.agg(
        *alias_exprs(price="max(struct(quote_timestamp, price_usd)).price_usd")
    )
    last_day = valid_quotes.agg(
        *alias_exprs(last_day=day_number("max(quote_timestamp)"))
    )
    price_histories = pack_daily_series(closing_prices, _TOKEN_KEY, "price", "closes")

    pools = pool_tokens.select(
        *POOL_KEY,
        "decimals0",
        "decimals1",
        *alias_exprs(token0="lower(token0)", token1="lower(token1)"),
    )
    pool_sides = pools.selectExpr(
        "*", "posexplode(array(token0, token1)) AS (side, token)"
    )
    pivot_exprs = {
        f"closes{side}": f"first(closes) FILTER (WHERE side = {side})"
        for side in _TOKEN_INDEXES
    }
    side_histories = lookup_join(
        pool_sides, price_histories.hint("merge"), _TOKEN_KEY
    ).repartition(*POOL_KEY)
    pool_histories = side_histories.groupBy(*pools.columns).agg(
        *alias_exprs(**pivot_exprs)
    )
    filled_arrays = ", ".join(
        forward_fill_days(closes_col, "last_day") for closes_col in pivot_exprs
    )
    daily_prices = add_summary_columns(pool_histories, last_day).selectExpr(
        "*", f"posexplode(arrays_zip({filled_arrays})) AS (back, latest)"
    )
    output_exprs = {"event_date": "date_from_unix_date(last_day - back)"}
    for side in _TOKEN_INDEXES:
        output_exprs[f"price{side}_usd"] = f"latest.`{side}`.price"
        output_exprs[f"age{side}_days"] = f"last_day - back - latest.`{side}`.day"
        output_exprs[f"unit{side}_usd"] = (
            f"latest.`{side}`.price / pow(10, decimals{side})"
        )
    return daily_prices.select(*POOL_KEY, *alias_exprs(**output_exprs))


def position_fee_income(
    collects: DataFrame, burns: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute each position's exact fees: tokens collected minus tokens released by its staged Burns.

    Input rows are deduplicated. Fees are valued on the day of the last Collect. The USD value is null
    if either token's fee is negative, which means that released tokens are still uncollected.
    """
    burn_amounts = burns.distinct().select(*POSITION, *_amount_limb_columns())
    collect_amounts = collects.distinct().select(
        *POSITION,
        *_amount_limb_columns(),
        *alias_exprs(is_paid="true", paid_at="block_timestamp"),
    )
    count_exprs = {
        "n_collects": "count(is_paid)",
        "n_burns": "count_if(is_paid IS NULL)",
    }
    totals = _with_signed_amounts(
        union_by_name([collect_amounts, burn_amounts]), "is_paid"
    ).groupBy(*POSITION)
    totals = totals.agg(
        *alias_exprs(
            **count_exprs,
            **_token_sum_exprs("net", "signed{}"),
            last_collect_timestamp="max(paid_at)",
        )
    )
    fees = totals.select(
        "*",
        *alias_exprs(
            **{f"fees{side}": wide.to_text(f"net{side}") for side in _TOKEN_INDEXES}
        ),
    )
    has_uncollected = "startswith(fees0, '-') OR startswith(fees1, '-')"
    fees_usd = (
        f"if({has_uncollected}, NULL, {_usd_value('double(fees0)', 'double(fees1)')})"
    )
    return _join_prices(fees, "last_collect_timestamp", prices).select(
        *POOL_KEY,
        *alias_exprs(position_key=POSITION_KEY),
        *POSITION[len(POOL_KEY) :],
        *count_exprs,
        "fees0",
        "fees1",
        "last_collect_timestamp",
        *alias_exprs(fees_usd=fees_usd),
    )


def lp_realised_returns(
    lps: DataFrame,
    events: DataFrame,
    prices: DataFrame,
    fees: DataFrame,
    rewards: DataFrame,
) -> DataFrame:
    """Compute each exited provider's profit relative to holding their tokens, at exit-day prices.

    ``divergence_usd`` is withdrawals minus deposits. ``needed_rewards`` flags providers who were
    profitable only because of rewards. ``fees`` is per position and ``rewards`` is per period.
    """
    event_amounts = (
        events.drop("position_key")
        .distinct()
        .select(*LP_KEY, "event_type", *_amount_limb_columns())
    )
    sum_exprs = {
        **_token_sum_exprs("deposit", "if(event_type = 'Mint', limbs{}, NULL)"),
        **_token_sum_exprs("change", "signed{}"),
    }
    exact_totals = (
        _with_signed_amounts(event_amounts, "event_type = 'Burn'")
        .groupBy(*LP_KEY)
        .agg(*alias_exprs(**sum_exprs))
    )
    token_flows = exact_totals.select(
        *LP_KEY, *alias_exprs(**{name: wide.to_double(name) for name in sum_exprs})
    )
    earnings = union_by_name(
        [fees.select(*LP_KEY, "fees_usd"), rewards.select(*LP_KEY, "reward_usd")]
    ).groupBy(*LP_KEY)
    earnings = earnings.agg(
        *alias_exprs(fees_usd="sum(fees_usd)", rewards_usd="sum(reward_usd)")
    )
    exited_lps = (
        lps.filter("status = 1")
        .join(token_flows, list(LP_KEY))
        .join(earnings, list(LP_KEY), "left")
    )
    returns_df = _join_prices(
        exited_lps.fillna(0, ["fees_usd", "rewards_usd"]), "exit_timestamp", prices
    ).select(
        *LP_KEY,
        "lp_cohort",
        *alias_exprs(
            deposited_usd=_usd_value("deposit0", "deposit1"),
            divergence_usd=_usd_value("change0", "change1"),
        ),
        "fees_usd",
        "rewards_usd",
    )
    profit = "divergence_usd + fees_usd + rewards_usd"
    needed_rewards = f"{profit} > 0 AND divergence_usd + fees_usd <= 0"
    return returns_df.select(
        "*", *alias_exprs(profit_usd=profit, needed_rewards=needed_rewards)
    )


def incentive_tvl_lift(
    periods: DataFrame, daily_tvl: DataFrame, prices: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute mean USD TVL before, during and after each period, and the lift per dollar of budget.

    The before and after windows each span ``window_days`` days. ``daily_tvl`` is denominated in token1.
    A relative change below 1e-6 is treated as zero.
    """
    tvl_usd = daily_tvl.join(prices, [*POOL_KEY, "event_date"]).select(
        *POOL_KEY,
        *alias_exprs(
            midnight=f"unix_date(event_date) * {DAY}L", usd="tvl_token1 * unit1_usd"
        ),
    )
    # Cast to decimal so that period bounds with extreme timestamps cannot overflow.
    start_midnight, end_midnight = (
        f"(CAST({bound} AS DECIMAL(20, 0)) - pmod({bound}, {DAY}))"
        for bound in ("period_start", "period_end")
    )
    windows = periods.select(
        *PERIOD_KEY,
        *alias_exprs(
            opens=f"{start_midnight} - {window_days * DAY}",
            closes=f"{end_midnight} + {window_days * DAY}",
        ),
    )
    is_before = f"midnight < opens + {window_days * DAY}"
    is_after = f"midnight > closes - {window_days * DAY}"
    phase_filters = {
        "tvl_before_usd": is_before,
        "tvl_during_usd": f"NOT ({is_before} OR {is_after})",
        "tvl_after_usd": is_after,
    }
    mean_tvl = point_in_interval_join(
        tvl_usd, "midnight", windows, ("opens", "closes"), POOL_KEY
    ).groupBy(*PERIOD_KEY)
    mean_tvl = mean_tvl.agg(
        *alias_exprs(
            **{
                name: f"avg(usd) FILTER (WHERE {condition})"
                for name, condition in phase_filters.items()
            }
        )
    )

    def lift_per_dollar(tvl_col: str) -> str:
        lift = f"({tvl_col} - tvl_before_usd)"
        return f"try_divide(if(abs({lift}) < 1e-6 * tvl_before_usd, 0, {lift}), budget_usd)"

    annualised_budget = (
        f"try_divide(budget_usd * {_YEAR}, double(period_end) - period_start)"
    )
    ratio_columns = alias_exprs(
        reward_apr=f"try_divide({annualised_budget}, tvl_during_usd)",
        lift_per_usd=lift_per_dollar("tvl_during_usd"),
        kept_per_usd=lift_per_dollar("tvl_after_usd"),
    )
    return periods.join(mean_tvl, list(PERIOD_KEY), "left").select(
        *PERIOD_KEY, "period_end", "budget_usd", *phase_filters, *ratio_columns
    )


def _amount_limb_columns() -> list:
    return alias_exprs(
        **{
            f"limbs{side}": wide.to_limbs(f"coalesce(amount{side}_raw, '0')")
            for side in _TOKEN_INDEXES
        }
    )


def _with_signed_amounts(df: DataFrame, is_positive: str) -> DataFrame:
    signed_exprs = {
        f"signed{side}": f"if({is_positive}, limbs{side}, {wide.negate(f'limbs{side}')})"
        for side in _TOKEN_INDEXES
    }
    return df.select("*", *alias_exprs(**signed_exprs))


def _token_sum_exprs(prefix: str, limbs_template: str) -> dict[str, str]:
    return {
        f"{prefix}{side}": wide.total(limbs_template.format(side))
        for side in _TOKEN_INDEXES
    }


def _usd_value(amount0: str, amount1: str) -> str:
    return f"{amount0} * unit0_usd + {amount1} * unit1_usd"


def _join_prices(df: DataFrame, timestamp_col: str, prices: DataFrame) -> DataFrame:
    dated_df = df.select(
        "*",
        *alias_exprs(event_date=f"date_from_unix_date({day_number(timestamp_col)})"),
    )
    # Force a sort-merge join: daily prices compress well, so a file under the broadcast threshold can hold millions of rows.
    return lookup_join(
        dated_df,
        prices.select(*UNIT_PRICE_COLUMNS).hint("merge"),
        [*POOL_KEY, "event_date"],
        "left",
    )
