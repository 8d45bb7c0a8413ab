"""Price calculations for concentrated-liquidity pools. Prices are in raw token1 units per raw token0 unit."""

MAX_TICK = 887_272
_TICK_RATIO = "1.0001D"


def spot_price(sqrt_price_x96: str) -> str:
    """Convert a fixed-point square-root price with 96 fractional bits to a spot price."""
    return f"pow(double({sqrt_price_x96}) / pow(2, 96), 2)"


def sqrt_price_at(tick: str) -> str:
    """Return the square root of the price at a tick."""
    return f"pow({_TICK_RATIO}, {tick} / 2)"


def position_value(liquidity: str, sqrt_lower: str, sqrt_upper: str, price: str) -> str:
    """Compute the combined value of a position's two tokens at the given price, denominated in token1."""
    sqrt_clamped = f"least(greatest(sqrt({price}), {sqrt_lower}), {sqrt_upper})"
    return f"{liquidity} * ((1 / {sqrt_clamped} - 1 / {sqrt_upper}) * {price} + ({sqrt_clamped} - {sqrt_lower}))"
