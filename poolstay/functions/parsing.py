"""Strict parsers for numeric strings. Invalid input returns null.

Spark's built-in casts are too lenient for exported chain data: they trim whitespace and accept a plus
sign, and ``conv`` silently stops at the first invalid digit.
"""


def parse_long(text: str) -> str:
    """Parse a decimal or ``0x``-prefixed hex integer that fits in 64 bits."""
    return rf"""CASE
        WHEN {text} RLIKE r'^-?[0-9]+\z' THEN try_cast({text} AS BIGINT)
        WHEN {text} RLIKE r'^0x0*[0-9a-fA-F]{{1,16}}\z' THEN try_cast(conv(substr({text}, 3), 16, 10) AS BIGINT)
    END"""


def parse_wide_int(text: str) -> str:
    """Parse an integer of up to 78 digits into a canonical decimal string: no leading zeros and no ``-0``."""
    return rf"""CASE
        WHEN {text} RLIKE r'^-?[1-9][0-9]{{0,77}}\z' THEN {text}
        WHEN {text} RLIKE r'^-?0{{1,78}}\z' THEN '0'
        WHEN {text} RLIKE r'^-?[0-9]{{1,78}}\z' THEN regexp_replace({text}, '^(-?)0+', '$1')
    END"""


def is_positive_wide_int(text: str) -> str:
    """Check whether a string is a positive integer of up to 78 digits."""
    return rf"({text} RLIKE r'^(?=0*[1-9])[0-9]{{1,78}}\z')"


def parse_decimal(text: str, precision: int, scale: int) -> str:
    """Parse decimal or scientific notation, rounding half away from zero."""
    # Check the magnitude as a double first: an exact cast of 1e-999999999 would hang.
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    return rf"""CASE WHEN {text} RLIKE r'^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z'
        AND {magnitude} <= 1e{precision - scale}
        THEN try_cast(if({magnitude} < 1e-{scale + 1}, '0', {text}) AS DECIMAL({precision}, {scale}))
    END"""


def none_to_null(text: str) -> str:
    """Convert the string ``None``, which some exporters write for missing values, to null."""
    return f"if({text} = 'None', NULL, {text})"
