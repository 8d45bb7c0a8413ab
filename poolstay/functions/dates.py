"""UTC date arithmetic on Unix seconds, independent of the session time zone."""

from poolstay.domain import DAY


def day_number(seconds: str) -> str:
    """Convert a Unix timestamp to days since the epoch."""
    return f"int({seconds} div {DAY})"


def month_number(seconds: str) -> str:
    """Convert a Unix timestamp to a month index; consecutive months differ by one."""
    date = f"date_from_unix_date({day_number(seconds)})"
    return f"(year({date}) * 12 + month({date}) - 1)"


def month_start(month_index: str) -> str:
    """Return the first day of the month for an index from :func:`month_number`."""
    return f"make_date(int({month_index} div 12), {month_index} % 12 + 1, 1)"


def seconds_to_days(seconds: str) -> str:
    """Convert a duration in seconds to days, as a double."""
    return f"({seconds} / {DAY}D)"
