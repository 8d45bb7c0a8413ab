"""Exact arithmetic on 256-bit integers, which overflow Spark's 38-digit decimals.

Wide integers are stored as canonical decimal strings. For arithmetic they are split into *limbs*: a struct
of three decimals representing ``high * 10^52 + mid * 10^26 + low``. Limbs are added independently, so a
wide sum is three ordinary sums that Spark combines map-side, and carries are propagated only when the
result is read. Each limb has enough headroom to sum 400 billion terms without overflow.

Most amounts fit in ``low``. Their upper limbs are null, which adds no cost when summing or reading.

These functions inline their argument several times, so pass a column name rather than a long expression.
"""

from __future__ import annotations

_LIMB_DIGITS = 26
_BASE = f"{10**_LIMB_DIGITS}BD"
_LIMBS = ("high", "mid", "low")
# A limb within this bound can be folded into the next lower limb without exceeding 38 digits.
_MAX_FOLDABLE_HIGH_LIMB = 500_000_000_000

LIMBS_TYPE = "struct<high: decimal(38,0), mid: decimal(38,0), low: decimal(38,0)>"


def to_limbs(text: str) -> str:
    """Split a canonical decimal string into limbs, each with the sign of the input."""
    digits = f"replace({text}, '-')"
    sign = f"if(startswith({text}, '-'), '-0', '0')"

    def build_limb(max_length: int, value_if_short: str, limb_digits: str) -> str:
        limb_text = f"if(octet_length({text}) <= {max_length}, {value_if_short}, concat({sign}, {limb_digits}))"
        return f"CAST({limb_text} AS DECIMAL(38, 0))"

    return _pack_limbs(
        build_limb(
            2 * _LIMB_DIGITS,
            "NULL",
            f"substr({digits}, 1, length({digits}) - {2 * _LIMB_DIGITS})",
        ),
        build_limb(
            _LIMB_DIGITS,
            "NULL",
            f"substr({digits}, -{2 * _LIMB_DIGITS}, {_LIMB_DIGITS})",
        ),
        build_limb(_LIMB_DIGITS, text, f"substr({digits}, -{_LIMB_DIGITS})"),
    )


def total(limbs: str, over: str = "") -> str:
    """Sum limbs as an aggregate, or as a window function if an ``OVER`` clause is given. Nulls are ignored."""
    return _pack_limbs(*(f"sum({limb}) {over}" for limb in _fields(limbs)))


def negate(limbs: str) -> str:
    """Negate a value. Subtracting from zero is exact, whereas unary minus may round a decimal to 34 digits."""
    return _pack_limbs(*(f"0 - {limb}" for limb in _fields(limbs)))


def subtract(left: str, right: str) -> str:
    """Subtract two limb structs. A null operand is treated as zero; the result is null if both are null."""
    return _pack_limbs(
        *(
            f"coalesce({a} - {b}, {a}, 0 - {b})"
            for a, b in zip(_fields(left), _fields(right))
        )
    )


def term_sort_key(limbs: str) -> str:
    """Build a numeric sort key for unaggregated values from :func:`to_limbs`. Returns null for null input."""
    return f"if(({limbs}).low IS NULL, NULL, {_pack_limbs(*_unpack_limbs(limbs))})"


def normalize(limbs: str) -> str:
    """Propagate the carries of a sum. Normalized structs compare in numeric order."""
    _, mid, low = _fields(limbs)
    return f"""CASE
        WHEN {mid} IS NULL AND {low} >= 0 AND {low} < {_BASE} THEN {_pack_limbs("0", "0", low)}
        WHEN {low} IS NOT NULL THEN {_pack_limbs(*_propagate_carries(*_unpack_limbs(limbs)))}
    END"""


def to_double(limbs: str) -> str:
    """Convert to a double. Limbs cancel exactly before rounding, so the sign is always correct."""
    high, mid, low = _fields(limbs)
    upper = f"coalesce({high} * {_BASE} + {mid}, {mid})"
    return f"""CASE
        WHEN {mid} IS NULL THEN double({low})
        WHEN abs({high}) > {_MAX_FOLDABLE_HIGH_LIMB} THEN {high} * 1e{2 * _LIMB_DIGITS} + {mid} * 1e{_LIMB_DIGITS}
        WHEN abs({upper}) > {_MAX_FOLDABLE_HIGH_LIMB} THEN {upper} * 1e{_LIMB_DIGITS} + {low}
        ELSE double({upper} * {_BASE} + {low})
    END"""


def is_positive(limbs: str) -> str:
    """Check whether a value is greater than zero. The check is exact and returns false for null."""
    _, mid, low = _fields(limbs)
    return f"coalesce(if({mid} IS NULL, {low} > 0, {to_double(limbs)} > 0), false)"


def to_text(limbs: str) -> str:
    """Format limbs as a canonical decimal string."""
    high, mid, low = _unpack_limbs(limbs)
    normalized = _propagate_carries(high, mid, low)
    negated = _propagate_carries(f"(0 - {high})", f"(0 - {mid})", f"(0 - {low})")
    return f"""CASE
        WHEN ({limbs}).mid IS NULL THEN string({low})
        WHEN {high} = 0 AND abs({mid}) <= {_MAX_FOLDABLE_HIGH_LIMB} THEN string({mid} * {_BASE} + {low})
        WHEN {normalized[0]} < 0 THEN concat('-', {_format_digits(*negated)})
        ELSE {_format_digits(*normalized)}
    END"""


def _fields(limbs: str) -> list[str]:
    return [f"({limbs}).{name}" for name in _LIMBS]


def _unpack_limbs(limbs: str) -> tuple[str, str, str]:
    high, mid, low = _fields(limbs)
    return f"coalesce({high}, 0)", f"coalesce({mid}, 0)", low


def _pack_limbs(high: str, mid: str, low: str) -> str:
    return f"named_struct('high', {high}, 'mid', {mid}, 'low', {low})"


def _propagate_carries(high: str, mid: str, low: str) -> tuple[str, str, str]:
    """Normalize the two lower limbs to ``[0, 10^26)``, leaving the sign in the high limb."""

    def carry(limb: str) -> str:
        return f"(({limb} - pmod({limb}, {_BASE})) div {_BASE})"

    mid = f"({mid} + {carry(low)})"
    return f"({high} + {carry(mid)})", f"pmod({mid}, {_BASE})", f"pmod({low}, {_BASE})"


def _format_digits(high: str, mid: str, low: str) -> str:
    padded = f"concat(string({high}), lpad(string({mid}), {_LIMB_DIGITS}, '0'), lpad(string({low}), {_LIMB_DIGITS}, '0'))"
    return f"regexp_replace({padded}, '^0+(?=.)', '')"
