"""Decoders for the 256-bit ABI words (64 hex digits each) in log topics and payloads."""

WORD_LENGTH = 64
_ADDRESS_LENGTH = 40


def is_topic(text: str) -> str:
    """Check whether a string is ``0x`` followed by exactly one word. Returns false for null."""
    return rf"coalesce({text} RLIKE r'^0x\p{{XDigit}}{{{WORD_LENGTH}}}\z', false)"


def has_words(text: str, count: int) -> str:
    """Check whether a string starts with ``0x`` followed by ``count`` complete words. Returns false for null."""
    return rf"coalesce({text} RLIKE r'^0x\p{{XDigit}}{{{count * WORD_LENGTH}}}', false)"


def is_hex(text: str) -> str:
    """Check whether a string contains only hex digits."""
    return rf"({text} RLIKE r'^\p{{XDigit}}*\z')"


def word_at(text: str, index: int) -> str:
    """Extract the word at a zero-based index from a validated ``0x`` string. Slicing as binary avoids a scan."""
    return f"string(substr(binary({text}), {3 + index * WORD_LENGTH}, {WORD_LENGTH}))"


def split_words(text: str) -> str:
    """Split a ``0x`` payload into words, keeping any partial last word. An empty payload yields one empty string."""
    return (
        rf"regexp_extract_all(substr({text}, 3), r'(?s).{{1,{WORD_LENGTH}}}|\A\z', 0)"
    )


def address(word: str) -> str:
    """Extract the address from the last 20 bytes of a word, preserving case."""
    return f"concat('0x', substr({word}, -{_ADDRESS_LENGTH}))"


def unsigned(word: str) -> str:
    """Decode a hex unsigned integer to a canonical decimal string. Empty input decodes to zero."""
    wide_value = _hex_to_decimal(f"concat('0x0', {word})")
    return f"if(startswith({word}, repeat('0', {WORD_LENGTH - 16})), conv(substr({word}, -16), 16, 10), {wide_value})"


def signed(word: str) -> str:
    """Decode a hex 256-bit two's complement integer to a canonical decimal string."""
    # To negate, keep the trailing zeros, subtract the last nonzero digit from 16 and each preceding digit from 15.
    trimmed = f"trim(TRAILING '0' FROM lower({word}))"
    inverted_prefix = f"translate(substr({trimmed}, 1, length({trimmed}) - 1), '0123456789abcdef', 'fedcba9876543210')"
    last_digit = (
        f"translate(substr({trimmed}, -1), '123456789abcdef', 'fedcba987654321')"
    )
    negative_value = _hex_to_decimal(
        f"concat('-0x', rpad(concat({inverted_prefix}, {last_digit}), {WORD_LENGTH}, '0'))"
    )
    fits_long = f"startswith({word}, repeat('f', {WORD_LENGTH - 15}))"
    return f"""CASE
        WHEN {word} < '8' OR octet_length({word}) < {WORD_LENGTH} THEN {unsigned(word)}
        WHEN {fits_long} THEN conv(substr({word}, -16), 16, -10)
        ELSE {negative_value}
    END"""


def _hex_to_decimal(hex_literal: str) -> str:
    """Convert hex to decimal with the BigInteger parser bundled with Spark, since ``conv`` is limited to 64 bits."""
    return f"java_method('org.apache.commons.lang3.math.NumberUtils', 'createBigInteger', {hex_literal})"
