"""Spark SQL expressions for parsing URLs. Malformed URLs are parsed on a best-effort basis and never raise."""

from __future__ import annotations

# Matches an optional scheme and user info, the host, an optional port, the path and the query.
_URL_PATTERN = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^\s/:?#]*)[^/?#]*([^?#]*)([^#]*)"


def extract_host(url: str) -> str:
    """Return SQL for the lowercase host without user info, port or trailing dot (null if there is no host)."""
    return f"nullif(trim(TRAILING '.' FROM lower(regexp_extract({url}, r'{_URL_PATTERN}', 1))), '')"


def extract_path_segments(url: str) -> str:
    """Return SQL for the array of non-empty path segments."""
    return f"array_remove(split(trim(regexp_extract({url}, r'{_URL_PATTERN}', 2)), '/'), '')"


def extract_path_and_query(url: str) -> str:
    """Return SQL for the path and query string, excluding the fragment."""
    return f"regexp_extract({url}, r'{_URL_PATTERN}', 2) || regexp_extract({url}, r'{_URL_PATTERN}', 3)"
