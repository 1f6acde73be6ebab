"""String predicates for names and logins, and display formatting helpers."""

from __future__ import annotations

import re

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The code host appends this suffix to the login of every declared bot account.
BOT_SUFFIX = "[bot]"

# Java regex flags: case-insensitive (i), Unicode-aware (U), line feed as the only line terminator (d).
_SEARCH_FLAGS = "(?iUd)"


def has_text(col_name: str) -> Column:
    """True if the column is neither null nor empty."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def is_bot(login_col: str = "actor_login") -> Column:
    return F.col(login_col).endswith(BOT_SUFFIX)


def owner_of(repo_name_col: str) -> Column:
    return F.substring_index(repo_name_col, "/", 1)


def format_count(count: Column | str) -> Column:
    """Format a count as an integer with commas as thousands separators."""
    return F.format_number(count, 0)


def get_regex_error(spark: SparkSession, pattern: str) -> str | None:
    """Compile ``pattern`` as a Java regex, as executors do, and return the error message, or None if it is valid."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(_SEARCH_FLAGS + pattern)
    except IllegalArgumentException as error:
        return str(error).splitlines()[0]
    return None


def matches_search(col_name: str, pattern: str, literal: bool = False) -> Column:
    """True if ``pattern`` matches anywhere in the column. Matching is case-insensitive but accent-sensitive."""
    return F.col(col_name).rlike(
        _SEARCH_FLAGS + (re.escape(pattern) if literal else pattern)
    )
