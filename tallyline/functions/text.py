"""Unicode-aware whitespace handling, since exports also pad cells with tabs and non-breaking spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace. The result is never null."""
    return ~F.coalesce(
        F.regexp_like(text, F.lit(f"[^{WHITESPACE_PATTERN}]")), F.lit(False)
    )


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )
