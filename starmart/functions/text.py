"""Text cleansing functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper(text: Column | str) -> Column:
    """Convert to uppercase using Unicode rules. Spark's default collation would depend on the JVM locale."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def lower(text: Column | str) -> Column:
    """Convert to lowercase using Unicode rules, regardless of the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_label(text: Column | str) -> Column:
    """Uppercase ``text`` and trim leading and trailing spaces. Tabs and non-breaking spaces are preserved as data."""
    return upper(F.trim(text))


def concat_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string if none is true."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
