"""Reference SQL that defines each query's expected result independently of the Spark implementation."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def read_expected_sql(query: Callable) -> str:
    """Read the query's reference DuckDB SQL from ``sql/<query name>.sql`` next to its module."""
    return (
        Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    ).read_text(encoding="utf-8")
