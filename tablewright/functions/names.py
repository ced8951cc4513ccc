"""Quoting of column names and labels for column combinations."""

from __future__ import annotations

from itertools import combinations
from math import comb

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """A column by its exact name, even with dots, spaces or backticks in it."""
    return F.col("`" + name.replace("`", "``") + "`")


def bracketed(name: str) -> str:
    """A column name in square brackets, a closing bracket doubled, as SQL Server quotes it."""
    return "[" + name.replace("]", "]]") + "]"


def combination_label(columns) -> str:
    """Names joined with a comma and one space, in table order."""
    return ", ".join(columns)


def subset_count(n: int, max_size: int | None) -> int:
    top = n if max_size is None else min(max_size, n)
    return sum(comb(n, k) for k in range(1, top + 1))


def column_subsets(columns, max_size: int | None = None, max_combinations: int | None = None):
    """Non-empty subsets by size, then by column position: (position, size, columns)."""
    columns = list(columns)
    total = subset_count(len(columns), max_size)
    if max_combinations is not None and total > max_combinations:
        raise ValueError(
            f"{total} column combinations exceed the limit of {max_combinations}; "
            "lower max_size or raise max_combinations"
        )
    top = len(columns) if max_size is None else min(max_size, len(columns))
    position = 0
    for size in range(1, top + 1):
        for subset in combinations(columns, size):
            position += 1
            yield position, size, subset
