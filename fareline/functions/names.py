"""Column names and text constants inside SQL text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """A column name that stays one identifier whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """A string constant. It is written in hexadecimal, which no quoting rule or setting affects."""
    return f"string(X'{text.encode().hex()}')"


def string_array_literal(names: Iterable[str]) -> str:
    """An array of column names as string constants."""
    return "array(" + ", ".join(f"'{name}'" for name in names) + ")"


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """One column per SQL expression, named by its key."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def to_column_map(expressions: Mapping[str, str]) -> dict[str, Column]:
    """SQL expressions in the form that ``DataFrame.withColumns`` takes."""
    return {name: expr(sql) for name, sql in expressions.items()}
