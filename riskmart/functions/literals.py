"""Render Python values as Spark SQL strings."""

import math
from collections.abc import Mapping
from datetime import date

# Escape dollar signs too, because Spark would apply variable substitution to ${name}.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(value: object) -> str:
    """Render a SQL literal. Floats become full-precision doubles; lists and tuples become arrays."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float() if math.isfinite(value):
            return f"{float(value)!r}D"
        case float():
            return f"double('{value}')"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case list() | tuple():
            return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"no SQL literal for {value!r}")


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Build ``selectExpr`` arguments from a mapping of column name to expression."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column name to data type."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
