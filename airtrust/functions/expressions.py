"""Build columns from named SQL expressions, which are more readable in long lists than chained Column operators."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_columns(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword, in argument order."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
