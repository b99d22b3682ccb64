"""Column expressions that the operators share. All are built-in functions; none runs Python."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """`value` itself, or the column that it names."""
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """One column per keyword, named after it, for `select`, `groupBy` and `agg`."""
    return [column(value).alias(name) for name, value in columns.items()]
