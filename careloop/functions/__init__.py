"""Column expressions that use only built-in Spark functions, with no Python UDFs."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return expr(column) if isinstance(column, str) else column
