"""Column helpers for flags, ratios and null handling."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecourse.schema import Columns, to_ddl

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``. Expressions are returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping to its key."""
    return [column.alias(name) for name, column in columns.items()]


def literal_struct_array(columns: Columns, rows: Iterable[Sequence[object]]) -> Column:
    """Build a constant array of structs from the rows, sent to Spark as a single JSON literal."""
    rows_json = json.dumps([dict(zip(columns, row)) for row in rows], default=str)
    return F.from_json(F.lit(rows_json), f"array<struct<{to_ddl(columns)}>>")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. The result is true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. The result is false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where all of the columns are non-null."""
    return all_of(as_column(column).isNotNull() for column in columns)


def equals_or_false(column: ColumnOrName, value: object) -> Column:
    """Test null-safe equality, so comparing a null to a value gives false rather than null."""
    return as_column(column).eqNullSafe(value)


def to_flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return condition.eqNullSafe(True).cast("long")


def number(column: ColumnOrName) -> Column:
    """Cast to double and replace NaN with null, so that aggregates and comparisons skip it."""
    return F.nanvl(as_column(column).cast("double"), F.lit(None))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {name: number(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns through a generator, so the optimizer cannot inline them into filters."""
    return df.select("*", F.inline_outer(F.array(F.struct(*alias_columns(columns)))))


def coalesce_zero(column: ColumnOrName) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(column, F.lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning 0.0 where the denominator is zero or either operand is null."""
    return coalesce_zero(F.try_divide(numerator, denominator))


def mean_or_zero(column: ColumnOrName) -> Column:
    """Aggregate a flag to the mean of its non-null values, or 0.0 if there are none."""
    return coalesce_zero(F.avg(column))


def clip(column: ColumnOrName, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``. Null and NaN yield null."""
    value = number(column)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
