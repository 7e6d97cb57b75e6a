"""General-purpose helpers for building column expressions."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    lit,
    transform,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def all_not_null(*columns: str) -> Column:
    """Return whether all the given columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def first_matching_label(cases: Iterable[tuple[str, Column]]) -> Column:
    """Return the label of the first true condition, or null. Later ones are not evaluated."""
    return coalesce(*(when(condition, label) for label, condition in cases))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def array_sum(counts: Column) -> Column:
    """Sum an array of counts, returning null for a null array."""
    return aggregate(counts, lit(0).cast("bigint"), lambda acc, count: acc + count)


def is_finite(value: Column) -> Column:
    """Return whether a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row by blocking predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expression, which
    repeats a JSON parse for every reference. Filters on generator output are not pushed down.
    """
    return df.withColumn(name, explode(array(value)))


def drop_unparsed_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any given parsed column is null, without reparsing it in the filter."""
    for name in columns:
        df = with_column_no_pushdown(df, name, col(name))
    return df.filter(all_not_null(*columns))
