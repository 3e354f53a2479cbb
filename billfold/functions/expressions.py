"""General helpers for building expressions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def nested_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a nested literal from a single JSON string, which Spark constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def position_in(col: Column | str, values: Sequence[str]) -> Column:
    """Return the 1-based position of a string in `values`, or null if it is not found."""
    positions = {value: position for position, value in enumerate(values, start=1)}
    return F.try_element_at(nested_literal(positions, "map<string,int>"), col)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, but avoid re-evaluating expensive expressions.

    Predicate pushdown inlines a column's expression into every filter that uses it. Spark does
    not inline generator output, so the columns are produced by a single-row generator.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, F.inline(F.array(values)))
