"""Small helpers for naming and combining columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat_ws, inline, struct, when


def as_column(value: Column | str) -> Column:
    """Coerce a Column or column name to a Column, as the built-in functions do."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, using SQL three-valued logic."""
    return reduce(operator.and_, conditions)


def all_not_null(names: Iterable[str]) -> Column:
    """Check that none of the named columns is null."""
    return all_of(col(name).isNotNull() for name in names)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in mapping order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def make_struct(**fields: Column | str) -> Column:
    """Build a struct with the given field names."""
    return struct(*[as_column(value).alias(name) for name, value in fields.items()])


def explode_structs(*structs: Column) -> Column:
    """Explode each row into one row per struct, with the struct fields as columns, in a single scan."""
    return inline(array(*structs))
