"""Semantic model definitions for an explore: fields, views, joins, filters and policies."""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame

from weirstone.functions.times import in_year

# Maps field names to filters. A filter is a value, a list of values, or comparisons such as {">=": 20, "<": 50}.
Filters = Mapping[str, object]

_COMPARISONS: Mapping[str, Callable[[Column, object], Column]] = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "year": in_year,
    "is_null": lambda value, expect_null: (
        value.isNull() if expect_null else value.isNotNull()
    ),
}


class RequestError(ValueError):
    """Raised when a request references an unknown field or tries to bypass a policy."""


def view_name(field_name: str) -> str:
    return field_name.partition(".")[0]


def short_name(field_name: str) -> str:
    return field_name.partition(".")[2]


def column_name(field_name: str) -> str:
    """Return the internal column name used for ``view.field`` during query execution."""
    return field_name.replace(".", "__")


def matches_filter(value: Column, filter_spec: object) -> Column:
    """Build a predicate that tests ``value`` against a filter. Nulls match only ``{"is_null": True}``."""
    if isinstance(filter_spec, list | tuple):
        return value.isin(*filter_spec)
    comparisons = (
        filter_spec if isinstance(filter_spec, Mapping) else {"=": filter_spec}
    )
    if not comparisons or None in comparisons.values():
        raise RequestError("A filter needs a value: it can be changed but not emptied")
    if unknown := comparisons.keys() - _COMPARISONS.keys():
        raise RequestError(
            f"Unknown comparisons {sorted(unknown)}; choose from {list(_COMPARISONS)}"
        )
    return reduce(
        operator.and_,
        [_COMPARISONS[name](value, operand) for name, operand in comparisons.items()],
    )


@dataclass(frozen=True)
class Dimension:
    """A row-level field. ``value`` references columns as ``view.column``; ``uses`` lists any other views it needs."""

    value: Column
    uses: tuple[str, ...] = ()


@dataclass(frozen=True)
class Measure:
    """An aggregate that includes each row of its view once per group. ``where`` filters only this measure."""

    function: Literal["count", "sum", "average", "min", "max"]
    value: Column
    where: Column | None = None
    uses: tuple[str, ...] = ()
    result_type: str | None = None


@dataclass(frozen=True)
class DistinctCount:
    """A measure that counts the distinct non-null values of a dimension in the base view or a to-one view."""

    dimension: str


@dataclass(frozen=True)
class View:
    """A table with dimensions and measures. Every column of ``rows`` is an implicit dimension."""

    name: str
    rows: DataFrame
    dimensions: Mapping[str, Dimension] = field(default_factory=dict)
    measures: Mapping[str, Measure | DistinctCount] = field(default_factory=dict)


@dataclass(frozen=True)
class Join:
    """A left join to ``view``, matching its ``key`` column to the ``source`` dimension of an earlier view.

    Grouping by a field of a ``to_many`` view repeats each base row per matching value, so it is allowed only for
    ``group_fields``. List low-cardinality fields there, and never an ID, which would cause row-level fan-out.
    """

    view: View
    source: str
    key: str
    to_many: bool = False
    group_fields: tuple[str, ...] = ()


@dataclass(frozen=True)
class Policies:
    """Filters applied to requests automatically.

    ``always_where`` (on rows) and ``always_having`` (on measures) cannot be overridden. The caller can override the
    value of a ``required`` filter. ``conditional`` filters can also be overridden, and are dropped when the caller
    filters on a field in ``unless``.
    """

    always_where: Filters = field(default_factory=dict)
    always_having: Filters = field(default_factory=dict)
    required: Filters = field(default_factory=dict)
    conditional: Filters = field(default_factory=dict)
    unless: tuple[str, ...] = ()

    def row_filters(self, requested: Filters) -> list[tuple[str, object]]:
        """Return a request's effective row filters. A field can have both a fixed filter and a caller-supplied one."""
        conditional = {} if requested.keys() & set(self.unless) else self.conditional
        return [
            *self.always_where.items(),
            *{**conditional, **self.required, **requested}.items(),
        ]
