"""Partial aggregates for measures, which can be merged across any number of aggregation stages.

Each measure is represented by a value column and a count column. Spark prunes whichever the result does not need.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when, zeroifnull

from weirstone.operators.fields import Measure, column_name

NamedMeasures = Sequence[tuple[str, Measure]]

_MERGE_FUNCTIONS = {
    "count": F.sum,
    "sum": F.sum,
    "average": F.sum,
    "min": F.min,
    "max": F.max,
}


def partial_column_names(measures: NamedMeasures) -> list[str]:
    return [partial_col for name, _ in measures for partial_col in _parts(name)]


def start(measures: NamedMeasures) -> list[Column]:
    """Return expressions that initialise the partial aggregates from a single row."""
    columns = []
    for name, measure in measures:
        value = (
            measure.value
            if measure.where is None
            else when(measure.where, measure.value)
        )
        count = value.isNotNull().cast("long")
        value_col, count_col = _parts(name)
        columns += [
            (count if measure.function == "count" else value).alias(value_col),
            count.alias(count_col),
        ]
    return columns


def merge(measures: NamedMeasures) -> list[Column]:
    """Return expressions that merge partial aggregates into new partial aggregates."""
    columns = [_placeholder()]
    for name, measure in measures:
        value_col, count_col = _parts(name)
        columns += [
            _MERGE_FUNCTIONS[measure.function](value_col).alias(value_col),
            F.sum(count_col).alias(count_col),
        ]
    return columns


def finalize_measures(measures: NamedMeasures) -> list[Column]:
    """Return expressions that merge partial aggregates into the final measure values."""
    return [
        _placeholder(),
        *[
            _finalize_measure(name, measure).alias(column_name(name))
            for name, measure in measures
        ],
    ]


def _parts(name: str) -> tuple[str, str]:
    return f"{column_name(name)}__value", f"{column_name(name)}__count"


def _placeholder() -> Column:
    """Return a placeholder aggregate, since ``agg`` requires one even when no measures are requested."""
    return F.count("*").alias("merged_rows")


def _finalize_measure(name: str, measure: Measure) -> Column:
    value_col, count_col = _parts(name)
    if measure.function == "average":
        result = try_divide(F.sum(value_col).cast("double"), F.sum(count_col))
    elif measure.function == "count":
        result = zeroifnull(F.sum(count_col))
    else:
        result = _MERGE_FUNCTIONS[measure.function](value_col)
    return result.cast(measure.result_type) if measure.result_type else result
