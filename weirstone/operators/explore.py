"""Semantic-layer queries with dimensions, measures and filters over a base view and its declared joins."""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import reduce
from operator import and_
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    grouping,
    isnotnull,
    isnull,
    lit,
    when,
)

from weirstone.operators import partial_measures
from weirstone.operators.fields import (
    Dimension,
    DistinctCount,
    Filters,
    Join,
    Measure,
    Policies,
    RequestError,
    View,
    column_name,
    matches_filter,
    short_name,
    view_name,
)
from weirstone.operators.joins import join_summary
from weirstone.operators.partial_measures import NamedMeasures
from weirstone.operators.result_cache import FreshnessPolicy, ResultCache, CacheResult

Named = TypeVar("Named")
FieldFilters = list[tuple[str, object]]


@dataclass(frozen=True)
class Explore:
    """A queryable base view and its joins. Fields are named ``view.field``; a query joins only the views it needs.

    To-many joins never run at row level, because the fan-out would inflate totals and produce a Cartesian product
    for each hot key. Both sides are pre-aggregated by their join key and the requested dimensions.
    """

    base: View
    joins: tuple[Join, ...] = ()
    policies: Policies = field(default_factory=Policies)
    freshness: FreshnessPolicy = field(default_factory=FreshnessPolicy)

    def __post_init__(self) -> None:
        reachable_views = {self.base.name}
        for join in self.joins:
            view = join.view
            if view_name(join.source) not in reachable_views:
                raise ValueError(
                    f"{view.name} must be joined to the base view or to an earlier to-one view"
                )
            single_view_fields = [
                *view.measures.values(),
                *(view.dimensions.values() if join.to_many else ()),
            ]
            if any(
                field_def.uses
                for field_def in single_view_fields
                if not isinstance(field_def, DistinctCount)
            ):
                raise ValueError(
                    f"Declare the fields of {view.name} that use other views on the base view"
                )
            if not join.to_many:
                reachable_views.add(view.name)

    def query(
        self,
        dimensions: Sequence[str],
        measures: Sequence[str],
        filters: Filters | None = None,
    ) -> DataFrame:
        """Return one row per combination of dimension values. Measure filters apply after aggregation."""
        if not (dimensions or measures):
            raise RequestError("Ask for at least one field")
        measure_filters = {
            name: spec
            for name, spec in (filters or {}).items()
            if self._is_measure(name)
        }
        dimension_filters = {
            name: spec
            for name, spec in (filters or {}).items()
            if name not in measure_filters
        }
        having_filters = [
            *self.policies.always_having.items(),
            *measure_filters.items(),
        ]
        required_measures = {
            name: self._measure(name) for name in [*measures, *dict(having_filters)]
        }

        aggregated_df = self._aggregate(
            list(dict.fromkeys(dimensions)),
            required_measures,
            self.policies.row_filters(dimension_filters),
        )
        for name, spec in having_filters:
            aggregated_df = aggregated_df.filter(
                matches_filter(col(column_name(name)), spec)
            )
        return _select_output_fields(aggregated_df, [*dimensions, *measures])

    def serve(
        self,
        cache: ResultCache,
        dimensions: Sequence[str],
        measures: Sequence[str],
        filters: Filters | None = None,
        now: datetime | None = None,
    ) -> CacheResult:
        """Run ``query`` through a cache, reusing a result for the same request and policies while it is fresh."""
        request = {
            "views": [self.base.name, *[join.view.name for join in self.joins]],
            "dimensions": [*dimensions],
            "measures": [*measures],
            "filters": dict(filters or {}),
            "policies": asdict(self.policies),
        }
        return cache.serve(
            request,
            lambda: self.query(dimensions, measures, filters),
            self.freshness,
            now,
        )

    def rows(
        self, dimensions: Sequence[str], filters: Filters | None = None
    ) -> DataFrame:
        """Return the requested dimensions for each base row that passes the filters and row policies."""
        return _select_output_fields(self._listed(dimensions, filters), dimensions)

    def drill(
        self,
        groups_df: DataFrame,
        group_by: Sequence[str],
        dimensions: Sequence[str],
        filters: Filters | None = None,
    ) -> DataFrame:
        """Drill through to the base rows for ``groups_df``, which holds rows from ``query(group_by, ..., filters)``."""
        keys_df = groups_df.select(groups_df.columns[: len(group_by)]).toDF(
            *map(column_name, group_by)
        )
        detail_df = join_summary(
            self._listed([*group_by, *dimensions], filters),
            keys_df,
            keys_df.columns,
            "left_semi",
        )
        return _select_output_fields(detail_df, dimensions)

    def audit_joins(self) -> DataFrame:
        """Report each join's fan-out and unmatched base rows, computed from row counts per join key."""

        def audit_join(join: Join) -> DataFrame:
            source_df = self._joined(self._views_of([join.source]), [])
            left_df = source_df.groupBy(
                self._dimension(join.source).value.alias("key")
            ).agg(count("*").alias("rows"))
            right_df = join.view.rows.groupBy(col(join.key).alias("key")).agg(
                count(join.key).alias("matches")
            )
            match_count = coalesce("matches", lit(0))
            max_matches = coalesce(F.max(match_count), lit(0))
            weights = {
                "base_rows": lit(1),
                "unmatched_rows": (match_count == 0).cast("int"),
                "joined_rows": greatest(match_count, lit(1)),
            }
            return left_df.join(right_df, "key", "left").agg(
                lit(join.view.name).alias("join_name"),
                *[
                    coalesce(F.sum(col("rows") * weight), lit(0)).alias(name)
                    for name, weight in weights.items()
                ],
                max_matches.alias("max_matches"),
                (max_matches <= 1).alias("is_many_to_one"),
            )

        return reduce(DataFrame.unionByName, map(audit_join, self.joins))

    def _aggregate(
        self,
        dimensions: list[str],
        measures: dict[str, Measure | DistinctCount],
        filters: FieldFilters,
    ) -> DataFrame:
        """Compute the measures in a single pass over the base rows.

        Base rows are pre-aggregated into one row per group with the base view's partial aggregates, plus one row per
        group and distinct link value. A link column holds either the join key of a view with measures or the input
        to a distinct count. The joined views' per-key aggregates are joined on those columns, then merged per group.

        When a query groups or filters by a to-many view, the base rows are first grouped by its join key. The key
        is replaced with the view's dimensions after pre-aggregation.
        """
        distinct_counts = {
            name: measure.dimension
            for name, measure in measures.items()
            if isinstance(measure, DistinctCount)
        }
        mergeable_measures = [
            (name, measure)
            for name, measure in measures.items()
            if name not in distinct_counts
        ]
        base_measures = _filter_by_view(self.base, mergeable_measures)
        referenced_views = self._views_of([*dimensions, *dict(filters)])
        to_many_joins = [
            join
            for join in self.joins
            if join.to_many and join.view.name in referenced_views
        ]
        measure_joins = [
            join
            for join in self.joins
            if _filter_by_view(join.view, mergeable_measures)
        ]
        link_fields = [
            *distinct_counts.values(),
            *[join.source for join in measure_joins],
        ]

        to_many_views = {join.view.name for join in to_many_joins}
        row_level_views = referenced_views - to_many_views | self._views_of(
            [*link_fields, *[join.source for join in to_many_joins]]
        )
        row_level_views = row_level_views.union(
            *[measure.uses for _, measure in base_measures]
        )
        keys = {
            column_name(name): self._dimension(name).value
            for name in dimensions
            if view_name(name) not in to_many_views
        }
        keys |= {
            _join_key_name(join): self._dimension(join.source).value
            for join in to_many_joins
        }
        link_columns = {
            _link_column_name(name): self._dimension(name).value for name in link_fields
        }
        row_level_filters = [
            (name, spec)
            for name, spec in filters
            if view_name(name) not in to_many_views
        ]
        partials_df = _aggregate_partials(
            self._joined(row_level_views, row_level_filters),
            keys,
            link_columns,
            base_measures,
        )

        group_columns = list(keys)
        for join in to_many_joins:
            view_dimensions = [
                name for name in dimensions if view_name(name) == join.view.name
            ]
            group_columns = [
                key for key in group_columns if key != _join_key_name(join)
            ] + [*map(column_name, view_dimensions)]
            expanded_df = self._slice(
                partials_df, join, view_dimensions, _filter_by_view(join.view, filters)
            )
            partials_df = expanded_df.groupBy(*group_columns, *link_columns).agg(
                *partial_measures.merge(base_measures)
            )

        partials_df = partials_df.withColumn(
            "row_hash", F.hash(lit(0), *group_columns, *link_columns)
        )
        for join in measure_joins:
            partials_df = self._attach_totals(
                partials_df,
                join,
                dimensions,
                _filter_by_view(join.view, mergeable_measures),
                filters,
            )
        count_exprs = [
            count(_link_column_name(dimension)).alias(column_name(name))
            for name, dimension in distinct_counts.items()
        ]
        return partials_df.groupBy(*group_columns).agg(
            *partial_measures.finalize_measures(mergeable_measures), *count_exprs
        )

    def _slice(
        self,
        partials_df: DataFrame,
        join: Join,
        dimensions: list[str],
        filters: FieldFilters,
    ) -> DataFrame:
        """Join each pre-aggregated row to its distinct combinations of dimension values in a to-many view."""
        if undeclared := [
            name for name in dimensions if short_name(name) not in join.group_fields
        ]:
            raise RequestError(
                f"Cannot group by {undeclared}; {join.view.name} allows {list(join.group_fields)}"
            )
        dimensions_df = self._keyed_rows(join).select(
            col(join.key).alias(_join_key_name(join)),
            *self._values(dimensions),
            self._passes_all(filters).eqNullSafe(True).alias("is_kept"),
        )
        keep_unmatched = reduce(
            and_, [matches_filter(lit(None), spec) for _, spec in filters], lit(True)
        )
        expanded_df = join_summary(
            partials_df, dimensions_df.distinct(), [_join_key_name(join)]
        )
        return expanded_df.filter(coalesce("is_kept", keep_unmatched))

    def _attach_totals(
        self,
        partials_df: DataFrame,
        join: Join,
        dimensions: list[str],
        measures: NamedMeasures,
        filters: FieldFilters,
    ) -> DataFrame:
        """Join a view's partial aggregates to ``partials_df`` on the link column within each group."""
        link_column = _link_column_name(join.source)
        view_df = self._keyed_rows(join)
        view_dimensions = [
            name
            for name in dimensions
            if join.to_many and view_name(name) == join.view.name
        ]
        join_keys = [link_column, *map(column_name, view_dimensions)]
        if join.to_many:
            view_df = view_df.filter(
                self._passes_all(_filter_by_view(join.view, filters))
            )
        totals_df = view_df.select(
            col(join.key).alias(link_column),
            *self._values(view_dimensions),
            *partial_measures.start(measures),
        )
        if join.to_many:
            totals_df = totals_df.groupBy(join_keys).agg(
                *partial_measures.merge(measures)
            )
        # Rows from other grouping sets have a null join key and match nothing. Salt them to avoid partition skew.
        salted_df = partials_df.withColumn(
            "salt", when(isnull(link_column), col("row_hash")).otherwise(0)
        )
        return join_summary(
            salted_df,
            totals_df.withColumn("salt", isnull(link_column).cast("int")),
            [*join_keys, "salt"],
        )

    def _listed(self, dimensions: Sequence[str], filters: Filters | None) -> DataFrame:
        row_filters = self.policies.row_filters(filters or {})
        df = self._joined(
            self._views_of([*dimensions, *dict(row_filters)]), row_filters
        )
        return df.select(self._values(dict.fromkeys(dimensions)))

    def _joined(self, views: set[str], filters: FieldFilters) -> DataFrame:
        """Join the base view to the given to-one views and any intermediate views, then apply the filters."""
        join_path = []
        for join in reversed(self.joins):
            if join.view.name in views:
                if join.to_many:
                    raise RequestError(
                        f"{join.view.name} has many rows per base row, so it can only be grouped"
                    )
                views = views | self._views_of([join.source])
                join_path.insert(0, join)
        df = self.base.rows.alias(self.base.name)
        for join in join_path:
            join_condition = self._dimension(join.source).value == col(
                f"{join.view.name}.{join.key}"
            )
            df = df.join(join.view.rows.alias(join.view.name), join_condition, "left")
        return df.filter(self._passes_all(filters))

    @staticmethod
    def _keyed_rows(join: Join) -> DataFrame:
        return join.view.rows.alias(join.view.name).filter(isnotnull(join.key))

    def _passes_all(self, filters: FieldFilters) -> Column:
        return reduce(
            and_,
            [
                matches_filter(self._dimension(name).value, spec)
                for name, spec in filters
            ],
            lit(True),
        )

    def _values(self, dimensions: Iterable[str]) -> list[Column]:
        return [
            self._dimension(name).value.alias(column_name(name)) for name in dimensions
        ]

    def _views_of(self, dimensions: Iterable[str]) -> set[str]:
        return {
            view
            for name in dimensions
            for view in (view_name(name), *self._dimension(name).uses)
        }

    def _view(self, field_name: str) -> View:
        views = {
            view.name: view for view in (self.base, *[join.view for join in self.joins])
        }
        if view_name(field_name) not in views:
            raise RequestError(
                f"Unknown field {field_name}; fields start with one of {list(views)}"
            )
        return views[view_name(field_name)]

    def _dimension(self, name: str) -> Dimension:
        view = self._view(name)
        if short_name(name) in view.dimensions:
            return view.dimensions[short_name(name)]
        if short_name(name) in view.rows.columns:
            return Dimension(col(name))
        raise RequestError(
            f"Unknown dimension {name}; {view.name} has {[*view.rows.columns, *view.dimensions]}"
        )

    def _is_measure(self, name: str) -> bool:
        return short_name(name) in self._view(name).measures

    def _measure(self, name: str) -> Measure:
        view = self._view(name)
        if not self._is_measure(name):
            raise RequestError(
                f"Unknown measure {name}; {view.name} has {list(view.measures)}"
            )
        return view.measures[short_name(name)]


def _link_column_name(name: str) -> str:
    return f"link__{column_name(name)}"


def _join_key_name(join: Join) -> str:
    return f"key__{join.view.name}"


def _filter_by_view(
    view: View, named_items: Iterable[tuple[str, Named]]
) -> list[tuple[str, Named]]:
    return [(name, item) for name, item in named_items if view_name(name) == view.name]


def _select_output_fields(df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Select fields by their unqualified names, adding the view name as a prefix when names collide."""
    field_names = list(dict.fromkeys(field_names))
    short_names = [short_name(name) for name in field_names]
    aliases = [
        (
            short_name(name)
            if short_names.count(short_name(name)) == 1
            else name.replace(".", "_")
        )
        for name in field_names
    ]
    return df.select(*map(column_name, field_names)).toDF(*aliases)


def _aggregate_partials(
    df: DataFrame,
    keys: dict[str, Column],
    link_columns: dict[str, Column],
    measures: NamedMeasures,
) -> DataFrame:
    """For each group of ``keys``, return one row of partial aggregates and one per value of each link column."""
    aliased_columns = [
        value.alias(name) for name, value in (keys | link_columns).items()
    ]
    df = df.select(*aliased_columns, *partial_measures.start(measures))
    if not link_columns:
        return df.groupBy(*keys).agg(*partial_measures.merge(measures))
    grouped = df.groupingSets(
        [[*keys], *[[*keys, name] for name in link_columns]], *keys, *link_columns
    )
    is_total = reduce(and_, [grouping(name) == 1 for name in link_columns])
    partials_df = grouped.agg(
        is_total.alias("is_total"), *partial_measures.merge(measures)
    )
    partial_columns = partial_measures.partial_column_names(measures)
    return partials_df.withColumns(
        {name: when(col("is_total"), col(name)) for name in partial_columns}
    )
