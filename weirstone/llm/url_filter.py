"""Classify URLs with explicit rules and a learned path template tree per host, using only DataFrame functions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from weirstone.operators.joins import join_summary
from weirstone.workspace import materialize, unique_token

WILDCARD = "*"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Matches a UUID, or a standalone run of eight or more hex characters with at least one letter and one digit.
OPAQUE_ID_PATTERN = (
    r"(?i)(?<![0-9a-z])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|(?=\d*+[a-f])(?=[a-f]*+\d)[0-9a-f]{8,}+)"
    r"(?![0-9a-z])"
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for generalising paths and rejecting templates.

    A segment seen in fewer than ``min_support`` URLs under one parent becomes a wildcard. A branch with at least
    ``min_labels`` labels merges with a sibling if their bad shares are within ``max_z`` standard errors. A node's bad
    share is smoothed towards its parent's with a pseudo-count of ``smoothing``, and a host's towards ``prior``. A
    template with at least ``min_labels`` labels is rejected if its bad share is at least ``reject_share``. Segments
    deeper than ``levels`` are collapsed into one branch.
    """

    min_support: int = 5
    min_labels: int = 5
    max_z: float = 2.58
    smoothing: float = 4.0
    prior: float = 0.2
    reject_share: float = 0.7
    levels: int = 8


def extract_host(url: str | Column) -> Column:
    """Extract the ASCII-lowercased host after the first ``://``, up to ``/``, ``?`` or ``#``; empty if absent."""
    return translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: str | Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if absent."""
    return _part(url, 2)


def _part(url: str | Column, group: int) -> Column:
    return coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, group), lit(""))


def _path_shape(path: Column, levels: int) -> Column:
    """Split a path into segments, replacing ids and numbers with typed placeholders."""
    normalised = regexp_replace(
        regexp_replace(path, OPAQUE_ID_PATTERN, "{id}"), r"\d+", "{n}"
    )
    segments = array_remove(split(normalised, "/"), "")
    return when(
        size(segments) > levels, array_append(F.slice(segments, 1, levels), "**")
    ).otherwise(segments)


def learn_templates(
    urls: DataFrame, is_bad: Column, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Learn a ``template`` per ``host`` and path ``shape``, with its ``labels`` count and smoothed ``bad_share``.

    ``is_bad`` is true or false for labelled rows and null otherwise. URLs are pre-aggregated by shape, so a host's
    cost depends on its distinct shapes rather than its URL count. All trees are built together, level by level.
    """
    shapes = materialize(
        urls.groupBy(
            extract_host("url").alias("host"),
            _path_shape(extract_path("url"), settings.levels).alias("shape"),
        ).agg(
            count("*").alias("urls"),
            count(is_bad).alias("labelled"),
            count_if(is_bad).alias("bad"),
        )
    )
    roots = shapes.withColumns({"template": lit(""), "bad_share": lit(settings.prior)})
    levels = [materialize(_update_bad_share(roots, settings))]
    for depth in range(shapes.agg(F.max(size("shape"))).first()[0] or 0):
        next_level = (
            levels[-1]
            .filter(size("shape") > depth)
            .withColumn("segment", col("shape")[depth])
        )
        levels.append(
            materialize(
                _update_bad_share(_extend_templates(next_level, settings), settings)
            )
        )
    leaves = reduce(
        DataFrame.unionByName,
        (level.filter(size("shape") == n) for n, level in enumerate(levels)),
    )
    template = when(col("template") == "", "/").otherwise(col("template"))
    return leaves.select(
        "host", "shape", template.alias("template"), "labels", "bad_share"
    )


def _aggregate_totals(df: DataFrame, keys: list[str], output_col: str) -> DataFrame:
    sums = (
        F.sum(count_col).alias(count_col) for count_col in ("labelled", "bad", "urls")
    )
    return df.groupBy(*keys).agg(struct(*sums).alias(output_col))


def _extend_templates(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Extend each template by one path segment.

    Rare segments are collapsed into one wildcard branch. Branches that do not differ significantly from the sibling
    with the most labels (two-proportion z-test) are then merged with it as ``(sibling|...)``.
    """
    parent_keys = ["host", "template"]
    branch_keys = ["host", "template", "segment"]
    generalised = when(col("own.urls") < settings.min_support, WILDCARD).otherwise(
        col("segment")
    )
    shapes = (
        join_summary(shapes, _aggregate_totals(shapes, branch_keys, "own"), branch_keys)
        .withColumn("segment", generalised)
        .drop("own")
    )
    branches = materialize(_aggregate_totals(shapes, branch_keys, "own"))
    baselines = branches.groupBy(parent_keys).agg(
        F.max(struct("own.*", "segment")).alias("leader")
    )

    n_branch = col("own.labelled").cast("double")
    n_baseline = col("leader.labelled")
    pooled = try_divide(col("own.bad") + col("leader.bad"), n_branch + n_baseline)
    std_error = sqrt(
        try_divide(
            pooled * (1 - pooled) * (n_branch + n_baseline), n_branch * n_baseline
        )
    )
    share_diff = F.abs(
        try_divide("own.bad", n_branch) - try_divide("leader.bad", n_baseline)
    )
    is_similar = (n_branch >= settings.min_labels) & (
        share_diff <= settings.max_z * std_error
    )
    tested = join_summary(branches, baselines, parent_keys).withColumn(
        "is_similar", is_similar
    )
    with_counts = join_summary(
        tested,
        tested.groupBy(parent_keys).agg(count_if("is_similar").alias("alike")),
        parent_keys,
    )
    merged = when(
        col("is_similar") & (col("alike") > 1),
        format_string("(%s|...)", "leader.segment"),
    )
    return (
        join_summary(
            shapes,
            with_counts.select(*branch_keys, coalesce(merged, "segment").alias("step")),
            branch_keys,
        )
        .withColumn("template", concat_ws("/", "template", "step"))
        .drop("segment", "step")
    )


def _update_bad_share(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Recompute ``bad_share`` for each shape's current node, using the parent's value as the prior."""
    node_keys = ["host", "template"]
    bad_pseudo_count = settings.smoothing * col("bad_share")
    smoothed_share = try_divide(
        col("node.bad") + bad_pseudo_count, col("node.labelled") + settings.smoothing
    )
    return (
        join_summary(shapes, _aggregate_totals(shapes, node_keys, "node"), node_keys)
        .withColumns(
            {
                "bad_share": coalesce(smoothed_share, "bad_share"),
                "labels": col("node.labelled"),
            }
        )
        .drop("node")
    )


def classify_urls(
    urls: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``bad_share`` for every ``url``.

    The longest matching rule applies, with ties going to the first. If none matches, ``rule`` is null and the URL is
    blocked only if its template is rejected. Null URLs and URLs without ``://`` get an empty host and path and are
    classified as one group. Duplicate rows are preserved and included in the counts.
    """
    match_col = f"found_{unique_token()}"
    templates = learn_templates(urls, is_bad, settings).select(
        struct("*").alias(match_col)
    )
    host = col("host")
    path = col("path")
    leaf = col(match_col)
    rule_name = verdict = lit(None).cast("string")
    for rule in reversed(sorted(rules, key=lambda rule: -len(rule.name))):
        rule_name = when(rule.fits(host, path), rule.name).otherwise(rule_name)
        verdict = when(rule.fits(host, path), rule.verdict).otherwise(verdict)
    is_rejected = (leaf["labels"] >= settings.min_labels) & (
        leaf["bad_share"] >= settings.reject_share
    )
    return (
        urls.withColumns({"host": extract_host("url"), "path": extract_path("url")})
        .join(
            templates,
            (host == leaf["host"])
            & (_path_shape(path, settings.levels) == leaf["shape"]),
            "left",
        )
        .withColumns(
            {
                "rule": rule_name,
                "verdict": coalesce(
                    verdict, when(is_rejected, "block").otherwise("allow")
                ),
                "template": leaf["template"],
                "bad_share": leaf["bad_share"],
            }
        )
        .drop(match_col)
    )
