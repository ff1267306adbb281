from tests.support import collect_sorted_rows
from weirstone.operators.log_metrics import estimate_percentiles, compute_histogram
from weirstone.workspace import literal_frame


def test_histogram_has_inclusive_lower_bounds_and_unbounded_outer_buckets(spark):
    rows = [(None, value) for value in (-1, 0, 9, 10, None)] + [("silent", None)]
    histogram_df = compute_histogram(
        literal_frame(spark, rows, "zone string, value bigint"), ["zone"], [0, 10]
    )
    assert collect_sorted_rows(histogram_df) == [
        (None, None, 0, 1, 0.25),
        (None, 0, 10, 2, 0.5),
        (None, 10, None, 1, 0.25),
    ]


def test_percentiles_preserve_bigint_precision_and_skip_all_null_groups(spark):
    large_value = 2**53 + 1
    rows = [(None, 1), (None, large_value), (None, None), ("silent", None)]
    df = literal_frame(spark, rows, "zone string, value bigint")
    assert collect_sorted_rows(estimate_percentiles(df, ["zone"], [50, 99])) == [
        (None, 2, 1, large_value)
    ]


def test_percentiles_stay_within_tolerance_when_group_exceeds_sketch_size(spark):
    size = 1_000_003
    permuted_df = spark.range(size).selectExpr(f"id * 7919 % {size} AS value")
    [(count, p50, p99)] = collect_sorted_rows(
        estimate_percentiles(permuted_df, [], [50, 99])
    )
    assert (
        count == size
        and abs(p50 / size - 0.5) < 0.002
        and abs(p99 / size - 0.99) < 0.002
    )
