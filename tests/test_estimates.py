"""Check sketch-based reports against exact results, within their documented error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from permitloom.operators import unmatched
from permitloom.plans.common_sql import month
from permitloom.plans.ownership_sql import UNMATCHED_PERMITS
from permitloom.plans.sales_team import approx_lead_size_quantiles
from permitloom.plans.sales_team_sql import SIZED_LEADS
from permitloom.plans.unmatched_areas import (
    approx_unmatched_areas,
    frequent_unmatched_areas,
)
from tests.helpers import (
    add_rows,
    configured,
    permit,
    run_sql,
    stored,
    collect_sorted_rows,
)


@pytest.fixture(params=["larger_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close_count(estimate: int, names: list) -> None:
    exact_count = len(set(names) - {None})
    assert abs(estimate - exact_count) <= (
        max(0.05 * exact_count, 2) if exact_count else 0
    )


def assert_frequent_keys(actual: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    required_keys = {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    }
    assert required_keys <= {key for key, _, _ in actual}
    for key, estimate, total_rows in actual:
        assert total_rows == total
        assert exact_counts[key] >= 0.004 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_estimates_distinct_area_names_by_month_overall_and_by_range(
    spark, folder, tmp_path
):
    area_names_sql = (
        f"SELECT {month('loaded_at')}, area_name FROM ({UNMATCHED_PERMITS})"
    )
    names = defaultdict(list, all=[])
    for period, name in collect_sorted_rows(run_sql(folder, area_names_sql)):
        names[period].append(name)
        names["all"].append(name)
    actual = collect_sorted_rows(approx_unmatched_areas(spark, folder, tmp_path))
    assert [row[:2] for row in actual] == sorted(
        (key, len(rows)) for key, rows in names.items()
    )
    for period, _, estimate in actual:
        assert_close_count(estimate, names[period])

    sketches_df = stored(spark, tmp_path, "unmatched_area_sketches").filter(
        "month LIKE '2024%'"
    )
    [(_, _, estimate)] = collect_sorted_rows(
        unmatched.estimate_distinct_overall(sketches_df, "2024")
    )
    assert_close_count(
        estimate, sum((names[key] for key in names if key.startswith("2024")), [])
    )


@pytest.mark.parametrize(
    ("names", "different"), [([None], 0), (["", " ", "", "a", "A", None], 4)]
)
def test_distinct_count_includes_blanks_and_excludes_nulls(
    spark, tmp_path, names, different
):
    permits = [
        permit(record_id, area_name=name) for record_id, name in enumerate(names)
    ]
    estimates_df = approx_unmatched_areas(
        spark, add_rows(tmp_path, permits=permits, territories=[])
    )
    assert collect_sorted_rows(estimates_df) == [
        (period, len(names), different) for period in ("2024-03", "all")
    ]


def test_frequent_areas(spark, folder):
    keys_df = run_sql(
        folder, f"SELECT area_key FROM ({UNMATCHED_PERMITS}) WHERE area_key <> ''"
    )
    exact_counts = Counter(key for (key,) in collect_sorted_rows(keys_df))
    assert_frequent_keys(
        collect_sorted_rows(frequent_unmatched_areas(spark, folder)), exact_counts
    )


def test_frequent_areas_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    key = (
        F.when(bucket < 300, "hot")
        .when(bucket < 305, "just enough")
        .when(bucket < 308, "too rare")
    )
    df = spark.range(200_000).select(
        key.otherwise(F.col("id").cast("string")).alias("area_key")
    )
    actual = collect_sorted_rows(
        unmatched.find_frequent_keys(df, share=0.005, tolerance=0.001)
    )
    assert_frequent_keys(actual, Counter(key for (key,) in collect_sorted_rows(df)))


def test_frequent_areas_with_mostly_empty_partitions(spark):
    df = spark.range(0, 2, 1, 16).select(F.lit("elm").alias("area_key"))
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert collect_sorted_rows(
            unmatched.find_frequent_keys(df, share=0.5, tolerance=0.1)
        ) == [("elm", 2, 2)]


def test_percentile_rank_error_is_within_one_percent(spark, folder):
    values = defaultdict(list)
    leads = collect_sorted_rows(
        run_sql(folder, SIZED_LEADS), "owner", "units", "square_feet_digits"
    )
    for owner, units, digits in leads:
        for measure, value in [
            ("units", units or 0),
            ("square_feet", int(digits or 0)),
        ]:
            if 0 < value < 10**15:
                values[owner, measure].append(value)
    actual = collect_sorted_rows(approx_lead_size_quantiles(spark, folder))
    assert [row[:3] for row in actual] == [
        (*key, p) for key in sorted(values) for p in (50, 90, 99)
    ]
    for owner, measure, percentile, observations, estimate in actual:
        sizes = values[owner, measure]
        assert observations == len(sizes) and estimate in sizes
        assert 100 * sum(size < estimate for size in sizes) <= (percentile + 1) * len(
            sizes
        )
        assert 100 * sum(size <= estimate for size in sizes) >= (percentile - 1) * len(
            sizes
        )
