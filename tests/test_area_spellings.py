"""Check fuzzy matching and spelling clusters against brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from permitloom.operators import area_spellings
from permitloom.plans.common_sql import area_key
from permitloom.plans.ownership_sql import UNMATCHED_PERMITS
from permitloom.plans.territory_map_sql import AREA_LOOKUP
from permitloom.plans.unmatched_areas import area_spelling_clusters, fuzzy_area_match
from tests.brute_force import edit_distance, find_connected_components
from tests.helpers import (
    add_rows,
    permit,
    run_sql,
    make_territory_rows,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def near_misses_dir(tmp_path_factory):
    """Generate area names from a three-letter alphabet to get many near matches of each edit type."""
    rng = random.Random(3)
    alphabet = "aü\N{DESERET SMALL LETTER LONG I}"
    known_areas = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 22))) for _ in range(60)
    ]
    areas = []
    for area in rng.choices(known_areas, k=350):
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(area))
            suffix = area[pos + rng.randint(0, 1) :]
            area = area[:pos] + rng.choice(["", *alphabet]) + suffix
        areas.append(area)
    return add_rows(
        tmp_path_factory.mktemp("near_misses"),
        permits=[permit(i, area_name=area) for i, area in enumerate([None, *areas])],
        territories=make_territory_rows(
            *((area, rng.choice(["Ann", "Ann/Bo"])) for area in known_areas)
        ),
    )


def find_closest_areas_brute_force(data_dir: str, threshold: float) -> list[tuple]:
    lookup_rows = collect_sorted_rows(run_sql(data_dir, AREA_LOOKUP))
    key_counts_sql = f"SELECT area_key, count(*) FROM ({UNMATCHED_PERMITS}) WHERE area_key <> '' GROUP BY 1"
    expected = []
    for key, row_count in collect_sorted_rows(run_sql(data_dir, key_counts_sql)):
        matches = []
        for _, candidate, territory in lookup_rows:
            max_len = max(len(key), len(candidate))
            distance = edit_distance(
                key, candidate, limit=int((100 - threshold) * max_len // 100)
            )
            if distance is not None:
                matches.append(
                    (candidate, territory, distance, 100 * (1 - distance / max_len))
                )
        expected.append(
            (
                key,
                row_count,
                *max(matches, key=lambda match: match[3], default=[None] * 4),
            )
        )
    return expected


def cluster_areas_brute_force(data_dir: str) -> list[tuple]:
    key_counts_sql = f"SELECT {area_key('area_name')} AS k, count(*) FROM permits WHERE k <> '' GROUP BY k"
    permit_counts = Counter(
        dict(collect_sorted_rows(run_sql(data_dir, key_counts_sql)))
    )
    territory_by_key = dict(
        collect_sorted_rows(run_sql(data_dir, AREA_LOOKUP), "area_key", "territory")
    )
    keys = sorted({*permit_counts, *territory_by_key})
    long_keys = [key for key in keys if len(key) >= 5]
    edges = [
        (a, b)
        for a in long_keys
        for b in long_keys
        if a < b and edit_distance(a, b, limit=1)
    ]
    expected = []
    for cluster in find_connected_components(keys, edges):
        canonical_key = min(cluster, key=lambda key: (-permit_counts[key], key))
        territories = {
            territory_by_key[key] for key in cluster if key in territory_by_key
        }
        suggestion = min(territories) if len(territories) == 1 else None
        cluster_summary = (canonical_key, len(cluster), len(territories), suggestion)
        expected += [(key, permit_counts[key], *cluster_summary) for key in cluster]
    return sorted(expected)


@pytest.mark.parametrize("threshold", [100, 87.5, 85, 80, 70])
def test_fuzzy_match_agrees_with_brute_force(spark, near_misses_dir, threshold):
    result_df = fuzzy_area_match(spark, near_misses_dir, threshold=threshold)
    assert collect_sorted_rows(result_df) == find_closest_areas_brute_force(
        near_misses_dir, threshold
    )


def test_low_threshold_handles_keys_shorter_than_max_edit_distance(spark, tmp_path):
    areas = ["b", "ab", "ca", "abc", "cccc", "bbbba"]
    data_dir = add_rows(
        tmp_path,
        permits=[permit(i, area_name=area) for i, area in enumerate(areas)],
        territories=make_territory_rows(("a", "Ann"), ("bc", "Bo")),
    )
    result_df = fuzzy_area_match(spark, data_dir, threshold=20)
    assert collect_sorted_rows(result_df) == find_closest_areas_brute_force(
        data_dir, 20
    )


@pytest.mark.parametrize("tables", ["supplied_dir", "awkward_dir", "empty_dir"])
def test_fuzzy_matches_without_broadcasts(spark, request, as_if_large, tables):
    data_dir = request.getfixturevalue(tables)
    assert collect_sorted_rows(
        fuzzy_area_match(spark, data_dir)
    ) == find_closest_areas_brute_force(data_dir, 85)


@pytest.mark.parametrize("threshold", [0, 101])
def test_rejects_out_of_range_threshold(spark, empty_dir, threshold):
    with pytest.raises(ValueError, match="threshold"):
        fuzzy_area_match(spark, empty_dir, threshold=threshold)


@pytest.mark.parametrize(
    "tables", ["supplied_dir", "near_misses_dir", "awkward_dir", "empty_dir"]
)
def test_clusters_spellings_transitively(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert collect_sorted_rows(
        area_spelling_clusters(spark, data_dir)
    ) == cluster_areas_brute_force(data_dir)


@pytest.mark.parametrize("block", [1, 4])
def test_detects_edits_at_block_boundaries(spark, near_misses_dir, monkeypatch, block):
    monkeypatch.setattr(area_spellings, "PATTERN_BLOCK", block)
    result_df = area_spelling_clusters(spark, near_misses_dir)
    assert collect_sorted_rows(result_df) == cluster_areas_brute_force(near_misses_dir)


def test_clusters_very_long_area_names(spark, tmp_path):
    long_text = "élan " * 6000
    areas = [
        f"{long_text}x",
        f"{long_text}y",
        f"{long_text[:17_001]}{long_text[17_002:]}y",
        f"zz{long_text}x",
    ]
    permits = [permit(i, area_name=area) for i, area in enumerate(areas)]
    clusters_df = area_spelling_clusters(
        spark, add_rows(tmp_path, permits=permits, territories=[])
    )
    assert collect_sorted_rows(clusters_df, "cluster_size") == [(1,), (3,), (3,), (3,)]


def test_compares_long_spellings_without_truncation(spark, tmp_path, as_if_large):
    suffixes = ["", "x", "y", "xy", "zzzz"]
    areas = [
        prefix + suffix for prefix in ("a" * 62, "lane" * 500) for suffix in suffixes
    ]
    permits = [permit(i, area_name=area) for i, area in enumerate(areas)]
    data_dir = add_rows(tmp_path, permits=permits, territories=[])
    assert collect_sorted_rows(
        area_spelling_clusters(spark, data_dir)
    ) == cluster_areas_brute_force(data_dir)
