"""Territory rebalancing proposes a small number of valid moves that balance owner loads."""

from collections import Counter
from itertools import product

import pytest

from permitloom.plans.ownership_sql import ASSIGNED_PERMITS
from permitloom.plans.territory_map import territory_rebalance
from permitloom.plans.territory_map_sql import AREA_LOOKUP
from tests.helpers import (
    add_rows,
    permit,
    records,
    run_sql,
    make_territory_rows,
    collect_sorted_rows,
)


def compute_owner_loads(areas: dict[str, tuple[str, int]]) -> Counter:
    loads = Counter()
    for territory, lead_count in areas.values():
        owners = territory.split(" / ")
        for owner in filter(None, owners):
            loads[owner] += lead_count / len(owners)
    return loads


def compute_best_move_gain(
    areas: dict[str, tuple[str, int]], movable_keys: set[str], tolerance: float
) -> float:
    """Return the largest single-move reduction in the sum of squared loads.

    Only moves from or to an owner outside the tolerance are considered.
    """
    loads, gains = compute_owner_loads(areas), []
    mean_load = loads.total() / len(loads)
    for key in movable_keys:
        shares = compute_owner_loads({key: areas[key]})
        for (from_owner, share), to_owner in product(
            shares.items(), set(loads) - set(shares)
        ):
            if (
                max(
                    abs(loads[from_owner] - mean_load), abs(loads[to_owner] - mean_load)
                )
                > tolerance * mean_load
            ):
                gains.append(2 * share * (loads[from_owner] - loads[to_owner] - share))
    return max(gains)


def apply_moves(
    spark, input_dir: str, tolerance: float = 0.05
) -> tuple[list[dict], Counter]:
    """Validate and apply each proposed move in order, then return the moves and final loads."""
    leads_by_area_sql = f"""SELECT area_key, territory, count(record_id)
        FROM ({AREA_LOOKUP}) NATURAL LEFT JOIN ({ASSIGNED_PERMITS}) GROUP BY ALL"""
    area_counts = run_sql(input_dir, leads_by_area_sql)
    areas = {
        key: (territory, lead_count)
        for key, territory, lead_count in collect_sorted_rows(area_counts)
    }
    moves = records(territory_rebalance(spark, input_dir, tolerance=tolerance))
    assert [move["move_no"] for move in moves] == list(range(1, len(moves) + 1))
    assert len({move["area_key"] for move in moves}) == len(moves)
    movable_keys = set(areas)
    for move in moves:
        loads_before, best_gain = compute_owner_loads(areas), compute_best_move_gain(
            areas, movable_keys, tolerance
        )
        movable_keys.remove(move["area_key"])
        territory, lead_count = areas[move["area_key"]]
        assert territory == move["current_territory"]
        assert move["to_owner"] not in territory.split(" / ")
        areas[move["area_key"]] = move["proposed_territory"], lead_count
        loads_after = compute_owner_loads(areas)
        for side in ("from", "to"):
            owner = move[f"{side}_owner"]
            assert move[f"{side}_load_before"] == pytest.approx(
                loads_before[owner], abs=0.01
            )
            assert move[f"{side}_load_after"] == pytest.approx(
                loads_after[owner], abs=0.01
            )
        assert loads_after[move["to_owner"]] < loads_before[move["from_owner"]]
        gain = sum(
            loads_before[owner] ** 2 - loads_after[owner] ** 2
            for owner in loads_before | loads_after
        )
        assert gain == pytest.approx(best_gain, rel=1e-3)
    return moves, compute_owner_loads(areas)


def write_area_inputs(tmp_path, **sizes_by_owner: list[int]) -> str:
    areas = [
        (f"{owner} {index}", owner, size)
        for owner, sizes in sizes_by_owner.items()
        for index, size in enumerate(sizes)
    ]
    area_names = [area for area, _, size in areas for _ in range(size)]
    permits = [
        permit(record_id, area_name=name) for record_id, name in enumerate(area_names)
    ]
    territories = make_territory_rows(*((area, owner) for area, owner, _ in areas))
    return add_rows(tmp_path, permits=permits, territories=territories)


def test_balances_realistic_map_by_moving_under_ten_percent_of_areas(
    spark, supplied_dir
):
    moves, loads = apply_moves(spark, supplied_dir)
    mean_load = loads.total() / len(loads)
    assert all(abs(load - mean_load) <= 0.05 * mean_load for load in loads.values())
    assert 0 < len(moves) < run_sql(supplied_dir, "FROM territories").num_rows / 10


def test_proposes_valid_moves_for_edge_case_territories(
    spark, awkward_dir, as_if_large
):
    assert apply_moves(spark, awkward_dir)[0]


def test_prefers_one_best_fit_area_over_several_small_areas(spark, tmp_path):
    moves, _ = apply_moves(
        spark, write_area_inputs(tmp_path, ann=[25, 10, 5, 5], bo=[25])
    )
    assert [(move["area_key"], move["to_owner"]) for move in moves] == [("ann 1", "bo")]


def test_reassigns_area_to_owner_with_zero_load(spark, tmp_path):
    _, loads = apply_moves(spark, write_area_inputs(tmp_path, ann=[5, 5], bo=[0]))
    assert loads == {"ann": 5, "bo": 5}


def test_finds_best_fit_among_similarly_sized_areas(spark, tmp_path):
    input_dir = write_area_inputs(tmp_path, ann=[106] * 5 + [98], bo=[432])
    moves, loads = apply_moves(spark, input_dir, tolerance=0.01)
    assert (len(moves), loads) == (1, {"ann": 530, "bo": 530})


def test_moves_as_many_equal_sized_areas_as_needed(spark, tmp_path):
    moves, loads = apply_moves(spark, write_area_inputs(tmp_path, ann=[1] * 25, bo=[1]))
    assert (len(moves), loads) == (12, {"ann": 13, "bo": 13})


@pytest.mark.parametrize(
    "sizes", [{"ann": [50, 1], "bo": [49]}, {"ann": [90], "bo": [10]}, {}]
)
def test_proposes_no_moves_when_balanced_or_no_gain_is_possible(spark, tmp_path, sizes):
    assert apply_moves(spark, write_area_inputs(tmp_path, **sizes))[0] == []
