"""Check connected components and applicant grouping against a brute-force graph search."""

import random

import pytest

from permitloom.operators import components
from permitloom.operators.components import connected_components
from permitloom.plans.common_sql import mail_key, phone_key
from permitloom.plans.ownership_sql import ASSIGNED_PERMITS
from permitloom.plans.repeats import applicant_groups
from tests.brute_force import find_connected_components
from tests.helpers import configured, run_sql, collect_sorted_rows


def test_components_of_chains_stars_and_random_graphs(spark, at_either_size):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(300)]
    edges += [(1000, 1000 + i) for i in range(300)]
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(300)
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:50], (1, None)], "a bigint, b bigint"
    )
    nodes_by_component = {}
    for node, component in collect_sorted_rows(connected_components(edges_df)):
        nodes_by_component.setdefault(component, []).append(node)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, expected))


def test_components_of_chain_spanning_multiple_tasks(
    spark, monkeypatch, at_either_size
):
    monkeypatch.setattr(components, "ARROW_BATCHES_PER_CHUNK", 1)
    chain_df = spark.range(2000).selectExpr("id AS a", "id + 1 AS b").filter("a <> 499")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        sizes_df = connected_components(chain_df).groupBy("component").count()
        assert collect_sorted_rows(sizes_df, "count") == [(500,), (1501,)]


def find_groups_brute_force(data_dir: str) -> list[tuple]:
    contact_keys_sql = (
        f"SELECT record_id, {mail_key('email')}, {phone_key('mobile')} FROM permits"
    )
    contacts = collect_sorted_rows(run_sql(data_dir, contact_keys_sql))
    owners = dict(
        collect_sorted_rows(run_sql(data_dir, ASSIGNED_PERMITS), "record_id", "owner")
    )
    edges = [
        (record_id, key)
        for record_id, *contact_keys in contacts
        for key in contact_keys
        if key
    ]
    expected = []
    for group in find_connected_components(
        (record_id for record_id, _, _ in contacts), edges
    ):
        members = [node for node in group if isinstance(node, int)]
        group_owners = {owners[member] for member in members if member in owners}
        expected += [
            (member, min(members), len(members), len(group_owners))
            for member in members
        ]
    return sorted(expected)


@pytest.mark.parametrize("tables", ["supplied_dir", "empty_dir"])
def test_groups_applicants_transitively_by_shared_contacts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert collect_sorted_rows(
        applicant_groups(spark, data_dir)
    ) == find_groups_brute_force(data_dir)


def test_groups_applicants_with_skewed_contact_keys(spark, awkward_dir, as_if_large):
    expected = find_groups_brute_force(awkward_dir)
    assert max(size for _, _, size, _ in expected) > len(expected) / 3
    assert collect_sorted_rows(applicant_groups(spark, awkward_dir)) == expected
