"""Tests for the network analyses on long chains, hubs and planted communities."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from fundsieve import Warehouse
from fundsieve.network import communities, components, tracing
from fundsieve.network.communities import ring_communities
from fundsieve.network.links import aggregate_flows, transfer_links
from fundsieve.network.ranking import network_risk_rank
from fundsieve.network.rings import circular_flow_groups, fraud_rings
from fundsieve.network.tracing import layering_trace
from fundsieve.plans.joins import observe_hot_keys
from fundsieve.plans.scratch import checkpoint
from tests.awkward import write_edge_case_tables
from tests.comparison import assert_rows_equal
from tests.tables import day


def make_transfer(sender, receiver, **overrides) -> dict:
    return {"from_customer_id": sender, "to_customer_id": receiver, **overrides}


def make_transfer_chain(accounts, **overrides) -> list[dict]:
    return [
        make_transfer(sender, receiver, **overrides)
        for sender, receiver in pairwise(accounts)
    ]


def names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{n:04d}" for n in range(count)]


def make_escalated_alert(customer_id: str, day_number: int = 1) -> dict:
    return {
        "customer_id": customer_id,
        "alert_date": day(day_number),
        "status": "Escalated to FINTRAC",
    }


def test_long_chain_and_hub_each_form_one_ring(make):
    transfers = make.table(
        "customer_transfers",
        *make_transfer_chain(names("L", 1500)),
        *(make_transfer(spoke, "hub") for spoke in names("S", 500)),
        *make_transfer_chain(["pair", "only", "pair"]),
        make_transfer("only", "hub", amount_cad=5000),
    )
    rings = fraud_rings(
        transfers, make.alerts(make_escalated_alert("hub"), make_escalated_alert("hub"))
    )
    assert_rows_equal(
        rings.groupBy(rings.columns[1:]).count(),
        [("L0000", 1500, 1499 * 6000, 0, 1500), ("S0000", 501, 500 * 6000, 1, 501)],
    )


def test_cycles_connected_in_one_direction_form_separate_groups(make):
    long_cycle = names("L", 300)
    transfers = make.table(
        "customer_transfers",
        *make_transfer_chain([*long_cycle, long_cycle[0]]),
        *make_transfer_chain([long_cycle[7], *names("bridge", 40), "a"]),
        *make_transfer_chain("abab"),
        *make_transfer_chain(["feeder", "a", "a", "sink"]),
    )
    groups = circular_flow_groups(transfers)
    assert_rows_equal(
        groups.groupBy(groups.columns[1:]).count(),
        [("L0000", 300, 300, 300 * 6000, 300), ("a", 2, 3, 3 * 6000, 2)],
    )


def test_layering_trace_follows_only_chronological_paths(make):
    transfers = make.table(
        "customer_transfers",
        make_transfer("source", "too early", transfer_date=day(9)),
        make_transfer("source", "undated", transfer_date=None),
        make_transfer("source", "target", transfer_date=day(50)),
        *make_transfer_chain(
            ["source", *names("M", 1000), "target"], transfer_date=day(10)
        ),
        make_transfer("target", "other source", transfer_date=day(11)),
    )
    alerts = make.alerts(
        make_escalated_alert("source", 10),
        make_escalated_alert("source", 30),
        make_escalated_alert("other source", 99),
    )
    assert_rows_equal(
        layering_trace(transfers, alerts),
        [
            ("source", day(10), True),
            *((account, day(10), False) for account in [*names("M", 1000), "target"]),
            ("other source", day(11), True),
        ],
    )


@pytest.mark.parametrize(("steps", "with_alerts"), [(20, True), (3, False), (1, True)])
def test_risk_rank_matches_dense_pagerank_reference(
    spark, tmp_path, steps, with_alerts
):
    write_edge_case_tables(tmp_path)
    warehouse = Warehouse(spark, str(tmp_path))
    alerts = warehouse.alerts if with_alerts else warehouse.alerts.limit(0)
    index = {row.customer_id: n for n, row in enumerate(warehouse.customers.collect())}
    escalation_counts = Counter(
        row.customer_id
        for row in alerts.collect()
        if row.status == "Escalated to FINTRAC"
    )

    adjacency = np.zeros((len(index), len(index)))
    for _, sender, receiver, _, amount in set(warehouse.transfers.collect()):
        if (
            sender in index
            and receiver in index
            and sender != receiver
            and (amount or 0) > 0
        ):
            adjacency[index[sender], index[receiver]] += float(amount)
    transition_matrix = adjacency / np.maximum(
        adjacency.sum(axis=1, keepdims=True), 1e-9
    )
    personalization = np.array(
        [escalation_counts[customer] if with_alerts else 1 for customer in index]
    )
    rank = personalization = personalization / personalization.sum()
    for _ in range(steps):
        propagated = 0.85 * rank @ transition_matrix
        rank = propagated + (1 - propagated.sum()) * personalization

    actual = network_risk_rank(warehouse.transfers, alerts, warehouse.customers, steps)
    assert_rows_equal(
        actual,
        [
            (customer, escalation_counts[customer], rank[n])
            for customer, n in index.items()
        ],
    )


def test_detects_separate_communities_despite_shared_hub(make):
    rng = Random(1)
    cliques = [
        names(f"C{clique_id:02d}-", rng.randint(4, 9)) for clique_id in range(40)
    ]
    all_members = [member for clique in cliques for member in clique]
    transfers = make.table(
        "customer_transfers",
        *(
            make_transfer(*pair)
            for clique in cliques
            for pair in combinations(clique, 2)
            for _ in range(rng.randint(1, 3))
        ),
        *(make_transfer("hub", member) for member in all_members),
        *(make_transfer("hub", spoke) for spoke in names("S", 50)),
        *(make_transfer(*rng.sample(all_members, 2)) for _ in range(30)),
        make_transfer(None, "hub"),
        make_transfer("hub", "hub"),
    )
    alerts = make.alerts(
        make_escalated_alert(cliques[0][1]), make_escalated_alert(cliques[0][2])
    )
    actual = ring_communities(transfers, alerts).collect()

    by_customer = {row.customer_id: row for row in actual}
    recovered = [
        {row.customer_id for row in actual if row.community_id == clique[0]}
        == set(clique)
        for clique in cliques
    ]
    assert len(actual) == len(all_members) + 51
    assert sum(recovered) >= 38
    assert by_customer["hub"].community_size == by_customer["S0000"].community_size == 1
    assert by_customer[cliques[0][0]].escalated_members == 2
    assert by_customer[cliques[0][0]].cohesion > 0.5
    assert_rows_equal(ring_communities(transfers.repartition(5), alerts), actual)


def test_large_cliques_are_neither_split_nor_merged(make):
    cliques = [names("A", 110), names("B", 300)]
    transfers = make.table(
        "customer_transfers",
        *(
            make_transfer(*pair)
            for clique in cliques
            for pair in combinations(clique, 2)
        ),
        *(make_transfer("hub", member) for clique in cliques for member in clique[:20]),
        *(make_transfer("hub", spoke) for spoke in names("S", 400)),
    )
    actual = ring_communities(transfers, make.alerts()).filter("community_size > 1")
    assert_rows_equal(
        actual.groupBy("community_id").count(), [("A0000", 110), ("B0000", 300)]
    )


def test_bipartite_graph_with_oscillating_labels_forms_one_community(make):
    rows = (
        make_transfer(sender, receiver)
        for sender in names("A", 6)
        for receiver in names("B", 9)
    )
    actual = ring_communities(make.table("customer_transfers", *rows), make.alerts())
    assert_rows_equal(actual.groupBy("community_id").count(), [("A0000", 15)])


@pytest.mark.parametrize("session", ["spark", "unbroadcast"])
def test_long_chain_with_increasing_weights_converges_in_few_iterations(
    request, session
):
    spark = request.getfixturevalue(session)
    # The growth rate increases, so each successive edge has a smaller share of its heavier endpoint's weight.
    edges = spark.range(1000).selectExpr(
        "id AS sender",
        "id + 1 AS receiver",
        "bigint(1e9 * exp(id * id / 2e5)) AS transfers",
    )
    with patch.object(communities, "checkpoint", wraps=checkpoint) as checkpoint_spy:
        labels = communities._detect_communities(edges, 0, 0.1)
    sizes = sorted(row["count"] for row in labels.groupBy("label").count().collect())
    assert sum(sizes) == 1001 and sizes[-1] >= 998
    assert checkpoint_spy.call_count <= 20


def sample_flows(session, data_root):
    transfers = Warehouse(session, str(data_root / "sf0.001")).transfers
    return checkpoint(aggregate_flows(transfer_links(transfers, above=0)))


def test_broadcast_and_shuffle_paths_converge_to_same_labels(
    spark, unbroadcast, data_root
):
    with patch.object(
        communities, "_full_poll", wraps=communities._full_poll
    ) as full_poll_spy:
        shuffle_labels = communities._detect_communities(
            sample_flows(unbroadcast, data_root), 0, 0.1
        )
        assert not full_poll_spy.called
        broadcast_labels = communities._detect_communities(
            sample_flows(spark, data_root), 0, 0.1
        )
        assert full_poll_spy.called
    assert_rows_equal(broadcast_labels, shuffle_labels.collect())


def test_frontier_only_updates_match_full_label_propagation(unbroadcast, data_root):
    money_flows = sample_flows(unbroadcast, data_root)
    with patch.object(communities, "_voted", wraps=communities._voted) as vote_spy:
        actual = communities._detect_communities(money_flows, 0)
    first_input, last_input = (vote_spy.call_args_list[n].args[0] for n in (0, -1))
    all_votes, last_votes = (
        votes.filter("loyalty IS NULL") for votes in (first_input, last_input)
    )
    assert last_votes.count() < all_votes.count() / 2

    edges = communities._build_weighted_edges(money_flows).collect()
    self_votes = first_input.filter("loyalty > 0").collect()
    history = [{row.node: row.label for row in self_votes}]
    while history[-1] not in history[:-1]:
        label_weights = {
            row.node: Counter({history[-1][row.node]: row.loyalty})
            for row in self_votes
        }
        for node, neighbour, weight in edges:
            label_weights[node][history[-1][neighbour]] += weight
        history.append(
            {
                n: max(w, key=lambda label: (w[label], label % 2**31))
                for n, w in label_weights.items()
            }
        )
    assert_rows_equal(
        actual,
        [(node, min(history[-2][node], history[-1][node])) for node in history[0]],
    )


def test_converged_nodes_are_excluded_from_later_iterations(unbroadcast):
    # Node 7 is first grouped with 8, across its heaviest edge. It then adopts the star's label, followed by 8.
    star = [(leaf, *edge) for leaf in range(1, 7) for edge in ((0, 10), (7, 2))]
    isolated_pairs = [(n, n + 1, 1) for n in range(100, 300, 2)]
    edges = [*star, (7, 8, 3), *isolated_pairs]
    money_flows = unbroadcast.createDataFrame(
        edges, "sender long, receiver long, transfers long"
    )
    with patch.object(communities, "_voted", wraps=communities._voted) as vote_spy:
        labels = dict(
            communities._detect_communities(checkpoint(money_flows), 0).collect()
        )
    assert all(
        labels[sender] == labels[receiver] for sender, receiver, _ in isolated_pairs
    )
    assert len({labels[sender] for sender, _, _ in isolated_pairs}) == len(
        isolated_pairs
    )
    assert len({labels[node] for node in range(9)}) == 1
    assert vote_spy.call_args.args[0].filter("node >= 100").isEmpty()


def test_giant_component_does_not_skew_partitions_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(64_000, numPartitions=64)
    labels = df.selectExpr("id AS vertex", "if(id > 1, 1L, 0L) AS label")
    observed_labels, get_hot_keys = observe_hot_keys(labels, "label")
    result = components.shortcut_labels(checkpoint(observed_labels), get_hot_keys())
    partition_sizes = [
        row["count"] for row in result.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 63_998 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )


def test_side_payments_add_at_most_one_tracing_iteration(make):
    accounts = names("L", 201)
    chain = [
        make_transfer(*pair, transfer_date=day(n + 2))
        for n, pair in enumerate(pairwise(accounts))
    ]
    side_payments = [
        *(
            make_transfer(account, f"shop of {account}", transfer_date=day(300))
            for account in accounts
        ),
        *(
            make_transfer(account, "landlord", transfer_date=day(290))
            for account in accounts
        ),
        make_transfer("landlord", "bank", transfer_date=day(310)),
    ]
    iteration_counts = []
    for rows, expected_count in ((chain, 201), (chain + side_payments, 404)):
        with patch.object(
            tracing, "_earliest", wraps=tracing._earliest
        ) as earliest_spy:
            actual = layering_trace(
                make.table("customer_transfers", *rows),
                make.alerts(make_escalated_alert("L0000")),
            )
        assert actual.count() == expected_count
        iteration_counts.append(earliest_spy.call_count)
    assert (
        iteration_counts[1]
        <= iteration_counts[0] + 1
        < 200 / tracing._HOPS_PER_CHECKPOINT / 2
    )
