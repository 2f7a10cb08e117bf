"""Connected components against a plain version."""

import random

from starweave.operators import graph


def plain(edges):
    label = {node: node for edge in edges for node in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_random_graphs_and_stars(spark):
    draw = random.Random(1)
    edges = [(draw.randrange(400), draw.randrange(400)) for _ in range(230)]
    edges += [(1000 + i, 5000) for i in range(300)] + [(-3, 9999), (9999, -3), (7, 7)] + edges[:9]
    frame = spark.createDataFrame([*edges, (None, 1), (2, None)], "a long, b long")
    got = {r.node: r.component for r in graph.connected_components(frame).collect()}
    assert got == plain([edge for edge in edges if edge[0] != edge[1]])
    assert graph.connected_components(frame.limit(0)).count() == 0


def test_chains_take_few_turns(spark, monkeypatch):
    turns, contracted = [], graph._contracted

    def counted(edges, turn):
        turns.append(turn)
        return contracted(edges, turn)
    monkeypatch.setattr(graph, "_contracted", counted)
    chain = spark.range(1, 1000).selectExpr("id AS a", "id + 1 AS b")
    assert {r.component for r in graph.connected_components(chain).collect()} == {1}
    assert len(turns) <= 12
