"""Connected components, whatever the order of the ids along a chain."""

from ledgerflow.operators.graph import components_of_edges


def test_a_long_chain_with_falling_ids_is_one_component(spark):
    ids = [1, *range(400, 1, -1)]
    edges = [*zip(ids, ids[1:]), (900, 901), (901, 900), (950, 950), (None, 3)]
    got = {r.node: r.component for r in components_of_edges(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(ids, 1), 900: 900, 901: 900}
