"""Connected components over long and hot graphs."""

from __future__ import annotations

from jobstar.plans.graph import connected_components


def test_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, 1000), (2000, 2001), (2001, 2000), (None, 5)]
    got = dict(connected_components(spark.createDataFrame(chain, "src long, dst long")).collect())
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 2000: 2000, 2001: 2000}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
