"""Connected components: long chains, stars and repeated links."""

from __future__ import annotations

from keelson.operators.components import connected_components


def test_chain_star_and_loops(spark):
    chain = [(i, i + 1) for i in range(1000, 2000)]
    star = [(5, i) for i in range(10, 40)]
    links = spark.createDataFrame([*chain, *star, (7, 6), (6, 7), (3, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    want = {i: 1000 for i in range(1000, 2001)} | {i: 5 for i in [5, *range(10, 40)]} | {6: 6, 7: 6}
    assert got == want
    assert connected_components(links.where("a < 0")).count() == 0
