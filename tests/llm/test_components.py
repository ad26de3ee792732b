"""Components of links that form a long chain."""

from corpuslab.llm.components import components


def test_long_chain_is_one_component(spark):
    chain = [1, *range(3000, 1, -1)]
    links = spark.createDataFrame([*zip(chain, chain[1:]), (-5, -4), (9000, 9000)], "a long, b long")
    got = {r["id"]: r["component"] for r in components(links).collect()}
    assert got == {**dict.fromkeys(chain, 1), -5: -5, -4: -5, 9000: 9000}
