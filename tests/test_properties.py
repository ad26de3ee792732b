"""Properties of counting and scoring on generated count tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpuslab.operators import frequency, ranking

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["d1", "d2", "d3"]), st.sampled_from([f"w{i}" for i in range(8)]), st.integers(1, 50)),
    min_size=1,
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 6))
def test_tf_sums_to_one_and_scores_ignore_partitioning(spark, rows, parts):
    counts = spark.createDataFrame(rows, "doc string, word string, n long")
    tf = frequency.term_frequency(counts, "doc")
    sums = tf.groupBy("doc").agg(F.sum("tf").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)

    scored = frequency.tf_idf(counts.repartition(parts), "doc")
    docs = {d for d, _, _ in rows}
    everywhere = {w for w in {w for _, w, _ in rows} if all((d, w) in {(a, b) for a, b, _ in rows} for d in docs)}
    for r in scored.collect():
        if r["word"] in everywhere:
            assert r["tf_idf"] == 0.0
    top_a = sorted(tuple(r) for r in ranking.top_with_ties(scored, "tf_idf", 3, "doc").collect())
    top_b = sorted(
        tuple(r) for r in ranking.top_with_ties(frequency.tf_idf(counts.repartition(1), "doc"), "tf_idf", 3, "doc").collect()
    )
    assert top_a == top_b
