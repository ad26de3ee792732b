"""Which rows of near copies stay, with repeated and missing ids. All texts are made up for the test."""

import corpus_pipeline


def test_one_row_of_each_group_stays(spark, out_dir):
    first, second, third, fourth = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [
        (5, first), (5, first), (5, first + " more"),  # one id for a text and its copies
        (None, second), (None, second),
        (2, third), (7, third), (7, fourth),  # one id for a copy and for a text of its own
        (None, fourth + " more"), (8, None), (8, None), (9, ""),
    ]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{out_dir}/docs")
    kept = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(f"{out_dir}/docs"), "")
    assert kept.columns == ["doc_id", "text"]
    got = [(r["doc_id"], (r["text"] or "-")[:1]) for r in kept.collect()]
    assert sorted(got, key=repr) == sorted([(5, "a"), (None, "b"), (2, "c"), (7, "d"), (8, "-"), (8, "-"), (9, "-")], key=repr)


def test_columns_may_have_any_name(spark, out_dir):
    text = " ".join(f"word{i}" for i in range(40))
    columns = ["file", "place", "doc", "row", "number", "_row", "component_id", "a.b"]
    rows = [(1, text, *columns), (2, text, *columns), (3, "another", *columns)]
    spark.createDataFrame(rows, ["doc_id", "text", *columns]).write.parquet(f"{out_dir}/named")
    kept = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(f"{out_dir}/named"), "")
    assert kept.columns == ["doc_id", "text", *columns]
    assert sorted(tuple(r) for r in kept.collect()) == [rows[0], rows[2]]
