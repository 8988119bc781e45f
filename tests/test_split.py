"""The seeded hash split: disjoint, complete, about 80/20 and stable."""

from pyspark.sql import functions as F

from ratewise.operators import split


def test_parts_are_disjoint_complete_and_stable(spark):
    rows = [(f"t{i}", float(i % 5 + 1), f"body {i}", "c", f"A{i % 50}", None, i) for i in range(5000)]
    rows += rows[:10]  # repeated rows must land in one part together
    schema = "title string, rating float, content string, category string, asin string, price float, crawled_timestamp bigint"
    df = spark.createDataFrame(rows, schema)
    train, test = split.split_train_test(df)
    n_train, n_test = train.count(), test.count()
    assert n_train + n_test == df.count()
    assert 0.77 < n_train / (n_train + n_test) < 0.83
    assert train.intersect(test).count() == 0
    again, _ = split.split_train_test(df.repartition(3))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, train.collect()))


def test_with_part_tags_each_row(spark):
    df = spark.range(100).select(F.col("id").cast("string").alias("title"))
    tagged = split.with_part(df, cols=["title"])
    assert set(r[0] for r in tagged.select("part").distinct().collect()) <= {0, 1}
