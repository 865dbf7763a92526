"""Which items of a bucket are compared."""

from pyspark.sql import functions as F

from clickscope.llm.components import link_in_buckets


def test_items_that_cannot_be_similar_are_never_compared(spark):
    sizes = {1: 100, 2: 300, 3: 104, 4: 310, 5: 900}
    compared = []

    def similar(pairs):
        compared.extend((r["a"], r["b"]) for r in pairs.collect())
        return pairs.withColumn("close", F.lit(True))

    def possible(x, y):
        pair = F.col(f"{x}.size"), F.col(f"{y}.size")
        return F.least(*pair) >= 0.9 * F.greatest(*pair)

    members = spark.createDataFrame([(i, 7, size) for i, size in sizes.items()], "id long, bucket long, size int")
    classes = link_in_buckets(members, similar, possible)
    assert {r["node"]: r["root"] for r in classes.collect()} == {3: 1, 4: 2}
    assert set(compared) == {(1, 3), (2, 4)}
