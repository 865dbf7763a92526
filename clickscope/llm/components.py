"""Groups of similar items: links found in buckets, and what they connect."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.llm.text_blocks import materialize

# A turn that links no larger share of the pairs it compares is the last one.
LITTLE = 0.2


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node is connected to.

    ``links`` has the columns ``a`` and ``b`` of any orderable type; direction,
    repeats and self-links do not matter. Returns ``node`` and ``root`` for
    every node that is not its own root. Stars are rewired to their smallest
    member, alternately over larger and over smaller neighbours, until nothing
    changes; each step is a group-by and a join of single links, so a node with
    very many neighbours is no special case.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = materialize(small.union(lowest.select("u", F.col("m").alias("v"))).distinct(), "components")
        # Done if every node has one root, which has none itself.
        ends = pairs.select(F.col("u").alias("node"), F.lit(1).alias("up")).union(pairs.select("v", F.lit(0)))
        open_nodes = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
        if open_nodes.where("ups > 1 OR ups = 1 AND least = 0").isEmpty():
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))


def link_in_buckets(members: DataFrame, similar: Callable[[DataFrame], DataFrame],
                    possible: Callable[[str, str], Column] | None = None, order: str = "id") -> DataFrame | None:
    """Connect all items that share a bucket and are similar.

    ``members`` has the columns ``id`` and ``bucket``. ``similar`` is given
    pairs ``a`` and ``b`` and returns those that may be close with a column
    ``close``. ``possible`` gets the names of two members and returns a
    condition on their further columns that similar items always meet, and
    ``order`` is a column in which similar items differ little.

    First one item of each group in a bucket, another one every turn, meets the
    next one in that order, and each item is compared with the one that it
    meets in most buckets. That joins large groups at about n comparisons a
    turn for n items. When it links little more, all pairs of items that share
    a bucket but not a group are compared, so no link is missed. Returns the
    components (see ``connected_components``), or nothing if there is no link.
    """
    tested, classes, turn = None, None, 0
    item = F.struct(*members.columns)

    def compare(pairs: DataFrame) -> DataFrame:
        if tested is not None:
            pairs = pairs.join(tested.select("a", "b"), ["a", "b"], "left_anti")
        return materialize(similar(pairs), "links")

    def grouped() -> DataFrame:
        if classes is None:
            return members.withColumn("group", F.col("id"))
        return members.join(classes, F.col("id") == F.col("node"), "left").select(*members.columns, F.coalesce("root", "id").alias("group"))

    while True:
        chosen = members.select("bucket", item.alias("x"))
        if classes is not None:
            chosen = grouped().groupBy("bucket", "group").agg(F.min_by(item, F.xxhash64("id", F.lit(turn))).alias("x"))
        met = chosen.select("x", F.lag("x").over(Window.partitionBy("bucket").orderBy(f"x.{order}", "x.id")).alias("y")).where("y IS NOT NULL")
        if possible is not None:
            met = met.where(possible("x", "y"))
        met = met.groupBy(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).count()
        found = compare(met.groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")).select("a", "b"))
        links = found.where("close").select("a", "b")
        tested = found if tested is None else tested.union(found)
        n_links = links.count()
        if n_links:
            classes = connected_components(links if classes is None else links.union(classes))
        if n_links <= LITTLE * found.count():
            break
        turn += 1
    spread = grouped()
    apart = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.id") < F.col("y.id")) & (F.col("x.group") != F.col("y.group"))
    if possible is not None:
        apart &= possible("x", "y")
    links = compare(spread.alias("x").join(spread.alias("y"), apart)
                    .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()).where("close").select("a", "b")
    if links.isEmpty():
        return classes
    return connected_components(links if classes is None else links.union(classes))
