"""A tree of digests over a dataset, and the proof that a document belongs to it.

Each row is a leaf. The leaves of a group (a source) stand in the order of their
ids, and every 16 neighbours are hashed into one node, until one is left; the
groups' nodes are then hashed in the same way into the root.

The leaves are never sorted. Each group keeps the ids it holds as bits, in
bitmaps of 32,768 ids, and with each bitmap the number of ids before it. The
place of a leaf is this number and that of the bits before its own, and the place
says which slot of which node it fills.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.llm.text_blocks import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16
BITMAP_IDS = 32768
# Rows without an id are in a bitmap of their own, before all others.
NO_ID = -1 << 48
# The bitmaps of a group are counted in this many ranges of ids.
RANGES = 1000
STEP = "struct<slot: int, digests: array<string>>"


class Manifest(NamedTuple):
    """``places`` has one row for each bitmap of ids. ``nodes`` has one for each
    run of leaves: their digests, the steps from there to the root, ``subroot``
    (the node of the group) and ``root``."""

    places: DataFrame
    nodes: DataFrame


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """SHA-256 of the fields of a row: each is ``-`` if null, else its size in bytes, a colon and its value."""
    parts = []
    for name in fields:
        value = F.col(name).cast("string")
        parts.append(F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)))
    return F.sha2(F.concat(*parts), 256)


def _leaves(docs: DataFrame, fields: Sequence[str], id_col: str, group_col: str) -> DataFrame:
    """Group, id, leaf, and where in which bitmap the id is. A null group comes
    before all others, and a null id before all others of its group."""
    number = F.col(id_col).cast("long")
    return docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("grp"),
        number.alias("id"),
        F.coalesce(F.shiftright(number, 15), F.lit(NO_ID)).alias("bucket"),
        F.coalesce(number.bitwiseAND(BITMAP_IDS - 1), F.lit(0)).alias("bit"),
        leaf_digest(fields).alias("leaf"))


def _places(leaves: DataFrame) -> DataFrame:
    """The bitmaps of each group, with the number of its ids in those before and in all."""
    maps = materialize(leaves.groupBy("grp", "bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
                       .withColumn("n", F.bitmap_count("bits")), "id_bitmaps")
    low, high = maps.where(F.col("bucket") > NO_ID).agg(F.min("bucket"), F.max("bucket")).first()
    width = ((high or 0) - (low or 0)) // RANGES + 1
    maps = maps.withColumn("range", F.greatest(F.floor((F.col("bucket") - (low or 0)) / width), F.lit(-1)))
    whole = Window.partitionBy("grp")
    earlier = (Window.unboundedPreceding, -1)
    ranges = maps.groupBy("grp", "range").agg(F.sum("n").alias("m")).select(
        "grp", "range", F.coalesce(F.sum("m").over(whole.orderBy("range").rowsBetween(*earlier)), F.lit(0)).alias("start"),
        F.sum("m").over(whole).alias("size"))
    inside = Window.partitionBy("grp", "range").orderBy("bucket").rowsBetween(*earlier)
    return (maps.withColumn("before", F.coalesce(F.sum("n").over(inside), F.lit(0)))
            .join(ranges, ["grp", "range"])
            .select("grp", "bucket", "bits", (F.col("start") + F.col("before")).alias("before"), "size"))


def _placed(leaves: DataFrame, places: DataFrame) -> DataFrame:
    """Leaves with their place ``at`` in their group; null if the group does not hold the id."""
    byte = (F.col("bit") / 8).cast("int")
    own = F.conv(F.hex(F.substring("bits", byte + 1, F.lit(1))), 16, 10).cast("int")
    mask = F.expr("shiftleft(1, cast(bit % 8 AS int))")
    at = F.col("before") + F.bitmap_count(F.substring("bits", F.lit(1), byte)) + F.bit_count(own.bitwiseAND(mask - 1))
    return (leaves.join(places, ["grp", "bucket"], "left")
            .withColumn("at", F.when(own.bitwiseAND(mask) != 0, at)).drop("bits", "before", "bucket", "bit"))


def _parents(nodes: DataFrame) -> DataFrame:
    """One row for each run of nodes, with their digests by slot and its own.

    Nodes have a group, its ``size``, a place ``at`` in it and a ``digest``.
    Every slot is an aggregate of its own, so that nothing is collected or
    sorted; of several leaves under one id the smallest counts. The digest of
    a node alone in its group stays as it is.
    """
    slots = [F.min(F.when(F.col("at") % FAN_OUT == k, F.col("digest"))) for k in range(FAN_OUT)]
    run = F.floor(F.col("at") / FAN_OUT).alias("run")
    return (nodes.groupBy("grp", "size", run).agg(F.array_compact(F.array(*slots)).alias("digests"))
            .select("grp", F.col("run").alias("at"), "digests",
                    F.when(F.col("size") == 1, F.get("digests", F.lit(0)))
                    .otherwise(F.sha2(F.array_join("digests", ""), 256)).alias("digest"),
                    F.ceil(F.col("size") / FAN_OUT).alias("size"), (F.col("size") == 1).alias("alone")))


def _levels(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The runs of the nodes, the runs of these, and so on until every group has one."""
    levels = [materialize(_parents(nodes), "manifest_nodes")]
    while (largest := -(-largest // FAN_OUT)) > 1:
        levels.append(materialize(_parents(levels[-1].where("size > 1")), "manifest_nodes"))
    return levels


def _with_steps(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest runs with ``steps``, the digests they are hashed with on each
    level up to the root. ``tops`` has ``grp`` and, for the one node that is left
    of each group, the steps from there on and further columns."""
    found = None
    for level in reversed(levels):
        ended = level.where("size = 1").join(tops, "grp")
        if found is not None:
            step = F.struct((F.col("c.at") % FAN_OUT).cast("int").alias("slot"), F.col("p.digests").alias("digests"))
            rest = [c for c in tops.columns if c not in ("grp", "steps")]
            above = (level.where("size > 1").alias("c")
                     .join(found.alias("p"), (F.col("c.grp") == F.col("p.grp"))
                           & (F.floor(F.col("c.at") / FAN_OUT) == F.col("p.at")))
                     .select("c.*", F.concat(F.array(step), F.col("p.steps")).alias("steps"), *[f"p.{c}" for c in rest]))
            ended = ended.unionByName(above)
        found = ended
    return found


def _in_order(groups: DataFrame) -> DataFrame:
    """Number the rows from 0 by group, over any number of sorted partitions."""
    ordered = materialize(groups.orderBy("grp").withColumn("number", F.monotonically_increasing_id()), "manifest_groups")
    part = F.shiftright("number", 33)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    # One row for each partition.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("start"))
    return (ordered.withColumn("part", part).join(starts, "part")
            .select("grp", "digest", (F.col("start") + F.col("number").bitwiseAND((1 << 33) - 1)).alias("at")))


def build_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, id_col: str = "doc_id",
                   group_col: str = "source") -> Manifest:
    """The tree over all rows of a table.

    Ids are integers. A null group and a null id are values of their own, the
    first of all. An id of a group has one leaf: rows that repeat it exactly
    share this leaf, and of different rows that with the smallest digest
    counts, so that the others fail to verify. Only the fields are hashed. An
    empty table has a manifest without rows.
    """
    leaves = _leaves(docs, fields, id_col, group_col)
    places = materialize(_places(leaves), "manifest_places")
    largest = places.agg(F.max("size")).first()[0] or 0
    levels = _levels(_placed(leaves, places).withColumnRenamed("leaf", "digest"), largest)
    groups = levels[0].where("size = 1").select("grp", "digest")
    for level in levels[1:]:
        groups = groups.union(level.where("size = 1").select("grp", "digest"))
    groups = materialize(_in_order(groups), "manifest_subroots")
    count = groups.count()
    top = groups.select(F.lit("").alias("grp"), F.lit(count).cast("long").alias("size"), "at", "digest")
    above = _levels(top, count)
    root = above[-1].where("size = 1").select(F.lit("").alias("grp"), F.array().cast(f"array<{STEP}>").alias("steps"),
                                              F.col("digest").alias("root"))
    runs = _with_steps(above, root).select("at", "digests", "steps", "root", "alone")
    step = F.struct((F.col("g.at") % FAN_OUT).cast("int").alias("slot"), F.col("r.digests").alias("digests"))
    tops = (groups.alias("g").join(runs.alias("r"), F.floor(F.col("g.at") / FAN_OUT) == F.col("r.at"))
            .select("g.grp", F.when(F.col("alone"), F.col("steps")).otherwise(F.concat(F.array(step), F.col("steps"))).alias("steps"),
                    F.col("g.digest").alias("subroot"), "root"))
    nodes = _with_steps(levels, tops).select("grp", F.col("at").alias("run"), "digests", "alone", "steps", "subroot", "root")
    return Manifest(places, materialize(nodes, "manifest"))


def verify(docs: DataFrame, manifest: Manifest, fields: Sequence[str] = FIELDS, id_col: str = "doc_id",
           group_col: str = "source") -> DataFrame:
    """Whether each row is the one that the manifest was built from.

    Returns the id, ``leaf``, ``subroot`` and ``root`` as the manifest has
    them, ``proof_sha256`` (of the other digests on the way to the root, from
    the bottom up), ``folded_root`` (the root that the row as it is now would
    give) and ``verified``. For an id that the manifest does not hold in this
    group all but the last are null, and ``verified`` is false.
    """
    placed = _placed(_leaves(docs, fields, id_col, group_col), manifest.places)
    slot = (F.col("at") % FAN_OUT).cast("int")
    first = F.struct(slot.alias("slot"), F.col("digests"))
    way = F.when(F.col("alone"), F.col("steps")).otherwise(F.concat(F.array(first), F.col("steps")))
    others = F.flatten(F.transform("way", lambda s: F.filter(s["digests"], lambda _, i: i != s["slot"])))

    def climb(below: Column, step: Column) -> Column:
        return F.sha2(F.array_join(F.transform(
            step["digests"], lambda digest, i: F.when(i == step["slot"], below).otherwise(digest)), ""), 256)

    folded = F.when(F.col("root").isNotNull(), F.aggregate("way", F.col("leaf"), climb))
    nodes = manifest.nodes.withColumnRenamed("run", "at_run")
    return (placed.withColumn("at_run", F.floor(F.col("at") / FAN_OUT))
            .join(nodes, ["grp", "at_run"], "left").withColumn("way", way)
            .select(F.col("id").alias(id_col), F.get("digests", slot).alias("leaf"), "subroot", "root",
                    F.sha2(F.array_join(others, ""), 256).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
