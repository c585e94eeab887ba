"""Graph operators over tables: connected components and link-following walks.

Both run as a short loop of DataFrame joins and aggregates; the driver only reads one
number per round (how many rows changed) to decide when to stop. Each round's state is
checkpointed to the session's shared checkpoint folder so the lineage stays one round deep
and a lost executor recomputes one round, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore import zones


def connected_components(members: DataFrame, node: str, attribute: str) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``members`` holds (node, attribute) pairs: two nodes are linked when they share an
    attribute value, and components are taken transitively. Each round moves labels from
    nodes to attribute values and back (two hops) with partial aggregates, so an attribute
    shared by a huge number of nodes is reduced before it is shuffled, and then lets every
    node adopt its label's own label (pointer jumping), which shortens long chains of
    links geometrically. The attributes' labels are checkpointed, because AQE splits a hot
    attribute only in a join whose other side is not still part of its aggregate. Labels only ever decrease, so the loop ends when a round changes
    none; it has no round limit. Returns (node, component) for every node of ``members``;
    nodes without attributes must be added by the caller.
    """
    spark = members.sparkSession
    zones.checkpoint_root(spark)
    m = members.select(F.col(node).alias("n"), F.col(attribute).alias("a")).where(F.col("a").isNotNull()).distinct()
    m = m.checkpoint(eager=True)
    labels = m.select("n").distinct().withColumn("label", F.col("n")).checkpoint(eager=True)
    while True:
        by_attr = m.join(labels, "n").groupBy("a").agg(F.min("label").alias("alabel")).checkpoint()
        reached = m.join(by_attr, "a").groupBy("n").agg(F.min("alabel").alias("nlabel"))
        hopped = labels.join(reached, "n", "left").select(
            "n", F.least("label", F.coalesce("nlabel", "label")).alias("hop_label"), "label"
        )
        jumped = hopped.join(
            hopped.select(F.col("n").alias("__ln"), F.col("hop_label").alias("__label_of_label")),
            F.col("hop_label") == F.col("__ln"),
            "left",
        )
        updated = jumped.select(
            "n",
            F.least("hop_label", F.coalesce("__label_of_label", "hop_label")).alias("new_label"),
            "label",
        ).checkpoint(eager=True)
        changed = updated.where(F.col("new_label") != F.col("label")).limit(1).count()
        labels = updated.select("n", F.col("new_label").alias("label"))
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))


def follow_links(df: DataFrame, key: str, link: str) -> DataFrame:
    """Follow ``link`` from every row until a row links to nothing, to an unknown key or to
    itself; the last row reached is the root.

    Returns (key, root_id, hops). A walk that runs into a cycle stops there: its root is
    the smallest key on the cycle and ``hops`` the number of links followed until that key
    was first reached. The distance covered doubles each round, so a chain of n links takes
    about log2(n) rounds.
    """
    zones.checkpoint_root(df.sparkSession)
    nodes = df.select(F.col(key).alias("id"), F.col(link).alias("next")).distinct()
    known = nodes.select(F.col("id").alias("next")).distinct()
    links = nodes.where("next != id").join(known, "next", "left_semi").checkpoint()
    ends = _walked(links)
    # A key that its own walk comes back to lies on a cycle; the smallest such key ends it.
    cycles = ends.where("open and lowest = id").select("id").distinct()
    if cycles.limit(1).count():
        ends = _walked(links.join(cycles, "id", "left_anti"))
    return nodes.select("id").join(ends, "id", "left").select(
        F.col("id").alias(key), F.coalesce("at", "id").alias("root_id"), F.coalesce("hops", F.lit(0)).cast("int").alias("hops")
    )


def _walked(links: DataFrame) -> DataFrame:
    """(id, at, hops, lowest, open) of every key with a link: where its walk ends, after how
    many links and the smallest key met on the way. ``open`` walks never end.

    While any walk that ends is under way, some walk ends in each round. So once a round ends
    none, those left go around cycles, and they have met all keys there when their smallest
    keys no longer change.
    """
    ends = links.select("id", F.col("next").alias("at"), F.lit(1).cast("long").alias("hops"), F.col("next").alias("lowest"))
    ends = ends.checkpoint()
    under_way = None
    while True:
        onward = ends.toDF("at", "then", "more", "lower")
        joined = ends.join(onward, "at", "left").select(
            "id",
            F.coalesce("then", "at").alias("at"),
            (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"),
            F.least("lowest", "lower").alias("lowest"),
            F.col("then").isNotNull().alias("open"),
            (F.col("lower") < F.col("lowest")).alias("changed"),
        ).checkpoint()
        seen = joined.agg(F.count_if("open").alias("open"), F.count_if("changed").alias("changed")).first()
        if not seen.open or (seen.open == under_way and not seen.changed):
            return joined.drop("changed")
        under_way, ends = seen.open, joined.drop("open", "changed")
