"""Connected components over link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Each linked id with the smallest id that it reaches over ``links`` (columns ``a``, ``b``).

    Every node takes its smallest neighbour's id, then the links are drawn between the ids taken;
    this repeats until no link joins two different ids.  Only grouped minima and joins on ids are
    used, each round's links are stored, and a star collapses in one round.  Links with a null end
    or between equal ids are ignored; an empty table gives an empty result.

    Returns ``id``, ``component``.
    """
    links = stored(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    labels = None
    while True:
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        taken = stored(ends.groupBy(F.col("e.a").alias("id")).agg(F.min("e.b").alias("low"))
                       .select("id", F.least("id", "low").alias("next")), "hooks")
        if labels is None:
            labels = taken.select("id", F.col("next").alias("component"))
        else:
            labels = stored(
                labels.join(taken.withColumnRenamed("id", "component"), "component", "left")
                .select(labels["id"], F.coalesce("next", "component").alias("component")), "labels")
        a, b = taken.toDF("a", "next_a"), taken.toDF("b", "next_b")
        links = stored(
            links.join(a, "a").join(b, "b").filter("next_a <> next_b")
            .select(F.greatest("next_a", "next_b").alias("a"), F.least("next_a", "next_b").alias("b")).distinct(), "links")
        if links.isEmpty():
            return labels
