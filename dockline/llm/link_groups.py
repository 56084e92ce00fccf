"""Grouping documents that are joined by chains of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.llm.text_blocks import staged


def group_labels(links: DataFrame) -> DataFrame:
    """``id, label`` for every end of the links (a, b): the least id that chains of links reach.

    In each round an id takes the least label among its own, its neighbours'
    and its label's, so long chains fold up quickly. Labels are written to files
    after every round, which keeps plans short and lets the job go on after a
    lost executor. A link with a null end is left out.
    """
    links = links.select("a", "b").dropna()
    both = staged(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "link-ends")
    labels = staged(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("label")), "link-labels")
    while True:
        offers = both.join(labels.select(F.col("id").alias("b"), F.col("label").alias("offer")), "b") \
            .groupBy(F.col("a").alias("id")).agg(F.min("offer").alias("offer"))
        next_labels = labels.select(F.col("id").alias("label"), F.col("label").alias("further"))
        new = staged(
            labels.join(offers, "id").join(next_labels, "label")
            .select("id", F.least("offer", "further").alias("label"), (F.least("offer", "further") < F.col("label")).alias("moved")),
            "link-labels")
        labels = new.select("id", "label")
        if new.where("moved").isEmpty():
            return labels
