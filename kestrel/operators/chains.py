"""Following links from row to row to where they end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import cut_lineage


def chain_ends(links: DataFrame) -> DataFrame:
    """(id, end, steps) for (id, next): where each id leads to, and over how many links.

    Every id has one link at most and no chain returns to its start.  Each round
    joins what was found so far with itself, which doubles the length covered,
    so a chain of n links takes about log2(n) joins.
    """
    found = cut_lineage(links.select("id", F.col("next").alias("end"), F.lit(1).alias("steps")))
    while True:
        further = found.select(F.col("id").alias("end"), F.col("end").alias("_end"), F.col("steps").alias("_steps"))
        longer = cut_lineage(found.join(further, "end", "left"))
        found = longer.select("id", F.coalesce("_end", "end").alias("end"),
                              (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"))
        if longer.filter(F.col("_end").isNotNull()).isEmpty():
            return found
