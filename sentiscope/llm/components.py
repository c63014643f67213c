"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiscope.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: rows of id and component.

    ``links`` has columns a and b. Links move alternately from each id's larger
    neighbours and from its smaller ones to its smallest, until every
    component is a star; an id's neighbours are only ever aggregated.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(),
                   "components")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(
            least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(large.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a != b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
                edges.select("b", "b").distinct())
        before = now
