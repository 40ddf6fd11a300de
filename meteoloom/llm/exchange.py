"""Moving work between tasks: stored intermediates and connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoloom.sources.publish import workspace_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    Later stages then start from files every executor can reach, so a lost
    executor costs a re-read and not a recomputation.
    """
    path = f"{workspace_root(df.sparkSession)}/meteoloom/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks(spark: SparkSession) -> int:
    """Number of shuffle partitions the session is set to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_columns(docs: DataFrame, *columns: tuple[str, str]) -> T.StructType:
    """Schema of ``doc_id`` as it is in ``docs``, then the given (name, type) columns."""
    added = T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in columns))
    return T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *added.fields])


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the graph with edges ``(a, b)``: rows ``(node, component)``.

    ``component`` is the smallest node reachable. Large-star and small-star
    steps alternate until the stars stop changing: every step is a grouped
    minimum and a join, so no component is gathered in one place, and the
    number of steps grows with the logarithm of the longest path.
    """
    stars = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))
        )).alias("edge")).select("edge.*").where("a <> b").distinct()
        stars = stored(small, "stars")
        row = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return nodes.union(stars.select("b", "b").distinct())
        state = tuple(row)
