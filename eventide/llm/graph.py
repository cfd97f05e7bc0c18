"""Connected components of edge tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import run_folder


#: Makes Spark delete a query's shuffle files when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared run folder and read back, which cuts its
    lineage and survives lost executors.  Its shuffle files go at once, since
    nothing reads them after the table is written."""
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/table"
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``saved`` wrote in this run, once nothing reads them."""
    for table in tables:
        files = table.inputFiles()
        if files and "/eventide-runs/" in files[0]:
            path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(files[0]).getParent()
            path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def with_least(edges: DataFrame) -> DataFrame:
    """``edges`` with ``m``, the smallest ``b`` of each ``a`` (or ``a`` itself
    if smaller).  The minima are written before they are joined back, so Spark
    can split the join where one node has very many edges."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(saved(least, "least"), "a")


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in ``edges`` (columns ``a`` and
    ``b``); a component is named by its smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to
    its smallest neighbour, until the edges are stars.  The smallest neighbour
    comes from a partial aggregate, so a node of any degree is no hot spot.
    """
    edges = saved(edges.select("a", "b").where("a <> b").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.where("a <> b").distinct()
        small = with_least(down).select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = saved(small.where("a <> b").distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())
