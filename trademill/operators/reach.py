"""Search pages reachable from each run's seeds by following pager links.

A breadth-first search run as Spark joins: the edges (result page -> linked page) are derived
once from the captured result pages (one parse), then each round joins the frontier to the
edges and keeps only pages not reached before. Rounds stop when a round adds nothing; their
number is the deepest page chain. Edges and each round's new pages are checkpointed to the
session's checkpoint folder when one is set, so lineage stays short however deep the search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trademill.operators.pages import CAPTURE_KEY, label_pages, listing_candidates
from trademill.operators.htmlparse import parse_pages
from trademill.operators.worklist import answered_key, child_requests_of, valid_requests
from trademill.sources.tables import checkpoint_dir

ROUNDS_APART = 16  #: the reached pages, stored round by round, are joined into one table every so many rounds


def capture_keys(captures: DataFrame) -> DataFrame:
    """The unique key of the request each capture answers, from its filter and page."""
    key, _ = answered_key(F.col("page_number"))
    return captures.select("run_id", key.alias("unique_key"))


def _cut(df: DataFrame, folder: str | None) -> DataFrame:
    return df.checkpoint() if folder is not None else df.persist()


def reachable_requests(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """Every search page reachable from a run's seeds, with its least depth and whether it was fetched."""
    spark = requests.sparkSession
    folder = checkpoint_dir(spark)
    if folder is not None:
        spark.sparkContext.setCheckpointDir(folder)
    keep = [c for c in captures.columns if c not in ("html", "screenshot")]
    parsed = label_pages(parse_pages(listing_candidates(captures), keep=keep, details=())).where(F.col("label") == "results")
    results = parsed.select(*keep, "pager_links", "pager_span").dropDuplicates(CAPTURE_KEY)
    parent_key, _ = answered_key(F.col("page_number"))
    parent_of = results.select("navigation_id", "attempt", parent_key.alias("parent_key")).dropDuplicates(
        ["navigation_id", "attempt"]
    )
    children = child_requests_of(results)
    edges = (
        children.join(parent_of, (children["parent_id"] == parent_of["navigation_id"]) & (children["attempt"] == parent_of["attempt"]))
        .select("run_id", "parent_key", F.col("unique_key").alias("child_key"), F.col("page_number").alias("child_page"))
        .where(F.col("parent_key").isNotNull() & F.col("child_key").isNotNull())
        .dropDuplicates(["run_id", "parent_key", "child_key"])
    )
    edges = _cut(edges, folder)

    seeds = (
        valid_requests(requests)
        .where(F.col("parent_id").isNull())
        .groupBy("run_id", "unique_key")
        .agg(F.min("page_number").alias("page_number"))
        .withColumn("depth", F.lit(0))
    )
    reached = _cut(seeds, folder)
    frontier = reached
    depth = 0
    while True:
        depth += 1
        step = (
            frontier.select("run_id", F.col("unique_key").alias("parent_key"))
            .join(edges, ["run_id", "parent_key"])
            .groupBy("run_id", F.col("child_key").alias("unique_key"))
            .agg(F.min("child_page").alias("page_number"))
        )
        new = step.join(reached, ["run_id", "unique_key"], "left_anti").withColumn("depth", F.lit(depth))
        new = _cut(new, folder)
        if new.isEmpty():
            break
        reached, frontier = reached.unionByName(new), new
        if depth % ROUNDS_APART == 0:
            reached = _cut(reached, folder)
    fetched = capture_keys(captures).where(F.col("unique_key").isNotNull()).distinct().withColumn("fetched", F.lit(True))
    return reached.join(fetched, ["run_id", "unique_key"], "left").select(
        "run_id", "unique_key", F.col("depth").cast("int").alias("depth"), F.col("page_number").cast("int").alias("page_number"),
        F.coalesce(F.col("fetched"), F.lit(False)).alias("fetched"),
    )
