"""Connected components of product ids linked through shared descriptions.

Min-label propagation over the id-description bipartite graph with pointer
jumping (each id adopts its label's label), so chains collapse in a
logarithmic number of rounds. Each round is a few joins and partial
aggregates; the lineage is cut with ``checkpoint()`` every round so the plan
stays small however many rounds a graph needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.sources.store import work_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)`` and bipartite ``edges(node, hub)`` -> ``(node, label)``.

    The label is the least node id of the component.
    """
    work_root(nodes.sparkSession)  # makes sure a checkpoint folder is configured
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        hub = (edges.join(labels, "node").groupBy("hub").agg(F.min("label").alias("hub_label")))
        cand = edges.join(hub, "hub").groupBy("node").agg(F.min("hub_label").alias("cand"))
        stepped = (labels.join(cand, "node", "left")
                   .select("node", F.least("label", F.coalesce("cand", "label")).alias("label")))
        parent = stepped.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = (stepped.join(parent, "label", "left")
                  .select("node", F.least("label", F.coalesce("grand", "label")).alias("label"))
                  .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def product_identity_groups(staging: DataFrame) -> DataFrame:
    ids = staging.where(F.col("id").isNotNull())
    nodes = ids.select(F.col("id").alias("node")).distinct()
    edges = (ids.where(F.col("description").isNotNull())
             .select(F.col("id").alias("node"), F.col("description").alias("hub")).distinct())
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("product_id"), F.col("label").alias("group_id"), "group_size")


# Reference SQL (DuckDB dialect, tables as views under their names): the
# transitive closure of "shares a description", fine for small inputs.

PRODUCT_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE e AS (
    SELECT DISTINCT a.id AS x, b.id AS y FROM staging_rows a JOIN staging_rows b ON a.description = b.description
    WHERE a.id IS NOT NULL AND b.id IS NOT NULL
    UNION SELECT DISTINCT id, id FROM staging_rows WHERE id IS NOT NULL),
  r(x, y) AS (SELECT x, y FROM e UNION SELECT r.x, e.y FROM r JOIN e ON r.y = e.x)
SELECT x AS product_id, MIN(y) AS group_id, CAST(COUNT(DISTINCT y) AS BIGINT) AS group_size FROM r GROUP BY x
"""
