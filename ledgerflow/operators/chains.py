"""Traverse chains of `next` links from many start nodes in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import LookupTable, row_size_sql
from ledgerflow.storage import materialize_with_metrics

# Broadcast joins are cheap to repeat within one stage; shuffle joins are limited to one hop per iteration.
BROADCAST_HOPS = 7


def traverse_chains(start_nodes: DataFrame, links: LookupTable) -> DataFrame:
    """Return every `node` reachable from each distinct `start`, with its 1-based `position` in the chain.

    `links` has at most one `next` per `node`. A chain ends at a node without a link, or just before it
    would revisit a node. Pointer jumping at least doubles the stride in each iteration, so a chain of a
    million pages takes at most twenty iterations and is never held by a single task.
    """
    visited = start_nodes.selectExpr("start", "start AS node", "1L AS position")
    stride = 1
    while True:
        # Include the links as rows with a null position, so the same joins also extend their stride.
        rows = visited.union(
            links.table.selectExpr(
                "node AS start", "next AS node", "CAST(NULL AS BIGINT)"
            )
        )
        n_hops = BROADCAST_HOPS if links.is_broadcast else 1
        for hop in range(n_hops):
            rows = (
                links.join(rows, "left")
                .withColumnRenamed("node", f"node_{hop}")
                .withColumnRenamed("next", "node")
            )
        path = F.array(*[f"node_{hop}" for hop in range(n_hops)], "node")
        is_link = F.col("position").isNull()
        reached = rows.select(
            "start", "position", F.posexplode(path).alias("hop", "node")
        )
        reached = reached.filter(
            F.col("node").isNotNull() & (~is_link | (F.col("hop") == n_hops))
        )
        first_visits = reached.groupBy("start", "node", is_link.alias("is_link")).agg(
            F.min(F.col("position") + F.col("hop").cast("bigint") * stride).alias(
                "position"
            )
        )
        link_bytes = F.sum(F.when(is_link, F.expr(row_size_sql(first_visits))))
        rows, metrics = materialize_with_metrics(
            first_visits.drop("is_link"),
            longest=F.max("position"),
            link_bytes=link_bytes,
        )
        visited = rows.filter(~is_link)
        stride = stride * (n_hops + 1)
        if (metrics["longest"] or 0) < stride or not metrics["link_bytes"]:
            return visited
        links = LookupTable(
            rows.filter(is_link).selectExpr("start AS node", "node AS next"),
            ["node"],
            metrics["link_bytes"],
        )
