"""Centrality and community detection on the graph of payments from members to suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.expenses import member, tax_id
from ledgerflow.operators.columns import select_derived_columns
from ledgerflow.operators.communities import propagate_communities
from ledgerflow.operators.graphs import bipartite_rank
from ledgerflow.operators.joins import LookupTable, lookup_join
from ledgerflow.reports.members import payments
from ledgerflow.storage import materialize


def compute_payment_pagerank(export: DataFrame) -> DataFrame:
    """Compute the PageRank `score` of every member and supplier, with edges weighted by the amounts paid."""
    edges = payments(export).selectExpr(
        "member AS left", "tax_id AS right", "double(paid) AS weight"
    )
    kind = F.when(F.col("side") == "left", "member").otherwise("supplier")
    return bipartite_rank(edges).select(
        kind.alias("kind"), "node", "n_neighbours", "score"
    )


def detect_spending_communities(
    export: DataFrame, national_share: float = 0.5
) -> DataFrame:
    """Detect communities of members and their shared local suppliers, returning one row per node.

    `kind` is `member`, `supplier` or `national_supplier`. A national supplier serves more than
    `national_share` of all members, so it carries no community signal and is left unassigned. A local supplier
    is assigned to the community with the most claims to it. `community_id` is the community's lowest member key,
    and `inside_share` is the fraction of the node's local claims that stay within its community.
    """
    claims = select_derived_columns(export, left=member(), right=tax_id()).dropna()
    edges = materialize(
        claims.groupBy("left", "right").agg(F.count("*").alias("weight"))
    )
    members = materialize(edges.groupBy("left").agg(F.sum("weight").alias("n_claims")))
    max_local_clients = national_share * members.count()
    suppliers = edges.groupBy("right").agg(
        F.count("*").alias("n_clients"), F.sum("weight").alias("n_claims")
    )
    national_suppliers = LookupTable(
        suppliers.filter(F.col("n_clients") > max_local_clients), ["right"]
    )
    local_edges = national_suppliers.join(edges, "left_anti")

    member_labels = LookupTable(propagate_communities(local_edges), ["left"])
    labelled_edges = member_labels.join(local_edges)
    community_weights = labelled_edges.groupBy("right", "community").agg(
        F.sum("weight").alias("held")
    )
    supplier_labels = LookupTable(
        community_weights.groupBy("right").agg(
            F.min(F.struct(-F.col("held"), "community"))["community"].alias("home"),
            F.sum("held").alias("n_claims"),
            (F.max("held") / F.sum("held")).alias("inside_share"),
        ),
        ["right"],
    )
    inside_share = F.sum(
        F.when(F.col("home") == F.col("community"), F.col("weight")).otherwise(0)
    ) / F.sum("weight")
    member_shares = (
        supplier_labels.join(labelled_edges)
        .groupBy("left", "community")
        .agg(inside_share.alias("inside_share"))
    )
    member_nodes = members.join(member_shares, "left", "left").selectExpr(
        "'member' AS kind",
        "left AS node",
        "coalesce(community, left) AS community",
        "n_claims",
        "inside_share",
    )
    nodes = materialize(
        member_nodes.union(
            supplier_labels.table.selectExpr(
                "'supplier'", "right", "home", "n_claims", "inside_share"
            )
        )
    )

    is_member = F.col("kind") == "member"
    community_stats = nodes.groupBy("community").agg(
        F.min(F.when(is_member, F.col("node"))).alias("community_id"),
        F.count_if(is_member).alias("community_members"),
        F.count_if(~is_member).alias("community_suppliers"),
    )
    columns = [
        "kind",
        "node",
        "community_id",
        "community_members",
        "community_suppliers",
        "n_claims",
        "inside_share",
    ]
    national_nodes = national_suppliers.table.selectExpr(
        "'national_supplier' AS kind", "right AS node", "n_claims"
    )
    return (
        lookup_join(nodes, community_stats, ["community"])
        .select(*columns)
        .unionByName(national_nodes, allowMissingColumns=True)
    )
