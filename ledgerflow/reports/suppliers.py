"""Supplier reports: entity resolution across name variants, and rankings by amount paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.expenses import accounting_month, category, member, tax_id, total
from ledgerflow.functions.names import normalise_name
from ledgerflow.functions.parsing import empty_to_null, parse_integer, parse_money
from ledgerflow.operators.columns import select_derived_columns
from ledgerflow.operators.graphs import connected_components
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.similarity import one_edit_pairs
from ledgerflow.storage import materialize

# The source's placeholder for an unknown supplier name, after `normalise_name`.
PLACEHOLDER_NAME = "FORNECEDORACONFIRMAR"


def supplier_directory(export_df: DataFrame) -> DataFrame:
    """Return one record per tax id, using the most frequent spelling as the supplier name."""
    claims = select_derived_columns(
        export_df,
        tax_id=tax_id(),
        spelling=empty_to_null(F.trim("txtfornecedor")),
        member=member(),
        month=accounting_month(),
        amount=parse_money("vlrliquido"),
    ).filter("tax_id IS NOT NULL")
    # Grouping sets compute each supplier's per-spelling counts and distinct members in one pass, as separate rows.
    subtotals = claims.groupingSets(
        [["tax_id", "spelling"], ["tax_id", "member"]], "tax_id", "spelling", "member"
    ).agg(
        (F.grouping("member") == 1).alias("by_spelling"),
        F.count("*").alias("n"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.sum("amount").alias("net"),
    )
    is_spelling_group = F.col("by_spelling")
    spelling = F.col("spelling")
    return subtotals.groupBy("tax_id").agg(
        F.min(
            F.when(
                spelling.isNotNull(), F.struct((-F.col("n")).alias("rank"), spelling)
            )
        )["spelling"].alias("name"),
        F.count(spelling).alias("n_spellings"),
        F.sum(F.when(is_spelling_group, F.col("n"))).alias("n_claims"),
        F.count("member").alias("n_members"),
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        total(F.when(is_spelling_group, F.col("net"))).alias("net_total"),
    )


def top_suppliers(export_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the highest-paid suppliers per year and category, with their share of all positive totals."""
    group_cols = ["numano", "category"]
    claims = select_derived_columns(
        export_df,
        numano=parse_integer("numano"),
        category=category(),
        tax_id=tax_id(),
        amount=parse_money("vlrliquido"),
    )
    supplier_totals = (
        claims.dropna()
        .groupBy(*group_cols, "tax_id")
        .agg(total("amount").alias("net_total"), F.count("*").alias("n_claims"))
    )
    positive_totals = materialize(supplier_totals.filter("net_total > 0"))
    # Spark applies the `row_number` limit in each task before the shuffle, so no task receives an entire group.
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("net_total"), "tax_id")
    )
    top_ranked = positive_totals.withColumn("place", rank).filter(
        F.col("place") <= top_n
    )
    group_totals = positive_totals.groupBy(*group_cols).agg(
        F.sum("net_total").cast("double").alias("size")
    )
    share = F.col("net_total").cast("double") / F.col("size")
    return top_ranked.join(group_totals, group_cols).select(
        *group_cols, "place", "tax_id", "net_total", "n_claims", share.alias("share")
    )


def similar_names(export_df: DataFrame, min_length: int = 8) -> DataFrame:
    """Return pairs of normalised supplier names that differ by a single edit."""
    spellings = export_df.groupBy("txtfornecedor").agg(F.count("*").alias("n"))
    names = spellings.groupBy(normalise_name("txtfornecedor").alias("name")).agg(
        F.sum("n").alias("n_claims")
    )
    # Materialize before filtering, or predicate pushdown would normalise the name of every input row.
    pairs = one_edit_pairs(materialize(names).filter(F.length("name") >= min_length))
    return pairs.selectExpr(
        "a.name AS name_a",
        "b.name AS name_b",
        "a.n_claims AS n_claims_a",
        "b.n_claims AS n_claims_b",
    )


def identity_groups(export_df: DataFrame) -> DataFrame:
    """Group tax ids into connected components by shared name, using the minimum tax id as the group id."""
    spellings = (
        select_derived_columns(export_df, "txtfornecedor", tax_id=tax_id())
        .filter("tax_id IS NOT NULL")
        .groupBy("tax_id", "txtfornecedor")
    )
    name_counts = materialize(
        spellings.count().select(
            "tax_id", normalise_name("txtfornecedor").alias("name"), "count"
        )
    )

    # Linking each tax id to the minimum one for its name gives the same components as linking all pairs.
    valid_names = name_counts.filter(~F.col("name").isin("", PLACEHOLDER_NAME))
    shared_names = (
        valid_names.groupBy("name")
        .agg(F.min("tax_id").alias("b"), F.max("tax_id").alias("last"))
        .filter("b != last")
    )
    components = connected_components(
        lookup_join(valid_names, shared_names, ["name"]).selectExpr("tax_id AS a", "b")
    )

    suppliers = name_counts.groupBy("tax_id").agg(F.sum("count").alias("n_claims"))
    linked_suppliers = suppliers.join(
        components.withColumnRenamed("node", "tax_id"), "tax_id"
    )
    groups = linked_suppliers.groupBy("component").agg(
        F.min("tax_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("n_claims").alias("group_claims"),
    )
    memberships = lookup_join(components, groups, ["component"]).withColumnRenamed(
        "node", "tax_id"
    )
    return suppliers.join(memberships, "tax_id", "left").select(
        "tax_id",
        F.coalesce("group_id", "tax_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("group_claims", "n_claims").alias("group_claims"),
    )
