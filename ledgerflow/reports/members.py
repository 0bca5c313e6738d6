"""Member reports: party affiliation, spending rank and supplier concentration."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.expenses import TOTAL_TYPE, accounting_month, member, tax_id, total
from ledgerflow.functions.parsing import empty_to_null, parse_money
from ledgerflow.operators.columns import select_derived_columns
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.ordered import running_sum
from ledgerflow.operators.quantiles import amount_histogram
from ledgerflow.operators.similarity import overlapping_sets
from ledgerflow.storage import materialize

CARD = "nucarteiraparlamentar"


def party_history(export: DataFrame) -> DataFrame:
    """Return each member's party affiliation periods, using the most frequent party on each month's claims."""
    party = empty_to_null(F.upper(F.trim("sgpartido")))
    claims = select_derived_columns(
        export, nudeputadoid=member(), month=accounting_month(), party=party
    ).dropna()
    party_ranks = claims.groupBy("nudeputadoid", "month", "party").agg(
        (-F.count("*")).alias("rank")
    )
    monthly_parties = party_ranks.groupBy("nudeputadoid", "month").agg(
        F.min(F.struct("rank", "party"))["party"].alias("party")
    )

    # A member has at most 2,400 accounting months, which bounds the window partition size.
    member_window = Window.partitionBy("nudeputadoid").orderBy("month")
    with_boundaries = monthly_parties.withColumns(
        {
            "starts": ~F.col("party").eqNullSafe(F.lag("party").over(member_window)),
            "is_last": F.lead("month").over(member_window).isNull(),
        }
    )
    periods = (
        with_boundaries.withColumn("spell", F.count_if("starts").over(member_window))
        .groupBy("nudeputadoid", "spell", "party")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").cast("int").alias("n_months"),
            F.bool_or("is_last").alias("is_current"),
        )
    )
    return periods.select(
        "nudeputadoid", "first_month", "last_month", "party", "n_months", "is_current"
    )


def _filter_known_year_and_member(curated: DataFrame) -> DataFrame:
    return curated.filter(f"numano != 0 AND {CARD} != 0")


def top_members_by_year(curated: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's top spenders net of refunds, with their prior-year rank among all members."""
    yearly_totals = (
        _filter_known_year_and_member(curated)
        .groupBy("numano", CARD)
        .agg(
            total(F.col("vlrliquido") - F.col("vlrrestituicao")).alias("spend"),
            F.count("*").alias("n_expenses"),
        )
    )
    ranked = running_sum(
        yearly_totals, ["numano"], [F.desc("spend"), CARD], {"place": F.lit(1)}
    )
    ranked = ranked.withColumn("place", F.col("place").cast("int"))
    top_members = ranked.filter(F.col("place") <= top_n).withColumn(
        "year_before", F.col("numano").cast("bigint") - 1
    )
    prior_ranks = ranked.selectExpr(
        "numano AS year_before", CARD, "place AS previous_place"
    )
    joined = top_members.join(prior_ranks, ["year_before", CARD], "left")
    return joined.select(
        "numano", "place", CARD, "spend", "n_expenses", "previous_place"
    )


def member_vs_peers(curated: DataFrame) -> DataFrame:
    """Compare each member's yearly spend per category with the other members from the same state."""
    group_keys = ["numano", "sguf", "txtdescricao"]
    totals = materialize(
        _filter_known_year_and_member(curated)
        .groupBy(*group_keys, CARD)
        .agg(total("vlrliquido").alias("net_total"))
    )
    n_peers = F.col("rank_total") - 1
    peer_stats = amount_histogram(totals, group_keys, "net_total").select(
        *group_keys,
        "net_total",
        n_peers.alias("n_peers"),
        F.try_divide(
            (F.col("sum_total") - F.col("net_total")).cast("double"), n_peers
        ).alias("peer_mean"),
        F.try_divide(F.col("rank") - F.col("n"), n_peers).alias("share_below"),
    )
    joined = lookup_join(totals, peer_stats, [*group_keys, "net_total"])
    return joined.select(
        *group_keys, CARD, "net_total", "n_peers", "peer_mean", "share_below"
    )


def payments(export: DataFrame) -> DataFrame:
    """Sum positive claim amounts as `paid` per `member` and `tax_id`."""
    claims = select_derived_columns(
        export, member=member(), tax_id=tax_id(), amount=parse_money("vlrliquido")
    ).dropna()
    return (
        claims.filter("amount > 0")
        .groupBy("member", "tax_id")
        .agg(F.sum("amount").alias("paid"))
    )


def supplier_concentration(export: DataFrame) -> DataFrame:
    """Compute each member's top-supplier share, Herfindahl-Hirschman index and exclusive-supplier share of spend."""
    payment_totals = materialize(payments(export))
    paid = F.col("paid").cast("double")
    member_stats = payment_totals.groupBy("member").agg(
        F.sum("paid").cast(TOTAL_TYPE).alias("net_total"),
        F.count("*").alias("n_suppliers"),
        F.min(F.struct((-F.col("paid")).alias("rank"), "tax_id"))["tax_id"].alias(
            "top_tax_id"
        ),
        F.max(paid).alias("top_paid"),
        F.sum(paid * paid).alias("squares"),
    )
    # For an exclusive supplier, min(member) is its only member, so high-frequency suppliers are never joined back.
    supplier_stats = payment_totals.groupBy("tax_id").agg(
        F.count("*").alias("n"),
        F.min("member").alias("member"),
        F.sum("paid").alias("paid"),
    )
    exclusive_spend = (
        supplier_stats.filter("n = 1")
        .groupBy("member")
        .agg(F.sum("paid").cast("double").alias("exclusive"))
    )
    net_total = F.col("net_total").cast("double")
    return member_stats.join(exclusive_spend, "member", "left").select(
        F.col("member").alias("nudeputadoid"),
        "net_total",
        "n_suppliers",
        "top_tax_id",
        (F.col("top_paid") / net_total).alias("top_share"),
        (F.col("squares") / net_total / net_total).alias("concentration"),
        (F.coalesce("exclusive", F.lit(0.0)) / net_total).alias("exclusive_share"),
    )


def supplier_overlap(
    export: DataFrame, min_shared: int = 10, min_similarity: Fraction = Fraction(3, 20)
) -> DataFrame:
    """Find pairs of members whose supplier sets meet the overlap and similarity thresholds."""
    member_suppliers = (
        select_derived_columns(export, owner=member(), item=tax_id())
        .dropna()
        .distinct()
    )
    pairs = overlapping_sets(member_suppliers, min_shared, min_similarity)
    return pairs.withColumnsRenamed({"owner_a": "member_a", "owner_b": "member_b"})
