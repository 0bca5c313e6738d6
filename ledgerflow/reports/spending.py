"""Spending reports by period and category. `curated` is the typed table; `export` holds unparsed strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.expenses import (
    TOTAL_TYPE,
    accounting_month,
    category,
    member_card_or_null,
    total,
)
from ledgerflow.functions.dates import to_month_index, from_month_index
from ledgerflow.functions.parsing import parse_integer, parse_money, parse_timestamp
from ledgerflow.operators.columns import select_derived_columns
from ledgerflow.operators.joins import lookup_join
from ledgerflow.storage import materialize, materialize_with_metrics


def spend_by_year_party(curated: DataFrame) -> DataFrame:
    return curated.groupBy("numano", "sgpartido").agg(
        F.count("*").alias("n_expenses"),
        total("vlrliquido").alias("net_total"),
        total("vlrrestituicao").alias("refund_total"),
    )


def spend_rollup(
    curated: DataFrame, levels: Sequence[str] = ("numano", "sguf", "txtdescricao")
) -> DataFrame:
    """Roll up totals at every `depth` of `levels`, each with its share of the parent total."""
    # Pre-aggregate per member so that the rollup expands groups rather than individual claims.
    per_member = curated.groupBy(*levels, member_card_or_null().alias("card")).agg(
        F.count("*").alias("n"), F.sum("vlrliquido").alias("net")
    )
    # A zero-count placeholder row ensures a grand total even for empty input.
    placeholder = curated.sparkSession.range(1).select(F.lit(0).alias("n"))
    rolled_up = (
        per_member.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("n").alias("n_expenses"),
            F.countDistinct("card").alias("n_members"),
            total("net").alias("net_total"),
        )
    )
    groups = materialize(rolled_up.filter("n_expenses > 0 OR depth = 0"))

    def build_rollup_key(depth):
        return F.struct(
            depth.alias("depth"),
            *[
                F.when(depth > i, F.col(name)).alias(name)
                for i, name in enumerate(levels)
            ],
        )

    depth = F.col("depth")
    parents = groups.filter(depth < len(levels)).select(
        build_rollup_key(depth).alias("parent"),
        F.col("net_total").alias("parent_total"),
    )
    joined = lookup_join(
        groups.withColumn("parent", build_rollup_key(depth - 1)),
        parents,
        ["parent"],
        "left",
    )
    share = F.try_divide(
        F.col("net_total").cast("double"), F.col("parent_total").cast("double")
    )
    return joined.select(
        "depth",
        *levels,
        "n_expenses",
        "n_members",
        "net_total",
        share.alias("parent_share"),
    )


def monthly_claims(export: DataFrame) -> DataFrame:
    """Select each claim's `category`, month index `month_no` and net `amount`, dropping rows with any null."""
    return select_derived_columns(
        export,
        category=category(),
        month_no=to_month_index(accounting_month()),
        amount=parse_money("vlrliquido"),
    ).dropna()


def monthly_spend_trend(export: DataFrame) -> DataFrame:
    """Build a gap-filled monthly series per category, with year-to-date, trailing 12-month and prior-year totals."""
    monthly_totals = (
        monthly_claims(export)
        .groupBy("category", "month_no")
        .agg(F.sum("amount").alias("net"))
    )
    monthly_totals, bounds = materialize_with_metrics(
        monthly_totals, first=F.min("month_no"), last=F.max("month_no")
    )
    months = F.explode(
        F.sequence(F.lit(bounds["first"] or 0), F.lit(bounds["last"] or 0))
    ).alias("month_no")
    series = (
        monthly_totals.select("category")
        .distinct()
        .select("category", months)
        .join(monthly_totals, ["category", "month_no"], "left")
    )

    # Accounting months span at most 200 years, which bounds the window partition size.
    category_window = Window.partitionBy("category").orderBy("month_no")
    ytd_window = Window.partitionBy("category", F.expr("month_no div 12")).orderBy(
        "month_no"
    )
    return series.withColumn(
        "net_total", F.coalesce("net", F.lit(0)).cast(TOTAL_TYPE)
    ).select(
        "category",
        from_month_index("month_no").alias("month"),
        "net_total",
        F.sum("net_total").over(ytd_window).cast(TOTAL_TYPE).alias("year_to_date"),
        F.sum("net_total")
        .over(category_window.rowsBetween(-11, 0))
        .cast(TOTAL_TYPE)
        .alias("trailing_12"),
        F.lag("net_total", 12).over(category_window).alias("year_earlier"),
    )


def route_legs(curated: DataFrame) -> DataFrame:
    """Aggregate traffic and cost per origin and destination, allocating each claim equally across its legs."""
    # Routes repeat frequently, so pre-aggregate to split each once per member rather than once per claim.
    trips = curated.filter("vlrliquido > 0 AND contains(txttrecho, '/')").groupBy(
        "txttrecho", member_card_or_null().alias("card")
    )
    trips = trips.agg(
        F.count("*").alias("n"), F.sum("vlrliquido").cast("double").alias("net")
    )
    stops = F.array_remove(
        F.transform(F.split("txttrecho", "/"), lambda stop: F.upper(F.trim(stop))), ""
    )
    candidate_legs = F.transform(
        "stops",
        lambda stop, i: F.struct(
            stop.alias("origin"), F.get("stops", i + 1).alias("destination")
        ),
    )
    legs = F.filter(candidate_legs, lambda leg: leg["origin"] != leg["destination"])
    routes = select_derived_columns(
        select_derived_columns(trips, "card", "n", "net", stops=stops),
        "card",
        "n",
        "net",
        legs=legs,
    )
    allocations = routes.select(
        "card",
        "n",
        F.try_divide("net", F.size("legs")).alias("share"),
        F.inline("legs"),
    )
    return allocations.groupBy("origin", "destination").agg(
        F.sum("n").alias("n_legs"),
        F.countDistinct("card").alias("n_members"),
        F.sum("share").alias("net_allocated"),
    )


def disallowance_rates(export: DataFrame) -> DataFrame:
    """Compute the disallowed and refunded shares of the gross amount claimed per year and category."""
    amount_columns = {
        "gross": "vlrdocumento",
        "disallowed": "vlrglosa",
        "refund": "vlrrestituicao",
    }
    parsed = {name: parse_money(source) for name, source in amount_columns.items()}
    claims = (
        select_derived_columns(
            export, numano=parse_integer("numano"), category=category(), **parsed
        )
        .dropna()
        .filter("gross > 0")
    )
    totals = claims.groupBy("numano", "category").agg(
        F.count("*").alias("n_claims"),
        F.count_if(F.col("disallowed") > 0).alias("n_disallowed"),
        *[total(name).alias(f"{name}_total") for name in amount_columns],
    )
    rates = [
        f"double({name}_total) / double(gross_total) AS {name}_rate"
        for name in ("disallowed", "refund")
    ]
    return totals.selectExpr("*", *rates)


def filing_lag(export: DataFrame) -> DataFrame:
    """Compute the distribution of the lag in months between issue and booking, per accounting year."""
    claim_dates = select_derived_columns(
        export, booked=accounting_month(), issued=parse_timestamp("datemissao")
    ).dropna()
    lag = to_month_index("booked") - to_month_index("issued")
    counts = claim_dates.groupBy(
        F.year("booked").alias("numano"), lag.alias("lag_months")
    ).agg(F.count("*").alias("n_claims"))
    # Four-digit years allow at most 120,000 distinct lags, which bounds the window partition size.
    year_window = Window.partitionBy("numano")
    return counts.withColumn(
        "cumulative_share",
        F.sum("n_claims").over(year_window.orderBy("lag_months"))
        / F.sum("n_claims").over(year_window),
    )
