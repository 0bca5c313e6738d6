"""Reports, screening checks and models built on the export and the curated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.models import (
    anomalies,
    categories,
    disallowance,
    forecast,
    network,
    profiles,
)
from ledgerflow.plans import refresh
from ledgerflow.queries import tables
from ledgerflow.reports import estimates, members, screening, spending, suppliers


def spend_by_year_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into a curated table and report net spend and refunds per year and party."""
    table = tables.new_table(spark, "curated", refresh.CURATED_ROWS)
    refresh.curate(tables.export(spark, data_dir), table, tables.new_rejects(spark))
    return spending.spend_by_year_party(table.read())


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend by year, state and category, with subtotals and shares."""
    return spending.spend_rollup(tables.curated(spark, data_dir))


def monthly_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend per category, with running and prior-year totals."""
    return spending.monthly_spend_trend(tables.export(spark, data_dir))


def route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report travel volume and cost for each route leg."""
    return spending.route_legs(tables.curated(spark, data_dir))


def disallowance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportions of claimed amounts that were disallowed or refunded."""
    return spending.disallowance_rates(tables.export(spark, data_dir))


def filing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in months between receipt issue dates and their accounting periods."""
    return spending.filing_lag(tables.export(spark, data_dir))


def member_party_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's party affiliation periods."""
    return members.party_history(tables.export(spark, data_dir))


def top_members_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten members by spend for each year, with their prior-year rank."""
    return members.top_members_by_year(tables.curated(spark, data_dir))


def member_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each member's yearly spend per category with peers from the same state."""
    return members.member_vs_peers(tables.curated(spark, data_dir))


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each member's supplier concentration and reliance on exclusive suppliers."""
    return members.supplier_concentration(tables.export(spark, data_dir))


def member_supplier_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of members with many suppliers in common."""
    return members.supplier_overlap(tables.export(spark, data_dir))


def supplier_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per supplier."""
    return suppliers.supplier_directory(tables.export(spark, data_dir))


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five suppliers by amount paid for each year and category."""
    return suppliers.top_suppliers(tables.export(spark, data_dir))


def match_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match supplier names that differ by a single edit."""
    return suppliers.similar_names(tables.export(spark, data_dir))


def supplier_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tax ids that are linked by shared supplier names."""
    return suppliers.identity_groups(tables.export(spark, data_dir))


def duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts claimed under more than one document number."""
    return screening.duplicate_claims(tables.export(spark, data_dir))


def match_ticket_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each credit to the purchase it reverses."""
    return screening.match_credits(tables.export(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expenses that are high outliers for their year and category."""
    return screening.amount_outliers(tables.curated(spark, data_dir))


def first_digit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each member's leading-digit distribution against Benford's law."""
    return screening.first_digit_test(tables.curated(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible, weighted sample of expenses, stratified by year and state."""
    return screening.audit_sample(tables.curated(spark, data_dir), seed=seed)


def approx_distinct_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a supplier sketch per month and party, then estimate distinct supplier counts from the sketches."""
    summaries = tables.new_table(spark, "supplier_summaries")
    summaries.append(estimates.supplier_summaries(tables.export(spark, data_dir)))
    return estimates.distinct_suppliers(summaries.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount quantiles for each category."""
    return estimates.amount_quantiles(tables.curated(spark, data_dir))


def payment_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for each member and supplier in the payment network."""
    return network.compute_payment_pagerank(tables.export(spark, data_dir))


def member_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of members and the local suppliers they share."""
    return network.detect_spending_communities(tables.export(spark, data_dir))


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of recent and unlabelled claims with a model trained on earlier claims."""
    return categories.predict_categories(tables.export(spark, data_dir))


def predict_disallowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a disallowed amount for each claim from 2023 onwards."""
    return disallowance.score_disallowance(tables.export(spark, data_dir))


def forecast_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly spend per category for 2023."""
    return forecast.forecast_year(tables.export(spark, data_dir))


def cluster_member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group members into five clusters by spending profile."""
    return profiles.cluster_members(tables.curated(spark, data_dir))


def score_claim_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all claims by anomaly score, with the main reason for each score."""
    return anomalies.score_claims(tables.export(spark, data_dir))
