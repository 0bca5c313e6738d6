"""Extract each scan's records from a newly fetched or archived log of API responses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.json import parse_element, parse_object
from ledgerflow.functions.parsing import empty_to_null
from ledgerflow.operators.chains import traverse_chains
from ledgerflow.operators.columns import flatten, with_expensive_column
from ledgerflow.operators.joins import LookupTable, lookup_join, salted_join
from ledgerflow.sources.api import OK, TOO_MANY_REQUESTS, first_url
from ledgerflow.spec import Field, text_fields
from ledgerflow.storage import materialize

FINISHED_STATUSES = ("complete", "loop")
_PAGE_FIELDS = (Field("next"), Field("results", "array<string>"))


@dataclass(frozen=True)
class ScanTraversal:
    """The result of traversing scans in a response log. Scans with the same first URL (`start`) share page visits."""

    _scans: DataFrame
    _visits: DataFrame
    _pages: DataFrame

    def audit(self) -> DataFrame:
        """Return each scan's `outcome`, `n_pages`, `n_records`, `n_throttled` and, if it failed, `resume_url`.

        Outcomes: `complete`, `loop`, `no_response`, `throttled`, `http_error`, `bad_body`.
        """
        return self._scans.drop("start")

    def only(self, scans: DataFrame) -> ScanTraversal:
        """Filter the traversal to the `scan_id` values in `scans`."""
        return replace(
            self,
            _scans=self._scans.join(scans.select("scan_id"), "scan_id", "left_semi"),
        )

    def finished(self) -> DataFrame:
        return self.audit().filter(F.col("outcome").isin(*FINISHED_STATUSES))

    def failures(self) -> DataFrame:
        return self.audit().filter(~F.col("outcome").isin(*FINISHED_STATUSES))

    def records(
        self, field_names: Sequence[str], first_scan_only: bool = False
    ) -> DataFrame:
        """Return the records of finished scans, with `scan_id`, `page_no`, `item_no` and `field_names`.

        With `first_scan_only`, scans are deduplicated by first URL, keeping the lowest `scan_id`.
        """
        scans = self._scans.filter(F.col("outcome").isin(*FINISHED_STATUSES)).select(
            "start", "scan_id"
        )
        if first_scan_only:
            scans = scans.groupBy("start").agg(F.min("scan_id").alias("scan_id"))
        scan_visits = lookup_join(self._visits, scans, ["start"]).select(
            "scan_id", "page_no", "response_id"
        )
        visit_lookup = LookupTable(scan_visits, ["response_id"])
        if visit_lookup.is_broadcast:
            pages = visit_lookup.join(self._pages)
        else:
            # Duplicate scans can skew the join key. Salting spreads their pages across the tasks that explode them.
            pages = salted_join(visit_lookup.table, self._pages, ["response_id"])
        items = pages.select("scan_id", "page_no", F.posexplode("results"))
        record = parse_element("col", text_fields(field_names))
        parsed = items.select(
            "scan_id",
            "page_no",
            (F.col("pos") + 1).alias("item_no"),
            record.alias("record"),
        )
        return flatten(parsed, "record")


def traverse_scans(
    scans: DataFrame, responses: DataFrame, base_url: str
) -> ScanTraversal:
    """Follow each scan's `next` links until it completes, fails or hits a cycle."""
    start_urls = scans.select("scan_id", first_url(base_url).alias("start"))
    pages = materialize(_parse_pages(responses))
    url_lookup = LookupTable(_first_unthrottled_responses(pages), ["url"])
    links = url_lookup.table.filter("fault IS NULL AND next IS NOT NULL").selectExpr(
        "url AS node", "next"
    )
    steps = traverse_chains(
        start_urls.select("start").distinct(),
        LookupTable(links, ["node"], url_lookup.n_bytes),
    )
    visits = url_lookup.join(
        steps.selectExpr("start", "node AS url", "CAST(position AS INT) AS page_no"),
        "left",
    )
    visits = visits.withColumn(
        "fault",
        F.when(F.col("n_throttled").isNull(), "no_response").otherwise(F.col("fault")),
    )
    if not url_lookup.is_broadcast:
        visits = materialize(visits)
    scan_outcomes = lookup_join(start_urls, _summarize_scan_outcomes(visits), ["start"])
    return ScanTraversal(scan_outcomes, visits, pages.select("response_id", "results"))


def _summarize_scan_outcomes(visits: DataFrame) -> DataFrame:
    """Aggregate counts for each `start` URL and derive the outcome from its last page visit."""
    is_success = F.col("fault").isNull()
    totals = visits.groupBy("start").agg(
        F.max_by(F.struct("url", "fault", "next"), "page_no").alias("last"),
        F.count_if(is_success).cast("int").alias("n_pages"),
        F.coalesce(F.sum(F.when(is_success, F.col("n_results"))), F.lit(0)).alias(
            "n_records"
        ),
        F.coalesce(F.sum("n_throttled"), F.lit(0)).alias("n_throttled"),
    )
    finished_status = F.when(F.col("last.next").isNull(), "complete").otherwise("loop")
    return totals.select(
        "start",
        F.coalesce("last.fault", finished_status).alias("outcome"),
        "n_pages",
        "n_records",
        "n_throttled",
        F.when(F.col("last.fault").isNotNull(), F.col("last.url")).alias("resume_url"),
    )


def _parse_pages(responses: DataFrame) -> DataFrame:
    """Parse each response body once for all later steps, repartitioning small logs to use every core."""
    spark = responses.sparkSession
    is_ok = F.col("status") == OK
    bodies = responses.select(
        "response_id", "url", "status", F.when(is_ok, F.col("body")).alias("body")
    )
    if bodies.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        bodies = bodies.repartition(
            spark.sparkContext.defaultParallelism, "response_id"
        )
    pages = flatten(
        with_expensive_column(bodies, "page", parse_object("body", _PAGE_FIELDS)).drop(
            "body"
        ),
        "page",
    )
    return pages.withColumn("n_results", F.array_size("results"))


def _first_unthrottled_responses(responses: DataFrame) -> DataFrame:
    """Summarize the first non-429 response for each URL. `results` is excluded to keep the shuffle small."""
    status = F.col("status")
    summary = F.struct(
        "response_id",
        F.when(status != OK, "http_error")
        .when(F.col("n_results").isNull(), "bad_body")
        .alias("fault"),
        empty_to_null("next").alias("next"),
        "n_results",
    )
    unthrottled = (
        responses.filter(status != TOO_MANY_REQUESTS)
        .groupBy("url")
        .agg(F.min(summary).alias("answer"))
    )
    unthrottled = LookupTable(flatten(unthrottled, "answer"), ["url"])

    throttled = responses.filter(status == TOO_MANY_REQUESTS).select(
        "url", F.col("response_id").alias("wait_id")
    )
    throttled = unthrottled.join(throttled, "left").filter(
        "response_id IS NULL OR wait_id < response_id"
    )
    joined = unthrottled.table.join(
        throttled.groupBy("url").agg(F.count("*").alias("n_throttled")), "url", "full"
    )
    fault = F.when(F.col("response_id").isNull(), "throttled").otherwise(F.col("fault"))
    return joined.withColumn("fault", fault).fillna({"n_throttled": 0})
