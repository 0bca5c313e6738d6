"""Streaming jobs for spending: live totals, limit alerts and unusually high claims."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.expenses import (
    MESSAGE_ORDER,
    MESSAGE_ORDER_NAMES,
    TOTAL_TYPE,
    accounting_month,
    category,
    member,
    total,
)
from ledgerflow.functions.parsing import MONEY_TYPE, parse_money
from ledgerflow.operators.joins import LookupTable
from ledgerflow.operators.keys import first_per_key
from ledgerflow.operators.ordered import running_sum
from ledgerflow.operators.quantiles import exact_quantiles
from ledgerflow.sinks import Label, Table
from ledgerflow.spec import Field, TableSpec
from ledgerflow.streaming.consumers import typed_claims
from ledgerflow.streaming.runner import StreamJob, accepted_messages
from ledgerflow.streaming.state import LatestMessageJob


class SpendTotals(LatestMessageJob):
    """Maintain totals per year and party; a correction retracts the version that it replaces."""

    GROUP = ("numano", "sgpartido")
    TABLE, N_BUCKETS = "totals", 1
    SPEC = TableSpec(
        (
            Field("numano", "int"),
            Field("sgpartido"),
            Field("n_expenses", "bigint"),
            Field("net_total", TOTAL_TYPE),
            Field("refund_total", TOTAL_TYPE),
        ),
        key=GROUP,
    )

    def claims(self, stream: DataFrame) -> DataFrame:
        valid = typed_claims(stream).filter("reason IS NULL")
        return valid.select(
            "id", *MESSAGE_ORDER_NAMES, *self.GROUP, "vlrliquido", "vlrrestituicao"
        )

    def pick(self, message: Column) -> Column:
        return F.max(message)

    def update(self, changes: DataFrame, ledger: DataFrame, label: Label) -> None:
        deltas = changes.selectExpr(
            *self.GROUP, "sign", "sign * vlrliquido", "sign * vlrrestituicao"
        )
        totals = (
            self.table.read()
            .union(deltas)
            .groupBy(*self.GROUP)
            .agg(
                F.sum("n_expenses").alias("n_expenses"),
                total("net_total").alias("net_total"),
                total("refund_total").alias("refund_total"),
            )
        )
        self.table.upsert(totals, label)

    def result(self) -> DataFrame:
        return self.table.read().filter("n_expenses > 0")


class LimitAlerts(LatestMessageJob):
    """Emit one alert per member and month, for the first message at which the running total exceeds `limit`.

    Only the first message per id counts. A late message can change an alert or, if it is a credit, retract it.
    Each batch therefore recomputes the affected months from the ledger, in blocks distributed across tasks.
    """

    GROUP = ("nudeputadoid", "month")
    TABLE = "alerts"
    SPEC = TableSpec(
        (
            Field("nudeputadoid"),
            Field("month", "date"),
            Field("id"),
            Field("msg_time", "timestamp"),
            Field("running_total", TOTAL_TYPE),
            Field("n_claims", "bigint"),
        ),
        key=GROUP,
    )

    def __init__(
        self, spark: SparkSession, folder: str, limit: Decimal = Decimal("5000.00")
    ):
        super().__init__(spark, folder)
        self.limit = limit

    def claims(self, stream: DataFrame) -> DataFrame:
        return accepted_messages(
            stream, ["nudeputadoid", "numano", "nummes", "vlrliquido"]
        ).select(
            "id",
            *MESSAGE_ORDER_NAMES,
            member().alias("nudeputadoid"),
            accounting_month().alias("month"),
            parse_money("vlrliquido").alias("amount"),
        )

    def pick(self, message: Column) -> Column:
        return F.min(message)

    def update(self, changes: DataFrame, ledger: DataFrame, label: Label) -> None:
        affected_groups = LookupTable(
            changes.select(*self.GROUP).dropna().distinct(), self.GROUP
        )
        entries = affected_groups.join(ledger.dropna(), "left_semi").groupBy(
            *self.GROUP, *MESSAGE_ORDER_NAMES, "id", "amount"
        )
        active_claims = entries.agg(F.sum("sign").alias("sign")).filter("sign > 0")
        sums = {"running_total": F.col("amount"), "n_claims": F.col("sign")}
        over_limit = running_sum(
            active_claims, self.GROUP, MESSAGE_ORDER_NAMES, sums
        ).filter(F.col("running_total") > self.limit)
        alerts = first_per_key(over_limit, self.GROUP, MESSAGE_ORDER_NAMES)
        alerts = alerts.withColumn(
            "running_total", F.col("running_total").cast(TOTAL_TYPE)
        )
        self.table.upsert(alerts, label, delete=affected_groups.table)


class UnusualClaims(StreamJob):
    """Flag messages whose amount exceeds the `quantile` of their category's stored positive amounts.

    The thresholds are computed from `curated` when the folder is first used, and are reused on restart.
    """

    SPEC = TableSpec(
        (
            *MESSAGE_ORDER[1:],
            Field("id"),
            Field("category"),
            Field("amount", MONEY_TYPE),
            Field("threshold", MONEY_TYPE),
        )
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        curated: DataFrame,
        quantile: Fraction = Fraction(99, 100),
    ):
        super().__init__(spark, folder)
        self.flags = Table(spark, f"{folder}/flags", self.SPEC).create()
        amounts = curated.filter("vlrliquido > 0").select(
            F.col("txtdescricao").alias("category"), "vlrliquido"
        )
        thresholds = Table(spark, f"{folder}/thresholds")
        thresholds.append(
            exact_quantiles(
                amounts, ["category"], "vlrliquido", {"threshold": quantile}
            ),
            Label("thresholds"),
        )
        self.thresholds = LookupTable(thresholds.read(), ["category"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        claims = accepted_messages(stream, ["txtdescricao", "vlrliquido"])
        return claims.select(
            "msg_partition",
            "msg_offset",
            "id",
            category().alias("category"),
            parse_money("vlrliquido").alias("amount"),
        )

    def process(self, batch: DataFrame, label: Label) -> None:
        self.flags.append(
            self.thresholds.join(batch).filter("amount > threshold"), label
        )

    def result(self) -> DataFrame:
        return self.flags.read()
