"""Table and topic sinks, with factories that open them from a location string."""

from __future__ import annotations

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import SparkSession

from ledgerflow.sinks.cassandra import CassandraTable
from ledgerflow.sinks.catalog import CatalogKeyedTable, CatalogTable
from ledgerflow.sinks.jdbc import JdbcTable
from ledgerflow.sinks.keyed import KeyedTable
from ledgerflow.sinks.tables import Label, Table
from ledgerflow.sinks.topics import FolderTopic, KafkaTopic
from ledgerflow.spec import TableSpec

AppendSink = Table | CatalogTable | JdbcTable
KeyedSink = KeyedTable | CatalogKeyedTable | CassandraTable
Topic = FolderTopic | KafkaTopic

__all__ = [
    "AppendSink",
    "CassandraTable",
    "CatalogKeyedTable",
    "CatalogTable",
    "FolderTopic",
    "JdbcTable",
    "KafkaTopic",
    "KeyedSink",
    "KeyedTable",
    "Label",
    "Table",
    "Topic",
    "open_keyed_table",
    "open_table",
    "open_topic",
]


def open_table(
    spark: SparkSession, location: str, spec: TableSpec, **jdbc_options: str
) -> AppendSink:
    """Open an append sink from `catalog:<namespace>.<table>`, `jdbc:<url>#<table>` or a directory path."""
    if location.startswith("catalog:"):
        return CatalogTable(spark, *_catalog_name(location), spec)
    if location.startswith("jdbc:"):
        url, separator, table_name = location.rpartition("#")
        if not separator:
            raise ValueError("a database location ends in #<table>")
        return JdbcTable(spark, url, table_name, spec, jdbc_options)
    return Table(spark, location, spec)


def open_keyed_table(spark: SparkSession, location: str, spec: TableSpec) -> KeyedSink:
    """Open a keyed sink from `catalog:<namespace>.<table>`, `cassandra:<catalog>.<keyspace>.<table>` or a directory."""
    if location.startswith("catalog:"):
        return CatalogKeyedTable(spark, *_catalog_name(location), spec)
    if location.startswith("cassandra:"):
        return CassandraTable(spark, location.removeprefix("cassandra:"), spec)
    return KeyedTable(spark, location, spec)


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open a topic from `kafka://<servers>/<topic>?<option>=<value>` or a directory path."""
    if location.startswith("kafka://"):
        parsed_url = urlsplit(location)
        return KafkaTopic(
            spark,
            parsed_url.netloc,
            parsed_url.path.strip("/"),
            dict(parse_qsl(parsed_url.query)),
        )
    return FolderTopic(spark, location)


def _catalog_name(location: str) -> tuple[str, str]:
    namespace, _, table_name = location.removeprefix("catalog:").partition(".")
    if not namespace or not table_name:
        raise ValueError("a catalog location is catalog:<namespace>.<table>")
    return namespace, table_name
