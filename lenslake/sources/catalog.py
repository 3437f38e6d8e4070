"""Helpers for tables, views and namespaces in the session catalog."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lenslake.runtime.workspace import new_temp_path

# Table property that enables the Delta Lake change data feed. On Parquet it only marks the table
# as an index source, and `table_changes` derives the feed from snapshots.
CHANGE_FEED_PROPERTY = "delta.enableChangeDataFeed"


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table."""
    return spark.table(name)


def create_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a schema if it does not exist, at `location` or by default in the catalog's warehouse."""
    location_clause = f" LOCATION {_quote_sql_string(location)}" if location else ""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS IDENTIFIER({_quote_sql_string(name)}){location_clause}"
    )


def create_parent_namespace(spark: SparkSession, name: str) -> None:
    """Create the parent schema of a table or index if its `name` is qualified."""
    if namespace := _split_qualified_name(name)[0]:
        create_namespace(spark, namespace)


def get_storage_path(spark: SparkSession, name: str, object_type: str) -> str:
    """Return the storage path of a named object within its schema, or the current schema if `name` is unqualified."""
    namespace, object_name = _split_qualified_name(name)
    namespace = namespace or spark.catalog.currentDatabase()
    if not spark.catalog.databaseExists(namespace):
        raise FileNotFoundError(f"there is no {object_type} {name}")
    return f"{spark.catalog.getDatabase(namespace).locationUri.rstrip('/')}/{object_name.strip('`').lower()}.{object_type}"


def create_scratch_namespace(spark: SparkSession) -> str:
    """Create a uniquely named schema for one run in the shared directory, and return its name."""
    name = f"lenslake_{uuid.uuid4().hex}"
    create_namespace(spark, name, new_temp_path(spark, "schema"))
    return name


def save_table(
    df: DataFrame, name: str, table_format: str = "parquet", mode: str = "errorifexists"
) -> DataFrame:
    """Save `df` as a managed table, creating the parent schema if needed, and return the saved table."""
    create_parent_namespace(df.sparkSession, name)
    df.write.format(table_format).mode(mode).saveAsTable(name)
    return scan_table(df.sparkSession, name)


def set_table_properties(
    spark: SparkSession, name: str, properties: Mapping[str, str]
) -> None:
    """Add or replace properties of a table."""
    assignments = ", ".join(
        f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
        for key, value in properties.items()
    )
    spark.sql(
        f"ALTER TABLE IDENTIFIER({_quote_sql_string(name)}) SET TBLPROPERTIES ({assignments})"
    )


def create_or_replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a persistent view, visible to every session that shares the catalog."""
    spark.sql(
        f"CREATE OR REPLACE VIEW IDENTIFIER({_quote_sql_string(name)}) AS {query}"
    )


def _split_qualified_name(name: str) -> tuple[str, str]:
    *namespace_parts, object_name = re.findall(r"(?:`[^`]*`|[^.`])+", name)
    return ".".join(namespace_parts), object_name


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
