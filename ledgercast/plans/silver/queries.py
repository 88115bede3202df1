"""Silver tables and jobs computed directly from a source folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.functions.sql import columns, literal
from ledgercast.plans.silver.tables import (
    SOURCE_TABLES,
    validate_tables,
    build_quarantine,
    build_silver_tables,
)
from ledgercast.sources.inputs import read_bronze
from ledgercast.sources.warehouse import Warehouse


def read_silver(spark: SparkSession, source: str, *names: str) -> dict[str, DataFrame]:
    """Return the named silver tables as lazy plans over bronze, so downstream steps read only what they need."""
    return build_silver_tables(
        validate_tables(
            read_bronze(
                spark,
                source,
                *(table for name in names for table in SOURCE_TABLES[name])
            )
        )
    )


def read_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Return the cleaned transactions as a lazy plan."""
    return read_silver(spark, source, "trans")["trans"]


def quarantine_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count the distinct raw rows rejected during cleaning, by table and reason."""
    bronze = read_bronze(spark, source)
    return (
        build_quarantine(bronze, validate_tables(bronze))
        .groupBy("table_name", "reason")
        .agg(*columns(row_count="count(*)"))
    )
