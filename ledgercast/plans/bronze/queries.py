"""Audits of the raw tables in a source folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.plans.bronze import audit
from ledgercast.sources.inputs import read_bronze


def invalid_value_report(spark: SparkSession, source: str) -> DataFrame:
    """Report every raw value that the silver layer cannot parse, with its row count."""
    return audit.count_invalid_values(read_bronze(spark, source))


def key_cardinality_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report whether the primary keys and one-to-one join keys are present and unique."""
    return audit.audit_table_keys(read_bronze(spark, source))
