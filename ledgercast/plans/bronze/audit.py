"""Profiling and data quality audits of the raw tables, for reporting issues to upstream data owners."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgercast.errors import DataQualityError
from ledgercast.functions.sql import columns, literal, stack
from ledgercast.operators.cleaning import find_invalid_values
from ledgercast.operators.frames import union_all
from ledgercast.plans.silver.layouts import LAYOUTS
from ledgercast.sources.inputs import bronze_name

# Columns besides the primary keys that must be unique, because silver uses them as one-to-one join keys.
MERGE_KEYS = {"disp": "client_id", "card": "disp_id", "loan": "account_id"}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, empty, distinct and character counts for every column of the all-string tables."""

    def unpivot_table(name: str, df: DataFrame) -> DataFrame:
        stack_rows = [(literal(column), f"`{column}`") for column in df.columns]
        return df.selectExpr(
            f"{literal(name)} AS table_name", stack(stack_rows, "column_name", "value")
        )

    names = [
        (literal(name), literal(column))
        for name, df in tables.items()
        for column in df.columns
    ]
    unpivoted = union_all(unpivot_table(name, df) for name, df in tables.items())
    value_counts = unpivoted.groupBy("table_name", "column_name", "value").count()
    zero_counts = unpivoted.sparkSession.sql(
        f"SELECT {stack(names, 'table_name', 'column_name')}, 0L AS count"
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(
            *columns(
                row_count="sum(count)",
                null_count="sum(IF(value IS NULL, count, 0))",
                empty_count="sum(IF(value = '', count, 0))",
                distinct_count="count(value)",
                char_count="sum(coalesce(length(value), 0) * count)",
            )
        )
    )


def count_invalid_values(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Count occurrences of each unknown code, malformed number and invalid date. Only invalid values are shuffled."""
    invalid_df = union_all(
        find_invalid_values(df, LAYOUTS[name]).selectExpr(
            f"{literal(bronze_name(name))} AS table_name", "*"
        )
        for name, df in bronze.items()
    )
    return invalid_df.groupBy("table_name", "column_name", "raw_value", "problem").agg(
        *columns(row_count="count(*)")
    )


def require_valid_values(bronze: Mapping[str, DataFrame], top_n: int = 20) -> None:
    """Raise if any value is unparseable, listing the most frequent ones. A fail-fast alternative to quarantining."""
    top_invalid = (
        count_invalid_values(bronze)
        .orderBy(["row_count", "raw_value"], ascending=[False, True])
        .take(top_n)
    )
    if top_invalid:
        violations = {
            f"{row.table_name}.{row.column_name}={row.raw_value!r}": row.row_count
            for row in top_invalid
        }
        raise DataQualityError("bronze", violations)


def audit_key(df: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of missing, duplicate and conflicting values in a key column."""
    per_key = (
        df.groupBy(*df.columns)
        .agg(*columns(_copies="count(*)"))
        .groupBy(key)
        .agg(*columns(copies="sum(_copies)", versions="count(*)"))
        .selectExpr("copies", "versions", f"coalesce({key} != '', FALSE) AS present")
    )
    metrics = {
        "row_count": "sum(copies)",
        "repeated_rows": "sum(copies - versions)",
        "missing_keys": "sum(IF(present, 0, copies))",
        "repeated_keys": "count_if(present AND copies > 1)",
        "conflicting_keys": "count_if(present AND versions > 1)",
        "max_rows_per_key": "max(IF(present, copies, 0))",
    }
    totals = per_key.agg(
        *columns({name: f"coalesce({expr}, 0)" for name, expr in metrics.items()})
    )
    return totals.selectExpr("*", "missing_keys = 0 AND repeated_keys = 0 AS passed")


def audit_table_keys(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``audit_key`` on every primary key and one-to-one join key of the given raw tables."""
    keys = [(name, LAYOUTS[name].key) for name in bronze] + [
        item for item in MERGE_KEYS.items() if item[0] in bronze
    ]
    return union_all(
        audit_key(bronze[name], key).selectExpr(
            f"{literal(bronze_name(name))} AS table_name",
            f"{literal(key)} AS column_name",
            "*",
        )
        for name, key in keys
    )
