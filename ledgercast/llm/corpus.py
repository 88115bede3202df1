"""Helpers for reading corpus tables, handling null and duplicate ids, and materializing intermediate results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from ledgercast.functions.sql import columns
from ledgercast.llm.arrays import BATCH_BYTES
from ledgercast.operators.frames import top_n_per_key
from ledgercast.operators.partitioning import broadcast_if_small
from ledgercast.session import configured
from ledgercast.sources.scratch import stage

_LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * BATCH_BYTES),
}


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a Parquet table, such as ``documents`` or ``pages``, from a source directory."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory with ``stage``, and let Spark clean up its shuffle files immediately.

    A multi-step job then needs only enough disk for its largest step, not for all steps combined. Arrow batches sent
    to Python are also kept small, since executors hold them off-heap, where they cannot spill.
    """
    with configured(df.sparkSession, _LOW_RESOURCE_CONF):
        return stage(df)


def write(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new Parquet directory, using the same low-resource settings as ``store``."""
    with configured(df.sparkSession, _LOW_RESOURCE_CONF):
        df.write.parquet(path)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], having: str = "true", **aggregates: str
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    A window function would send a whole group to one task. Instead, the aggregates are combined map-side, materialized
    and joined back, so that adaptive query execution can split skewed keys.
    """
    return df.join(
        store(df.groupBy(*keys).agg(*columns(aggregates)).filter(having)), list(keys)
    )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows of groups guaranteed to have at most ``max_rows`` rows, and all other rows.

    Groups are counted by a hash of their keys, so null keys need no special handling and only the counts are shuffled.
    """
    key_hash = xxhash64(*keys)
    large_groups = store(
        df.groupBy(key_hash.alias("large_group"))
        .count()
        .filter(f"count > {max_rows}")
        .drop("count")
    )
    if not (num_large_groups := large_groups.count()):
        return df, df.limit(0)
    large_groups = broadcast_if_small(large_groups, num_large_groups)
    join_condition = key_hash == large_groups.large_group
    return df.join(large_groups, join_condition, "left_anti"), df.join(
        large_groups, join_condition, "left_semi"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by ``doc_id``, preserving all columns.

    Rows with a null id cannot be referenced and are dropped. Among rows that share an id, the one whose text sorts
    last is kept. The duplicate check reads only the ids, so a table without duplicates is not shuffled.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    duplicate_ids = (
        docs_with_id.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs_with_id
    duplicate_ids = store(duplicate_ids)
    duplicates = docs_with_id.join(duplicate_ids, "doc_id", "left_semi").select(
        struct(*_quoted_columns(docs)).alias("row")
    )
    deduplicated = top_n_per_key(
        duplicates, ["row.doc_id"], "row.text DESC, to_json(row)"
    ).select("row.*")
    return (
        docs_with_id.join(duplicate_ids, "doc_id", "left_anti")
        .select(*_quoted_columns(docs))
        .union(deduplicated)
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, then apply ``deduplicate_by_id``. Null texts become empty strings."""
    return deduplicate_by_id(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
        )
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Apply ``deduplicate_by_id`` and drop the documents whose ``doc_id`` is in ``rejected``. Columns are unchanged."""
    filtered = deduplicate_by_id(docs).join(
        store(rejected.select("doc_id")), "doc_id", "left_anti"
    )
    return filtered.select(*_quoted_columns(docs))


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def _quoted_columns(df: DataFrame) -> list[str]:
    return [quote_identifier(name) for name in df.columns]
