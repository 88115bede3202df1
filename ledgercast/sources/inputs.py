"""Readers for a source folder's ``bronze_<table>.parquet`` and ``<log>.parquet`` tables, each a file or a folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.errors import MissingInputError
from ledgercast.sources.files import Folder
from ledgercast.sources.schemas import BRONZE_SCHEMAS, LOG_SCHEMAS, Schema, to_ddl


def bronze_name(table: str) -> str:
    """Return the name used for a bronze table in source folders and reports."""
    return f"bronze_{table}"


def _read_tables(
    spark: SparkSession, source: str, schemas: dict[str, Schema]
) -> list[DataFrame]:
    folder = Folder(spark, source)
    if missing := [name for name in schemas if not folder.has(f"{name}.parquet")]:
        raise MissingInputError(missing, folder.path)
    return [
        spark.read.schema(to_ddl(schema)).parquet(f"{folder.path}/{name}.parquet")
        for name, schema in schemas.items()
    ]


def read_bronze(spark: SparkSession, source: str, *tables: str) -> dict[str, DataFrame]:
    """Read the named bronze tables, or all eight by default. Missing tables are reported together before any read."""
    tables = tables or tuple(BRONZE_SCHEMAS)
    return dict(
        zip(
            tables,
            _read_tables(
                spark,
                source,
                {bronze_name(table): BRONZE_SCHEMAS[table] for table in tables},
            ),
        )
    )


def read_log(spark: SparkSession, source: str, log_name: str) -> DataFrame:
    """Read a service or model log by name."""
    return _read_tables(spark, source, {log_name: LOG_SCHEMAS[log_name]})[0]


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: Schema, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder`` or its subfolders.

    Moved or restored files keep their modification time, so ``maxFileAge`` (default: a week) is raised to include them.
    """
    options = {
        "maxFilesPerTrigger": max_files_per_trigger,
        "recursiveFileLookup": True,
        "maxFileAge": "1000000d",
    }
    return spark.readStream.schema(to_ddl(schema)).options(**options).parquet(folder)
