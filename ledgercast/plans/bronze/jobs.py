"""Ingest raw exports into the bronze layer."""

from pyspark.sql import DataFrame

from ledgercast.session import parallel_map
from ledgercast.sources.exports import find_exports, read_export
from ledgercast.sources.warehouse import Warehouse


def ingest_exports(
    raw_folder: str, warehouse: Warehouse, multiline: bool = True
) -> dict[str, DataFrame]:
    """Overwrite one bronze table for each CSV source in the folder, and return the stored tables by name."""
    sources = find_exports(warehouse.spark, raw_folder)

    def ingest_table(name: str) -> DataFrame:
        table = warehouse.table("bronze", name)
        table.replace(read_export(warehouse.spark, sources[name], multiline))
        return table.read()

    return dict(zip(sources, parallel_map(warehouse.spark, ingest_table, sources)))
