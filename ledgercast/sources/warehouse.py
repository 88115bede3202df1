"""Shared storage for job inputs and outputs, laid out as ``<root>/<layer>/<name>``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgercast.errors import MissingInputError
from ledgercast.session import parallel_map
from ledgercast.sources.files import VersionedDocument
from ledgercast.sources.schemas import LAYER_SCHEMAS, validate_schema
from ledgercast.sources.scratch import make_scratch_path
from ledgercast.sources.tables import Batch, Table

# Incrementally loaded tables are partitioned so that each small batch reads only the relevant partitions.
PARTITION_EXPRESSIONS = {
    ("silver", "trans"): "last_day(date)",
    ("silver", "trans_ids"): "coalesce(try_cast(trans_id AS bigint) DIV 100000000, -1)",
    ("telemetry", "probes"): "date(ts)",
}


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables under a root folder on any file system that Spark can access."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory, to run a job without modifying a real one."""
        return cls(spark, make_scratch_path(spark, "warehouse"))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def table(
        self,
        layer: str,
        name: str,
        key: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> Table:
        """Return a table by name. The name may have a ``/<variant>`` suffix."""
        partition_by = PARTITION_EXPRESSIONS.get((layer, name.partition("/")[0]))
        return Table(self.spark, self.path(layer, name), key, file_format, partition_by)

    def document(self, layer: str, name: str) -> VersionedDocument:
        return VersionedDocument(self.spark, self.path(layer, name))

    def read(self, layer: str, *names: str) -> dict[str, DataFrame]:
        """Read the named bronze, silver or gold tables (by default the whole layer) and validate their schemas.

        All missing tables are reported in one error, before any data is read.
        """
        tables = {
            name: self.table(layer, name) for name in names or LAYER_SCHEMAS[layer]
        }
        if missing := [name for name, table in tables.items() if not table.exists()]:
            raise MissingInputError(missing, f"{self.root}/{layer}")
        dfs = {name: table.read() for name, table in tables.items()}
        for name, df in dfs.items():
            validate_schema(df, LAYER_SCHEMAS[layer][name], self.path(layer, name))
        return dfs

    def publish(
        self, layer: str, tables: Mapping[str, DataFrame], staged: bool = False
    ) -> None:
        """Overwrite several tables of a layer in parallel, each atomically. See ``Table.replace`` for ``staged``."""
        parallel_map(
            self.spark,
            lambda name: self.table(layer, name).replace(tables[name], staged),
            tables,
        )

    def extend(self, layer: str, tables: Mapping[str, DataFrame], batch: Batch) -> None:
        """Append a batch to several tables of a layer in parallel. Each table commits it at most once."""
        parallel_map(
            self.spark,
            lambda name: self.table(layer, name).append(tables[name], batch),
            tables,
        )
