"""File-based tables with atomic commits.

Every write goes to a new folder, and becomes visible when a small manifest that references it is committed. Readers
therefore always see a consistent snapshot, and a failed write leaves the table unchanged. No file is ever
overwritten or deleted; ``unused_folders`` lists what a retention job may expire.

A partitioned table has one folder per write and partition, which allows partition pruning on read.
"""

import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from ledgercast.errors import MissingInputError
from ledgercast.functions.sql import sql_literals
from ledgercast.session import configured
from ledgercast.sources.files import VersionedDocument, Folder, get_input_size_bytes
from ledgercast.sources.schemas import get_column_types, validate_schema
from ledgercast.sources.scratch import ROW_GROUP_BYTES, materialize, releasing_shuffles

MAX_PENDING_UPSERTS = 16
MAX_FOLDERS_PER_PARTITION = 16
# Merge pending upserts into the table only once they reach this fraction of its size, to bound write amplification.
REWRITE_FRACTION = 0.25
MIN_ROWS_PER_FILE = 20_000
STAGED_BYTES_PER_TASK = 2 * ROW_GROUP_BYTES
_PARTITION_COLUMN = "table_partition"
# Text formats would otherwise truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


@dataclass(frozen=True)
class Batch:
    """A batch identified by writer and number. A table commits each batch at most once, so replays are idempotent."""

    writer: str
    number: int


@dataclass(frozen=True)
class _Manifest:
    schema: dict | None = None
    file_format: str = "parquet"
    partition_by: str | None = None
    generation: int = 0
    parts: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.writer, -1) >= batch.number


def _parse_partition_value(folder: str) -> str:
    return folder.partition(f"/{_PARTITION_COLUMN}=")[2]


def _union_by_name(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def _rebalance_small_files(df: DataFrame) -> DataFrame:
    """Rebalance only the (input file, partition) groups that have too few rows for an output file of their own."""
    tagged_df = df.selectExpr("*", "xxhash64(input_file_name()) AS _file")
    join_keys = ["_file", _PARTITION_COLUMN]
    large_groups = broadcast(
        materialize(
            tagged_df.groupBy(join_keys).count().filter(f"count >= {MIN_ROWS_PER_FILE}")
        )
    )
    rebalanced_df = (
        tagged_df.join(large_groups, join_keys, "left_anti")
        .select(df.columns)
        .hint("rebalance", _PARTITION_COLUMN)
    )
    return (
        tagged_df.join(large_groups, join_keys, "left_semi")
        .select(df.columns)
        .union(rebalanced_df)
    )


class Table:
    """A stored table that supports one writer at a time. ``key`` lists the non-null columns ``upsert`` matches on.

    ``partition_by`` is a SQL expression that evaluates to a date or an integer for every row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        file_format: str = "parquet",
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._blank = _Manifest(file_format=file_format, partition_by=partition_by)
        self._log = VersionedDocument(spark, f"{path}/_manifest")

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._log.version()

    def exists(self) -> bool:
        return self.version() > 0

    def holds(self, batch: Batch) -> bool:
        """Return whether the batch has been committed."""
        return self._snapshot()[1].holds(batch)

    def generation(self) -> int:
        """Return the number of full overwrites. Data derived from an earlier generation is stale."""
        return self._snapshot()[1].generation

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions as strings."""
        return set(map(_parse_partition_value, self._snapshot()[1].parts))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``, which needs only the columns in the partition expression."""
        return {
            row[0]
            for row in df.selectExpr(f"string({self._blank.partition_by})")
            .distinct()
            .collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later commits don't affect the result."""
        manifest = self._snapshot()[1]
        if partitions is None:
            return self._rows(manifest)
        parts = [
            part
            for part in manifest.parts
            if not manifest.partition_by or _parse_partition_value(part) in partitions
        ]
        df = self._rows(replace(manifest, parts=parts))
        return df.filter(
            f"string({self._blank.partition_by}) IN ({sql_literals([*partitions, None])})"
        )

    def replace(self, df: DataFrame, staged: bool = False) -> None:
        """Overwrite the table. Set ``staged`` if ``df`` is read directly from one staged table, to reduce shuffling."""
        version, manifest = self._snapshot()
        self._commit(
            version,
            self._holding(
                replace(manifest, generation=manifest.generation + 1), df, staged
            ),
            None,
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows. If the table also receives upserts, the appended keys must be new."""
        self.change(appended=df, batch=batch)

    def upsert(
        self,
        df: DataFrame,
        removed: DataFrame | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Replace all stored rows for each key in ``df``, and delete keys that occur only in ``removed``."""
        self.change(upserted=df, removed=removed, batch=batch)

    def change(
        self,
        appended: DataFrame | None = None,
        upserted: DataFrame | None = None,
        removed: DataFrame | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Append, upsert and delete in one commit. The cost scales with the size of the change, not of the table."""
        version, manifest = self._snapshot()
        if manifest.holds(batch):
            return
        input_dfs = [df for df in (appended, upserted) if df is not None]
        if manifest.schema is None:
            if input_dfs:
                self._rewrite(version, manifest, _union_by_name(input_dfs), batch)
            return
        for df in input_dfs:
            validate_schema(
                df, get_column_types(StructType.fromJson(manifest.schema)), self.path
            )
        if appended is not None:
            manifest = replace(
                manifest, parts=manifest.parts + self._write_parts(manifest, appended)
            )
        if upserted is not None or removed is not None:
            folder = self._write(manifest, self._marked(upserted, removed, version + 1))
            manifest = replace(
                manifest, upserts=[*manifest.upserts, folder], key=self.key
            )
        self._commit(version, self._tidied(manifest), batch)

    def compact(self) -> None:
        """Rewrite the whole table so that reads are plain scans with no upserts to merge."""
        version, manifest = self._snapshot()
        self._rewrite(version, manifest, self._rows(manifest))

    def unused_folders(self) -> list[str]:
        """List folders the current version doesn't reference: earlier versions, and failed or in-progress writes."""
        manifest = self._snapshot()[1]
        used = {
            folder.partition("/")[0] for folder in manifest.parts + manifest.upserts
        }
        return [
            f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).names("rows-*")
            if name not in used
        ]

    def _tidied(self, manifest: _Manifest) -> _Manifest:
        """Compact to bound the folder count. A partition over the limit has only its smaller half rewritten."""
        get_size = Folder(self.spark, self.path).size
        if len(manifest.upserts) >= MAX_PENDING_UPSERTS:
            if sum(map(get_size, manifest.upserts)) >= REWRITE_FRACTION * sum(
                map(get_size, manifest.parts)
            ):
                return self._holding(manifest, self._rows(manifest))
            manifest = replace(
                manifest,
                upserts=[self._write(manifest, self._newest_changes(manifest))],
            )
        folders_by_partition = defaultdict(list)
        to_compact = set()
        for folder in manifest.parts:
            folders_by_partition[_parse_partition_value(folder)].append(folder)
        for folders in folders_by_partition.values():
            if len(folders) > MAX_FOLDERS_PER_PARTITION:
                to_compact.update(
                    sorted(folders, key=get_size)[: len(folders) // 2 + 1]
                )
        if not to_compact:
            return manifest
        compacted_df = self._load(
            manifest, sorted(to_compact), StructType.fromJson(manifest.schema)
        ).hint("rebalance")
        unchanged_folders = [
            folder for folder in manifest.parts if folder not in to_compact
        ]
        return replace(
            manifest,
            parts=unchanged_folders + self._write_parts(manifest, compacted_df),
        )

    def _rows(self, manifest: _Manifest) -> DataFrame:
        """Merge on read: load ``parts`` and apply the latest change in ``upserts`` for each key."""
        if manifest.schema is None:
            parent_path, name = self.path.rsplit("/", 1)
            raise MissingInputError([name], parent_path)
        base_df = self._load(
            manifest, manifest.parts, StructType.fromJson(manifest.schema)
        )
        if not manifest.upserts:
            return base_df
        upserted_df = (
            self._newest_changes(manifest)
            .filter("NOT _removed")
            .drop("_version", "_removed")
        )
        unchanged_df = base_df.join(
            self._changes(manifest).select(manifest.key), manifest.key, "left_anti"
        )
        return upserted_df.unionByName(unchanged_df)

    def _changes(self, manifest: _Manifest) -> DataFrame:
        change_schema = (
            StructType.fromJson(manifest.schema)
            .add("_version", "long")
            .add("_removed", "boolean")
        )
        return self._load(manifest, manifest.upserts, change_schema)

    def _newest_changes(self, manifest: _Manifest) -> DataFrame:
        max_version_expr = (
            f"max(_version) OVER (PARTITION BY {', '.join(manifest.key)}) AS _newest"
        )
        return (
            self._changes(manifest)
            .selectExpr("*", max_version_expr)
            .filter("_version = _newest")
            .drop("_newest")
        )

    def _holding(
        self, manifest: _Manifest, df: DataFrame, staged: bool = False
    ) -> _Manifest:
        manifest = replace(
            manifest,
            schema=df.schema.jsonValue(),
            partition_by=self._blank.partition_by,
        )
        return replace(
            manifest, parts=self._write_parts(manifest, df, staged), upserts=[]
        )

    def _rewrite(
        self,
        version: int,
        manifest: _Manifest,
        df: DataFrame,
        batch: Batch | None = None,
    ) -> None:
        self._commit(version, self._holding(manifest, df), batch)

    def _marked(
        self, upserted: DataFrame | None, removed: DataFrame | None, version: int
    ) -> DataFrame:
        if not self.key:
            raise ValueError(f"{self.path} was opened without a key")
        change_sets = [(upserted, ["*"], False), (removed, self.key, True)]
        change_dfs = [
            df.selectExpr(
                *columns, f"{version}L AS _version", f"{is_delete} AS _removed"
            )
            for df, columns, is_delete in change_sets
            if df is not None
        ]
        return _union_by_name(change_dfs)

    def _snapshot(self) -> tuple[int, _Manifest]:
        version, manifest_dict = self._log.snapshot()
        return version, _Manifest(**manifest_dict) if manifest_dict else self._blank

    def _commit(self, version: int, manifest: _Manifest, batch: Batch | None) -> None:
        batches = manifest.batches | ({batch.writer: batch.number} if batch else {})
        self._log.write(asdict(replace(manifest, batches=batches)), based_on=version)

    def _write(
        self, manifest: _Manifest, df: DataFrame, *partition_columns: str
    ) -> str:
        folder = f"rows-{uuid.uuid4().hex}"
        writer = df.write.partitionBy(*partition_columns)
        if manifest.file_format == "parquet":
            writer = writer.option("compression", "zstd")
        with releasing_shuffles(df.sparkSession):
            writer.save(
                f"{self.path}/{folder}",
                manifest.file_format,
                timestampNTZFormat=_TIMESTAMP_FORMAT,
            )
        return folder

    def _write_parts(
        self, manifest: _Manifest, df: DataFrame, staged: bool = False
    ) -> list[str]:
        """Write ``df`` and return its folders. Rebalancing gives one file per small partition and splits large ones."""
        if not manifest.partition_by:
            return [self._write(manifest, df)]
        output_df = df.selectExpr(
            "*", f"{manifest.partition_by} AS {_PARTITION_COLUMN}"
        )
        if staged and get_input_size_bytes(df) > STAGED_BYTES_PER_TASK:
            # Each task sorts its rows by partition, so cap its input at a size that fits in memory.
            with configured(
                df.sparkSession,
                {"spark.sql.files.maxPartitionBytes": str(STAGED_BYTES_PER_TASK)},
            ):
                folder = self._write(
                    manifest, _rebalance_small_files(output_df), _PARTITION_COLUMN
                )
        else:
            folder = self._write(
                manifest,
                output_df.hint("rebalance", _PARTITION_COLUMN),
                _PARTITION_COLUMN,
            )
        return [
            f"{folder}/{name}"
            for name in Folder(self.spark, f"{self.path}/{folder}").names(
                f"{_PARTITION_COLUMN}=*"
            )
        ]

    def _load(
        self, manifest: _Manifest, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        return self.spark.read.load(
            [f"{self.path}/{folder}" for folder in folders],
            manifest.file_format,
            schema,
        )
