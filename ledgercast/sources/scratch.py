"""Intermediate results, persisted in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgercast.errors import SettingsError
from ledgercast.session import configured, parallel_map
from ledgercast.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Readers can split a staged file only at row group boundaries.
ROW_GROUP_BYTES = 8_000_000
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_choosing_folder = threading.Lock()
_switching_release = threading.Lock()

type Keep = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory set in ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    context = spark.sparkContext
    with _choosing_folder:
        checkpoint_dir = context.getCheckpointDir()
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
        if not folder:
            if context.master.partition("[")[0] != "local":
                raise SettingsError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="ledgercast-")
        if not checkpoint_dir:
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query created in the block when the query ends, not at garbage collection.

    Blocks may overlap across threads: only the one that enabled the setting restores it.
    """
    with ExitStack() as stack:
        with _switching_release:
            if spark.conf.get(_SHUFFLE_CLEANUP_KEY) != "true":
                stack.enter_context(configured(spark, {_SHUFFLE_CLEANUP_KEY: "true"}))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint, for a result that is read several times or built iteratively."""
    get_shared_folder(rows.sparkSession)
    with releasing_shuffles(rows.sparkSession):
        query = rows.select("*")
    return query.checkpoint()


def stage(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize ``rows`` as Parquet, for a large result that benefits from column pruning or predicate pushdown.

    The files remain until the application ends, so micro-batches should use ``materialize`` or ``staging`` instead.
    """
    spark = rows.sparkSession
    return _write_and_read_back(
        Folder(spark, get_shared_folder(spark)).create_temporary_subfolder(),
        rows,
        **options,
    )


def stage_compressed(rows: DataFrame, **options: str) -> DataFrame:
    """Stage ``rows`` with zstd, because the default codec barely compresses amount columns."""
    return stage(rows, compression="zstd", **options)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` for the duration of the block. Derived results must be persisted before the block exits."""
    spark = rows.sparkSession
    with Folder(spark, get_shared_folder(spark)).subfolder_for_now() as folder:
        yield _write_and_read_back(folder, rows)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Keep]:
    """Yield a function that stages any number of DataFrames with zstd compression until the block exits."""
    with Folder(spark, get_shared_folder(spark)).subfolder_for_now() as folder:
        yield lambda rows: _write_and_read_back(
            f"{folder}/{uuid.uuid4().hex}", rows, compression="zstd"
        )


def _write_and_read_back(folder: str, rows: DataFrame, **options: str) -> DataFrame:
    with releasing_shuffles(rows.sparkSession):
        rows.write.options(**options).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def stage_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Stage independent DataFrames in parallel, with zstd compression and small row groups."""
    spark = next(iter(tables.values())).sparkSession
    options = {"parquet.block.size": str(ROW_GROUP_BYTES)}
    return dict(
        zip(
            tables,
            parallel_map(
                spark, lambda rows: stage_compressed(rows, **options), tables.values()
            ),
        )
    )
