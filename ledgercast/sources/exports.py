"""Read semicolon-delimited CSV exports as strings, preserving every value exactly."""

import re
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from ledgercast.errors import MissingInputError
from ledgercast.operators.frames import union_all
from ledgercast.sources.files import Folder

MAX_HEADER_BYTES = 1 << 16
CSV_DIALECT = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def find_exports(spark: SparkSession, raw_folder: str) -> dict[str, str]:
    """Return the path of every ``<name>.csv`` in the folder, keyed by name. Each may be a file or a folder of files."""
    folder = Folder(spark, raw_folder)
    sources = {
        name.removesuffix(".csv"): f"{folder.path}/{name}"
        for name in folder.names("*.csv")
    }
    if not sources:
        raise MissingInputError(["*.csv"], folder.path)
    return sources


def read_export(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read an export using its header for column names. All columns are strings, and empty fields are empty strings.

    ``multiline`` allows line breaks inside quoted fields, but makes files unsplittable, so each is read by one task.
    Large exports should be delivered as multiple files, or read with this option disabled so Spark can split them.
    """
    options = {
        **CSV_DIALECT,
        "multiLine": multiline,
        "inferSchema": False,
        "enforceSchema": False,
    }
    if not multiline:
        return spark.read.options(**options).csv(path).na.fill("")
    # Spark normalizes line endings inside quoted fields unless lineSep is set explicitly.
    files_by_sep = defaultdict(list)
    for file in sorted(map(unquote, spark.read.text(path).inputFiles())):
        files_by_sep[_detect_line_separator(spark, file)].append(file)
    if not files_by_sep:
        raise MissingInputError(["*"], path)
    return union_all(
        spark.read.options(**options, lineSep=sep).csv(paths)
        for sep, paths in files_by_sep.items()
    ).na.fill("")


def _detect_line_separator(spark: SparkSession, file: str) -> str:
    folder, name = file.rsplit("/", 1)
    match = re.search(
        rb"\r\n?|\n", Folder(spark, folder).read_start(name, MAX_HEADER_BYTES)
    )
    return match[0].decode() if match else "\n"
