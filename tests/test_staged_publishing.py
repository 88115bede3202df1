"""Test publishing a large staged table by partition."""

import re

from ledgercast.sources import tables
from ledgercast.sources.scratch import stage
from ledgercast.sources.tables import Table
from tests.compare import assert_rows

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_staged_write_shuffles_only_small_partition_fragments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "STAGED_BYTES_PER_TASK", 2000)
    monkeypatch.setattr(tables, "MIN_ROWS_PER_FILE", 50)
    # Each of the four files has 90 rows for day 1 and 10 for day 2. Every row appears twice.
    select_exprs = (
        "id DIV 2 AS pair",
        "IF(id % 20 < 2, 2, 1) AS day",
        "nullif(id DIV 2 % 3, 0) AS optional",
    )
    staged_df = stage(spark.range(400, numPartitions=4).selectExpr(*select_exprs))
    original_split_size = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    table = Table(spark, str(tmp_path / "table"), partition_by="day")
    table.replace(staged_df, staged=True)

    def count_write_tasks(day):
        return len(
            {re.search(r"part-\d+", file)[0] for file in table.read([day]).inputFiles()}
        )

    assert (count_write_tasks("1"), count_write_tasks("2")) == (4, 1)
    assert_rows(table.read(), staged_df.collect())
    assert_rows(table.read(["2"]), staged_df.filter("day = 2").collect())
    assert (table.generation(), spark.conf.get(MAX_PARTITION_BYTES_KEY)) == (
        1,
        original_split_size,
    )
