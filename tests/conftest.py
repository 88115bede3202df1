import os
from collections import defaultdict

import pytest

from ledgercast.session import get_session
from ledgercast.sources.tables import Table
from ledgercast.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    """Create a non-UTC Spark session to expose any dependence on the session time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return get_session("local[*]", conf)


@pytest.fixture(scope="session")
def source():
    """Return the sample dataset path for comparison tests. TEST_DATA_SET overrides the default (smallest) dataset."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATA_SET", "sf0.001")
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def partitions_read(warehouse, monkeypatch):
    """Record which partitions are read, keyed by table name."""
    partitions_by_table = defaultdict(set)
    original_load = Table._load

    def spy_load(table, manifest, folders, schema):
        name = table.path.removeprefix(warehouse.root).split("/")[2]
        partitions_by_table[name].update(
            folder.partition("=")[2] for folder in folders if "=" in folder
        )
        return original_load(table, manifest, folders, schema)

    monkeypatch.setattr(Table, "_load", spy_load)
    return partitions_by_table
