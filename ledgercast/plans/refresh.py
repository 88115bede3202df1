"""The end-to-end pipeline, from raw exports to the online store. Stages share data only through persisted tables."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from ledgercast.errors import SettingsError
from ledgercast.functions.sql import columns, literal
from ledgercast.operators.frames import union_all
from ledgercast.plans.bronze.jobs import ingest_exports
from ledgercast.plans.datasets.jobs import publish_labels
from ledgercast.plans.features.jobs import materialize_online_store, register_views
from ledgercast.plans.features.views import REGISTRY
from ledgercast.plans.gold.jobs import publish_gold
from ledgercast.plans.silver.jobs import publish_silver
from ledgercast.sources.schemas import LAYER_SCHEMAS
from ledgercast.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold", "labels", "views", "online")


@dataclass(frozen=True)
class WarehouseRefresh:
    """Refreshes a warehouse. Only the bronze stage uses ``raw_folder``, and only the online stage uses ``end_date``."""

    warehouse: Warehouse
    raw_folder: str | None = None
    end_date: date | None = None
    quoted_line_breaks: bool = True

    def run(self, stop_after: str = STAGES[-1], restart: bool = False) -> list[str]:
        """Run the stages in order, and return those that ran.

        An incomplete refresh resumes from its first unfinished stage unless ``restart`` is set. After a completed
        refresh, the next run starts from the first stage.
        """
        checkpoint = self.warehouse.document("refresh", "progress")
        start_index = (
            0
            if restart
            else len((checkpoint.read() or {}).get("finished", ())) % len(STAGES)
        )
        pending_stages = STAGES[start_index : STAGES.index(stop_after) + 1]
        for stage in pending_stages:
            self.run_stage(stage)
            checkpoint.write({"finished": STAGES[: STAGES.index(stage) + 1]})
        return list(pending_stages)

    def run_stage(self, stage: str) -> None:
        """Run one stage on the persisted upstream output. It overwrites its tables, so it is safe to rerun."""
        logger.info("Refreshing %s in %s.", stage, self.warehouse.root)
        warehouse = self.warehouse
        match stage:
            case "bronze" if self.raw_folder:
                ingest_exports(self.raw_folder, warehouse, self.quoted_line_breaks)
            case "bronze":
                raise SettingsError("the bronze stage needs a raw folder")
            case "silver":
                publish_silver(warehouse.read("bronze"), warehouse)
            case "gold":
                publish_gold(warehouse)
            case "labels":
                publish_labels(warehouse)
            case "views":
                register_views(warehouse.read("gold", "account", "monthly"), warehouse)
            case "online":
                materialize_online_store(
                    warehouse.read("gold", "account", "monthly"),
                    warehouse,
                    self.end_date,
                )
            case _:
                raise SettingsError(
                    f"unknown stage {stage}; choose from {', '.join(STAGES)}"
                )


def compute_table_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row count and, where applicable, the distinct account count of every table a refresh writes."""

    def count_table(layer: str, name: str) -> DataFrame:
        df = warehouse.table(layer, name).read()
        account_count_expr = (
            "count(DISTINCT account_id)"
            if "account_id" in df.columns
            else "bigint(NULL)"
        )
        count_exprs = {"row_count": "count(*)", "accounts": account_count_expr}
        return df.agg(
            *columns(layer=literal(layer), table_name=literal(name), **count_exprs)
        )

    layers = {**LAYER_SCHEMAS, "online": REGISTRY.views}
    return union_all(
        count_table(layer, name) for layer, names in layers.items() for name in names
    )
