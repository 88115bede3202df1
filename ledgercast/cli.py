"""Command-line interface: ``python -m ledgercast --warehouse FOLDER COMMAND``. A failed job exits with status 1."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame

from ledgercast.config import DEFAULT_SETTINGS, Settings
from ledgercast.errors import LedgercastError
from ledgercast.functions.calendar import utc_now
from ledgercast.plans.bronze import audit
from ledgercast.plans.datasets.jobs import export_sets, load_dataset
from ledgercast.plans.datasets.periods import Dataset, Period, Split
from ledgercast.plans.datasets.reports import describe_sets
from ledgercast.plans.drift.jobs import Measurement, Monitor
from ledgercast.plans.features.jobs import load_registry
from ledgercast.plans.features.online import OnlineStore
from ledgercast.plans.gold.incremental import merge_delivery
from ledgercast.plans.models import gate, tuning
from ledgercast.plans.models.explain import ranked_importances
from ledgercast.plans.models.registry import CHAMPION, ModelRegistry
from ledgercast.plans.models.tracking import RunLog, champion_comparison
from ledgercast.plans.models.training import Training
from ledgercast.plans.refresh import STAGES, WarehouseRefresh
from ledgercast.plans.serving import jobs as serving
from ledgercast.plans.serving.champion import ChampionWatcher
from ledgercast.plans.serving.scoring import FeatureWatcher
from ledgercast.plans.silver.jobs import publish_strictly
from ledgercast.plans.telemetry.alerts import compute_alert_episodes
from ledgercast.plans.telemetry.metrics import METRICS
from ledgercast.session import get_session
from ledgercast.sources.inputs import read_parquet_stream
from ledgercast.sources.schemas import (
    BRONZE_SCHEMAS,
    LOG_SCHEMAS,
    SILVER_SCHEMAS,
    Schema,
    to_ddl,
)
from ledgercast.sources.warehouse import Warehouse
from ledgercast.streaming import telemetry
from ledgercast.streaming.job import StreamJob
from ledgercast.streaming.ledger import ledger_job
from ledgercast.streaming.scoring import scoring_job

logger = logging.getLogger(__name__)


@dataclass
class Commands:
    """CLI subcommands, one per public method. If a command returns a DataFrame, it is printed."""

    warehouse: Warehouse
    settings: Settings
    args: argparse.Namespace

    def refresh(self) -> None:
        """Run the pipeline from raw exports to the serving store, or a single stage of it."""
        refresh = WarehouseRefresh(
            self.warehouse, self.args.raw, self.args.end_date, not self.args.single_line
        )
        if self.args.stage:
            refresh.run_stage(self.args.stage)
        else:
            refresh.run(self.args.stop_after, self.args.restart)

    def audit(self) -> DataFrame:
        """List the invalid values in the bronze tables."""
        return audit.count_invalid_values(self.warehouse.read("bronze")).orderBy(
            "row_count", ascending=False
        )

    def strict_silver(self) -> None:
        """Publish silver only if all values parse and all data quality checks pass with no rows quarantined."""
        bronze = self.warehouse.read("bronze")
        audit.require_valid_values(bronze)
        publish_strictly(bronze, self.warehouse).enforce("silver")

    def merge(self) -> None:
        """Merge a Parquet batch of cleaned transactions into silver, gold and the serving store."""
        merge_delivery(self._input(SILVER_SCHEMAS["trans"]), self.warehouse)

    def export_sets(self) -> DataFrame:
        """Write the training, validation and test sets."""
        return describe_sets(export_sets(self._dataset, self.warehouse))

    def tune(self) -> DataFrame:
        """Tune the tree models' hyperparameters with cross-validation and save them for training."""
        trials = (
            self.settings.tuning.trials
            if self.args.trials is None
            else self.args.trials
        )
        settings = replace(
            self.settings, tuning=replace(self.settings.tuning, trials=trials)
        )
        return tuning.tune(self._dataset, self.warehouse, settings)

    def train(self) -> DataFrame:
        """Train all candidate models and register the best as the challenger."""
        return Training(
            self._dataset, self.warehouse, self.settings.training
        ).train_and_register()

    def promote(self) -> None:
        """Promote the challenger to champion if it is strictly better."""
        logger.info("%s", gate.promote(self._registry, self._dataset.test))

    def evaluate(self) -> DataFrame:
        """Evaluate the champion against the baseline on the test set."""
        return serving.champion_report(self._dataset, self._registry).orderBy(
            "section", "item"
        )

    def describe(self) -> DataFrame:
        """Show the champion's logged parameters, data windows, error metrics and skill score."""
        return serving.describe_champion(self._registry)

    def compare(self) -> DataFrame:
        """Compare the champion with the other models from its training run."""
        return champion_comparison(RunLog(self.warehouse).read()).orderBy(
            "experiment_id", "position"
        )

    def explain(self) -> DataFrame:
        """Show the champion's feature importances."""
        champion = self._registry.load(self._registry.resolve(CHAMPION))
        return ranked_importances(self.warehouse.spark, champion).orderBy(
            "importance_rank"
        )

    def predict(self) -> None:
        """Write the champion's forecast for every account to serving/forecasts."""
        split = Split.cut(
            Period.of(self.warehouse.table("gold", "labels").read()),
            self.settings.split,
        )
        store = OnlineStore(self.warehouse, load_registry(self.warehouse))
        self.warehouse.publish(
            "serving",
            {"forecasts": serving.forecast_all_accounts(store, self._registry, split)},
        )

    def answer(self) -> None:
        """Score a Parquet log of prediction requests with the champion."""
        requests = self._input(LOG_SCHEMAS["api_requests"])
        champion = ChampionWatcher(self._registry).current()
        serving.answer_requests(
            requests,
            self._features.current(),
            champion,
            self.warehouse,
            self.settings.serving,
        )

    def drift(self) -> None:
        """Measure drift and write the drift summary and feature distributions."""
        measurement = Measurement.of(self._dataset, self.settings.monitoring)
        self._monitor.report(measurement, utc_now())
        self._monitor.report_distributions(measurement, self._dataset)

    def decide(self) -> None:
        """Decide from the stored drift summary whether to request retraining."""
        logger.info("%s", self._monitor.decide(utc_now(), self.args.dry_run))

    def publish_gauges(self) -> None:
        """Publish dashboard metrics from the stored drift summary."""
        self._monitor.publish_gauges()

    def monitor(self) -> None:
        """Run the weekly job: measure drift, decide on retraining, publish gauges, optionally retrain and promote."""
        measurement = Measurement.of(self._dataset, self.settings.monitoring)
        logger.info("%s", self._monitor.run(measurement, utc_now(), self.args.dry_run))
        if self.args.retrain and not self.args.dry_run:
            logger.info(
                "%s",
                self._monitor.retrain_if_requested(self._dataset)
                or "No training is requested.",
            )

    def stream_ledger(self) -> None:
        """Clean a stream of raw transactions and incrementally update silver, gold and the serving store."""
        self._run(ledger_job(self._arrivals(BRONZE_SCHEMAS["trans"]), self.warehouse))

    def stream_answers(self) -> None:
        """Score a stream of prediction requests with the current champion."""
        requests = self._arrivals(LOG_SCHEMAS["api_requests"])
        watcher = ChampionWatcher(self._registry)
        self._run(
            scoring_job(
                requests,
                self._features.current,
                watcher.current,
                self.warehouse,
                self.settings.serving,
            )
        )

    def stream_metrics(self) -> None:
        """Update all request metrics from the request log stream."""
        self._run(
            telemetry.build_metrics_job(
                self._arrivals(LOG_SCHEMAS["api_requests"]), METRICS, self.warehouse
            )
        )

    def stream_instances(self) -> None:
        """Update the instance alerts from the stream of health probes."""
        self._run(
            telemetry.build_instance_alerts_job(
                self._arrivals(LOG_SCHEMAS["api_scrapes"]), self.warehouse
            )
        )

    def alerts(self) -> DataFrame:
        """Show the alert episodes in the streamed metrics, newest first."""
        episodes = compute_alert_episodes(
            lambda metric: telemetry.get_metric_table(self.warehouse, metric).read()
        )
        return episodes.orderBy("pending_since", ascending=False)

    def show(self) -> DataFrame:
        """Print the first rows of a stored table."""
        return self.warehouse.table(self.args.layer, self.args.name).read()

    def compact(self) -> None:
        """Compact a stored table and print the directories it no longer references."""
        table = self.warehouse.table(self.args.layer, self.args.name)
        table.compact()
        print(*table.unused_folders(), sep="\n")

    @cached_property
    def _dataset(self) -> Dataset:
        return load_dataset(self.warehouse, self.settings.split)

    @property
    def _registry(self) -> ModelRegistry:
        return ModelRegistry(self.warehouse)

    @property
    def _monitor(self) -> Monitor:
        return Monitor(self.warehouse, self.settings)

    @property
    def _features(self) -> FeatureWatcher:
        return FeatureWatcher(self.warehouse, self.settings.split)

    def _input(self, schema: Schema) -> DataFrame:
        return self.warehouse.spark.read.schema(to_ddl(schema)).parquet(self.args.path)

    def _arrivals(self, schema: Schema) -> DataFrame:
        return read_parquet_stream(self.warehouse.spark, self.args.path, schema)

    def _run(self, job: StreamJob) -> None:
        job.start(self.args.every, self.args.state_partitions).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgercast", description="From raw bank ledgers to monitored forecasts."
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        help="the folder that holds all stored tables and models",
    )
    parser.add_argument(
        "--settings", type=Path, help="a TOML file that overrides the default settings"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {}
    for name, command in vars(Commands).items():
        if not name.startswith("_"):
            commands[name] = subparsers.add_parser(
                name.replace("_", "-"), help=command.__doc__
            )
            commands[name].set_defaults(command=command)

    refresh = commands["refresh"]
    refresh.add_argument("--raw", help="the folder of CSV exports")
    refresh.add_argument(
        "--single-line",
        action="store_true",
        help="no field holds a line break: split the files",
    )
    refresh.add_argument("--stage", choices=STAGES, help="run only this stage")
    refresh.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    refresh.add_argument(
        "--restart", action="store_true", help="start over instead of resuming"
    )
    refresh.add_argument(
        "--end-date",
        type=date.fromisoformat,
        help="load the serving store up to this day only",
    )
    commands["tune"].add_argument(
        "--trials", type=int, help="the most trials per model"
    )
    commands["monitor"].add_argument(
        "--retrain", action="store_true", help="take up a training request at once"
    )
    for name in ("monitor", "decide"):
        commands[name].add_argument(
            "--dry-run", action="store_true", help="record and request nothing"
        )
    for name in ("merge", "answer"):
        commands[name].add_argument("path", help="a Parquet file or folder")
    for name in (
        "stream_ledger",
        "stream_answers",
        "stream_metrics",
        "stream_instances",
    ):
        commands[name].add_argument(
            "path", help="the folder in which Parquet files arrive"
        )
        commands[name].add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
        commands[name].add_argument(
            "--state-partitions", type=int, help="fixed for good at the first start"
        )
    for name in ("show", "compact"):
        commands[name].add_argument("layer")
        commands[name].add_argument("name")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgercast").setLevel(logging.INFO)
    try:
        settings = (
            Settings.from_toml(args.settings.read_text(encoding="utf-8"))
            if args.settings
            else DEFAULT_SETTINGS
        )
        result = args.command(
            Commands(Warehouse(get_session(), args.warehouse), settings, args)
        )
    except LedgercastError as error:
        logger.error("%s", error)
        return 1
    if result is not None:
        result.show(50, truncate=False)
    return 0
