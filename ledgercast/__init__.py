"""Ledgercast: Spark pipelines that turn raw bank ledgers into monitored forecasts of next month's outflow."""

__version__ = "0.1.0"
