"""Forecast evaluation against actuals and naive baselines."""
