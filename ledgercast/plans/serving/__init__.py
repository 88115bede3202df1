"""Batch serving of forecast service requests: forecasts, account histories and the account catalog."""
