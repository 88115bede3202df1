"""Monitoring for the forecast service, based on its request log and instance probes."""
