"""Tests for ledgercast."""
