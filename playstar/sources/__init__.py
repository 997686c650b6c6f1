"""Readers of delivered tables and raw JSON records."""
