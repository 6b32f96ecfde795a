"""Idempotent batch jobs that read from ``MarketTables`` and write to a ``Warehouse``."""
