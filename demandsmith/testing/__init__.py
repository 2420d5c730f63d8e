"""Helpers for checking queries against reference SQL run by DuckDB."""
