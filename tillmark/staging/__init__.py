"""Staging models: one row per raw row, with typed columns, standardized names and derived flags."""
