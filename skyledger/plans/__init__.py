"""Warehouse orchestration: load planning, task ordering and recovery."""
