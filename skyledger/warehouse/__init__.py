"""Warehouse tables, the models that populate them, and helpers for reading them."""
