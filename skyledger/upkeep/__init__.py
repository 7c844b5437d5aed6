"""Maintenance operations on an existing warehouse: publishing, archiving and load rollback."""
