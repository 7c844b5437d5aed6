"""DuckDB reference queries that tests use to verify the job outputs expressible in SQL."""

from importlib import resources

_SQL_DIR = resources.files("skyledger.llm") / "sql"

DUPLICATE_GROUPS_SQL = (_SQL_DIR / "duplicate_groups.sql").read_text()
ARCHIVED_PAGES_SQL = (_SQL_DIR / "archived_pages.sql").read_text()
