"""DuckDB reference SQL that defines the expected results of the Parquet folder queries.

The statements prioritize readability over scalability, using cross joins and unpartitioned windows freely. They serve
as an independent check on the Spark plans and are not run by any job.
"""

from __future__ import annotations

from pathlib import Path

SHARED_CTES_PATH = Path(__file__).with_name("expected_terms.sql")


def with_shared_ctes(select_sql: str) -> str:
    """Combine a ``SELECT`` with the shared CTEs to form a standalone statement over the source tables."""
    return f"{SHARED_CTES_PATH.read_text('utf-8')}SELECT * FROM (\n{select_sql}\n)"


def load_expected_statements(root: Path = Path(__file__).parent) -> dict[str, str]:
    """Load each ``expected/<query>.sql`` under ``root`` as a standalone statement, keyed by query name."""
    return {
        path.stem: with_shared_ctes(path.read_text("utf-8"))
        for path in sorted(root.glob("*/expected/*.sql"))
    }
