"""Reference queries in DuckDB SQL for validating job output.

Each file holds one query over the feed's tables and may use the relations in ``_common.sql``.
There are no queries for approximate results, timings or results that SQL cannot express.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_expected_sql(query_name: str) -> str:
    """Load the query in ``<query_name>.sql`` and prepend the common relations."""
    common_sql = (_SQL_DIR / "_common.sql").read_text(encoding="utf-8")
    query = (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    return f"{common_sql}SELECT * FROM (\n{query})"
