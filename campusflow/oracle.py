"""SQL (DuckDB dialect) stating what the recruitment queries return.

Each query's SQL is the shared WITH list in plans/sql/recruitment_star.sql
followed by the query's own SELECT in plans/sql/<query>.sql, over the source
tables registered as views under their names. The test suite runs them in
DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
PRELUDE = "recruitment_star.sql"

# Tables the result SQL reads.
SOURCE_TABLES = ("students", "colleges", "companies", "offers", "landed_lines", "file_manifest")


def oracle_queries() -> dict[str, str]:
    prelude = (SQL_DIR / PRELUDE).read_text()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name == PRELUDE:
            continue
        out[path.stem] = prelude + "\n" + path.read_text()
    return out
