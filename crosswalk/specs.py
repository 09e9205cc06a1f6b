"""Reference SQL for the jobs' results, written for DuckDB and the default settings.

Each package has one ``sql/<name>.sql`` file per result. The queries favour readability over performance and are
independent of the Spark code, which is tested against them. A query references source tables by name, and
declares dependencies on other queries with a ``-- uses: a, b`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def list_spec_files() -> dict[str, Path]:
    """Return the SQL file paths, keyed by result name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_spec_sql(name: str) -> str:
    """Build a self-contained query for a result, with its dependencies as common table expressions."""
    paths = list_spec_files()
    sql_by_name: dict[str, str] = {}

    def load_spec(spec_name: str) -> None:
        if spec_name not in sql_by_name:
            sql = paths[spec_name].read_text(encoding="utf-8")
            for line in USES_PATTERN.findall(sql):
                for dependency in line.split(","):
                    load_spec(dependency.strip())
            sql_by_name[spec_name] = sql

    load_spec(name)
    ctes = ",\n".join(
        f"{spec_name} AS (\n{sql})" for spec_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
