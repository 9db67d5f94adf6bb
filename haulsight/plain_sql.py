"""Reference implementations of the jobs in plain DuckDB SQL.

Each query is named after its job and lives in the adjacent `sql` directory. Queries favour clarity
over scalability, and the tests compare job output against them. A query's first line may list,
after `-- uses:`, other queries that it reads as tables; `${name}` inlines another query's text.
"""

from pathlib import Path
from string import Template

USES_DIRECTIVE = "-- uses:"
PACKAGE = Path(__file__).parent


def list_sql_jobs() -> list[str]:
    """List the jobs that have a reference query, excluding the shared SQL in `sql/shared`."""
    return sorted(path.stem for path in PACKAGE.glob("*/sql/*.sql"))


def plain_sql(job_name: str) -> str:
    """Build a job's self-contained reference query, with its dependencies as CTEs."""
    templates = {
        path.stem: path.read_text("utf-8") for path in PACKAGE.glob("*/sql/**/*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        first_line = templates[cte_name].partition("\n")[0]
        if first_line.startswith(USES_DIRECTIVE):
            for dependency in first_line.removeprefix(USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, Template(templates[cte_name]).substitute(templates))

    add_cte(job_name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {job_name}"
