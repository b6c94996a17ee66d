"""Load the reference SQL that the tests compare report results against.

A report `name` may have a `name.sql` file next to its module. The SQL targets DuckDB, with the
input tables as views, and favours readability over performance. It can use the CTEs defined in
`shared_relations.sql`. The placeholder `{other}` expands to another report's query, and
`{other of rows}` to the same query reading from the relation `rows` instead of `observations`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

SHARED_RELATIONS_PATH = Path(__file__).with_name("shared_relations.sql")
REPORT_REFERENCE_PATTERN = re.compile(r"\{([a-z_]+)(?: of (\w+))?\}")


def load_report_sql(report: Callable) -> str | None:
    """Return a report's fully expanded reference SQL, or None if it has no SQL file."""
    sql_path = Path(inspect.getfile(report)).with_name(f"{report.__name__}.sql")
    return _expand_sql_file(sql_path) if sql_path.exists() else None


def _expand_sql_file(sql_path: Path) -> str:
    def expand_reference(match: re.Match) -> str:
        report_name, source_relation = match.groups(default="observations")
        sql = _expand_sql_file(
            next(SHARED_RELATIONS_PATH.parent.rglob(f"{report_name}.sql"))
        )
        return f"({sql.replace('FROM observations', f'FROM {source_relation}')})"

    return REPORT_REFERENCE_PATTERN.sub(
        expand_reference, prepend_shared_relations(sql_path.read_text(encoding="utf-8"))
    )


def prepend_shared_relations(query: str) -> str:
    """Prepend the shared CTEs that a query depends on, directly or transitively."""
    required_ctes: list[str] = []
    for cte in reversed(
        SHARED_RELATIONS_PATH.read_text(encoding="utf-8").strip().split("\n\n")
    ):
        name_match = re.search(r"^(\w+) AS \(", cte, re.MULTILINE)
        if name_match and re.search(
            rf"\b(FROM|JOIN) {name_match[1]}\b", " ".join([query, *required_ctes])
        ):
            required_ctes.insert(0, cte)
    if not required_ctes:
        return query
    return "WITH\n" + ",\n".join(required_ctes) + f"\nSELECT * FROM (\n{query})"
