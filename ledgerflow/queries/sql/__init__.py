"""Independent DuckDB SQL reference implementations that the tests compare the queries against.

`<name>.sql` defines the query of that name over the tables in a data directory. For brevity it may use

* the named subqueries (CTEs) in `terms/`;
* the macros in `terms/macros.sql`, called with a column name or no argument;
* `{source_fields}` and `{typed_fields}` for those column lists, and
  `{source_fields:f(@) AS @}` for an expression repeated with each column in place of `@`.
"""

from __future__ import annotations

import re
from pathlib import Path

from ledgerflow.expenses import SOURCE_FIELDS, TYPED_NAMES

_FOLDER = Path(__file__).parent
_COLUMN_LISTS = {"source_fields": SOURCE_FIELDS, "typed_fields": TYPED_NAMES}
_COLUMN_LIST_PATTERN = re.compile(r"\{(source_fields|typed_fields)(?::([^}]*))?\}")
_MACRO_PATTERN = re.compile(r"CREATE MACRO (\w+)\(x?\) AS\s+(.*?);\n", re.DOTALL)


def names() -> list[str]:
    return sorted(path.stem for path in _FOLDER.glob("*.sql"))


def build_statement(name: str) -> str:
    """Return the SQL for a query as one self-contained statement."""
    return expand_template((_FOLDER / f"{name}.sql").read_text())


def expand_template(template: str) -> str:
    """Expand the CTEs, macros and column lists referenced by `template`."""
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in _resolve_dependencies(template, {}).items()
    )
    sql = f"WITH {ctes}\nSELECT * FROM (\n{template})" if ctes else template
    sql = _COLUMN_LIST_PATTERN.sub(_expand_column_list, sql)
    # Macros only reference earlier macros, so a single pass in reverse order expands them all.
    for macro, definition in reversed(
        _MACRO_PATTERN.findall((_FOLDER / "terms" / "macros.sql").read_text())
    ):
        call_pattern = re.compile(rf"\b{macro}\((\w*)\)")
        sql = call_pattern.sub(
            lambda call: "(" + re.sub(r"\bx\b", call[1], definition) + ")", sql
        )
    return sql


def _expand_column_list(each: re.Match) -> str:
    return ", ".join(
        (each[2] or "@").replace("@", column) for column in _COLUMN_LISTS[each[1]]
    )


def _resolve_dependencies(sql: str, resolved: dict[str, str]) -> dict[str, str]:
    """Return the CTEs that `sql` transitively depends on, in topological order."""
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
        path = _FOLDER / "terms" / f"{name}.sql"
        if name not in resolved and path.exists():
            definition = path.read_text()
            _resolve_dependencies(definition, resolved)[name] = definition
    return resolved
