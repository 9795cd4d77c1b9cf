"""Reference DuckDB SQL for validating the exact queries on small datasets.

Each ``sql/<name>.sql`` beside the code defines one query over views named after the input tables.
A ``-- uses: a, b`` line includes other definitions as CTEs. A file that contains ``$``
placeholders is an expression macro, which other definitions call as ``name(column, ...)``.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_COMMENT_PATTERN = re.compile(r"^--.*\n", re.MULTILINE)


class SqlDefinitions:
    """SQL definitions loaded from this package and any additional directories."""

    def __init__(self, *folders: Path):
        sql_by_name = {
            path.stem: path.read_text(encoding="utf-8")
            for folder in (Path(__file__).parent, *folders)
            for path in folder.glob("*/sql/*.sql")
        }
        self._expressions = {
            name: sql for name, sql in sql_by_name.items() if "$1" in sql
        }
        self._queries = {
            name: sql for name, sql in sql_by_name.items() if "$1" not in sql
        }

    def __contains__(self, name: str) -> bool:
        return name in self._queries

    def statement(self, name: str) -> str:
        """Build a self-contained SELECT statement for a definition."""
        ctes = ",\n".join(
            f"{cte} AS (\n{self._body(cte)})" for cte in self._parts(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _parts(self, name: str) -> list[str]:
        """Return the transitive dependencies in topological order, followed by ``name``."""
        deps = [
            dep
            for line in _USES_PATTERN.findall(self._queries[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys([*(cte for dep in deps for cte in self._parts(dep)), name])
        )

    def _body(self, name: str) -> str:
        macro_pattern = re.compile(rf"\b({'|'.join(self._expressions)})\(([\w., ]+)\)")
        return macro_pattern.sub(
            self._expand, _COMMENT_PATTERN.sub("", self._queries[name])
        )

    def _expand(self, macro_call: re.Match) -> str:
        expression = _COMMENT_PATTERN.sub("", self._expressions[macro_call[1]]).strip()
        for position, column in enumerate(macro_call[2].split(", "), start=1):
            expression = expression.replace(f"${position}", column)
        return f"({expression})"
