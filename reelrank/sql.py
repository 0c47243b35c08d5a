"""DuckDB reference queries that the tests use to validate job outputs.

The queries live in the ``sql`` directories next to the jobs and favour clarity over speed. A query
can select from the dependencies listed on its ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def has_equivalent_sql(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _load_statements()


def equivalent_sql(name: str) -> str:
    """Build a self-contained query over views named after the input tables."""
    ctes = (
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return "WITH RECURSIVE " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = _USES_PATTERN.search(_load_statements()[name])
    direct_deps = uses_match[1].split(", ") if uses_match else []
    all_deps = [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ]
    return [*dict.fromkeys(all_deps), name]


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
