"""Reference SQL definitions of the queries (DuckDB dialect), over views named after the source tables.

The definitions favour readability over performance and share no code with the Spark plans. They serve as documentation
and produce the expected results for the tests. A file can reference other definitions as tables by declaring them on a
``-- uses: first, second`` line.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definition(name: str, *extra_roots: Path) -> str:
    """Load ``<name>.sql`` from this package or ``extra_roots`` as one statement, with its dependencies as CTEs."""
    files = {
        file.stem: file
        for root in (Path(__file__).parent, *extra_roots)
        for file in root.rglob("*.sql")
    }
    queries, deps, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        queries[current] = files[current].read_text(encoding="utf-8")
        deps[current] = [
            dep
            for line in _USES_PATTERN.findall(queries[current])
            for dep in line.split(", ")
        ]
        pending += [dep for dep in deps[current] if dep not in queries]
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{queries[cte]})"
        for cte in TopologicalSorter(deps).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
