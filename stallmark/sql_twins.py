"""DuckDB reference queries that define the expected results of the Spark jobs.

Each package stores them in its `sql` directory, one query per file, and the tests compare the Spark output against
them. A reference query can select from the archived tables, and from any other reference query by its file name.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

PACKAGE = Path(__file__).parent


def load(*roots: Path) -> dict[str, str]:
    """Load each reference query under `roots` as a single statement, with its dependencies inlined as CTEs."""
    queries = {
        path.stem: path.read_text().strip()
        for root in roots or [PACKAGE]
        for path in root.glob("*/sql/*.sql")
    }
    deps = {
        name: set(re.findall(r"(?:FROM|JOIN) (\w+)", query)) & queries.keys()
        for name, query in queries.items()
    }
    topological_order = list(TopologicalSorter(deps).static_order())
    statements = {}
    for name in topological_order:
        deps[name] = deps[name].union(*(deps[dep] for dep in deps[name]))
        ctes = ",\n".join(
            f"{dep} AS (\n{queries[dep]}\n)"
            for dep in topological_order
            if dep in deps[name]
        )
        statements[name] = (
            f"WITH {ctes}\nSELECT * FROM (\n{queries[name]}\n)"
            if ctes
            else queries[name]
        )
    return statements
