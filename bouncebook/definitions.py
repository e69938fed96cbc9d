"""Reference SQL definitions of job outputs, in the DuckDB dialect.

Each package stores its definitions in its ``sql`` directory. They favour clarity over scalability,
and the tests validate the Spark implementations against them. A definition reads the raw tables by
name and declares its dependencies on other definitions in a ``-- uses: a, b`` line.
All definitions assume the default settings.
"""

from functools import cache
from importlib.resources import files

_USES_PREFIX = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = [package / "sql" for package in files("bouncebook").iterdir()]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    dependencies = []
    for line in _load_sql_files()[name].splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in line.removeprefix(_USES_PREFIX).replace(",", " ").split():
                dependencies += [*_resolve_dependencies(dependency), dependency]
    return list(dict.fromkeys(dependencies))


def list_definition_names() -> list[str]:
    """Return the sorted names of all definitions."""
    return sorted(_load_sql_files())


def build_definition_sql(name: str) -> str:
    """Build a self-contained query over the raw tables, with dependencies inlined as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in (*_resolve_dependencies(name), name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
