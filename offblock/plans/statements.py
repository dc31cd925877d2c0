"""Load the reference SQL statements used to cross-check the predefined queries with DuckDB.

A statement reads the input tables as views of the same name. If its first line is
``-- uses: a, b``, it can also read the results of ``a.sql`` and ``b.sql`` under those names.
"""

from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def get_statement_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def statement(name: str) -> str:
    """Build a self-contained SELECT for the named statement, with its dependencies as common table expressions."""
    files = get_statement_files()
    ctes: dict[str, str] = {}

    def collect_ctes(statement_name: str) -> None:
        sql = files[statement_name].read_text(encoding="utf-8")
        header = sql.partition("\n")[0]
        if header.startswith(_DEPENDENCY_PREFIX):
            for dependency in header.removeprefix(_DEPENDENCY_PREFIX).split(","):
                collect_ctes(dependency.strip())
        ctes.setdefault(statement_name, sql)

    collect_ctes(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
