"""SQL statements that state what a query returns, for checking it on DuckDB.

Each ``sql/<query>.sql`` file, in the package that holds the query's code, is
one statement over the input tables registered as views under their own
names.  The statements restate the queries' rules without Spark, so they serve
as an independent check.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("epiclime.plans", "epiclime.streaming")


def statement(name: str) -> str:
    """The SQL text of ``sql/<name>.sql`` in whichever package holds it."""
    for package in PACKAGES:
        path = resources.files(package).joinpath("sql", f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise FileNotFoundError(f"no SQL statement named {name}")


def available() -> list[str]:
    """Names of all stored statements."""
    names = []
    for package in PACKAGES:
        folder = resources.files(package).joinpath("sql")
        if folder.is_dir():
            names += [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(names)
