"""Reference SQL kept beside the jobs: what each job returns, stated in plain SQL.

Each ``<job name>.sql`` file in ``relata.plans`` or ``relata.streaming`` is a
self-contained query over the input tables, registered as views named after
them (``maestra``, ``compras``, ...). It states the job's result for testing;
the jobs themselves never run it.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("relata.plans", "relata.streaming")


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None when the job has none."""
    for package in PACKAGES:
        path = resources.files(package) / f"{name}.sql"
        if path.is_file():
            return path.read_text(encoding="utf-8")
    return None


def all_reference_sql() -> dict[str, str]:
    """Every job's reference SQL by job name."""
    found = {}
    for package in PACKAGES:
        for path in resources.files(package).iterdir():
            if path.name.endswith(".sql"):
                found[path.name[:-4]] = path.read_text(encoding="utf-8")
    return dict(sorted(found.items()))
