"""Reference SQL for the jobs whose result SQL can state.

Each ``<name>.sql`` file lies beside the module that implements job
``name``.  The text is plain SQL over the input tables registered as views
under their own names, written for DuckDB; the test suite runs it and
compares the rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources

#: Packages that hold reference SQL files.
_PACKAGES = ("retail_panel.operators", "retail_panel.plans", "retail_panel.sources",
             "retail_panel.streaming")


def available() -> dict[str, str]:
    """Every reference SQL text by job name."""
    found: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return found


def sql_for(name: str) -> str:
    """The reference SQL of job ``name``."""
    try:
        return available()[name]
    except KeyError:
        raise KeyError(f"no reference SQL for {name!r}") from None
