"""DuckDB SQL that states the expected result of a job, kept beside each job's code.

Each ``<job>.sql`` file next to the module that builds the job holds SQL over the tables
``discarded_items``, ``landing_files`` and ``published_items``; the tests run it
in DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("shelflife.operators", "shelflife.streaming")


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file shipped beside the operators."""
    out: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
