"""Named batch jobs.

Every job is a function of ``(spark, root, ...)``: ``root`` is a folder holding the
input tables as ``<name>.parquet`` (``road_messages``, ``wire_readings``,
``window_log``). Jobs that write reports or tables take an output path and,
without one, write under the session's shared checkpoint folder; they return the
written result read back.

Some jobs have a DuckDB statement of what they return, kept beside them as
``<job>.sql``; :func:`duckdb_statement` loads one. The statements read views named
after the tables.
"""

from __future__ import annotations

from importlib import resources


def duckdb_statement(name: str) -> str:
    """The DuckDB statement of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def duckdb_statement_names() -> list[str]:
    """Names of the jobs that have a DuckDB statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
