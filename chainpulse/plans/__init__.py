"""Complete jobs over a folder of tables.

Each job is a function of ``(spark, root)`` returning a DataFrame, grouped by
domain: ``chain`` (transactions and blocks), ``hourly`` (the hourly risk
dataset and its models), ``market`` (ticks, feeds and snapshots) and ``daily``
(the daily price fusion, model and dashboards).

Where SQL can state a job's result, a ``NAME.sql`` file beside the job holds
it; it reads the tables as views under their own names and serves as an
independent check of the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Every ``NAME.sql`` of the plan folders, keyed by NAME."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*/*.sql"))}
