"""Reference SQL for DuckDB, used by the tests to check the Spark jobs independently.

Each statement reads the input tables as views named after them
(``ais_pings``, ``ports``, ``weather_responses``, ``load_log``,
``ais_csv_lines``) and states what the job of the same name returns.
"""

from __future__ import annotations

from keelson.operators import reference_sql as ops
from keelson.plans import reference_sql as plans


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL for every job that has a reference statement."""
    out = {}
    for module in (ops, plans):
        for name in dir(module):
            value = getattr(module, name)
            if name.isupper() and isinstance(value, str) and not name.startswith("_") and not name.endswith("_CTE"):
                out[name.lower()] = value
    return out
