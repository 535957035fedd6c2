"""Registry of the reference SQL statements, by job name."""

from __future__ import annotations


def oracle_queries() -> dict[str, str]:
    from starlens.operators import records_sql as r
    from starlens.plans import star_sql as s

    out = {}
    for module in (s, r):
        for name, value in vars(module).items():
            if name.endswith("_SQL") and name != "STAR_SQL" and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out
