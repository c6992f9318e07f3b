"""All reference SQL statements by output name (DuckDB dialect)."""

from __future__ import annotations

from stakelens.plans import history_sql, miners_sql, reports_sql, validators_sql


def all_reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in (validators_sql, history_sql, miners_sql, reports_sql):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                out[name[:-4].lower()] = getattr(module, name)
    return out
