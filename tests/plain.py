"""Concentration measures on plain lists, to compare results with."""

import datetime as dt

import pandas as pd


def gini(values):
    x = sorted(values)
    y = [value - min(x[0], 0) + 1e-7 for value in x]
    return sum((2 * i - len(y) - 1) * value for i, value in enumerate(y, 1)) / (len(y) * sum(y))


def nakamoto(values, share=0.33):
    total, held = sum(values), 0.0
    for count, value in enumerate(sorted(values, reverse=True), 1):
        held += value
        if held >= share * total - 1e-9 * total:
            return count


def table(tables_dir, name):
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


def rows_by(df, *keys):
    """Collected rows as dictionaries by their key columns."""
    rows = [row.asDict() for row in df.collect()]
    found = {tuple(row[key] for key in keys): row for row in rows}
    assert len(found) == len(rows)
    return found


def utc(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
