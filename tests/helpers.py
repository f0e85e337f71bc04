"""Comparing Spark rows with rows from another engine, as unordered multisets."""

from __future__ import annotations

import datetime
import decimal


def norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def as_multiset(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in row) for row in rows), key=_key)


def assert_same_rows(got, expected) -> None:
    got_rows, exp_rows = as_multiset(got), as_multiset(expected)
    missing = [r for r in exp_rows if r not in got_rows][:5]
    extra = [r for r in got_rows if r not in exp_rows][:5]
    assert got_rows == exp_rows, f"missing={missing} extra={extra}"
