"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from tests.conftest import TABLE_NAMES


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except Exception:
            return v
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def spark_rows(df, cols=None) -> list[tuple]:
    cols = cols or df.columns
    result = []
    for r in df.select(*cols).collect():
        result.append(tuple(_norm(r[c]) for c in cols))
    return result


def _key(row):
    import datetime as dt

    def part(v):
        if isinstance(v, dt.datetime):
            return (False, "time", v)
        if isinstance(v, dt.date):
            return (False, "time", dt.datetime.combine(v, dt.time()))
        if isinstance(v, float):
            return (False, "num", round(v, 6))
        if isinstance(v, int) and not isinstance(v, bool):
            return (False, "num", float(v))
        return (v is None, str(type(v)), v if v is not None else 0)

    return tuple(part(v) for v in row)


def _close(a, b) -> bool:
    import datetime as dt

    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.datetime) != isinstance(b, dt.datetime) and isinstance(a, dt.date) and isinstance(b, dt.date):
        a = a.date() if isinstance(a, dt.datetime) else a
        b = b.date() if isinstance(b, dt.datetime) else b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_multiset(left: list[tuple], right: list[tuple]) -> None:
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    ls = sorted(left, key=_key)
    rs = sorted(right, key=_key)
    for a, b in zip(ls, rs):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"


def assert_matches_sql(df, root: str, sql: str) -> None:
    cols = df.columns
    expected = rows_of(duck(root, sql), cols)
    assert_same_multiset(spark_rows(df, cols), expected)


def dimension_conflicts(root: str) -> bool:
    """Whether the folder's symbol dimension has two different rows for one symbol."""
    sql = "select count(*) from (select symbol from (select distinct * from symbol_dim where symbol is not null) group by symbol having count(*) > 1)"
    return bool(duck(root, sql).iloc[0, 0])
