"""Compare a Spark result with its SQL twin run in DuckDB over the same extracts."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["patient", "observation", "drug_issue", "hospital_diagnosis", "deaths", "linkage", "practice",
          "product_lookup", "substance_class", "common_dose", "codelist", "area", "ethnicity_qrisk2"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of_spark(df, columns, digits=6):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in df.collect()), key=_key)


def rows_of_sql(con, sql, columns, digits=6):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i], digits) for i in idx) for r in rel.fetchall()), key=_key)


def compare(df, con, sql, digits=6):
    """Return (n_spark, n_sql, first differences) for the Spark columns."""
    columns = df.columns
    a = rows_of_spark(df, columns, digits)
    b = rows_of_sql(con, sql, columns, digits)
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:5]
    only_sql = [r for r in b if r not in sa][:5]
    return len(a), len(b), only_spark, only_sql
