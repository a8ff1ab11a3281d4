"""Shared fixtures: one local Spark session and DuckDB views over the same Parquet tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from vinrecon.session import build_session

TABLES = (
    "survey_feed", "backlog", "deliveries", "resend_requests", "vehicles", "customers", "corporate_sales",
    "corporate_contacts", "excluded_vins", "cities", "vehicle_models", "fleet_policies", "showrooms",
    "delivery_arrivals",
)


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("vinrecon-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir") and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vinrecon-test-"))
    yield session
    session.stop()


def duck_views(tables_dir: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def rows_of(pdf, columns):
    """Rows as sorted tuples of text, nulls as None, so two engines compare exactly."""
    out = []
    for rec in pdf[list(columns)].itertuples(index=False):
        out.append(tuple(None if _is_null(v) else _text(v) for v in rec))
    return sorted(out, key=lambda r: tuple((0, "") if v is None else (1, v) for v in r))


def _is_null(v) -> bool:
    try:
        import pandas as pd

        return v is None or (not isinstance(v, (list, tuple)) and pd.isna(v))
    except (TypeError, ValueError):
        return False


def _text(v) -> str:
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else repr(round(v, 9))
    if hasattr(v, "isoformat"):
        # DuckDB hands dates to pandas as midnight timestamps; compare both as the same text.
        text = v.isoformat()
        return text[: -len("T00:00:00")] if text.endswith("T00:00:00") else text
    return str(v)
