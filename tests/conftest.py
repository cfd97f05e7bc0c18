"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from eventide.session import build_session

TABLES = ["click_events", "click_lines", "sensor_lines", "login_events", "app_payments",
          "provider_payments", "purchase_orders", "user_actions", "action_rules", "text_lines",
          "keyed_signals"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    extra = {}
    if not os.environ.get("SPARK_CHECKPOINT_PRESET"):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="eventide-test-")
    session = build_session("local[4]", shuffle_partitions=8, app_name="eventide-tests",
                            extra=extra)
    yield session


@pytest.fixture(scope="session")
def duck():
    duckdb = pytest.importorskip("duckdb")
    return duckdb


def duck_views(duckdb, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
