"""Shared fixtures: one local Spark session, the test-table folders, DuckDB views."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from opsdeck.session import get_session


def _data_dir() -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return base


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Tests set their own shared folder; a cluster names it in its configuration.
    ckpt = tmp_path_factory.mktemp("checkpoints")
    s = get_session("local[4]", 8, app="opsdeck-tests",
                    extra={"spark.checkpoint.dir": str(ckpt), "spark.sql.warehouse.dir": str(ckpt / "wh")})
    s.sparkContext.setLogLevel("ERROR")
    yield s
