"""End-to-end tests for the CLI commands, from settings file to warehouse."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import cli
from tallyhouse.billing.facts import DIMENSIONS
from tallyhouse.payroll.dimensions import USER
from tallyhouse.plans.streams import STREAMS, create_stream_job
from tallyhouse.sources.raw import SCHEMAS
from tallyhouse.streaming.ledger import explode_current_lines
from tests.ledger.answers import report

EXAMPLE_SETTINGS = (Path(__file__).parents[1] / "settings.example.toml").read_text()


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_each_stream_job_has_unique_target(warehouse, tmp_path):
    input_dirs = dict.fromkeys(SCHEMAS, str(tmp_path))
    targets = {
        create_stream_job(warehouse, name, input_dirs).target.name for name in STREAMS
    }
    assert len(targets) == len(STREAMS)
