"""The command line runs the ETL and publishes the result."""

from __future__ import annotations

import os

from airshed.__main__ import main
from airshed.sources.store import read_daily
from tests.fixtures import EXPECTED_DAILY, write_raw_folder


def test_etl_and_publish_from_the_command_line(spark, scratch, capsys):
    raw = write_raw_folder(os.path.join(scratch, "raw"))
    out = os.path.join(scratch, "daily")
    assert main(["etl", "--input", raw, "--output", out]) == 0
    assert "5 rows" in capsys.readouterr().out
    target = os.path.join(scratch, "published")
    assert main(["publish", "--table", out, "--target", target]) == 0
    assert main(["publish", "--table", out, "--target", target]) == 0
    assert read_daily(spark, target).count() == len(EXPECTED_DAILY)
