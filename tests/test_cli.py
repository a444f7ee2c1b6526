"""The command line runs the build and the explorer."""

from __future__ import annotations

import os

from valuepanel.__main__ import main


def test_build_command_writes_panel(spark, data_dir, out_dir):
    out = os.path.join(out_dir, "panel")
    df = main(["build", "--root", str(data_dir / "sf0.001"), "--out", out, "--show", "0"], spark=spark)
    assert df.count() == spark.read.parquet(out).count() > 0


def test_leaderboard_command_by_country(spark, data_dir):
    df = main(["leaderboard", "--root", str(data_dir / "sf0.01"), "--level", "countries", "--nco", "4",
               "--show", "0"], spark=spark)
    assert df.columns == ["name", "liva", "nco", "tb"]
    assert {r.tb for r in df.collect()} <= {"Top", "Bottom"}


def test_leaderboard_of_a_panel_built_with_own_exclusions(spark, data_dir, out_dir):
    out, root = os.path.join(out_dir, "panel"), str(data_dir / "sf0.01")
    panel = main(["build", "--root", root, "--out", out, "--show", "0", "--exclude-companies", "--exclude-countries", "USA",
                  "--floor", "0.5"], spark=spark)
    assert panel.where("loc = 'USA'").count() == 0 < panel.count()
    board = main(["leaderboard", "--root", root, "--panel", out, "--level", "countries", "--show", "0"], spark=spark)
    assert 0 < board.count() and "United States" not in {r.name for r in board.collect()}


def test_stage_command_takes_dates(spark, data_dir, out_dir):
    df = main(["stage", "--root", str(data_dir / "sf0.01"), "--out", os.path.join(out_dir, "staged"), "--show", "0",
               "--start", "2010-01-01", "--end", "2010-12-31"], spark=spark)
    assert {r[0] for r in df.selectExpr("year(datadate)").distinct().collect()} == {2010}
