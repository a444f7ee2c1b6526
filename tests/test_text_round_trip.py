"""Staged feeds and the panel written as headed text read back unchanged."""

from __future__ import annotations

import glob
import os

from compare import normalized
from valuepanel.plans.build import write_panel
from valuepanel.plans.stage import stage_inputs, write_staged
from valuepanel.sources.tables import Tables
from valuepanel.sources.text import read_fx, read_lookup, read_panel, read_securities


def test_staged_feeds_round_trip_as_text(spark, data_dir, out_dir):
    t = Tables(spark, str(data_dir / "odd"))
    staged = stage_inputs(t.na_security, t.global_security, t.na_company, t.global_company, t.fx_daily)
    paths = write_staged(staged, out_dir, fmt="csv")
    back_na = read_securities(spark, paths["na_security"], "na")
    back_gl = read_securities(spark, paths["global_security"], "global")
    assert normalized(back_na.collect()) == normalized(staged.na.collect())
    assert normalized(back_gl.collect()) == normalized(staged.glob.collect())
    fx = read_fx(spark, paths["fx"])
    assert fx.count() == t.fx_daily.count()


def test_panel_export_is_ordered_headed_text(spark, data_dir, out_dir):
    panel = Tables(spark, str(data_dir / "odd")).published_panel
    path = os.path.join(out_dir, "panel")
    write_panel(panel, path, fmt="csv")
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    assert parts
    keys, lines = [], 0
    for p in parts:
        with open(p, encoding="utf-8") as fh:
            header = fh.readline().strip()
            assert header == "gvkey,year,conm,loc,gsubind,liva,ler,mcbeg,mcend,nmo"
            for line in fh:
                lines += 1
                gvkey, year = line.split(",")[:2]
                keys.append((gvkey, int(year)))
    assert keys == sorted(keys) and lines == panel.count()
    assert any(",NA," in open(p, encoding="utf-8").read() for p in parts)
    back = read_panel(spark, path)
    assert normalized(back.collect()) == normalized(panel.collect())


def test_lookup_text_with_bom_and_quoted_commas(spark, out_dir):
    # Labels made up for the test.
    path = os.path.join(out_dir, "countries.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('﻿loc,country\nKOR,"Republic, of Test"\nUSA,Testland\nXX,NA\n')
    rows = {r.loc: r.country for r in read_lookup(spark, path, "countries").collect()}
    assert rows == {"KOR": "Republic, of Test", "USA": "Testland", "XX": None}
    sectors = os.path.join(out_dir, "sectors.csv")
    with open(sectors, "w", encoding="utf-8") as fh:
        fh.write('﻿gics4d,sector\n2020,"Commercial  & Professional Services"\n')
    row = read_lookup(spark, sectors, "sectors").collect()[0]
    assert (row.gics4d, row.sector) == (2020, "Commercial  & Professional Services")


def test_a_large_file_without_line_breaks_in_text_is_split(spark, out_dir):
    path = os.path.join(out_dir, "countries.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("loc,country\n" + "".join(f"C{i},Country {i}\n" for i in range(5000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        whole, split = read_lookup(spark, path, "countries"), read_lookup(spark, path, "countries", multiline=False)
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert sorted(whole.collect()) == sorted(split.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
