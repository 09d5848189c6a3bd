"""The writing jobs: import, quarantine, append after a stop, merge, report."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from mise.schema import ACTION_SCHEMA
from mise.sources.export_files import parse_action_lines
from tests.helpers import assert_same_rows, spark_rows

# Export lines made up for the test, with the dirt real exports carry.
LINES_A = ["videoID,startTime,endTime,action,ingredient", "v1,0,10,add,salt", "", "v1, 5 ,15.7,stir",
           'v1,20,30,add,"salt, sea"', "v2,abc,30,add,", "v2,.5,+40,add,water,extra", ",1,2,add,x"]
LINES_B = ["v1,100,200,add,pepper", "v3,0,5,mix,egg"]


def _write_files(root: str, files: dict[str, list[str]]) -> None:
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as handle:
            handle.write("\n".join(lines))


def _lines_df(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _files_df(spark, arrivals: dict[str, str]):
    rows = [(name, dt.datetime.fromisoformat(at), dt.datetime.fromisoformat(at))
            for name, at in arrivals.items()]
    return spark.createDataFrame(rows, "file_name string, exported_at timestamp, arrived_at timestamp")


REPORT_ROWS = [("a", 0, 8, "add", "salt"), ("a", 10, 18, "add", "salt"), ("a", 20, 28, "add", "salt"),
               ("b", 0, 8, "add", "salt"), ("b", 10, 18, "add", "water"), ("c", 0, 8, "add", "water"),
               ("c", 10, 18, "add", "cup"), ("d", 0, 8, "add", "water"), ("d", 10, 18, "add", None),
               ("e", 0, 8, "mix", "salt"), ("f", 0, 8, "add", "Salt"), ("f", 10, 18, "Add", "salt"),
               ("g", 0, 8, "add", "baker's yeast")]


def _stops(spark):
    return spark.createDataFrame([("cup",), ("pinch",), ("stuff",)], "ingredient string")


def test_stop_list_from_csv(spark):
    from mise.operators.ingredients import ingredient_stats
    from mise.sources.tables import read_stop_list_csv
    root = tempfile.mkdtemp(prefix="mise-stops-")
    with open(root + "/stops.csv", "w", encoding="utf-8") as handle:
        handle.write("cup\npinch,extra\n\nstuff\n")
    stops = read_stop_list_csv(spark, root + "/stops.csv")
    assert sorted(r.ingredient for r in stops.collect()) == ["cup", "pinch", "stuff"]
    stats = ingredient_stats(spark.createDataFrame(REPORT_ROWS, ACTION_SCHEMA), stops)
    assert "cup" not in {r.ingredient for r in stats.collect()}


def test_ordered_overlap_listing(spark):
    from mise.operators.intervals import overlapping_actions
    rows = [("b", 0, 10, "add", None), ("b", 5, 15, "add", None), ("a", 0, 10, "add", None),
            ("a", 0, 10, "add", None)]
    listing = overlapping_actions(spark.createDataFrame(rows, ACTION_SCHEMA), ordered=True).collect()
    assert [(r.video_id, r.start_time) for r in listing] == [("a", 0), ("b", 5)]


def test_import_keeps_lines_of_spaces(spark):
    from mise.sources.export_files import read_export_csv
    root = tempfile.mkdtemp(prefix="mise-spaces-")
    lines = ["v1,0,1,add,salt", "   ", "", ' "v 2" ,1,2,add,x']
    _write_files(root, {"a.csv": lines})
    parsed = spark_rows(parse_action_lines(_lines_df(spark, {"a.csv": lines})))
    assert len(parsed) == 3
    assert_same_rows(spark_rows(read_export_csv(spark, root)), [r[2:] for r in parsed])
