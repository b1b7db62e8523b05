"""Forms of JSON values that feeds send: files without stations, and numbers as they were written."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dockmart.functions.parsing import json_field_text
from dockmart.sources.landed import report_from_records, station_file_report, station_records_with_status

EMPTY = ["{}", '{"stations": null}', '{"stations": []}', '{"stations": false}', '{"stations": 0}', '{"stations": -0.0}',
         '{"stations": ""}', '{"stations": {}}', '{"stations": { } }']
CORRUPT = ["", " ", "[]", '{"stations": true}', '{"stations": 1}', '{"stations": " "}', '{"stations": "{}"}', '{"stations": "false"}',
           '{"stations": {"id": 1}}', '{"stations": 0} x', "{'stations': 0}", '{"stations": NaN}']


def test_files_without_stations_are_empty_not_corrupt(spark):
    files = [(k, "stations_n.json", body) for k, body in enumerate([*EMPTY, *CORRUPT, '{"stations": [1]}'])]
    dumps = spark.createDataFrame(files, "run_id long, file_name string, body string")
    want = ["empty"] * len(EMPTY) + ["corrupt"] * len(CORRUPT) + ["ok"]
    for report in (station_file_report(dumps), report_from_records(station_records_with_status(dumps))):
        assert [r.status for r in report.orderBy("run_id").collect()] == want


@pytest.mark.parametrize("text, value", [
    ('{"a": "7", "x": 1.10}', "1.10"), ('{"x":1e3}', "1e3"), ('{"x": -0.50, "y": 2}', "-0.50"), ('{"x": 12345678901234567890.10}', "12345678901234567890.10"),
    ('{"x": "1.10 € \\"2.0\\""}', '1.10 € "2.0"'), ('{"x": [1.5, "2"]}', '[1.5,"2"]'), ('{"a\\"1.0": 3, "x": 7.00}', "7.00"), ('{"x": true}', "true"),
    ('{"x": null}', None), ('{"y": {"x": 1.0}}', None), (None, None), ('{"y": {"x": 1.0}, "x": 2.0E-7}', "2.0E-7"), ('{"x": -3}', "-3")])
def test_numbers_come_as_written(spark, text, value):
    row = spark.createDataFrame([(text,)], "extra string").select(json_field_text(F.col("extra"), "x")).first()
    assert row[0] == value
