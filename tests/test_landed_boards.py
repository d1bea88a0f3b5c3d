"""The version store and the boards built from it.  The archives are made up
for these tests."""

import datetime as dt
import json

import pandas as pd
import pytest
from timetabler.plans.landed_boards import landed_feed_boards

SATURDAY = dt.date(2026, 8, 22)


def archives(spark, *rows):
    return spark.createDataFrame([(path, dt.datetime(2026, 6, day), bytearray(content)) for path, day, content in rows],
                                 "path string, modification_time timestamp, content binary")


def test_store_without_a_usable_archive(spark, scratch_dir):
    landed = archives(spark, ("/in/e/1.zip", 1, b"no archive"))
    assert landed_feed_boards(landed, f"{scratch_dir}/store", f"{scratch_dir}/out").collect() == []
