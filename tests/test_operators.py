"""Operators on small made-up inputs and accuracy checks of the sketches."""

import datetime as dt
import math
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import data_dir
from timetabler.functions.times import hhmm, hms, hour_of, seconds
from timetabler.operators.graph import connected_components, near_pairs
from timetabler.operators.ordering import number_rows
from timetabler.plans.approximate import approx_busiest_stops, approx_departure_quantiles
from timetabler.plans.spatial import transfer_clusters
from timetabler.sources.feed import read_feed


def test_time_expressions(spark):
    # Made-up time texts, well formed and not.
    texts = ["9:05:00", "24:30:15", "00:00:00", "25:10:00", "9:5:00", "abc", None, "123:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(hhmm("t"), seconds("t"), hour_of("t"), hms(seconds("t"))).collect()]
    assert got == [("09:05", 32700, 9, "09:05:00"), ("24:30", 88215, 24, "24:30:15"), ("00:00", 0, 0, "00:00:00"),
                   ("25:10", 90600, 25, "25:10:00"), (None, None, None, None), (None, None, None, None),
                   (None, None, None, None), (None, None, None, None)]


def test_clusters_of_close_points(spark):
    # Made-up stops: a chain of three 100 m apart, a pair at one point, a far stop and one without position.
    base_lat, base_lon = 32.0, 34.8
    step = math.degrees(100 / 6_371_008.8)
    rows = [("b", base_lat, base_lon), ("c", base_lat + step, base_lon), ("a", base_lat + 2 * step, base_lon),
            ("d", 31.0, 35.0), ("e", 31.0, 35.0), ("f", 30.0, 34.0), ("g", 0.0, 34.0)]
    stops = spark.createDataFrame(rows, "stop_id string, stop_lat double, stop_lon double")
    got = {r.stop_id: r.cluster_id for r in transfer_clusters(stops).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "f", "g": "g"}
    assert got == brute.clusters(pd.DataFrame(rows, columns=["stop_id", "stop_lat", "stop_lon"]))


def test_near_pairs_split_crowded_cells(spark):
    # Made-up points: a dense crowd in a few cells plus scattered ones, with repeated positions.
    rnd = random.Random(11)
    step = math.degrees(50 / 6_371_008.8)
    rows = [(f"p{i:03d}", 32.0 + rnd.random() * 4 * step, 34.8 + rnd.random() * 4 * step) for i in range(120)]
    rows += [(f"q{i:03d}", 32.0 + rnd.random() * 0.05, 34.8 + rnd.random() * 0.05) for i in range(60)]
    rows += [("r000", rows[0][1], rows[0][2]), ("r001", rows[0][1], rows[0][2])]
    # Southern and polar points, where a degree of longitude is short.
    rows += [(f"s{i:03d}", -45.0 + rnd.random() * 0.004, 170.0 + rnd.random() * 0.006) for i in range(30)]
    rows += [(f"t{i:03d}", 88.5 + rnd.random() * 0.003, -20.0 + rnd.random() * 0.2) for i in range(30)]
    points = spark.createDataFrame(rows, "id string, lat double, lon double")
    want = {(a[0], b[0]) for a in rows for b in rows
            if a[0] < b[0] and brute.haversine(a[1], a[2], b[1], b[2]) <= 150.0}
    for cell_rows in (4, 1_000):
        got = [(r.a, r.b) for r in near_pairs(points, 150.0, cell_rows=cell_rows).collect()]
        assert len(got) == len(set(got))
        assert set(got) == want


def test_components_on_a_long_path(spark):
    ids = [f"{i:04d}" for i in range(200)]
    random.Random(3).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "a string, b string")
    vertices = spark.createDataFrame([(i,) for i in ids + ["lone"]], "id string")
    got = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert set(got.values()) == {"0000", "lone"}


def test_number_rows_is_global_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(7)
    numbered = number_rows(df, [F.col("v").asc()])
    assert [(r.position, r.v) for r in numbered.orderBy("position").collect()] == [(i + 1, i) for i in range(5000)]


def test_quantiles_within_rank_error(spark):
    feed = read_feed(spark, data_dir("sf0.01"))
    got = {r.route_id: r for r in approx_departure_quantiles(feed).collect()}
    st = pd.read_parquet(os.path.join(data_dir("sf0.01"), "stop_times.parquet"))
    trips = pd.read_parquet(os.path.join(data_dir("sf0.01"), "trips.parquet"))[["trip_id", "route_id"]]
    st["s"] = st.departure_time.map(brute.secs)
    values = st.dropna(subset=["s"]).merge(trips.drop_duplicates(), on="trip_id")
    for route, group in values.groupby("route_id"):
        ordered = sorted(group.s)
        n = len(ordered)
        row = got[route]
        assert row.n == n
        for q, v in ((0.1, row.q10_s), (0.5, row.q50_s), (0.9, row.q90_s)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_thresholds(spark):
    feed = read_feed(spark, data_dir("sf0.01"))
    got = {r.stop_id: r.calls_estimate for r in approx_busiest_stops(feed).collect()}
    counts = pd.read_parquet(os.path.join(data_dir("sf0.01"), "stop_times.parquet")).stop_id.value_counts()
    n = counts.sum()
    assert all(s in got for s, c in counts.items() if c > 0.01 * n)
    assert not any(counts[s] < 0.005 * n for s in got)
    assert all(abs(got[s] - counts[s]) <= 0.001 * n for s in got)
    assert counts.idxmax() in got


def test_with_next_spans_partitions(spark):
    from timetabler.operators.ordering import with_next

    # One long group and a few short ones, spread over many range partitions.
    rows = [("long", i) for i in range(3000)] + [(f"g{i}", j) for i in range(20) for j in range(3)]
    df = spark.createDataFrame(rows, "g string, seq int").repartition(5)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {(r.g, r.seq): r.next_seq for r in with_next(df, "g", [F.col("seq")], ["seq"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = {(g, s): (s + 1 if (g == "long" and s < 2999) or (g != "long" and s < 2) else None) for g, s in rows}
    assert got == want


def test_with_next_several_group_columns_with_nulls(spark):
    from timetabler.operators.ordering import with_next

    # A long group whose second key is null, its non-null twin and odd short groups.
    rows = ([("a", None, i) for i in range(2000)] + [("a", 1, i) for i in range(0, 2000, 2)]
            + [(None, None, 5), (None, None, 7), ("b", 2, 9)])
    df = spark.createDataFrame(rows, "g string, h int, seq int").repartition(4)
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    try:
        got = {(r.g, r.h, r.seq): r.next_seq
               for r in with_next(df, ["g", "h"], [F.col("seq")], ["seq"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = {}
    for key in {(g, h) for g, h, _ in rows}:
        seqs = sorted(s for g, h, s in rows if (g, h) == key)
        for here, after in zip(seqs, seqs[1:] + [None]):
            want[(key[0], key[1], here)] = after
    assert got == want


def test_all_stop_boards_files_are_per_code_and_in_time_order(spark, scratch_dir):
    """The written folders hold exactly the returned rows, one folder per
    code, each folder's part files in name order giving time order."""
    import glob
    import json
    import os
    from urllib.parse import unquote

    from tests.conftest import data_dir
    from timetabler.plans.network import all_stop_boards_job, read_all_stop_boards

    out = os.path.join(scratch_dir, "boards")
    returned = all_stop_boards_job(spark, data_dir("sf0.01"), out)
    written = []
    for folder in sorted(glob.glob(os.path.join(out, "stop_code=*"))):
        code = unquote(os.path.basename(folder).split("=", 1)[1])
        times = []
        for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
            with open(part, encoding="utf-8") as handle:
                for line in handle:
                    rec = json.loads(line)
                    times.append(rec["departure_time"])
                    written.append((code, rec["route_short_name"], rec["departure_time"], rec["stop_name"],
                                    rec["direction_id"]))
        present = [t for t in times if t is not None]
        assert present == sorted(present) and times == present + [None] * (len(times) - len(present))
    want = sorted((tuple(r) for r in returned.collect()), key=repr)
    assert sorted(written, key=repr) == want
    assert sorted((tuple(r) for r in read_all_stop_boards(spark, out).collect()), key=repr) == want


def test_near_pairs_across_the_date_line(spark):
    points = spark.createDataFrame([("a", 10.0, 179.9999), ("b", 10.0, -179.9999), ("c", 10.0, 179.99), ("d", 10.0, 180.0)],
                                   "id string, lat double, lon double")
    assert {(r.a, r.b) for r in near_pairs(points, 150.0).collect()} == {("a", "b"), ("a", "d"), ("b", "d")}


def test_stop_board_files_keep_an_empty_code(spark, scratch_dir):
    from timetabler.plans.network import read_all_stop_boards, write_all_stop_boards

    rows = [("", "60", "8:00:00", "A", 1), ("01", None, "9:00:00", "B", None)]
    board = spark.createDataFrame(rows, "stop_code string, route_short_name string, departure_time string, stop_name string, direction_id int")
    write_all_stop_boards(board, scratch_dir)
    assert sorted(map(tuple, read_all_stop_boards(spark, scratch_dir).collect())) == rows


def test_board_folders_hold_one_file_each(spark, scratch_dir):
    """Codes with signs that folder names escape; earlier output goes."""
    import os

    from timetabler.plans.network import read_all_stop_boards, write_all_stop_boards

    codes = ["", "01", "a/b:c=d", "50%", "[x] {y}^", "é \"q\" 'r' #?*\\", "tab\there"]
    schema = "stop_code string, route_short_name string, departure_time string, stop_name string, direction_id int"
    write_all_stop_boards(spark.createDataFrame([("old", "1", "7:00:00", "O", 0)], schema), scratch_dir)
    rows = sorted((code, "60", time, "Ä", None) for code in codes for time in ("08:00:00", "09:00:00"))
    write_all_stop_boards(spark.createDataFrame(rows, schema).coalesce(1), scratch_dir)
    assert sorted(map(tuple, read_all_stop_boards(spark, scratch_dir).collect())) == rows
    folders = [f for f in os.listdir(scratch_dir) if f.startswith("stop_code=")]
    assert len(folders) == len(codes) and os.path.exists(os.path.join(scratch_dir, "_SUCCESS"))
    files = [f for folder in folders for f in os.listdir(os.path.join(scratch_dir, folder))]
    assert len(files) <= len(codes) + 7 and all(f.startswith("part-") for f in files)


def test_boards_go_to_storage_that_is_not_mounted(spark, scratch_dir):
    from timetabler.plans.network import read_all_stop_boards, write_all_stop_boards

    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.boards.link./out", f"file://{scratch_dir}")
    rows = [("", "60", "8:00:00", "A", 1), ("a/b", None, "9:00:00", "B", None)]
    board = spark.createDataFrame(rows, "stop_code string, route_short_name string, departure_time string, stop_name string, direction_id int")
    write_all_stop_boards(board, "viewfs://boards/out/all")
    assert sorted(map(tuple, read_all_stop_boards(spark, "viewfs://boards/out/all").collect())) == rows
