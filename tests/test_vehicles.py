"""Peak vehicles and vehicle blocks against plain Python."""

import random
from collections import Counter, defaultdict

import pytest

from timetabler.plans import vehicles

from tests.conftest import data_dir
from tests.plain_feed import hms, rows, timed_trips


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_peaks_equal_a_count_at_every_start(spark, folder):
    own = defaultdict(list)
    for (agency, _), (start, end, *_) in timed_trips(folder).items():
        own[agency].append((start, end))
    want = set()
    for agency, trips in own.items():
        at = {s: sum(a <= s < b for a, b in trips) for s, _ in trips}
        peak = max(at.values())
        want.add((agency, len(trips), peak, hms(min(s for s, n in at.items() if n == peak))))
    found = vehicles.peak_vehicle_requirement_job(spark, data_dir(folder)).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def most_links(trips):
    """Size of a largest matching of trips to ones that can follow them, by augmenting paths."""
    taken = {}

    def place(i, seen):
        for j, (_, start, *_) in enumerate(trips):
            if trips[i][2] == trips[j][0] and start >= trips[i][3] and j not in seen:
                seen.add(j)
                if j not in taken or place(taken[j], seen):
                    taken[j] = i
                    return True
        return False

    return sum(place(i, set()) for i in range(len(trips)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_blocks_are_drivable_and_fewest(spark, folder):
    places = {r.stop_id: r.cluster_id for r in vehicles.transfer_clusters(spark.read.parquet(f"{data_dir(folder)}/stops.parquet")).collect()}
    timed = timed_trips(folder)
    found = vehicles.vehicle_blocks_job(spark, data_dir(folder)).collect()
    assert {(r.agency_id, r.trip_id): (r.start_time, r.end_time, r.start_stop_id, r.end_stop_id) for r in found} == {
        k: (hms(v[0]), hms(v[1]), *v[2:]) for k, v in timed.items()} and len(found) == len(timed)
    blocks, own = defaultdict(list), defaultdict(list)
    for r in found:
        blocks[r.block_id].append(r)
    for block in blocks.values():
        block.sort(key=lambda r: r.position)
        assert [r.position for r in block] == list(range(1, len(block) + 1)) and len({r.agency_id for r in block}) == 1
        for a, b in zip(block, block[1:]):
            assert places.get(a.end_stop_id, a.end_stop_id) == places.get(b.start_stop_id, b.start_stop_id) and b.start_time >= a.end_time
    used = Counter(block[0].agency_id for block in blocks.values())
    assert all(r.vehicles == used[r.agency_id] for r in found)
    for (agency, _), (start, end, a, b) in timed.items():
        own[agency].append((places.get(a, a), start, places.get(b, b), end))
    assert used == {agency: len(trips) - most_links(trips) for agency, trips in own.items()}


def test_crowded_spots_and_long_chains(spark):
    rng = random.Random(8)
    trips = []
    for i in range(150):
        start = rng.randrange(40)
        trips.append((rng.choice("ab"), start, rng.choice("ab"), start + rng.randrange(1, 4)))
    df = spark.createDataFrame([(i, *t) for i, t in enumerate(trips)], "id int, start_spot string, start_s int, end_spot string, end_s int")
    links = {r.id: r.before for r in vehicles.follow_ons(df).collect()}
    assert len(set(links.values())) == len(links) == most_links(trips)
    assert all(trips[b][2] == trips[i][0] and trips[b][3] <= trips[i][1] for i, b in links.items())
    chain = spark.createDataFrame([(i,) for i in range(41)], "id int")
    found = vehicles.chained(chain, chain.selectExpr("id", "id - 1 as before").where("id not in (0, 40)")).collect()
    assert {(r.id, r.head, r.steps) for r in found} == {*((i, 0, i) for i in range(40)), (40, 40, 0)}
