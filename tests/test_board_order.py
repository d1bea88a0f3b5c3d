"""Row order of boards, and of the arrays written from them."""

import pytest

from timetabler.plans import boards, exports

from tests.conftest import data_dir


def key(row, *columns):
    return tuple((row[c] is None, row[c] or "") for c in columns)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_by_name_board_goes_by_time_then_name(spark, folder):
    rows = boards.board_by_name_job(spark, data_dir(folder)).collect()
    assert rows == sorted(rows, key=lambda r: key(r, "departure_time", "stop_name"))
    assert folder == "odd" or len({r.stop_name for r in rows}) > 1


def test_written_array_has_the_board_in_order(spark):
    board = boards.board_by_name_job(spark, data_dir("sf0.1")).collect()
    written = exports.board_array_job(spark, data_dir("sf0.1")).collect()
    results = written[0].results if "results" in written[0].__fields__ else written
    keys = [key(r, "departure_time", "stop_name") for r in results]
    assert len(results) == len(board) > 0 and keys == [key(r, "departure_time", "stop_name") for r in board]
    assert sorted(map(repr, map(tuple, results))) == sorted(map(repr, map(tuple, board)))
