import pytest

from fleetkeep.sources.jdbc import RangeSplit, read_options, write_database


def test_split_reads_carry_range_options():
    opts = read_options("llx_const", RangeSplit("rowid", 16, 1, 1_000_000), fetch_size=500)
    assert opts == {"dbtable": "llx_const", "fetchsize": "500", "partitionColumn": "rowid",
                    "lowerBound": "1", "upperBound": "1000000", "numPartitions": "16"}
    assert read_options("llx_user", None) == {"dbtable": "llx_user", "fetchsize": "10000"}


def test_incomplete_splits_and_modes_are_refused():
    with pytest.raises(ValueError):
        read_options("t", RangeSplit("id", 4, 1, None))
    with pytest.raises(ValueError):
        read_options("t", RangeSplit("id", 0, 1, 2))
    with pytest.raises(ValueError):
        write_database({}, "jdbc:none", mode="merge")
