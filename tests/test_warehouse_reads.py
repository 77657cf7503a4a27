"""How reads of a warehouse table are split; no database is needed."""

import datetime

from tillroll.sources.warehouse import read_options, split_options


def test_reads_are_split_by_ranges_of_the_key():
    assert split_options("id", 1, 1000, 8) == {
        "partitionColumn": "id", "lowerBound": "1", "upperBound": "1000", "numPartitions": "8",
    }
    assert split_options("id", 5, 7, 8)["numPartitions"] == "3"
    day = split_options("sold_on", datetime.date(2024, 1, 1), datetime.date(2024, 3, 1), 4)
    assert (day["lowerBound"], day["upperBound"], day["numPartitions"]) == ("2024-01-01", "2024-03-01", "4")
    assert split_options("id", None, None, 8) == split_options("id", 3, 3, 8) == {}


def test_properties_win_over_defaults():
    options = read_options("jdbc:db://host/sales", "facts", {"user": "reader", "fetchsize": "50"})
    assert options == {"url": "jdbc:db://host/sales", "dbtable": "facts", "fetchsize": "50", "user": "reader"}
