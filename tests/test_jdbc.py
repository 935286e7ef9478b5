"""JDBC scan and append planning (no database server is started by the tests)."""

from __future__ import annotations

import pytest

from opsdeck.sources import jdbc


def test_scan_options_split_the_key_range():
    opts = jdbc.scan_options("jdbc:postgresql://db/shop", "orders", "order_id", 1, 1_000_000, 64,
                             properties={"user": "reader"})
    assert opts["partitionColumn"] == "order_id" and opts["numPartitions"] == "64"
    assert (opts["lowerBound"], opts["upperBound"]) == ("1", "1000000") and opts["user"] == "reader"
    # never more ranges than keys
    assert jdbc.scan_options("u", "t", "k", 5, 7, 64)["numPartitions"] == "3"
    with pytest.raises(ValueError):
        jdbc.scan_options("u", "t", "k", 1, 2, 0)


def test_bounds_query_and_append_options():
    assert jdbc.bounds_query("orders", "order_id") == "(SELECT MIN(order_id) AS lo, MAX(order_id) AS hi FROM orders) bounds"
    opts = jdbc.append_options("u", "orders", batch_size=500, partitions=8)
    assert opts["batchsize"] == "500" and opts["numPartitions"] == "8" and opts["isolationLevel"] == "READ_COMMITTED"
