"""Check that each query with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from shoplake.operators.hot_keys import HOT_KEY_ROWS_CONF
from shoplake.plain_sql import has_plain_sql, load_plain_sql
from shoplake.queries import discover_queries
from shoplake.streaming.runner import COMPACT_EVERY
from tests.support import assert_same_rows, run_sql

QUERIES = {
    name: query for name, query in discover_queries().items() if has_plain_sql(query)
}

# The "awkward" zone's settings force code paths that normally need large data, and use a non-UTC session time zone.
SETTINGS = {
    "sample": {},
    "awkward": {
        HOT_KEY_ROWS_CONF: "5",
        COMPACT_EVERY: "2",
        "spark.sql.autoBroadcastJoinThreshold": "256",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    },
    "empty": {},
}


@pytest.mark.parametrize("zone", SETTINGS)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, zones, name, zone):
    for conf_key, value in SETTINGS[zone].items():
        spark.conf.set(conf_key, value)
    query = QUERIES[name]
    assert_same_rows(
        query(spark, zones[zone]), run_sql(zones[zone], load_plain_sql(query))
    )
