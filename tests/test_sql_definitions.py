"""Every query with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from tallyhouse.registry import QUERIES
from tallyhouse.sql_definitions import list_definition_names
from tests.support import assert_matches_definition

DEFINED_QUERIES = [name for name in QUERIES if name in list_definition_names()]
QUERIES_WITH_PROCESSING_TIME = ("order_event_ingest", "order_event_merge")


@pytest.mark.parametrize("data", ["awkward_data", "medium_data", "empty_data"])
@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_query_matches_sql_definition(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    result_df = QUERIES[name](spark, data_dir)
    if name in QUERIES_WITH_PROCESSING_TIME:
        result_df = result_df.drop("ingested_at")
    assert_matches_definition(result_df, name, data_dir)
