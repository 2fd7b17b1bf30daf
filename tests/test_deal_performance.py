"""Deal performance jobs against their reference SQL on DuckDB."""

import pytest

from bidlake.config import DEFAULTS
from bidlake.plans import deal_performance as dp
from tests.util import assert_same_rows, duck

SQL = dp.reference_sql_for(DEFAULTS)
RUNS = {
    "deal_request_counts": dp.run_deal_request_counts,
    "deal_performance_daily": dp.run_deal_performance_daily,
    "deal_performance_hour_range": dp.run_deal_performance_hour_range,
}


@pytest.mark.parametrize("name", sorted(RUNS))
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, name, scale, request):
    root = request.getfixturevalue(scale)
    got = RUNS[name](spark, root).collect()
    assert_same_rows(got, duck(root, SQL[name]), name)
    assert len(got) > 0
