"""Derived facts against their reference SQL on DuckDB."""

import pytest

from bidlake.plans import facts
from tests.util import assert_same_rows, duck

SQL = facts.reference_sql_for()


@pytest.mark.parametrize("name", facts.FACT_QUERIES)
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, name, scale, request):
    root = request.getfixturevalue(scale)
    got = getattr(facts, f"run_{name}")(spark, root).collect()
    assert_same_rows(got, duck(root, SQL[name]), name)
    assert got


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_approx_distinct_within_error(spark, scale, request):
    root = request.getfixturevalue(scale)
    imps = facts.read_table(spark, root, "bid_request_imps")
    est = {(r[0], r[1]): r[2] for r in
           facts.approx_distinct_requests_per_deal_day(imps).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck(root, facts.reference_sql(
        facts.__file__, "approx_distinct_requests_per_deal_day"))}
    assert set(est) == set(exact)
    errors = sorted(abs(est[k] - exact[k]) / exact[k] for k in exact)
    assert errors[-1] <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)
