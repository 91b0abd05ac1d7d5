"""Order lifecycles and hourly fulfilment counts equal their reference SQL."""

import pytest

from hatchery.plans import history
from tests.oracle import assert_same

CASES = [
    (history.order_lifecycle, history.ORDER_LIFECYCLE_SQL),
    (history.fulfilment_history, history.FULFILMENT_HISTORY_SQL),
]


@pytest.mark.parametrize("job, sql", CASES)
def test_matches_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_same(job(spark, base), base, sql)
