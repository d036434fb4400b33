"""Related-party sales from one pass over the orders, with missing buyers and own purchases."""

from __future__ import annotations

from decimal import Decimal

from hostlens.operators import buyers
from hostlens.plans import marketplace

CREDITED = "credited_host_id bigint, seller_id bigint, buyer_id bigint, order_gmv_usd bigint"


def test_orders_are_read_once(spark, sf_small):
    plan = marketplace.related_party_sales(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "dw_orders" in line and "ReadSchema" in line]) == 1


def test_both_directions_and_odd_orders(spark):
    # Made-up orders.
    rows = [
        (1, 1, 2, 100),  # 1 and 2 buy from each other
        (1, 2, 2, 30),  # of 2's own goods, bought by 2 in 1's show
        (2, 2, 1, 500),
        (2, 2, 1, None),
        (1, 1, None, 7),  # no buyer
        (3, 3, None, 9),
        (3, None, 3, 11),  # 3 buys from itself
        (4, 4, 3, 13),  # 3 never sold to 4
        (5, 5, None, 17),
        (None, None, 1, 19),  # credited to nobody
        (None, None, None, 23),
    ]
    got = buyers.related_party_sales(spark.createDataFrame(rows, CREDITED)).collect()
    usd = lambda cents: Decimal(cents) / 100
    assert {tuple(r) for r in got} == {
        (1, 3, usd(137), 1, usd(30), 1, usd(100)),
        (2, 2, usd(500), 0, usd(0), 2, usd(500)),
        (3, 2, usd(20), 1, usd(11), 0, usd(0)),
    }
    assert len(got) == 3


def test_no_orders(spark):
    assert buyers.related_party_sales(spark.createDataFrame([], CREDITED)).collect() == []
