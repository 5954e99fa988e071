"""Tests that sales lines join to large dimensions without being shuffled."""

import pytest

from cupel.plans import star
from cupel.schemas import SALES
from tests.compare import to_multiset
from tests.plan_metrics import count_shuffled_rows

PRODUCTS_SCHEMA = "product_number string, product_id bigint"


def _make_sales_lines(frame, session, keys):
    rows = [
        ("W", product, customer, None, None, None, 1, 1, 1)
        for product, customer in keys
    ]
    return star.sales_lines(frame(rows, SALES.silver, session))


def test_joining_dimensions_above_broadcast_threshold_does_not_shuffle(
    frame, spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1KB")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "1KB")
    monkeypatch.setattr(star, "DIMENSION_BYTES", 100_000, raising=False)
    customers_df = session.range(100_000).toDF("customer_id")
    products_df = frame([(f"P{n}", n) for n in range(500)], PRODUCTS_SCHEMA, session)
    lines_df = _make_sales_lines(
        frame, session, [(f"P{n}", 150 * n) for n in range(1000)]
    )
    fact_df = star.fact_sales(lines_df, customers_df, products_df).select(
        "product_id", "customer_found"
    )
    assert to_multiset(fact_df) == to_multiset(
        (n if n < 500 else None, 150 * n < 100_000) for n in range(1000)
    )
    assert count_shuffled_rows(fact_df) == 0


@pytest.mark.parametrize("session", ["spark", "unassisted"])
def test_customer_lookup_handles_null_and_boundary_ids(request, frame, session):
    session = request.getfixturevalue(session)
    known_ids = [None, 0, 63, 64, -1, -64, -65, 2**40, 2**63 - 1, -(2**63)]
    ids = [*known_ids, 1, 62, 65, 127, -2, -63, 2**40 + 64, 2**63 - 2]
    customers_df = frame([(n,) for n in known_ids], "customer_id bigint", session)
    lines_df = _make_sales_lines(frame, session, [("P", n) for n in ids])
    fact_df = star.fact_sales(
        lines_df, customers_df, frame([], PRODUCTS_SCHEMA, session)
    )
    expected = ((n, n is not None and n in known_ids) for n in ids)
    assert to_multiset(fact_df.select("customer_id", "customer_found")) == to_multiset(
        expected
    )
