"""Conformed customers over small made-up tables."""

from __future__ import annotations

import pytest

from cohortflow.operators import master_data

COUNTRIES = ["Portugal", "M\u00e9xico", "Peru", "Per\u00fa"]
GROUPS = ["Vision Group", "Dental Group"]


@pytest.fixture(scope="module")
def inputs(spark):
    customers = [
        (1, "Portugal"), (1, "Portugal"), (1, " PORTUGAL\t"),
        (2, "mexico"), (3, "Me\u0301xico"), (4, "Portugal"), (4, "MEXICO"),
        (5, "Peru"), (6, "PERU"), (7, None), (8, "Atlantis"), (None, "Nowhere"), (None, "Portugal"), (9, ""),
    ]
    orders = [(1, "vision group"), (1, "Vision Group"), (2, "Vision Group"), (2, "Dental Group"), (3, None), (4, "Retired"), (99, "Dental Group")]
    by_country = master_data.with_conformed(spark.createDataFrame(customers, "customer_id long, country string"), "country", COUNTRIES)
    by_group = master_data.with_conformed(spark.createDataFrame(orders, "customer_id long, grp string"), "grp", GROUPS)
    return by_country, by_group


def test_one_row_per_customer(inputs):
    found = {r[0]: tuple(r[1:]) for r in master_data.conformed_customers(*inputs).collect()}
    assert found == {
        1: ("Portugal", 1, "Vision Group", 1),
        2: ("M\u00e9xico", 1, "Unknown", 2),
        3: ("M\u00e9xico", 1, "Unknown", 0),
        4: (None, 2, "Unknown", 0),
        5: ("Peru", 1, "Unknown", 0),
        6: (None, 0, "Unknown", 0),  # fits two entries
        7: (None, 0, "Unknown", 0),
        8: (None, 0, "Unknown", 0),
        9: (None, 0, "Unknown", 0),
    }


def test_unrecognised_values_are_kept_as_read(inputs):
    found = {tuple(r) for r in master_data.unrecognised(*inputs).collect()}
    country = {(6, "PERU"), (8, "Atlantis"), (None, "Nowhere"), (9, "")}
    assert found == {("customer_country", *x) for x in country} | {("business_group", 4, "Retired")}


def test_empty_list(spark):
    rows = spark.createDataFrame([(1, "Portugal"), (2, None)], "customer_id long, country string")
    assert {r.stands_for for r in master_data.with_conformed(rows, "country", []).collect()} == {None}
