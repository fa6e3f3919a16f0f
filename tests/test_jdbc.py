"""Queries that the partitioned reads send to a database."""

from lendwise.sources.jdbc import bounds_query, range_count


def test_bounds_query_leaves_plain_names_unquoted():
    assert bounds_query("loan_details", "loan_id") == "(SELECT MIN(loan_id) AS lo, MAX(loan_id) AS hi FROM loan_details) bounds"


def test_bounds_query_quotes_on_request():
    assert "MIN(`order`)" in bounds_query("t", "order", "`")


def test_ranges_grow_with_the_table():
    assert range_count(1, 5_000, 8) == 8
    assert range_count(1, 100_000_000, 8) == 100
