"""Gap filling and outliers on small sales made up for the tests."""

from datetime import date

from tillroll.operators import repairs

SALES = "id long, product string, category string, quantity int, unit_price double, sale_date date, revenue double"


def test_gaps_are_filled_from_given_values_only(spark):
    day = lambda n: date(2024, 1, n)
    rows = [
        (1, "tea", "b", 1, 2.0, day(3), 2.0),
        (2, "tea", "a", 1, 3.0, day(3), 3.0),
        (3, "tea", None, 2, None, day(1), None),
        (4, "tea", None, 2, None, day(9), None),
        (5, "tea", "c", 2, None, None, None),
        (6, None, None, 2, None, day(3), None),
        (7, "new", None, 2, 0.0, day(3), 0.0),
        (8, "new", None, None, None, day(4), None),
    ]
    got = {r.id: tuple(r)[2:] for r in repairs.fill_gaps(spark.createDataFrame(rows, SALES)).collect()}
    assert len(got) == len(rows)
    assert got[3] == ("a", 2, 3.0, day(1), 6.0, True, True) and got[4] == ("a", 2, 3.0, day(9), 6.0, True, True)
    assert got[5] == ("c", 2, None, None, None, False, False)
    assert got[6] == (None, 2, None, day(3), None, False, False)
    assert got[8] == (None, None, None, day(4), None, False, False)


def test_returns_are_judged_by_their_size(spark):
    rows = [(i, "tea", "a", q, 2.0, None, None) for i, q in enumerate([3, 3, -3, 3, 31, -31, 30, None])]
    found = repairs.outliers(spark.createDataFrame(rows, SALES)).collect()
    assert {(r.id, r.reason) for r in found} == {(4, "quantity"), (5, "quantity")}
