import os

import pytest

from lakeshore.plans import ledger
from tests.oracle import assert_matches_sql

SQL_DIR = os.path.dirname(ledger.__file__)

CASES = [
    (ledger.build_ledger_account_dimension, "ledger_account_dimension"),
    (ledger.ledger_trial_balance, "ledger_trial_balance"),
    (ledger.ledger_dimension_totals, "ledger_dimension_totals"),
    (ledger.late_posting_report, "late_posting_report"),
    (ledger.voucher_balance_check, "ledger_voucher_balance_check"),
    (ledger.ledger_maxima, "column_max"),
    (ledger.ledger_words, "split_text_fields"),
    (ledger.ledger_voucher_slices, "slice_and_find"),
    (ledger.ledger_dimension_lists, "array_column_ops"),
    (ledger.ledger_voucher_lines, "sequence_in_group"),
    (ledger.ledger_company_page, "keyed_row_range"),
    (ledger.build_validated_postings, "ledger_trans_validation"),
    (ledger.first_accounts, "head_rows"),
    (ledger.account_balance_by_type, "account_balance_by_type"),
    (ledger.ledger_account_usage, "ledger_account_usage"),
    (ledger.ledger_dimension_values, "ledger_dimension_values"),
    (ledger.ledger_double_bookings, "ledger_double_bookings"),
    (ledger.ledger_open_items, "ledger_open_items"),
]


def _sql(name):
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_ledger_job_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, d), d, _sql(sql))


def test_pages_cover_each_row_once(spark, small_dir):
    from pyspark.sql import functions as F
    from lakeshore.sources.landed import read_landed

    lt = read_landed(spark, small_dir, "ledger_trans")
    total = lt.where(F.col("DATAAREAID") == "bsc").count()
    size = max(total // 3, 1)
    seen = []
    for k in range(4):
        seen += [r.row_num for r in ledger.keyed_page(lt, offset=k * size, size=size).collect()]
    assert sorted(seen) == list(range(1, total + 1))
    assert ledger.keyed_page(lt, offset=total, size=size).count() == 0


def test_validation_expands_many_copies(spark, small_dir):
    import datetime as dt
    from decimal import Decimal

    from lakeshore.sources.schemas import LANDED_SCHEMAS

    # A made-up posting repeated 25,000 times, plus one posting on an unknown account.
    row = ("bsc", 1, "5720001", dt.date(2024, 1, 2), "V1", "x", Decimal("1.00"), Decimal("1.00"), "EUR", ["a", "b", ""], 1,
           dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2))
    other = ("bsc", 2, "nope", dt.date(2024, 1, 2), "V1", None, Decimal("-1.00"), Decimal("-1.00"), None, ["a"], 1,
             dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2))
    many = spark.createDataFrame([row] * 25_000 + [other], LANDED_SCHEMAS["ledger_trans"])
    accounts = spark.createDataFrame([("BSC ", "5720001", "Bank", 3)], LANDED_SCHEMAS["ledger_accounts"])
    got = ledger.validate_postings(many, accounts).groupBy("RECID", "reason").count().collect()
    assert sorted((r.RECID, r.reason or "", r["count"]) for r in got) == [
        (1, "", 1), (1, "repeated_row", 24_999), (2, "unknown_account", 1)
    ]


def test_dimension_entries_are_named_by_position(spark):
    from lakeshore.sources.schemas import LANDED_SCHEMAS

    # Members made up for the test: number 10 means something else in every dimension.
    members = [
        ("bsc", 0, "10", "Sales"), (" BSC ", 0, "10", "Retail"), ("bsc", 1, "10", "Madrid"), ("bsc", 2, "10", None), ("bsc", 2, "10", "Research"),
        ("uni", 0, "10", None), ("bsc", 0, "", "Nobody"), ("bsc", 0, "010", "Other"),
    ]
    lists = [("bsc", ["10", "10", "10"]), ("Bsc", ["", None, "10"]), ("uni", ["10", "10"]), ("bsc", []), ("bsc", None), ("bsc", ["10 ", "010", "x", "10"])]
    schema = LANDED_SCHEMAS["ledger_trans"]
    rows = [{"DATAAREAID": co, "RECID": n, "DIMENSION": d} for n, (co, d) in enumerate(lists)] * 2
    ledger_rows = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
    out = ledger.dimension_values(ledger_rows, spark.createDataFrame(members, LANDED_SCHEMAS["ledger_dimensions"]))
    assert [tuple(r) for r in out.orderBy("RECID").collect()] == [
        (0, "bsc", "Retail", "Madrid", "Research"), (1, "Bsc", None, None, "Research"), (2, "uni", None, None, None),
        (3, "bsc", None, None, None), (4, "bsc", None, None, None), (5, "bsc", None, None, None),
    ]


def _postings(spark, rows):
    """Made-up postings from (id, company, account, date, voucher, amount), each row twice."""
    from decimal import Decimal

    from lakeshore.sources.schemas import LANDED_SCHEMAS

    schema = LANDED_SCHEMAS["ledger_trans"]
    names = ("RECID", "DATAAREAID", "ACCOUNTNUM", "TRANSDATE", "VOUCHER", "AMOUNTMST")
    rows = [dict(zip(names, (*r[:5], Decimal(r[5])))) for r in rows] * 2
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_double_bookings_name_the_latest_posting_under_another_voucher(spark):
    import datetime as dt

    def day(n):
        return dt.date(2024, 1, 1) + dt.timedelta(n)

    rows = [
        (1, "bsc", "57", day(0), "A", "10"), (2, " BSC", "57", day(5), "B", "10"), (3, "bsc", "57", day(5), "B", "10"),
        (4, "bsc", "57", day(30), "B", "10"), (5, "bsc", "57", day(31), "B", "10"), (6, "bsc", "57", day(31), "a", "10"),
        (7, "bsc", "57", day(6), "C", "-10"), (8, "bsc", "58", day(6), "C", "10"), (9, "uni", "57", day(6), "C", "10"),
        (10, "bsc", "59", day(1), "A", "0"), (11, "bsc", "59", day(1), "B", "0"),
    ]
    df = _postings(spark, rows)
    found = {r.RECID: (r.earlier_recid, r.earlier_voucher) for r in ledger.double_bookings(df).collect()}
    assert found == {2: (1, "A"), 3: (1, "A"), 4: (1, "A"), 6: (5, "B")}
    assert {r.RECID for r in ledger.double_bookings(df, days=31).collect()} == {2, 3, 4, 5, 6}
    assert ledger.double_bookings(df.limit(0)).collect() == []


def test_oldest_items_are_settled_first(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    day = [dt.date(2024, 1, n) for n in range(1, 10)]
    rows = [
        (1, "bsc", "43", day[0], "A", "100"), (2, "bsc", "43", day[2], "B", "50"), (3, " BSC", "43", day[2], "C", "30"),
        (4, "bsc", "43", day[8], "D", "-120"), (5, "bsc", "40", day[1], "E", "-7.50"), (6, "bsc", "41", day[1], "F", "5"),
        (7, "bsc", "41", day[0], "G", "-5"), (8, "uni", "43", day[1], "H", "0"), (9, "bsc", "43", dt.date(2027, 1, 1), "I", "-60"),
    ]
    df = _postings(spark, rows)
    found = {r.RECID: (float(r.open_amount), r.age_days) for r in ledger.open_items(df, dt.date(2024, 2, 1)).collect()}
    assert found == {2: (30.0, 29), 3: (30.0, 29), 5: (-7.5, 30)}
    reversed_signs = ledger.open_items(df.withColumn("AMOUNTMST", (-F.col("AMOUNTMST")).cast("decimal(18,2)")), dt.date(2024, 2, 1))
    assert {r.RECID: (-float(r.open_amount), r.age_days) for r in reversed_signs.collect()} == found
    assert ledger.open_items(df.limit(0)).collect() == []


def test_running_totals_cross_buckets(spark):
    from lakeshore.operators.sequence import running_total

    rows = [("hot" if k % 4 else f"g{k % 3}", k, None if k % 7 == 0 else k % 5) for k in range(900)]
    df = spark.createDataFrame(rows, "g string, k int, v int")
    sums, want = {}, {}
    for g, k, v in rows:
        want[k] = sums[g] = sums.get(g, 0) + (v or 0)
    assert {r.k: r.total for r in running_total(df, ["g"], ["k"], "v", "total", buckets=6).collect()} == want
