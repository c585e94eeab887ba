"""General-ledger jobs: the account dimension, balances, checks and posting-level reports.

Postings repeat across overlapping extracts, and rows with equal ``RECID`` are whole
copies. Every report therefore first projects the few columns it needs and de-duplicates
that narrow projection (a hash aggregate with map-side combining), so the wide text
columns never take part in a shuffle. Aggregates are partial before their shuffle, which
keeps a hot account (the main bank account holds a tenth of all postings) from
concentrating in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore import zones
from lakeshore.functions import collections
from lakeshore.functions.text import blank_to_null, split_words, strip_text
from lakeshore.operators import sequence
from lakeshore.operators.lookup import enum_decode
from lakeshore.sources import lineage
from lakeshore.sources.landed import read_landed

# Ledger account types: code and description.
LEDGER_ACCOUNT_TYPES = [
    (0, "Profit and loss"),
    (1, "Revenue"),
    (2, "Cost"),
    (3, "Balance"),
    (4, "Asset"),
    (5, "Liability"),
    (6, "Header"),
    (7, "Empty header"),
    (8, "Page header"),
    (9, "Total"),
    (10, "Group total"),
]


def account_type_enum(spark: SparkSession) -> DataFrame:
    """The 11-row account type enumeration as a table."""
    return spark.createDataFrame(LEDGER_ACCOUNT_TYPES, "Value int, Description string")


def company_code(c: Column | str = "DATAAREAID") -> Column:
    """Company code compared across systems: stripped and upper-cased."""
    return F.upper(strip_text(c))


def ledger_account_dimension(accounts: DataFrame, enum: DataFrame) -> DataFrame:
    """Distinct company (upper-cased, not trimmed), account number, name and type description."""
    a = accounts.select(
        F.upper("DATAAREAID").alias("DATAAREAID"), "ACCOUNTNUM", "ACCOUNTNAME", "ACCOUNTPLTYPE"
    )
    a = enum_decode(a, enum, "ACCOUNTPLTYPE", "Value", "Description", "LedgerAccountType")
    return a.select("DATAAREAID", "ACCOUNTNUM", "ACCOUNTNAME", "LedgerAccountType").distinct()


def build_ledger_account_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the chart of accounts and publish it to the process zone, replacing it."""
    dim = ledger_account_dimension(read_landed(spark, data_dir, "ledger_accounts"), account_type_enum(spark))
    target = zones.zone_path(spark, "process", "ledger_account_dimension")
    lineage.publish_with_lineage(
        dim,
        "process",
        "ledger_account_dimension",
        "ledger_account_dimension",
        lineage.new_run_id(),
        "lakeshore.plans.ledger.build_ledger_account_dimension",
        path=target,
    )
    return spark.read.parquet(target)


def postings(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct postings projected on ``RECID`` and ``cols`` (equal RECID means equal rows)."""
    return df.select("RECID", *cols).distinct()


def trial_balance(ledger: DataFrame) -> DataFrame:
    """Monthly debits, credits, net movement and closing balance per company and account.

    The closing balance is a running sum over the (small) monthly aggregate, so the window
    never sees individual postings.
    """
    p = postings(ledger, "DATAAREAID", "ACCOUNTNUM", "TRANSDATE", "AMOUNTMST")
    zero = F.lit(0).cast("decimal(18,2)")
    monthly = (
        p.withColumns({"company": company_code(), "month": F.trunc("TRANSDATE", "month")})
        .groupBy("company", "ACCOUNTNUM", "month")
        .agg(
            F.sum(F.when(F.col("AMOUNTMST") > 0, F.col("AMOUNTMST")).otherwise(zero)).alias("debit"),
            F.sum(F.when(F.col("AMOUNTMST") < 0, F.col("AMOUNTMST")).otherwise(zero)).alias("credit"),
            F.count(F.lit(1)).alias("postings"),
        )
        .withColumn("net", (F.col("debit") + F.col("credit")).cast("decimal(28,2)"))
    )
    w = Window.partitionBy("company", "ACCOUNTNUM").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "company",
        "ACCOUNTNUM",
        F.col("month").cast("date").alias("month"),
        F.col("debit").cast("decimal(28,2)").alias("debit"),
        F.col("credit").cast("decimal(28,2)").alias("credit"),
        "net",
        "postings",
        F.sum("net").over(w).cast("decimal(28,2)").alias("closing"),
    )


def dimension_totals(ledger: DataFrame) -> DataFrame:
    """Amounts per department, cost centre and year from each posting's dimension list."""
    p = postings(ledger, "DIMENSION", "TRANSDATE", "AMOUNTMST")
    return (
        p.select(
            blank_to_null(F.get("DIMENSION", 0)).alias("department"),
            blank_to_null(F.get("DIMENSION", 1)).alias("cost_centre"),
            F.year("TRANSDATE").alias("year"),
            "AMOUNTMST",
        )
        .groupBy("department", "cost_centre", "year")
        .agg(
            F.sum("AMOUNTMST").cast("decimal(28,2)").alias("amount"),
            F.count(F.lit(1)).alias("postings"),
        )
    )


def late_postings(ledger: DataFrame, lag_days: int = 30) -> DataFrame:
    """Postings recorded more than ``lag_days`` after their transaction date, per company and month."""
    p = postings(ledger, "DATAAREAID", "TRANSDATE", "CREATEDDATETIME", "AMOUNTMST")
    lag = F.datediff(F.to_date("CREATEDDATETIME"), F.col("TRANSDATE"))
    return (
        p.withColumn("lag", lag)
        .where(F.col("lag") > lag_days)
        .groupBy(company_code().alias("company"), F.trunc("TRANSDATE", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("late_postings"),
            F.sum("AMOUNTMST").cast("decimal(28,2)").alias("late_amount"),
            F.max("lag").cast("int").alias("max_lag"),
        )
    )


def unbalanced_vouchers(ledger: DataFrame) -> DataFrame:
    """Journal vouchers whose postings do not net to exactly zero."""
    p = postings(ledger, "DATAAREAID", "VOUCHER", "TRANSDATE", "AMOUNTMST")
    return (
        p.groupBy("DATAAREAID", "VOUCHER")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.sum("AMOUNTMST").cast("decimal(28,2)").alias("imbalance"),
            F.min("TRANSDATE").alias("first_date"),
            F.max("TRANSDATE").alias("last_date"),
        )
        .where(F.col("imbalance") != 0)
    )


def column_maxima(ledger: DataFrame) -> DataFrame:
    """Largest amount, latest transaction date and largest record id; nulls ignored."""
    return ledger.agg(
        F.max("AMOUNTMST").alias("max_amount"),
        F.max("TRANSDATE").alias("max_transdate"),
        F.max("RECID").alias("max_recid"),
    )


def posting_words(ledger: DataFrame) -> DataFrame:
    """One row per white-space separated word of each posting's text, with its position."""
    p = postings(ledger, "TXT")
    return p.select("RECID", F.posexplode(split_words("TXT")).alias("pos", "word"))


def voucher_slices(ledger: DataFrame) -> DataFrame:
    """Slices and searches of each distinct voucher code, counting characters from 0."""
    v = ledger.select("VOUCHER").distinct()
    # The middle ends at the absolute index length - 8; a negative end means an empty range
    # here, not a count from the end as in a Python slice.
    middle = F.substring("VOUCHER", 4, F.greatest(F.length("VOUCHER") - 11, F.lit(0)))
    return v.select(
        "VOUCHER",
        collections.py_slice("VOUCHER", 0, 2).alias("head"),
        collections.py_slice("VOUCHER", -7).alias("tail"),
        middle.alias("middle"),
        F.col("VOUCHER").contains("BSC").alias("has_bsc"),
        collections.find("VOUCHER", "-").alias("first_dash"),
    )


def dimension_list_ops(ledger: DataFrame) -> DataFrame:
    """Size, indexed entries, removal of the first empty entry and appending the company."""
    p = postings(ledger, "DIMENSION", "DATAAREAID")
    return p.select(
        "RECID",
        F.size("DIMENSION").cast("int").alias("n"),
        collections.element_or_null("DIMENSION", 0).alias("department"),
        collections.element_or_null("DIMENSION", 1).alias("cost_centre"),
        collections.remove_first("DIMENSION", "").alias("without_first_empty"),
        F.array_append("DIMENSION", F.col("DATAAREAID")).alias("with_company"),
    )


def voucher_line_numbers(ledger: DataFrame) -> DataFrame:
    """Number the postings of each voucher from 1 in record-id order.

    Vouchers of any size are numbered without gathering one in a single task.
    """
    p = postings(ledger, "DATAAREAID", "VOUCHER")
    numbered = sequence.number_in_large_groups(p, ["DATAAREAID", "VOUCHER"], ["RECID"], "line_no")
    return numbered.select("DATAAREAID", "VOUCHER", "RECID", "line_no")


def keyed_page(
    ledger: DataFrame, company: str = "bsc", offset: int = 0, size: int = 300_000
) -> DataFrame:
    """Rows of one company numbered in (company, record id) order; one page of them."""
    rows = ledger.where(F.col("DATAAREAID") == company).select("DATAAREAID", "RECID")
    page = sequence.global_row_number(rows, ["DATAAREAID", "RECID"], "row_num", first=offset + 1, last=offset + size)
    return page.select("RECID", "row_num")


# Copies of one row are expanded back in chunks of at most this many rows.
COPY_CHUNK = 10_000


def validate_postings(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each posting with the first rule it fails, or a null reason when it is valid.

    Rules in order: the account must exist for the same company (codes compared stripped
    and upper-cased); the currency must be present; and a whole-row copy after the first
    is a repeat.

    Whole-row copies are counted by a partial aggregate, so even a row repeated a huge
    number of times collapses on the map side before any shuffle; the copies are then
    expanded again in chunks of at most ``COPY_CHUNK`` rows, so no array or task holds a
    whole group of copies.
    """
    known = accounts.select(company_code().alias("__co"), F.col("ACCOUNTNUM").alias("__acc")).distinct()
    copies = ledger.groupBy(*ledger.columns).agg(F.count(F.lit(1)).alias("__n"))
    marked = copies.join(
        known.withColumn("__known", F.lit(True)),
        (company_code() == F.col("__co")) & (F.col("ACCOUNTNUM") == F.col("__acc")),
        "left",
    ).drop("__co", "__acc")
    chunk = F.explode(F.sequence(F.lit(0), F.floor((F.col("__n") - 1) / COPY_CHUNK).cast("long")))
    copy_no = F.explode(
        F.sequence(F.col("__chunk") * COPY_CHUNK + 1, F.least((F.col("__chunk") + 1) * COPY_CHUNK, F.col("__n")))
    )
    expanded = marked.withColumn("__chunk", chunk).withColumn("__copy", copy_no)
    reason = (
        F.when(F.col("__known").isNull(), "unknown_account")
        .when(F.col("CURRENCYCODE").isNull(), "missing_currency")
        .when(F.col("__copy") > 1, "repeated_row")
    )
    return expanded.withColumn("reason", reason).drop("__known", "__n", "__chunk", "__copy")


def build_validated_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check postings on landing: valid rows go to the clean table, the rest to quarantine.

    One pass writes both tables as the two outcomes of one partitioned write:
    ``.../outcome=clean`` holds the clean postings and ``.../outcome=quarantine`` the
    rejected ones with their reason.
    """
    checked = validate_postings(read_landed(spark, data_dir, "ledger_trans"), read_landed(spark, data_dir, "ledger_accounts"))
    target = zones.zone_path(spark, "process", "ledger_trans_checked")
    (
        checked.withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
        .write.mode("overwrite")
        .partitionBy("outcome")
        .parquet(target)
    )
    return spark.read.parquet(target).select("RECID", "DATAAREAID", "ACCOUNTNUM", "reason")


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "ledger_trans")


def ledger_trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return trial_balance(_ledger(spark, data_dir))


def ledger_dimension_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension_totals(_ledger(spark, data_dir))


def late_posting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_postings(_ledger(spark, data_dir))


def voucher_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return unbalanced_vouchers(_ledger(spark, data_dir))


def ledger_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_maxima(_ledger(spark, data_dir))


def ledger_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return posting_words(_ledger(spark, data_dir))


def ledger_voucher_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return voucher_slices(_ledger(spark, data_dir))


def ledger_dimension_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension_list_ops(_ledger(spark, data_dir))


def ledger_voucher_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return voucher_line_numbers(_ledger(spark, data_dir))


def ledger_company_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_page(_ledger(spark, data_dir))


def first_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five accounts in (company, account number) order, with their position."""
    accounts = read_landed(spark, data_dir, "ledger_accounts")
    top = sequence.first_rows(accounts, ["DATAAREAID", "ACCOUNTNUM"], 5)
    return top.select(F.col("pos").cast("int"), "DATAAREAID", "ACCOUNTNUM", "ACCOUNTNAME", "ACCOUNTPLTYPE")


def balance_by_account_type(ledger: DataFrame, accounts: DataFrame, enum: DataFrame) -> DataFrame:
    """Monthly movement and closing balance per company and ledger account type.

    The monthly trial balance (already one row per company, account and month) meets the
    chart of accounts on the stripped, upper-cased company and the exact account number;
    an account the chart does not know, or whose type has no description, falls in a null
    type. The closing balance of a type is the running sum of its monthly net movement, so
    accounts without postings in a month still count with their earlier balance.
    """
    tb = trial_balance(ledger)
    types = (
        accounts.select(company_code().alias("__co"), F.col("ACCOUNTNUM").alias("__acc"), "ACCOUNTPLTYPE")
        .join(enum.select(F.col("Value").alias("ACCOUNTPLTYPE"), F.col("Description").alias("account_type")), "ACCOUNTPLTYPE", "left")
        .groupBy("__co", "__acc")
        .agg(F.min("account_type").alias("account_type"))
    )
    typed = tb.join(types, (F.col("company") == F.col("__co")) & (F.col("ACCOUNTNUM") == F.col("__acc")), "left")
    monthly = typed.groupBy("company", "account_type", "month").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("net").cast("decimal(28,2)").alias("net"),
    )
    w = Window.partitionBy("company", "account_type").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("closing", F.sum("net").over(w).cast("decimal(28,2)"))


def account_usage(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every chart-of-accounts entry with its distinct postings and first and last dates.

    Postings meet the chart on the stripped, upper-cased company and the exact account
    number; entries without postings stay with a count of 0, which is how unused accounts
    are found. Postings are aggregated per account before the join.
    """
    p = postings(ledger, "DATAAREAID", "ACCOUNTNUM", "TRANSDATE")
    used = p.groupBy(company_code().alias("__co"), F.col("ACCOUNTNUM").alias("__acc")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("TRANSDATE").alias("first_posting"), F.max("TRANSDATE").alias("last_posting")
    )
    chart = accounts.distinct()
    return chart.join(
        used, (company_code() == F.col("__co")) & (F.col("ACCOUNTNUM") == F.col("__acc")), "left"
    ).select(
        "DATAAREAID",
        "ACCOUNTNUM",
        "ACCOUNTNAME",
        F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("postings"),
        "first_posting",
        "last_posting",
    )


def ledger_account_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_usage(_ledger(spark, data_dir), read_landed(spark, data_dir, "ledger_accounts"))


def account_balance_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_by_account_type(_ledger(spark, data_dir), read_landed(spark, data_dir, "ledger_accounts"), account_type_enum(spark))


# The entries of a posting's dimension list, in order.
DIMENSION_NAMES = ("department", "cost_centre", "purpose")


def dimension_values(ledger: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Each distinct posting with the names of its department, cost centre and purpose.

    The position of an entry in the list says which dimension its number belongs to; the same
    number may have another name under another dimension. Companies are compared stripped and
    upper-cased, numbers exactly. Of several names for one member the first by code point
    counts. An empty, missing or unknown entry has no name.

    The members are reduced to one small table of (company, position, number), which each
    entry joins, so the planner builds one broadcast for all of them and postings are only
    shuffled to drop their copies.
    """
    members = dimensions.groupBy(
        company_code().alias("__co"), F.col("DIMENSIONCODE").alias("__code"), F.col("NUM").alias("__num")
    ).agg(F.min("DESCRIPTION").alias("__name"))
    out = postings(ledger, "DATAAREAID", "DIMENSION").withColumn("__company", company_code())
    for place, name in enumerate(DIMENSION_NAMES):
        entry = blank_to_null(F.get("DIMENSION", place))
        same = (F.col("__company") == F.col("__co")) & (F.col("__code") == F.lit(place)) & (entry == F.col("__num"))
        out = out.join(members, same, "left").withColumn(name, F.col("__name")).drop(*members.columns)
    return out.select("RECID", "DATAAREAID", *DIMENSION_NAMES)


def ledger_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension_values(_ledger(spark, data_dir), read_landed(spark, data_dir, "ledger_dimensions"))


def double_bookings(ledger: DataFrame, days: int = 30) -> DataFrame:
    """Postings that repeat an earlier one: the same amount on the same account under another voucher.

    The earlier posting is at most ``days`` days older; of one day, the lower record id is the
    earlier. Returned with it are record id and voucher of the latest posting that it repeats.
    Amounts of 0 and copies from overlapping extracts repeat nothing.

    In order of date, the latest posting under another voucher is the one just before the
    current run of postings under the same voucher. So no posting is joined with others, and
    an amount booked very often, such as a monthly fee, is split over several tasks.
    """
    booked = postings(ledger, "DATAAREAID", "ACCOUNTNUM", "TRANSDATE", "VOUCHER", "AMOUNTMST").where("AMOUNTMST != 0")
    booked = booked.withColumn("company", company_code()).drop("DATAAREAID")
    group = ["company", "ACCOUNTNUM", "AMOUNTMST"]
    before = {"earlier_recid": "RECID", "earlier_voucher": "VOUCHER", "earlier_date": "TRANSDATE"}
    told = sequence.with_neighbours(booked, group, ["TRANSDATE", "RECID"], previous=before)
    told = told.withColumns({"item": F.struct(*group), "place": F.struct("TRANSDATE", "RECID")}).checkpoint()
    opens_run = F.col("earlier_voucher").isNull() | (F.col("earlier_voucher") != F.col("VOUCHER"))
    out = sequence.with_last_known(
        told.drop(*before), told.where(opens_run), "item", "place", "place", {name: name for name in before}
    )
    return out.where(F.datediff("TRANSDATE", "earlier_date") <= days).select(
        "RECID", "company", "ACCOUNTNUM", "TRANSDATE", "VOUCHER", "AMOUNTMST", "earlier_recid", "earlier_voucher"
    )


def ledger_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return double_bookings(_ledger(spark, data_dir))


def open_items(ledger: DataFrame, as_of: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    """Postings before ``as_of`` that remain unsettled when the oldest are settled first, with amount left and age.

    An account's items are its postings with the sign of its balance. All its other postings
    together settle them by date, then record id, the last one perhaps in part. The amounts
    left add up to the balance; accounts with balance 0 have no rows.

    Balances are partial sums. The running total that finds the open items splits an account
    with very many postings over several tasks.
    """
    zones.checkpoint_root(ledger.sparkSession)
    booked = postings(ledger.where(F.col("TRANSDATE") < F.lit(as_of)), "DATAAREAID", "ACCOUNTNUM", "TRANSDATE", "AMOUNTMST")
    booked = booked.withColumn("company", company_code()).drop("DATAAREAID")
    account = ["company", "ACCOUNTNUM"]
    amount, sign = F.col("AMOUNTMST"), F.signum("balance").cast("int")
    sums = booked.groupBy(*account).agg(
        F.sum(amount).alias("balance"), F.sum(F.greatest(amount, F.lit(0))).alias("debit"), F.sum(F.least(amount, F.lit(0))).alias("credit")
    )
    settled = F.when(F.col("balance") > 0, -F.col("credit")).otherwise(F.col("debit"))
    # From a checkpoint, so that the join can split an account with very many postings.
    accounts = sums.where("balance != 0").select(*account, sign.alias("sign"), settled.alias("settled")).checkpoint()
    items = booked.join(accounts, account).withColumn("size", amount * F.col("sign")).where("size > 0")
    items = sequence.running_total(items, account, ["TRANSDATE", "RECID"], "size", "so_far")
    left = F.least(F.col("size"), F.col("so_far") - F.col("settled"))
    return items.where("so_far > settled").select(
        "RECID", *account, "TRANSDATE", "AMOUNTMST",
        (left * F.col("sign")).cast("decimal(18,2)").alias("open_amount"),
        F.datediff(F.lit(as_of), "TRANSDATE").alias("age_days"),
    )


def ledger_open_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_items(_ledger(spark, data_dir))
