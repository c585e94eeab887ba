"""Financial aid marts: fellowships ranked, pivoted and summed per aid.

Fellowship rows carry their aid's fields; an aid has a handful of fellowships, so every
per-aid window or list is small, and the per-aid sums are partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text import strip_text
from lakeshore.operators import rollup, sequence
from lakeshore.operators.versions import best_known, distinct_rows
from lakeshore.plans.people import current_contacts
from lakeshore.sources.lineage import publish_extract
from lakeshore.sources.landed import read_landed

AID = "ie_financialaidid"
FELLOWSHIP = "ie_applicationfafellowshipid"


def is_approved(c: Column | str = "ie_status") -> Column:
    """Status stripped and case-folded equals 'approved'; a missing status is not approved."""
    return F.coalesce(F.lower(strip_text(c)) == "approved", F.lit(False))


def is_granted(c: Column | str = "ie_aidstatus") -> Column:
    return F.coalesce(F.lower(strip_text(c)) == "granted", F.lit(False))


def active_fellowships(fellowships: DataFrame) -> DataFrame:
    """Active fellowships, one per id (rows sharing an id are copies)."""
    return distinct_rows(fellowships.where(F.col("statecode") == 0))


def aid_rows(fellowships: DataFrame) -> DataFrame:
    """One row per aid with its own fields, which its fellowships carry.

    Each field is the non-null value on the aid's rows. Where these differ, the most recently
    changed fellowship decides, then the one with the lowest id.
    """
    fields = ("ie_enrollmentid", "contactid", "ie_aidstatus", "ie_aidstatecode")
    return best_known(fellowships, [AID], {c: (F.col(c), F.col(c).isNotNull()) for c in fields}, "modifiedon", FELLOWSHIP)


def granted_amounts(fellowships: DataFrame) -> DataFrame:
    """Per aid: the sum of all approved fellowship amounts when the aid is granted, else 0."""
    aids = aid_rows(fellowships)
    sums = (
        active_fellowships(fellowships)
        .where(is_approved())
        .groupBy(AID)
        .agg(F.sum("ie_amount").alias("__sum"))
    )
    return aids.join(sums, AID, "left").select(
        AID,
        F.when(is_granted(), F.coalesce(F.col("__sum"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("decimal(28,2)")
        .alias("amount_granted"),
    )


def conditional_amount_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return granted_amounts(read_landed(spark, data_dir, "fellowships"))


def fellowship_names(fellowships: DataFrame) -> DataFrame:
    """Per aid: its active fellowship names, stripped, sorted and comma-joined."""
    aids = fellowships.select(AID).distinct()
    name = strip_text("ie_name")
    lists = active_fellowships(fellowships).groupBy(AID).agg(
        rollup.sorted_text_list(F.when(name != "", name)).alias("names")
    )
    return aids.join(lists, AID, "left").select(AID, "names")


def string_list_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    return fellowship_names(read_landed(spark, data_dir, "fellowships"))


def priority_order() -> list[Column]:
    """Approved first, then most recently changed (nulls last), then lowest id."""
    return [is_approved().desc(), F.col("modifiedon").desc_nulls_last(), F.col(FELLOWSHIP).asc()]


def priority_fellowships(fellowships: DataFrame, n: int = 3) -> DataFrame:
    ranked = sequence.top_n_per_key(active_fellowships(fellowships), [AID], priority_order(), n, "rank")
    return ranked.select(AID, F.col("rank").cast("int"), FELLOWSHIP)


def priority_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    return priority_fellowships(read_landed(spark, data_dir, "fellowships"))


def largest_fellowships(fellowships: DataFrame, n: int = 3) -> DataFrame:
    """Per aid: the ``n`` largest fellowships' names and amounts in numbered columns."""
    aids = fellowships.select(AID).distinct()
    order = [F.col("ie_amount").desc_nulls_last(), F.col(FELLOWSHIP).asc()]
    pivot = rollup.top_n_pivot(
        active_fellowships(fellowships), AID, order, n, {"ie_name": "name_{k}", "ie_amount": "amount_{k}"}
    )
    cols = [c for k in range(1, n + 1) for c in (f"name_{k}", f"amount_{k}")]
    return aids.join(pivot, AID, "left").select(AID, *cols)


def top_n_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return largest_fellowships(read_landed(spark, data_dir, "fellowships"))


def financial_aid_mart(fellowships: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per active aid of an active person with three fellowship slots and the granted amount."""
    people = current_contacts(contacts).where(F.col("statecode") == 0).select("contactid")
    aids = aid_rows(fellowships).where(F.col("ie_aidstatecode") == 0).join(people, "contactid", "left_semi")
    slots = rollup.top_n_pivot(
        active_fellowships(fellowships),
        AID,
        priority_order(),
        3,
        {
            "ie_name": "Fellowship{k}",
            "ie_discounttype": "Fellowship{k}Type",
            "ie_status": "Fellowship{k}Status",
            "ie_amount": "Fellowship{k}Amount",
        },
    )
    amounts = granted_amounts(fellowships)
    out = aids.join(amounts, AID, "left").join(slots, AID, "left")
    slot_cols = [
        f"Fellowship{k}{suffix}" for k in range(1, 4) for suffix in ("", "Type", "Status", "Amount")
    ]
    return out.select(
        F.col(AID).alias("FinancialAidId"),
        F.col("ie_enrollmentid").alias("EnrollmentId"),
        F.col("contactid").alias("PersonId"),
        F.col("ie_aidstatus").alias("FinancialAidStatus"),
        F.col("amount_granted").alias("AmountGranted"),
        *slot_cols,
    )


def build_financial_aid_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the FinancialAid extract to the process zone, replacing it."""
    mart = financial_aid_mart(read_landed(spark, data_dir, "fellowships"), read_landed(spark, data_dir, "contacts"))
    return publish_extract(mart, "financial_aid", "lakeshore.plans.financial_aid.build_financial_aid_mart").select(*mart.columns)
