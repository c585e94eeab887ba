"""Checks of the links between landed tables.

Extracts arrive table by table, so a record may refer to another one that was never landed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.sources.landed import read_landed


@dataclass(frozen=True)
class Reference:
    """``child.column`` holds a value of ``parent.key``; columns in ``within`` must be equal too."""

    child: str
    column: str
    parent: str
    key: str
    within: tuple[str, ...] = ()


REFERENCES = [
    Reference("programs", "ie_programtypeid", "program_types", "ie_programtypeid"),
    Reference("programs", "ie_agrupationid", "program_groups", "ie_agrupationid"),
    Reference("programs", "ie_coreid", "programs", "ie_programid"),
    Reference("program_schools", "ie_programid", "programs", "ie_programid"),
    Reference("program_schools", "ie_ieschoolid", "schools", "ie_ieschoolid"),
    Reference("opportunities", "ie_programid", "programs", "ie_programid"),
    Reference("experiences", "contactid", "contacts", "contactid"),
    Reference("opportunities", "contactid", "contacts", "contactid"),
    Reference("fellowships", "contactid", "contacts", "contactid"),
    Reference("ledger_trans", "ACCOUNTNUM", "ledger_accounts", "ACCOUNTNUM", within=("DATAAREAID",)),
]


def _links_to(tables: Mapping[str, DataFrame], links: Sequence[Reference]) -> DataFrame:
    """The report's rows for references that share a parent, its key and further columns."""
    parent = links[0]
    sources = [(parent.parent, parent.key, -1), *((r.child, r.column, number) for number, r in enumerate(links))]
    further = F.struct(*parent.within) if parent.within else F.lit(None)
    keys = [
        tables[table].select(F.col(column).alias("value"), further.alias("within"), F.lit(number).alias("link"))
        for table, column, number in sources
    ]
    held = [F.count_if(F.col("link") == number).alias(f"n{number}") for number in range(len(links))]
    per_key = reduce(DataFrame.unionByName, keys).groupBy("value", "within").agg(F.bool_or(F.col("link") == -1).alias("landed"), *held)

    # Nulls group together, but a null equals nothing, in the further columns too.
    whole = reduce(lambda x, y: x & y, [F.col("within")[c].isNotNull() for c in parent.within], F.lit(True))
    orphan = F.col("value").isNotNull() & ~(F.col("landed") & whole)
    report = []
    for number, r in enumerate(links):
        n = F.col(f"n{number}")
        report.append(
            F.struct(
                F.lit(r.child).alias("child_table"),
                F.lit(r.column).alias("child_column"),
                F.lit(r.parent).alias("parent_table"),
                F.coalesce(F.sum(n), F.lit(0)).alias("child_rows"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), n)), F.lit(0)).alias("null_rows"),
                F.coalesce(F.sum(F.when(orphan, n)), F.lit(0)).alias("orphan_rows"),
                F.count_if(orphan & (n > 0)).alias("orphan_keys"),
            )
        )
    return per_key.agg(F.array(*report).alias("report")).select(F.inline("report"))


def orphan_references(tables: Mapping[str, DataFrame], references: Sequence[Reference] = REFERENCES) -> DataFrame:
    """One row per reference: rows of the child, those without a value and those without a parent.

    All rows count, repeated ones, earlier versions and inactive records too; values are
    compared exactly. ``orphan_keys`` counts the different values without a parent. Parents
    and all their children are counted together, value by value, in one partial aggregate: a
    value that very many rows share is a single row per task before it is shuffled, and nothing
    is joined.
    """
    by_parent: dict[tuple, list[Reference]] = {}
    for r in references:
        by_parent.setdefault((r.parent, r.key, r.within), []).append(r)
    return reduce(DataFrame.unionByName, [_links_to(tables, links) for links in by_parent.values()])


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state of every link between the landed CRM and ledger tables."""
    names = {name for r in REFERENCES for name in (r.child, r.parent)}
    return orphan_references({name: read_landed(spark, data_dir, name) for name in names})
