"""Lake ingestion and dimensional conformance on PySpark.

The library lands operational tables (CRM, ERP ledger, marketing exports) in a data lake
with run lineage, conforms them into dimensions and builds analysis marts. Every operator
is a ``DataFrame -> DataFrame`` function built from Spark's own expressions, so Catalyst
plans, prunes and pushes down the whole job.
"""

__all__ = ["zones"]
