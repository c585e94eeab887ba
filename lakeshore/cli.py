"""Run one job from the command line, for ``spark-submit`` or a scheduler's task.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/checkpoints \\
        lakeshore/cli.py program_dimension --data s3a://lake/landed --out s3a://lake/out/program_dimension

The job reads the landed tables under ``--data``; its result is written to ``--out`` as
Parquet (replacing it), or only counted when ``--out`` is omitted.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeshore.plans import admissions, applicants, engagement, financial_aid, lake_io, ledger, people, program
from lakeshore.sources import landing

# Jobs runnable by name: each takes the session and the folder of landed tables.
JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "program_dimension": program.build_program_dimension,
    "ledger_account_dimension": ledger.build_ledger_account_dimension,
    "crm_landing": landing.crm_landing,
    "erp_landing": landing.erp_landing,
    "composite_key_ingest": landing.composite_key_ingest,
    "person_mart": people.build_person_mart,
    "person_detail_marts": people.build_person_detail_marts,
    "contact_history": people.contact_history,
    "contact_identity_resolution": people.contact_identity_resolution,
    "offering_mart": admissions.build_offering_mart,
    "opportunity_mart": admissions.build_opportunity_mart,
    "opportunity_history": admissions.opportunity_history,
    "admissions_funnel": admissions.admissions_funnel,
    "intake_pace_report": admissions.intake_pace_report,
    "financial_aid_mart": financial_aid.build_financial_aid_mart,
    "event_registration_mart": engagement.event_registration_mart,
    "online_application_marts": applicants.build_applicant_extracts,
    "ledger_trial_balance": ledger.ledger_trial_balance,
    "account_balance_by_type": ledger.account_balance_by_type,
    "ledger_account_usage": ledger.ledger_account_usage,
    "ledger_trans_validation": ledger.build_validated_postings,
    "late_posting_report": ledger.late_posting_report,
    "ledger_voucher_balance_check": ledger.voucher_balance_check,
    "lake_quality_report": lake_io.lake_quality_report,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one lakeshore job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet for every landed table")
    parser.add_argument("--out", help="where to write the result as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"lakeshore-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
