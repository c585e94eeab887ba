"""Extracts of the online-application system, each record linked to its person in the CRM.

The applicant portal keeps inactive records, and so do these extracts. An application names
its person by id. All other records find theirs by the applicant's e-mail address, because
one person may have applied under several accounts: the lowest contact id with that address.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import zones
from lakeshore.functions.text import normalise_key, strip_text
from lakeshore.plans.admissions import current_opportunities
from lakeshore.plans.people import current_contacts
from lakeshore.sources.landed import read_tables
from lakeshore.sources.lineage import publish_extract


def applicant_persons(applicants: DataFrame) -> DataFrame:
    """(PersonIdOA, PersonId): the lowest contact id with each applicant's e-mail address, or null.

    Both tables are checkpointed, so that Spark can split joins on an applicant or address
    that very many rows share.
    """
    zones.checkpoint_root(applicants.sparkSession)
    people = applicants.select(F.col("contactid").alias("PersonIdOA"), normalise_key("emailaddress1").alias("email"))
    first = people.where(F.col("email").isNotNull()).groupBy("email").agg(F.min("PersonIdOA").alias("PersonId"))
    return people.join(first.checkpoint(), "email", "left").select("PersonIdOA", "PersonId").checkpoint()


def applicant_extracts(
    contacts: DataFrame, opportunities: DataFrame, experiences: DataFrame, fellowships: DataFrame, program_schools: DataFrame
) -> dict[str, DataFrame]:
    """The eight extracts by name, each with its own attributes, PersonIdOA and PersonId."""
    applicants = current_contacts(contacts)
    persons = applicant_persons(applicants)
    applications = current_opportunities(opportunities).where(F.col("ie_onlineapplicationdate").isNotNull())
    background = experiences.dropDuplicates(["ie_experienceid"])

    def given(column: str) -> DataFrame:
        return applicants.where(strip_text(column) != "")

    training = {"ie_experienceid": "RecordId", "ie_organization": "Institution", "ie_position": "Degree"}
    work = {"ie_experienceid": "RecordId", "ie_organization": "Company", "ie_position": "Position"}
    period = {"ie_startdate": "StartDate", "ie_enddate": "EndDate", "ie_countryname": "Country", "statecode": "StateCode"}
    by_email = {
        "Person": (
            applicants,
            {"firstname": "FirstName", "lastname": "LastName", "emailaddress1": "Email", "telephone1": "Phone",
             "gendercode": "GenderCode", "statecode": "StateCode", "createdon": "CreationDate"},
        ),
        "AcademicTraining": (background.where("ie_experiencetype = 'Academic'"), training | period),
        "ProfessionalExperience": (background.where("ie_experiencetype = 'Professional'"), work | period),
        "AdmissionTest": (
            fellowships.dropDuplicates(["ie_applicationfafellowshipid"]),
            {"ie_applicationfafellowshipid": "RecordId", "ie_enrollmentid": "EnrollmentId", "ie_name": "Name",
             "ie_status": "Status", "statecode": "StateCode"},
        ),
        "AppliedInstitution": (
            applications.join(program_schools, "ie_programid").select("contactid", "ie_ieschoolid").dropna().distinct(),
            {"ie_ieschoolid": "SchoolId"},
        ),
        "LanguageCompetence": (
            given("ie_communicationlanguage"), {"ie_communicationlanguage": "Language", "statecode": "StateCode"}
        ),
        "NationalityRecord": (given("ie_homecountry"), {"ie_homecountry": "Country", "statecode": "StateCode"}),
    }
    extracts = {}
    for name, (records, columns) in by_email.items():
        own = records.select(F.col("contactid").alias("PersonIdOA"), *(F.col(c).alias(out) for c, out in columns.items()))
        extracts[name] = own.join(persons, "PersonIdOA", "left")

    known = persons.select(F.col("PersonIdOA").alias("PersonId"))
    extracts["OnlineApplication"] = applications.select(
        F.col("contactid").alias("PersonIdOA"),
        F.col("opportunityid").alias("ApplicationId"),
        F.col("ie_programid").alias("ProgramId"),
        F.col("ie_offeringname").alias("OfferingName"),
        F.col("ie_onlineapplicationdate").alias("ApplicationDate"),
        F.col("ie_onlineapplicationprogress").alias("Progress"),
        F.col("statecode").alias("StateCode"),
    ).join(known, F.col("PersonIdOA") == F.col("PersonId"), "left")
    return extracts


def build_applicant_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight extracts, replacing them, and report each one's records and linked records."""
    names = ("contacts", "opportunities", "experiences", "fellowships", "program_schools")
    extracts = applicant_extracts(*read_tables(spark, data_dir, *names))
    code = "lakeshore.plans.applicants.build_applicant_extracts"
    reports = [
        publish_extract(records, f"applicants/{name}", code).agg(
            F.lit(name).alias("extract"), F.count(F.lit(1)).alias("records"), F.count("PersonId").alias("linked")
        )
        for name, records in extracts.items()
    ]
    return reduce(DataFrame.unionByName, reports)
