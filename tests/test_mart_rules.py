"""Rules of the CRM marts, each shown on a few rows made up for the test."""

import datetime as dt

from pytest import approx

from lakeshore.plans import admissions, applicants, people
from lakeshore.sources.schemas import LANDED_SCHEMAS

MOMENT = dt.datetime(2021, 1, 1, 12)


def day(n):
    return MOMENT + dt.timedelta(days=n)


def table(spark, name, rows):
    schema = LANDED_SCHEMAS[name]
    return spark.createDataFrame([tuple(({"statecode": 0, "modifiedon": MOMENT} | r).get(c) for c in schema.names) for r in rows], schema)


def test_person_mart(spark):
    contacts = table(spark, "contacts", [
        {"contactid": "a", "firstname": "Ann", "lastname": "Old", "modifiedon": day(0)},
        {"contactid": "a", "firstname": "Ann", "lastname": "Oak", "modifiedon": day(1), "telephone1": "1"},
        {"contactid": "b", "firstname": "Bo", "lastname": None},
        {"contactid": "gone", "firstname": "G", "lastname": "G", "modifiedon": day(0)},
        {"contactid": "gone", "firstname": "G", "lastname": "G", "modifiedon": day(1), "statecode": 1},
    ])
    job = {"contactid": "a", "ie_experiencetype": "Professional"}
    experiences = table(spark, "experiences", [
        job | {"ie_experienceid": "1", "ie_startdate": dt.date(2010, 1, 1), "ie_enddate": dt.date(2012, 1, 1), "ie_countryname": "Spain"},
        job | {"ie_experienceid": "1", "ie_startdate": dt.date(2010, 1, 1), "ie_enddate": dt.date(2012, 1, 1), "ie_countryname": "Spain"},
        job | {"ie_experienceid": "2", "ie_startdate": dt.date(2011, 1, 1), "ie_enddate": dt.date(2013, 1, 1), "ie_countryname": " spain "},
        job | {"ie_experienceid": "3", "ie_startdate": dt.date(2026, 12, 1), "ie_countryname": "España"},  # still going on
        job | {"ie_experienceid": "4", "ie_startdate": dt.date(2020, 1, 1), "ie_enddate": dt.date(2019, 1, 1), "ie_countryname": " "},
        job | {"ie_experienceid": "5", "ie_startdate": dt.date(2000, 1, 1), "ie_countryname": "Peru", "statecode": 1},
        job | {"ie_experienceid": "6", "ie_experiencetype": "Academic", "ie_startdate": dt.date(1990, 1, 1), "ie_countryname": "France"},
        job | {"ie_experienceid": "7", "ie_experiencetype": "Travel", "ie_countryname": "Chile"},
    ])
    got = {r.PersonId: r for r in people.person_mart(contacts, experiences).collect()}
    assert sorted(got) == ["a", "b"]
    assert (got["a"].FullName, got["a"].Telephone, got["a"].VisitedCountries, got["a"].LastUpdate) == ("Ann Oak", "1", 2, day(1))
    assert got["a"].TotalYearsExperience == approx((1096 + 31) / 365.25)
    assert (got["b"].FullName, got["b"].TotalYearsExperience, got["b"].VisitedCountries) == (None, 0, 0)


def test_opportunity_mart(spark):
    contacts = table(spark, "contacts", [
        {"contactid": "a", "ie_initialcontact": "old", "modifiedon": day(0)},
        {"contactid": "a", "ie_initialcontact": "Fair", "modifiedon": day(1)},
        {"contactid": "gone", "statecode": 1},
    ])
    opportunities = table(spark, "opportunities", [
        {"opportunityid": "1", "contactid": "a", "statuscode": 5, "modifiedon": day(0)},
        {"opportunityid": "1", "contactid": "a", "statuscode": 7, "modifiedon": day(2), "statecode": 2, "ie_initialcontact": "Web"},
        {"opportunityid": "2", "contactid": "a", "statuscode": 8, "ie_programid": "p"},
        {"opportunityid": "3", "contactid": "gone"}, {"opportunityid": "4", "contactid": None}, {"opportunityid": "5", "contactid": "x"},
        {"opportunityid": "6", "contactid": "a", "modifiedon": day(0)}, {"opportunityid": "6", "contactid": "x", "modifiedon": day(1)},
    ])
    label = ("opportunity", "statuscode", 1033)
    labels = spark.createDataFrame(
        [(*label, 7, "Lost"), ("opportunity", "statuscode", 3082, 7, "Perdida"), ("contact", "statuscode", 1033, 8, "Other"), (*label, 5, "Open")],
        LANDED_SCHEMAS["option_labels"],
    )
    rows = admissions.opportunity_mart(opportunities, contacts, labels).collect()
    got = {r.OpportunityId: (r.PersonId, r.OpportunityStatus, r.OppInitialContact, r.InitialContact, r.ProgramId) for r in rows}
    assert len(rows) == 2 and got == {"1": ("a", "Lost", "Web", "Fair", None), "2": ("a", None, None, "Fair", "p")}


def test_applicant_extracts(spark):
    contacts = table(spark, "contacts", [
        {"contactid": "a", "emailaddress1": " Ann@example.org", "ie_homecountry": " "},
        {"contactid": "b", "emailaddress1": "ann@example.org", "statecode": 1, "ie_homecountry": "Spain"},
        {"contactid": "c", "emailaddress1": "", "ie_communicationlanguage": "English"},
    ])
    opportunities = table(spark, "opportunities", [
        {"opportunityid": "1", "contactid": "b", "ie_programid": "p", "ie_onlineapplicationdate": day(0), "statecode": 1},
        {"opportunityid": "2", "contactid": "x", "ie_programid": "p", "ie_onlineapplicationdate": day(0)},
        {"opportunityid": "3", "contactid": "b", "ie_programid": "p", "ie_onlineapplicationdate": day(0)},
        {"opportunityid": "4", "contactid": "a", "ie_programid": "p"},
    ])
    experiences = table(spark, "experiences", [
        {"ie_experienceid": "1", "contactid": "b", "ie_experiencetype": "Academic", "statecode": 1},
        {"ie_experienceid": "1", "contactid": "b", "ie_experiencetype": "Academic", "statecode": 1},
        {"ie_experienceid": "2", "contactid": "x", "ie_experiencetype": "Professional"},
    ])
    aids = table(spark, "fellowships", [{"ie_applicationfafellowshipid": "f", "contactid": "c"}])
    schools = table(spark, "program_schools", [{"ie_programid": "p", "ie_ieschoolid": "s"}, {"ie_programid": "p", "ie_ieschoolid": None}])
    got = {
        name: sorted((r.PersonIdOA, r.PersonId) for r in df.collect())
        for name, df in applicants.applicant_extracts(contacts, opportunities, experiences, aids, schools).items()
    }
    assert got == {
        "Person": [("a", "a"), ("b", "a"), ("c", None)],
        "OnlineApplication": [("b", "b"), ("b", "b"), ("x", None)],
        "AcademicTraining": [("b", "a")],
        "ProfessionalExperience": [("x", None)],
        "AdmissionTest": [("c", None)],
        "AppliedInstitution": [("b", "a"), ("x", None)],
        "LanguageCompetence": [("c", None)],
        "NationalityRecord": [("b", "a")],
    }


def test_intake_pace(spark):
    programs = table(spark, "programs", [{"ie_programid": "p", "ie_programtype": 1}])
    intake = dt.datetime(2021, 9, 1)

    def before(days):
        return intake - dt.timedelta(days=days)

    own = {"ie_programid": "p", "ie_offeringname": " sep-2021"}
    df = table(spark, "opportunities", [
        # Created 15 days ahead, won 7 days ahead and opened again later.
        own | {"opportunityid": "1", "createdon": before(15), "modifiedon": before(15)},
        own | {"opportunityid": "1", "createdon": before(15), "modifiedon": before(7), "statecode": 1},
        own | {"opportunityid": "1", "createdon": before(15), "modifiedon": before(6), "ie_onlineapplicationdate": before(14)},
        own | {"opportunityid": "2", "createdon": before(900), "ie_onlineapplicationdate": before(-1)},
        own | {"opportunityid": "3", "createdon": before(-3)},
        own | {"opportunityid": "4", "createdon": before(500), "ie_offeringname": "SEP-2020"},
        own | {"opportunityid": "5", "createdon": before(5), "ie_offeringname": "Fall 2021"},
        own | {"opportunityid": "6", "createdon": None, "ie_programid": "x"},
    ])
    rows = {(r.program_type, r.intake_date.year, r.weeks_before): tuple(r)[3:] for r in admissions.intake_pace(df, programs).collect()}
    assert len(rows) == 3 * 53
    assert [rows[1, 2021, w] for w in (52, 3, 2, 1, 0)] == [
        (1, 0, 0, 0, 0, 0), (1, 0, 0, 1, 0, 0), (2, 1, 0, 1, 0, 0), (2, 1, 1, 1, 0, 0), (2, 1, 1, 1, 0, 0)
    ]
    assert rows[1, 2020, 0] == (1, 0, 0, None, None, None) and rows[None, 2021, 0] == (0, 0, 0, None, None, None)
