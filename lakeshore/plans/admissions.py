"""Admissions marts over opportunities: intakes, offerings, funnels and the Opportunity extract.

Opportunities arrive in versions; the current one is the latest ``modifiedon`` per
``opportunityid``. A placeholder contact can own a large share of them. AQE splits its
partition of the join on ``contactid``, because the people come from a checkpoint: it cannot
split a join whose other side continues the stage that selected the latest versions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore import zones
from lakeshore.functions.calendar import academic_year, intake_date
from lakeshore.functions.text import normalise_key, strip_text
from lakeshore.operators.lookup import exclude_flagged, first_match, option_set_decode
from lakeshore.operators.sequence import with_last_known
from lakeshore.operators.versions import distinct_rows, latest_per_key
from lakeshore.plans.people import current_contacts
from lakeshore.sources.lineage import publish_extract
from lakeshore.plans.program import fictitious_programs
from lakeshore.sources import hadoop_fs
from lakeshore.sources.landed import read_landed

# Default season of each intake month (month number, season name), used when the caller
# gives no table of its own.
DEFAULT_SEASONS = [
    (1, "Winter"),
    (2, "Winter"),
    (3, "Spring"),
    (4, "Spring"),
    (5, "Spring"),
    (6, "Summer"),
    (7, "Summer"),
    (8, "Summer"),
    (9, "Autumn"),
    (10, "Autumn"),
    (11, "Autumn"),
    (12, "Winter"),
]

# Default sales deadline offset in days per program type code (negative: before the start).
DEFAULT_DEADLINE_OFFSETS = [(1, -90), (2, -60), (3, -30), (4, -15), (5, -30), (6, -120)]

_SEASON_SCHEMA = T.StructType([T.StructField("month", T.IntegerType()), T.StructField("season", T.StringType())])
_OFFSET_SCHEMA = T.StructType([T.StructField("programtype", T.IntegerType()), T.StructField("days", T.IntegerType())])


def current_opportunities(opportunities: DataFrame) -> DataFrame:
    return latest_per_key(opportunities, ["opportunityid"], "modifiedon")


def intake_calendar(opportunities: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per distinct intake name: first day of its month, season and academic year.

    Malformed names keep their row with null derived fields.
    """
    names = opportunities.select("ie_offeringname").where(F.col("ie_offeringname").isNotNull()).distinct()
    dated = names.withColumn("intake_date", intake_date("ie_offeringname"))
    s = seasons.select(F.col("month").alias("__m"), F.col("season"))
    return dated.join(s, F.month("intake_date") == F.col("__m"), "left").select(
        "ie_offeringname", "intake_date", "season", academic_year("intake_date").alias("academic_year")
    )


def build_intake_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    seasons = spark.createDataFrame(DEFAULT_SEASONS, _SEASON_SCHEMA)
    return intake_calendar(read_landed(spark, data_dir, "opportunities"), seasons)


def sales_deadlines(opportunities: DataFrame, programs: DataFrame, offsets: DataFrame) -> DataFrame:
    """Start date of each current opportunity shifted by its program type's offset."""
    opp = current_opportunities(opportunities).select("opportunityid", "ie_startdate", "ie_programid")
    p = programs.select(F.col("ie_programid").alias("__pid"), F.col("ie_programtype").alias("__ptype"))
    o = offsets.select(F.col("programtype").alias("__code"), F.col("days").alias("__days"))
    joined = opp.join(p, F.col("ie_programid") == F.col("__pid"), "left").join(
        o, F.col("__ptype") == F.col("__code"), "left"
    )
    return joined.select(
        "opportunityid", "ie_startdate", F.date_add("ie_startdate", F.col("__days")).alias("deadline")
    )


def build_sales_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    offsets = spark.createDataFrame(DEFAULT_DEADLINE_OFFSETS, _OFFSET_SCHEMA)
    return sales_deadlines(read_landed(spark, data_dir, "opportunities"), read_landed(spark, data_dir, "programs"), offsets)


def funnel(opportunities: DataFrame) -> DataFrame:
    """Per program and academic year: opportunities, open, won, lost, applications, people."""
    opp = current_opportunities(opportunities).where(F.col("ie_programid").isNotNull())
    year = academic_year(intake_date("ie_offeringname"))
    return (
        opp.withColumn("academic_year", year)
        .groupBy("ie_programid", "academic_year")
        .agg(
            F.count(F.lit(1)).alias("opportunities"),
            F.count(F.when(F.col("statecode") == 0, 1)).alias("open"),
            F.count(F.when(F.col("statecode") == 1, 1)).alias("won"),
            F.count(F.when(F.col("statecode") == 2, 1)).alias("lost"),
            F.count("ie_onlineapplicationdate").alias("applications"),
            F.count_distinct("contactid").alias("people"),
        )
    )


def admissions_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel(read_landed(spark, data_dir, "opportunities"))


def offerings(opportunities: DataFrame, programs: DataFrame) -> DataFrame:
    """Distinct (program, intake) offerings of real programs with calendar fields."""
    intake = F.upper(strip_text("ie_offeringname"))
    o = (
        opportunities.where(F.col("ie_programid").isNotNull() & F.col("ie_offeringname").isNotNull())
        .select(F.col("ie_programid").alias("ProgramId"), intake.alias("Intake"))
        .where(F.col("Intake") != "")
        .distinct()
    )
    o = exclude_flagged(o, fictitious_programs(programs), "ProgramId", "ie_programid")
    return o.select(
        "ProgramId",
        "Intake",
        intake_date("Intake").alias("IntakeDate"),
        academic_year(intake_date("Intake")).alias("AcademicYear"),
    )


def build_offering_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Offering extract, with the Program and ProgramSchools extracts of real programs."""
    programs = read_landed(spark, data_dir, "programs")
    real = exclude_flagged(programs, fictitious_programs(programs), "ie_programid")
    links = read_landed(spark, data_dir, "program_schools").join(real.select("ie_programid"), "ie_programid", "left_semi")
    publish_extract(real, "program", "lakeshore.plans.admissions.build_offering_mart")
    publish_extract(links, "program_schools", "lakeshore.plans.admissions.build_offering_mart")
    mart = offerings(read_landed(spark, data_dir, "opportunities"), programs)
    return publish_extract(mart, "offering", "lakeshore.plans.admissions.build_offering_mart").select(*mart.columns)


def opportunity_mart(opportunities: DataFrame, contacts: DataFrame, labels: DataFrame) -> DataFrame:
    """Every current opportunity of an active current person, with decoded status."""
    zones.checkpoint_root(contacts.sparkSession)
    people = current_contacts(contacts).where(F.col("statecode") == 0).select(
        F.col("contactid").alias("__person"),
        F.col("ie_initialcontactcategory").alias("InitialContactCategory"),
        F.col("ie_initialcontact").alias("InitialContact"),
    ).checkpoint()
    opp = current_opportunities(opportunities).join(people, F.col("contactid") == F.col("__person"))
    opp = option_set_decode(opp, labels, "opportunity", {"statuscode": "OpportunityStatus"})
    return opp.select(
        F.col("opportunityid").alias("OpportunityId"),
        F.col("contactid").alias("PersonId"),
        F.col("ie_programid").alias("ProgramId"),
        F.col("ie_offeringname").alias("OfferingName"),
        "OpportunityStatus",
        F.col("ie_startdate").alias("StartingDate"),
        F.col("ie_enddate").alias("EndingDate"),
        F.col("ie_onlineapplicationdate").alias("OnlineApplicationDate"),
        F.col("ie_onlineapplicationprogress").alias("OnlineApplicationProgress"),
        F.col("ie_initialcontactcategory").alias("OppInitialContactCategory"),
        F.col("ie_initialcontact").alias("OppInitialContact"),
        "InitialContactCategory",
        "InitialContact",
        F.col("createdon").alias("CreationDate"),
        F.col("modifiedon").alias("LastUpdate"),
    )


def build_opportunity_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Opportunity extract to the process zone, replacing it."""
    mart = opportunity_mart(
        read_landed(spark, data_dir, "opportunities"),
        read_landed(spark, data_dir, "contacts"),
        read_landed(spark, data_dir, "option_labels"),
    )
    return publish_extract(mart, "opportunity", "lakeshore.plans.admissions.build_opportunity_mart").select(*mart.columns)


def staged_current_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current version of every opportunity through a staging table.

    The staging result (latest version per opportunity) is written to a folder made for
    this run, the export is written from it with the key first, and the staging folder is
    removed once the export exists.
    """
    opp = read_landed(spark, data_dir, "opportunities")
    staging = os.path.join(zones.run_folder(spark, "opportunity_staging"), "staging")
    current_opportunities(opp).write.mode("overwrite").parquet(staging)
    export = zones.zone_path(spark, "process", "opportunity_current")
    spark.read.parquet(staging).select(*opp.columns).write.mode("overwrite").parquet(export)
    hadoop_fs.remove_own_folder(spark, staging)
    return spark.read.parquet(export)


def approx_people_per_program(opportunities: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Approximate distinct contacts per program, exact for small programs.

    One HyperLogLog++ pass (``approx_count_distinct``, relative standard deviation
    ``rsd``) estimates every program. Programs estimated below ``exact_below`` are then
    counted exactly from their own rows only, which are few by construction, so small
    counts carry no estimation error while large ones never need an exact distinct.
    """
    o = opportunities.where(F.col("ie_programid").isNotNull() & F.col("contactid").isNotNull()).select(
        "ie_programid", "contactid"
    )
    approx = o.groupBy("ie_programid").agg(F.approx_count_distinct("contactid", rsd).alias("__approx"))
    small = approx.where(F.col("__approx") < exact_below).select("ie_programid")
    exact = (
        o.join(small, "ie_programid", "left_semi")
        .distinct()
        .groupBy("ie_programid")
        .agg(F.count(F.lit(1)).alias("__exact"))
    )
    return approx.join(exact, "ie_programid", "left").select(
        "ie_programid", F.coalesce(F.col("__exact"), F.col("__approx")).cast("double").alias("approx_people")
    )


def approx_distinct_contacts_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_people_per_program(read_landed(spark, data_dir, "opportunities"))


def applicant_links(
    applicants: DataFrame, contacts: DataFrame, opportunities: DataFrame, fellowships: DataFrame
) -> DataFrame:
    """Link applicant records to CRM persons: enrollment id, then opportunity id, then e-mail.

    ``applicants`` holds (applicant_id, email, enrollment_id, opportunity_id). Each rule is
    its own left equi-join producing at most one person per applicant value (the lowest
    contact id), and the first rule that finds a known person wins; there is no OR join.
    """
    persons = current_contacts(contacts).select("contactid", normalise_key("emailaddress1").alias("__email"))
    known = persons.select(F.col("contactid").alias("__cid"))

    def first_person(pairs: DataFrame, key: str, out: str) -> DataFrame:
        return (
            pairs.join(known, F.col("__p") == F.col("__cid"), "left_semi")
            .groupBy(key)
            .agg(F.min("__p").alias(out))
        )

    by_enrollment = first_person(
        fellowships.select(F.col("ie_enrollmentid").alias("__enr"), F.col("contactid").alias("__p")), "__enr", "__p_enr"
    )
    by_opportunity = first_person(
        current_opportunities(opportunities).select(F.col("opportunityid").alias("__opp"), F.col("contactid").alias("__p")),
        "__opp",
        "__p_opp",
    )
    by_email = first_person(
        persons.where(F.col("__email").isNotNull()).select("__email", F.col("contactid").alias("__p")), "__email", "__p_mail"
    )
    a = applicants.withColumn("__norm", normalise_key("email"))
    linked = (
        a.join(by_enrollment, F.col("enrollment_id") == F.col("__enr"), "left")
        .join(by_opportunity, F.col("opportunity_id") == F.col("__opp"), "left")
        .join(by_email, F.col("__norm") == F.col("__email"), "left")
    )
    rule = (
        F.when(F.col("__p_enr").isNotNull(), "enrollment")
        .when(F.col("__p_opp").isNotNull(), "opportunity")
        .when(F.col("__p_mail").isNotNull(), "email")
    )
    return linked.select(
        "applicant_id",
        "email",
        F.coalesce("__p_enr", "__p_opp", "__p_mail").alias("person_id"),
        rule.alias("link_rule"),
    )


def opportunity_versions(opportunities: DataFrame) -> DataFrame:
    """Every opportunity version with its validity interval and status transition.

    Versions are the distinct rows per (opportunityid, modifiedon). A version is valid from
    its ``modifiedon`` until the next version's (open for the latest); ``previous_status``
    is the status code of the version before, and ``status_changed`` says whether it
    differs (two missing codes count as equal; a first version has no change).
    """
    from lakeshore.operators import sequence
    from lakeshore.operators.versions import distinct_rows

    v = distinct_rows(opportunities.select("opportunityid", "modifiedon", "statuscode", "statecode"))
    both = sequence.with_neighbours(
        v,
        ["opportunityid"],
        ["modifiedon"],
        previous={"prev_statuscode": "statuscode"},
        following={"next_modifiedon": "modifiedon"},
        seq="version",
    )
    return both.select(
        "opportunityid",
        "version",
        F.col("modifiedon").alias("valid_from"),
        F.col("next_modifiedon").alias("valid_to"),
        "statuscode",
        "statecode",
        F.col("prev_statuscode").alias("previous_status"),
        F.when(F.col("version") > 1, ~F.col("statuscode").eqNullSafe(F.col("prev_statuscode")))
        .otherwise(F.lit(False))
        .alias("status_changed"),
    )


def opportunity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return opportunity_versions(read_landed(spark, data_dir, "opportunities"))


def contacts_with_opportunities_and_fellowships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts with opportunities, with fellowships, or both (null counts as a member)."""
    from lakeshore.operators.rollup import key_set_membership

    a = read_landed(spark, data_dir, "opportunities").select("contactid")
    b = read_landed(spark, data_dir, "fellowships").select("contactid")
    return key_set_membership(a, b, "contactid")


def enrollment_recommenders(enrollments: DataFrame, links: DataFrame, recommenders: DataFrame) -> DataFrame:
    """Each enrollment with its recommenders' names, stripped, sorted and comma-joined.

    ``enrollments`` holds EnrollmentId, PersonId and EnrollmentStatus (one row per
    enrollment record, repeats kept), ``links`` (EnrollmentId, RecommenderId) one row per
    recommendation, and ``recommenders`` (RecommenderId, Name). Recommendations naming an
    unknown recommender are ignored; no recommendation gives null.
    """
    from lakeshore.operators.rollup import sorted_text_list

    named = links.join(recommenders.select("RecommenderId", strip_text("Name").alias("__name")), "RecommenderId")
    lists = named.groupBy("EnrollmentId").agg(sorted_text_list(F.col("__name")).alias("Recommenders"))
    return enrollments.select("EnrollmentId", "PersonId", "EnrollmentStatus").join(lists, "EnrollmentId", "left")


def first_known_people(opportunities: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every current opportunity with its person's name and entry channel as first recorded."""
    zones.checkpoint_root(contacts.sparkSession)
    recorded = ["firstname", "lastname", "ie_initialcontactcategory", "ie_initialcontact"]
    people = first_match(contacts, "contactid", F.col("modifiedon"), recorded).checkpoint()
    return current_opportunities(opportunities).select("opportunityid", "contactid").join(people, "contactid", "left").select(
        "opportunityid", "contactid", *recorded
    )


def opportunities_with_first_known_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_known_people(read_landed(spark, data_dir, "opportunities"), read_landed(spark, data_dir, "contacts"))


def step_times(opportunities: DataFrame) -> DataFrame:
    """Per program, the median days from interest to application and from interest to closing.

    An opportunity closes with its first version that is won or lost. Medians are exact.
    """
    current = F.max_by(F.struct("ie_programid", "createdon", "ie_onlineapplicationdate"), "modifiedon")
    closed = F.min(F.when(F.col("statecode").isin(1, 2), F.col("modifiedon")))
    each = opportunities.groupBy("opportunityid").agg(current.alias("now"), closed.alias("closed")).select("now.*", "closed")
    to_apply, to_close = (F.datediff(end, "createdon") for end in ("ie_onlineapplicationdate", "closed"))
    return each.where(F.col("ie_programid").isNotNull()).groupBy("ie_programid").agg(
        F.count(F.lit(1)).alias("opportunities"),
        F.count("ie_onlineapplicationdate").alias("applied"),
        F.median(to_apply).alias("median_days_to_apply"),
        F.count("closed").alias("closed"),
        F.median(to_close).alias("median_days_to_close"),
    )


def admissions_step_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return step_times(read_landed(spark, data_dir, "opportunities"))


def entry_channels(opportunities: DataFrame, contacts: DataFrame) -> DataFrame:
    """Opportunities and wins per entry channel, as recorded on the opportunity and on its person.

    Counts active people's current opportunities. Channels are compared stripped and in
    lower case; a missing one is a channel of its own.
    """
    zones.checkpoint_root(contacts.sparkSession)
    channel = normalise_key("ie_initialcontactcategory")
    people = current_contacts(contacts).where(F.col("statecode") == 0).select("contactid", channel.alias("theirs")).checkpoint()
    own = current_opportunities(opportunities).select("contactid", channel.alias("own"), (F.col("statecode") == 1).alias("won"))
    pairs = own.join(people, "contactid").groupBy("own", "theirs").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("won").alias("n_won")
    )
    each = pairs.withColumn("channel", F.explode(F.array_distinct(F.array("own", "theirs"))))
    on_own, on_theirs = (F.col("channel").eqNullSafe(F.col(side)) for side in ("own", "theirs"))

    def total(condition, count: str, name: str):
        return F.sum(F.when(condition, F.col(count)).otherwise(0)).alias(name)

    return each.groupBy("channel").agg(
        total(on_own, "n", "on_opportunity"),
        total(on_theirs, "n", "on_person"),
        total(on_own & on_theirs, "n", "on_both"),
        total(on_own, "n_won", "won_on_opportunity"),
        total(on_theirs, "n_won", "won_on_person"),
    )


def entry_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return entry_channels(read_landed(spark, data_dir, "opportunities"), read_landed(spark, data_dir, "contacts"))


def contacts_as_of(opportunities: DataFrame, contacts: DataFrame) -> DataFrame:
    """Each current opportunity with its person's details as they were known when it was created.

    Reports on how admissions went, and models learned from them, must not see what was
    learned about a person afterwards. Later versions of a contact never change the result.
    An opportunity whose person was unknown at the time keeps its row without details.
    """
    opp = current_opportunities(opportunities).select("opportunityid", "contactid", "createdon")
    details = ("emailaddress1", "ie_contacttype", "ie_homecountry")
    versions = distinct_rows(contacts.select("contactid", "modifiedon", *details, "statecode"))
    known = {"known_since": "modifiedon", **{c: c for c in details}, "contact_statecode": "statecode"}
    return with_last_known(opp, versions, "contactid", "createdon", "modifiedon", known)


def opportunity_contact_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts_as_of(read_landed(spark, data_dir, "opportunities"), read_landed(spark, data_dir, "contacts"))


def intake_pace(opportunities: DataFrame, programs: DataFrame, weeks: int = 52) -> DataFrame:
    """Admissions of each intake so far, week by week before its start, beside last year's.

    Per program type, intake month and number of weeks before it: the current opportunities
    created by that day, those of them that had applied online by then, and those won by then.
    Intakes without a valid name are left out; a missing program type is a type of its own.

    What happened ``n`` whole weeks before the start counts for the weeks ``n`` to 0. So events
    are counted once, by their own week, and running totals are built over these few counts.
    """
    key = ["program_type", "intake_date"]
    won = F.min(F.when(F.col("statecode") == 1, F.col("modifiedon"))).alias("won_on")
    current = F.max_by(F.struct("ie_programid", "ie_offeringname", "createdon", "ie_onlineapplicationdate"), "modifiedon")
    opp = opportunities.groupBy("opportunityid").agg(current.alias("now"), won).select("now.*", "won_on")
    types = distinct_rows(programs.select("ie_programid", F.col("ie_programtype").alias("program_type")))
    opp = opp.withColumn("intake_date", intake_date("ie_offeringname")).where(F.col("intake_date").isNotNull())
    opp = opp.join(types, "ie_programid", "left")

    def weeks_ahead(moment: str):
        return F.floor(F.datediff("intake_date", moment) / 7)

    def both(moment: str):
        return F.when(F.col(moment).isNotNull(), F.least(weeks_ahead("createdon"), weeks_ahead(moment)))

    steps = {"opportunities": weeks_ahead("createdon"), "applications": both("ie_onlineapplicationdate"), "won": both("won_on")}
    events = F.array(*[F.struct(F.lit(name).alias("step"), week.alias("week")) for name, week in steps.items()])
    counts = (
        opp.where(F.col("createdon").isNotNull())
        .select(*key, F.inline(events))
        .where(F.col("week") >= 0)
        .groupBy(*key, F.least("week", F.lit(weeks)).cast("int").alias("weeks_before"))
        .agg(*[F.count_if(F.col("step") == name).alias(name) for name in steps])
    )
    every = opp.select(*key).distinct().withColumn("weeks_before", F.explode(F.sequence(F.lit(0), F.lit(weeks))))
    every = every.select("*", *[F.lit(0).cast("long").alias(name) for name in steps])
    so_far = Window.partitionBy(*key).orderBy(F.desc("weeks_before"))
    pace = counts.unionByName(every).groupBy(*key, "weeks_before").agg(*[F.sum(name).alias(name) for name in steps])
    pace = pace.select(*key, "weeks_before", *[F.sum(name).over(so_far).alias(name) for name in steps])

    last = pace.select(
        F.col("program_type").alias("__type"),
        F.add_months("intake_date", 12).alias("__date"),
        F.col("weeks_before").alias("__week"),
        *[F.col(name).alias(f"last_year_{name}") for name in steps],
    )
    same = F.col("program_type").eqNullSafe(F.col("__type")) & (F.col("intake_date") == F.col("__date"))
    return pace.join(last, same & (F.col("weeks_before") == F.col("__week")), "left").drop("__type", "__date", "__week")


def intake_pace_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake_pace(read_landed(spark, data_dir, "opportunities"), read_landed(spark, data_dir, "programs"))
