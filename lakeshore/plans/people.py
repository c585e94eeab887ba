"""People marts: contacts, their experience periods and derived per-person facts.

Contacts arrive in several versions; the current person is the latest version per
``contactid``. Experiences repeat as whole copies per ``ie_experienceid``. All per-person
facts are grouped aggregates or per-person windows, so the work spreads over contacts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import zones
from lakeshore.functions.text import digits_only, normalise_key, strip_text
from lakeshore.operators import graph, sequence
from lakeshore.operators.lookup import option_set_decode
from lakeshore.operators.versions import best_known, distinct_rows, latest_per_key
from lakeshore.sources import lineage
from lakeshore.sources.landed import read_landed

# Open-ended periods run until this day unless the caller gives another one.
DEFAULT_AS_OF = dt.date(2027, 1, 1)
DAYS_PER_YEAR = 365.25


def current_contacts(contacts: DataFrame) -> DataFrame:
    """The latest version of every contact."""
    return latest_per_key(contacts, ["contactid"], "modifiedon")


def active_experiences(experiences: DataFrame) -> DataFrame:
    """Active experience records, one per id (rows sharing an id are copies)."""
    return distinct_rows(experiences.where(F.col("statecode") == 0))


def professional_periods(experiences: DataFrame, as_of: dt.date = DEFAULT_AS_OF, drop_empty: bool = True) -> DataFrame:
    """Active professional periods as half-open ``[start, end)``; an open end runs to ``as_of``."""
    e = active_experiences(experiences).where(F.col("ie_experiencetype") == "Professional")
    p = e.select(
        "contactid",
        F.col("ie_startdate").alias("start"),
        F.coalesce(F.col("ie_enddate"), F.lit(as_of)).alias("end"),
    ).where(F.col("start").isNotNull())
    return p.where(F.col("end") > F.col("start")) if drop_empty else p.where(F.col("end") >= F.col("start"))


def experience_segments(experiences: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Disjoint segments covering each contact's professional periods."""
    return sequence.merge_intervals(professional_periods(experiences, as_of), "contactid", "start", "end")


def experience_years(experiences: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Years of professional experience per contact, overlapping time counted once.

    Contacts without periods get 0.
    """
    days = sequence.covered_days(experience_segments(experiences, as_of), "contactid")
    people = experiences.select("contactid").distinct()
    return people.join(days, "contactid", "left").select(
        "contactid", (F.coalesce(F.col("days"), F.lit(0)) / DAYS_PER_YEAR).alias("years")
    )


def visited_country_counts(experiences: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct countries of a contact's active experiences minus one (the home country), at least 0."""
    e = active_experiences(experiences)
    if kinds:
        e = e.where(F.col("ie_experiencetype").isin(*kinds))
    counts = e.groupBy("contactid").agg(F.count_distinct(normalise_key("ie_countryname")).alias("n"))
    people = experiences.select("contactid").distinct()
    return people.join(counts, "contactid", "left").select(
        "contactid", F.greatest(F.coalesce(F.col("n"), F.lit(0)) - 1, F.lit(0)).cast("int").alias("visited")
    )


def person_mart(contacts: DataFrame, experiences: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active people with their contact attributes, experience years and visited countries."""
    people = current_contacts(contacts).where(F.col("statecode") == 0)
    years = sequence.covered_days(experience_segments(experiences, as_of), "contactid")
    countries = visited_country_counts(experiences, ("Professional", "Academic"))
    out = people.join(years, "contactid", "left").join(countries, "contactid", "left")
    return out.select(
        F.col("contactid").alias("PersonId"),
        F.concat(F.col("firstname"), F.lit(" "), F.col("lastname")).alias("FullName"),
        F.col("emailaddress1").alias("EmailAddress"),
        F.col("telephone1").alias("Telephone"),
        F.col("ie_homecountry").alias("HomeCountry"),
        F.col("ie_initialcontactcategory").alias("InitialContactCategory"),
        (F.coalesce(F.col("days"), F.lit(0)) / DAYS_PER_YEAR).alias("TotalYearsExperience"),
        F.coalesce(F.col("visited"), F.lit(0)).cast("int").alias("VisitedCountries"),
        F.col("createdon").alias("CreationDate"),
        F.col("modifiedon").alias("LastUpdate"),
    )


def build_person_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Person extract (PersonId first) to the process zone, replacing it."""
    mart = person_mart(read_landed(spark, data_dir, "contacts"), read_landed(spark, data_dir, "experiences"))
    return lineage.publish_extract(mart, "person", "lakeshore.plans.people.build_person_mart").select(*mart.columns)


def interval_union_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return experience_years(read_landed(spark, data_dir, "experiences"))


def merged_experience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return experience_segments(read_landed(spark, data_dir, "experiences"))


def visited_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return visited_country_counts(read_landed(spark, data_dir, "experiences"))


def country_sets(contacts: DataFrame, experiences: DataFrame) -> DataFrame:
    """Per person: sorted distinct countries, that set plus the home country, and membership."""
    people = current_contacts(contacts).select("contactid", normalise_key("ie_homecountry").alias("home"))
    sets = active_experiences(experiences).groupBy("contactid").agg(
        F.array_sort(F.collect_set(normalise_key("ie_countryname"))).alias("found")
    )
    joined = people.join(sets, "contactid", "left")
    countries = F.coalesce(F.col("found"), F.array().cast("array<string>"))
    return joined.select(
        "contactid",
        countries.alias("countries"),
        F.when(F.col("home").isNull(), countries)
        .otherwise(F.array_sort(F.array_union(countries, F.array(F.col("home")))))
        .alias("with_home"),
        F.when(F.col("home").isNotNull(), F.array_contains(countries, F.col("home"))).alias("home_in_set"),
    )


def person_country_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_sets(read_landed(spark, data_dir, "contacts"), read_landed(spark, data_dir, "experiences"))


def period_maps(experiences: DataFrame) -> DataFrame:
    """Per person, a map from (kind, start year) to the number of periods, and one lookup."""
    e = active_experiences(experiences).where(F.col("ie_startdate").isNotNull())
    counts = e.groupBy(
        "contactid",
        F.struct(F.col("ie_experiencetype").alias("kind"), F.year("ie_startdate").alias("year")).alias("k"),
    ).agg(F.count(F.lit(1)).alias("v"))
    maps = counts.groupBy("contactid").agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("periods"))
    probe = F.struct(F.lit("Professional").alias("kind"), F.lit(2015).alias("year"))
    return maps.select(
        "contactid",
        "periods",
        F.try_element_at("periods", probe).alias("pro_2015"),
        F.size("periods").cast("int").alias("n_keys"),
    )


def person_period_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_maps(read_landed(spark, data_dir, "experiences"))


def latest_experience_per_kind(experiences: DataFrame) -> DataFrame:
    """Per contact and kind, the experience that started last (ties: lowest id)."""
    e = active_experiences(experiences)
    best = sequence.best_per_key(
        e,
        ["contactid", "ie_experiencetype"],
        [F.col("ie_startdate").desc_nulls_last(), F.col("ie_experienceid").asc()],
    )
    return best.select("contactid", "ie_experiencetype", "ie_experienceid", "ie_startdate", "ie_enddate", "ie_countryname")


def best_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_experience_per_kind(read_landed(spark, data_dir, "experiences"))


def nested_records(contacts: DataFrame, experiences: DataFrame) -> DataFrame:
    """Each person's experience records as one list, by start (nulls last) then id."""
    people = current_contacts(contacts).select("contactid")
    e = active_experiences(experiences)
    packed = F.struct(
        F.col("ie_startdate").isNull().alias("k0"),
        F.col("ie_startdate").alias("k1"),
        F.col("ie_experienceid").alias("k2"),
        F.struct(
            F.col("ie_experienceid").alias("id"),
            F.col("ie_experiencetype").alias("kind"),
            F.col("ie_startdate").alias("start"),
            F.col("ie_enddate").alias("end"),
            F.col("ie_countryname").alias("country"),
        ).alias("r"),
    )
    lists = e.groupBy("contactid").agg(F.sort_array(F.collect_list(packed)).alias("items"))
    return people.join(lists, "contactid", "left").select(
        "contactid", F.transform("items", lambda x: x["r"]).alias("records")
    )


def person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested_records(read_landed(spark, data_dir, "contacts"), read_landed(spark, data_dir, "experiences"))


def experience_flags(contacts: DataFrame, experiences: DataFrame) -> DataFrame:
    """Whether a person has any experience record, and the filled-in ones as text."""
    people = current_contacts(contacts).select("contactid")
    e = active_experiences(experiences)
    org = strip_text("ie_organization")
    piece = F.concat(
        org,
        F.lit(" ("),
        F.coalesce(strip_text("ie_position"), F.lit("")),
        F.lit(", "),
        F.coalesce(strip_text("ie_countryname"), F.lit("")),
        F.lit(")"),
    )
    agg = e.groupBy("contactid").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list(F.when(org != "", piece))).alias("pieces"),
    )
    return people.join(agg, "contactid", "left").select(
        "contactid",
        F.col("n").isNotNull().alias("has_experience"),
        F.when(F.size("pieces") > 0, F.array_join("pieces", "; ")).alias("details"),
    )


def person_experience_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return experience_flags(read_landed(spark, data_dir, "contacts"), read_landed(spark, data_dir, "experiences"))


def detail_records(contacts: DataFrame, experiences: DataFrame) -> DataFrame:
    """Active experience records of active people, with business column names."""
    active_people = current_contacts(contacts).where(F.col("statecode") == 0).select("contactid")
    e = active_experiences(experiences).join(active_people, "contactid", "left_semi")
    return e.select(
        F.col("ie_experienceid").alias("RecordId"),
        F.col("contactid").alias("PersonId"),
        F.col("ie_experiencetype").alias("Kind"),
        F.col("ie_startdate").alias("StartDate"),
        F.col("ie_enddate").alias("EndDate"),
        F.col("ie_countryname").alias("Country"),
        F.col("ie_organization").alias("Organization"),
        F.col("ie_position").alias("Position"),
    )


def build_person_detail_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one extract per kind (training, experience) of active people's records."""
    records = detail_records(read_landed(spark, data_dir, "contacts"), read_landed(spark, data_dir, "experiences"))
    out = lineage.publish_extract(records, "person_detail", "lakeshore.plans.people.build_person_detail_marts", partition_by="Kind")
    return out.select(*records.columns)


def shared_emails(contacts: DataFrame) -> DataFrame:
    """E-mail addresses (stripped, lower-cased) held by several active current contacts."""
    people = current_contacts(contacts).where(F.col("statecode") == 0)
    pairs = people.select(normalise_key("emailaddress1").alias("email"), "contactid").where(F.col("email").isNotNull()).distinct()
    return (
        pairs.groupBy("email")
        .agg(F.count(F.lit(1)).alias("n_contacts"), F.array_sort(F.collect_list("contactid")).alias("contact_ids"))
        .where(F.col("n_contacts") >= 2)
    )


def contact_email_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_emails(read_landed(spark, data_dir, "contacts"))


def experience_per_country(experiences: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """People, periods and total period days per country of professional experience."""
    e = active_experiences(experiences).where(F.col("ie_experiencetype") == "Professional")
    p = e.select(
        "contactid",
        normalise_key("ie_countryname").alias("country"),
        F.col("ie_startdate").alias("start"),
        F.coalesce(F.col("ie_enddate"), F.lit(as_of)).alias("end"),
    ).where(F.col("start").isNotNull() & (F.col("end") >= F.col("start")) & F.col("country").isNotNull())
    return p.groupBy("country").agg(
        F.count_distinct("contactid").alias("people"),
        F.count(F.lit(1)).alias("periods"),
        F.sum(F.datediff("end", "start")).cast("long").alias("days"),
    )


def experience_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return experience_per_country(read_landed(spark, data_dir, "experiences"))


def email_changes(contacts: DataFrame) -> DataFrame:
    """Per later version of a contact, whether its e-mail differs from the version before.

    Two missing e-mails count as equal (a null-safe comparison).
    """
    v = distinct_rows(contacts.select("contactid", "modifiedon", "emailaddress1"))
    prev = sequence.with_neighbours(v, ["contactid"], ["modifiedon"], {"prev_emailaddress1": "emailaddress1"}, seq="__n")
    return prev.where(F.col("__n") > 1).select(
        "contactid", "modifiedon", (~F.col("emailaddress1").eqNullSafe(F.col("prev_emailaddress1"))).alias("email_changed")
    )


def contact_email_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return email_changes(read_landed(spark, data_dir, "contacts"))


def decode_contact_options(contacts: DataFrame, labels: DataFrame) -> DataFrame:
    """Gender and contact type of every contacts row as English labels."""
    decoded = option_set_decode(
        contacts.select("contactid", "modifiedon", "gendercode", "ie_contacttype"),
        labels,
        entity="contact",
        columns={"gendercode": "gender", "ie_contacttype": "contact_type"},
    )
    return decoded.select("contactid", "modifiedon", "gender", "contact_type")


def contact_option_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_contact_options(read_landed(spark, data_dir, "contacts"), read_landed(spark, data_dir, "option_labels"))


def identity_clusters(contacts: DataFrame) -> DataFrame:
    """Group current contacts that share an e-mail or a phone number, transitively.

    E-mails are compared stripped and lower-cased; phones by their digits when there are
    at least seven. Each contact gets the smallest contact id of its cluster and the
    cluster's size.
    """
    labelled = _with_person(current_contacts(contacts).select("contactid", "emailaddress1", "telephone1"))
    sizes = labelled.groupBy("person_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "person_id").select("contactid", F.col("person_id").alias("cluster_id"), "cluster_size")


def _with_person(people: DataFrame) -> DataFrame:
    """Add ``person_id``, the smallest id of the contacts linked by e-mails and phone numbers."""
    phone = digits_only("telephone1")
    links = people.select("contactid", F.concat(F.lit("e:"), normalise_key("emailaddress1")).alias("attr")).unionByName(
        people.select("contactid", F.when(F.length(phone) >= 7, F.concat(F.lit("p:"), phone)).alias("attr"))
    )
    comp = graph.connected_components(links, "contactid", "attr")
    return people.join(comp, "contactid", "left").withColumn("person_id", F.coalesce("component", "contactid")).drop("component")


def contact_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity_clusters(read_landed(spark, data_dir, "contacts"))


def master_records(contacts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """One record per person: the best known details of all contacts that are one person.

    Contacts are one person when e-mails or phone numbers link them, directly or through
    others. An e-mail, phone number or country comes from the most recently changed contact
    that has one, each on its own; first and last name come together from one contact that has
    both. Inactive contacts count too. Opportunities are counted per contact before they are
    summed per person, so that a placeholder contact with very many of them weighs one row.
    """
    zones.checkpoint_root(contacts.sparkSession)
    details = ("emailaddress1", "telephone1", "ie_homecountry")
    people = current_contacts(contacts).select("contactid", "firstname", "lastname", *details, "statecode", "modifiedon")
    people = _with_person(people.checkpoint())
    newest = latest_per_key(opportunities.select("opportunityid", "contactid", "modifiedon"), ["opportunityid"], "modifiedon")
    counts = newest.groupBy("contactid").agg(F.count(F.lit(1)).alias("opportunities"))
    people = people.join(counts, "contactid", "left").checkpoint()

    def filled(c: str) -> Column:
        return F.coalesce(strip_text(c) != "", F.lit(False))

    values = {c: (F.col(c), filled(c)) for c in details}
    values["name"] = (F.struct("firstname", "lastname"), filled("firstname") & filled("lastname"))
    best = best_known(people, ["person_id"], values, "modifiedon", "contactid")
    totals = people.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.bool_or(F.col("statecode") == 0).alias("active"),
        F.coalesce(F.sum("opportunities"), F.lit(0)).alias("opportunities"),
    )
    return best.join(totals, "person_id").select("person_id", "contacts", "active", "name.*", *details, "opportunities")


def person_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return master_records(read_landed(spark, data_dir, "contacts"), read_landed(spark, data_dir, "opportunities"))


def landing_changes(contacts: DataFrame, before: dt.datetime, after: dt.datetime) -> DataFrame:
    """What changed between the landings of contacts at two times: added, removed or changed.

    A landing holds the latest version of every contact at its time, active ones only, so a
    contact that was deactivated is gone. Both states of a contact are picked in one aggregate
    and compared column by column, nulls being equal; contacts that did not change give no
    row. ``changed_columns`` names the columns that differ, in code-point order.
    """
    whole = F.struct(*contacts.columns)

    def landed(moment: dt.datetime, name: str) -> Column:
        version = F.max_by(whole, F.when(F.col("modifiedon") < F.lit(moment), F.col("modifiedon")))
        return version.alias(name)

    states = contacts.groupBy(F.col("contactid").alias("id")).agg(landed(before, "old"), landed(after, "new"))
    states = states.withColumns({c: F.when(F.col(c)["statecode"] == 0, F.col(c)) for c in ("old", "new")})
    differing = F.array_compact(
        F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in sorted(contacts.columns)])
    )
    change = (
        F.when(F.col("old").isNull() & F.col("new").isNotNull(), "added")
        .when(F.col("old").isNotNull() & F.col("new").isNull(), "removed")
        .when(F.col("old").isNotNull() & (F.size(differing) > 0), "changed")
    )
    told = states.select(F.col("id").alias("contactid"), change.alias("change"), F.when(change == "changed", differing).alias("changed_columns"))
    return told.where("change is not null")


def landing_snapshot_diff(
    spark: SparkSession, data_dir: str, before: dt.datetime = dt.datetime(2020, 1, 1), after: dt.datetime = dt.datetime(2023, 1, 1)
) -> DataFrame:
    return landing_changes(read_landed(spark, data_dir, "contacts"), before, after)


def contact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from lakeshore.operators.rollup import table_profile

    return table_profile(read_landed(spark, data_dir, "contacts"))


def version_history(contacts: DataFrame) -> DataFrame:
    """Every contact version with its validity interval ``[valid_from, valid_to)``.

    Versions are the distinct rows per (contactid, modifiedon); a version is valid from its
    own ``modifiedon`` until the next version's, and the latest one stays open (null end).
    """
    v = distinct_rows(contacts)
    nxt = sequence.with_neighbours(v, ["contactid"], ["modifiedon"], following={"next_modifiedon": "modifiedon"})
    return nxt.select(
        *contacts.columns,
        F.col("modifiedon").alias("valid_from"),
        F.col("next_modifiedon").alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return version_history(read_landed(spark, data_dir, "contacts"))
