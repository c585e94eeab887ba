"""Merged people, changes between landings and details as of a moment, on rows made up for the test."""

import datetime as dt
import random

import pytest

from lakeshore.operators.sequence import with_last_known
from lakeshore.plans import admissions, people
from lakeshore.sources.schemas import LANDED_SCHEMAS

DAY = dt.timedelta(days=1)
START = dt.datetime(2021, 1, 1)


def contacts(spark, rows):
    """Contacts from (id, day of change, further columns)."""
    schema = LANDED_SCHEMAS["contacts"]
    base = {"createdon": START, "statecode": 0}
    full = [base | {"contactid": i, "modifiedon": START + day * DAY} | more for i, day, more in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in full], schema)


def opportunities(spark, rows):
    """Opportunities from (id, contact, day of creation, day of change)."""
    schema = LANDED_SCHEMAS["opportunities"]
    full = [{"opportunityid": str(i), "contactid": c, "createdon": START + a * DAY, "modifiedon": START + b * DAY} for i, c, a, b in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in full], schema)


def test_each_detail_comes_from_its_own_best_contact(spark):
    rows = [
        ("a", 1, {"emailaddress1": "Ann@example.org", "firstname": "Ann", "lastname": "Oak", "ie_homecountry": "Spain", "statecode": 1}),
        ("b", 5, {"emailaddress1": " ann@example.org", "telephone1": "555 010 01", "firstname": "Anna", "lastname": " ", "ie_homecountry": "\t"}),
        ("c", 9, {"telephone1": "(555) 01001", "firstname": None, "lastname": "Elm"}),
        ("c", 2, {"telephone1": "999 9999 99", "ie_homecountry": "France"}),  # an earlier version of c counts for nothing
        ("d", 3, {"emailaddress1": " ", "telephone1": "123"}),
        ("e", 3, {"emailaddress1": "", "telephone1": "123", "statecode": 1}),
        # Changed at the same moment: the smaller id decides.
        ("g", 4, {"emailaddress1": "x@example.org", "firstname": "Gil", "lastname": "Fir"}),
        ("f", 4, {"emailaddress1": "X@example.org", "firstname": "Flo", "lastname": "Fir"}),
    ]
    opp = opportunities(spark, [(1, "a", 1, 1), (1, "d", 1, 3), (2, "c", 1, 1), (2, "c", 1, 1), (3, "b", 1, 1), (4, None, 1, 1), (5, "zz", 1, 1)])
    got = {r.person_id: r for r in people.master_records(contacts(spark, rows), opp).collect()}
    assert sorted(got) == ["a", "d", "e", "f"]
    ann = got["a"]
    assert (ann.contacts, ann.active, ann.opportunities) == (3, True, 2)
    assert (ann.firstname, ann.lastname, ann.ie_homecountry) == ("Ann", "Oak", "Spain")
    assert (ann.emailaddress1, ann.telephone1) == (" ann@example.org", "(555) 01001")
    assert (got["d"].emailaddress1, got["d"].telephone1, got["d"].firstname, got["d"].opportunities) == (None, "123", None, 1)
    assert (got["e"].active, got["e"].opportunities) == (False, 0)
    assert (got["f"].firstname, got["f"].emailaddress1, got["f"].contacts) == ("Flo", "X@example.org", 2)


def test_exchanging_the_landings_exchanges_added_and_removed(spark):
    rows = [
        ("same", 1, {}), ("same", 1, {}),
        ("new", 20, {}),
        ("gone", 1, {}), ("gone", 15, {"statecode": 1}),
        ("back", 1, {"statecode": 1}), ("back", 15, {}),
        ("moved", 1, {"ie_homecountry": "Spain", "gendercode": 1}), ("moved", 15, {"ie_homecountry": "spain", "gendercode": 1}),
        ("late", 40, {}),
        ("never", 1, {"statecode": 1}), ("never", 15, {"statecode": 1}),
        ("edge", 30, {}),  # changed at the very moment of the later landing: not in it yet
    ]
    df = contacts(spark, rows)
    early, late = START + 10 * DAY, START + 30 * DAY
    got = {r.contactid: (r.change, r.changed_columns) for r in people.landing_changes(df, early, late).collect()}
    assert got == {
        "new": ("added", None), "back": ("added", None), "gone": ("removed", None), "moved": ("changed", ["ie_homecountry", "modifiedon"]),
    }
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    back = {r.contactid: (r.change, r.changed_columns) for r in people.landing_changes(df, late, early).collect()}
    assert back == {k: (swap[change], columns) for k, (change, columns) in got.items()}


@pytest.mark.parametrize("buckets", [1, 7, 40])
def test_last_known_version_matches_a_plain_loop(spark, buckets):
    draw = random.Random(3)
    # One key owns half of all rows and versions, so it is spread over several buckets.
    keys = ["hot"] * 6 + ["a", "b", "c", "d", None, "unknown"]
    facts = [(n, draw.choice(keys), draw.choice([None, *range(60)])) for n in range(400)]
    versions = {(draw.choice(keys[:-2]), t): draw.choice([None, n]) for n, t in enumerate(draw.choices(range(5, 60), k=90))}
    df = spark.createDataFrame(facts, "n int, k string, t int")
    told = spark.createDataFrame([(k, t, v) for (k, t), v in versions.items()] + [(None, 1, 1), ("a", None, 1)], "k string, since int, v int")
    out = with_last_known(df, told, "k", "t", "since", {"v": "v", "known_since": "since"}, buckets=buckets)
    want = []
    for n, k, t in facts:
        last = max((s for key, s in versions if key == k and t is not None and s <= t), default=None)
        want.append((n, k, t, versions.get((k, last)), last))
    assert sorted(map(tuple, out.collect())) == want
    assert with_last_known(df.limit(0), told, "k", "t", "since", {"v": "v"}).count() == 0
    assert {r.v for r in with_last_known(df, told.limit(0), "k", "t", "since", {"v": "v"}).collect()} == {None}


def test_details_as_of_the_creation_of_an_opportunity(spark):
    rows = [("a", 5, {"emailaddress1": "old@example.org", "ie_contacttype": 1}), ("a", 9, {"emailaddress1": None, "statecode": 1}), ("b", 9, {})]
    opp = opportunities(spark, [(1, "a", 4, 4), (2, "a", 5, 9), (2, "a", 9, 5), (3, "a", 9, 9), (4, "b", 8, 8), (5, None, 9, 9), (6, "x", 9, 9)])
    got = {r.opportunityid: (r.emailaddress1, r.ie_contacttype, r.contact_statecode) for r in admissions.contacts_as_of(opp, contacts(spark, rows)).collect()}
    none = (None, None, None)
    assert got == {"1": none, "2": ("old@example.org", 1, 0), "3": (None, None, 1), "4": none, "5": none, "6": none}
