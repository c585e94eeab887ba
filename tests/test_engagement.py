"""Registration rules on a small activity stream that is made up for the test."""

import datetime as dt
import os

import pytest

from lakeshore.plans import engagement
from tests.oracle import assert_matches_sql

T = dt.datetime(2024, 1, 1, 12)
HOUR = dt.timedelta(hours=1)
SCHEMA = "event_id long, ts timestamp, user_id long, event_type string, value double, props string"


def registrations(spark, rows, **options):
    actions = [(number, ts, user, kind, 1.0, props) for number, ts, user, kind, props in rows]
    df = engagement.event_registrations(spark.createDataFrame(actions, SCHEMA), **options)
    assert df.columns == ["EventRegId", "PersonId", "EventName", "EventDate", "EventRegDate", "Attendance"]
    return {r.EventRegId: r for r in df.collect()}


def test_later_means_strictly_later(spark):
    rows = [
        (1, T, 1, "signup", '{"k": "Open day"}'),
        (1, T, 1, "signup", '{"k": "Open day"}'),  # repeated row
        (2, T + HOUR, 1, "purchase", '{"k": "Open day"}'),
        (3, T, 2, "signup", '{"k": "Open day"}'),
        (4, T, 2, "purchase", '{"k": "Open day"}'),  # at the same moment: confirms nothing
        (5, T, 2, "error", '{"k": "Open day"}'),  # at the same moment: withdraws nothing
        (6, T, 3, "signup", '{"k": "Open day"}'),
        (7, T + HOUR, 3, "error", '{"k": "Open day"}'),
        (8, T, 4, "signup", '{"k": "Open day"}'),
        (9, T + HOUR, 4, "error", '{"k": "Webinar"}'),  # another event
        (10, T + HOUR, 9, "click", '{"k": "Open day"}'),
        (11, T, 9, "view", '{"k": "Open day"}'),
    ]
    out = registrations(spark, rows)
    assert {k: r.Attendance for k, r in out.items()} == {1: "Confirmed attendance", 3: None, 8: None}
    assert out[1].EventName == "Open day" and out[1].EventDate == T and out[1].EventRegDate == T and out[1].PersonId == 1
    assert list(registrations(spark, rows, confirmed_only=True)) == [1]


def test_missing_times_users_and_events(spark):
    rows = [
        (1, None, 1, "signup", '{"k": 7}'),  # no time: neither withdrawn nor confirmed
        (2, T, 1, "error", '{"k": 7}'),
        (3, T, 1, "purchase", '{"k": 7}'),
        (4, T, 2, "signup", '{"k": 7}'),
        (5, None, 2, "error", '{"k": 7}'),
        (6, T, None, "signup", '{"k": 7}'),
        (7, T, 3, "signup", '{"k": null}'),
        (8, T, 3, "signup", "not json"),
        (9, T, 3, "signup", None),
        (10, T, 3, "signup", '{"k": 8}'),  # its only activity names no user
        (11, T, None, "view", '{"k": 8}'),
        (12, None, 4, "view", '{"k": 7}'),
        (13, T, 3, None, '{"k": 7}'),
    ]
    out = registrations(spark, rows)
    assert {k: (r.EventName, r.EventDate, r.Attendance) for k, r in out.items()} == {1: ("7", None, None), 4: ("7", None, None)}
    assert registrations(spark, []) == {}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    with open(os.path.join(os.path.dirname(engagement.__file__), "event_registration_mart.sql")) as f:
        assert_matches_sql(engagement.event_registration_mart(spark, d), d, f.read())
