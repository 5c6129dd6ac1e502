"""Corrections of published report lines, over small made-up lines."""

import pytest

from tardy.plans.corrections import publish_corrections

SCHEMA = "profile string, report string, window_label string, line string, period_key string"


@pytest.fixture
def publish(spark, tmp_path):
    def run(streamed, recomputed, deliver=None):
        rows = [[(*window.split("/"), line, "k" if window.startswith("calendar") else None) for window, line in lines.items()]
                for lines in (streamed, recomputed)]
        sent = publish_corrections(*[spark.createDataFrame(r, SCHEMA) for r in rows], f"{tmp_path}/log", deliver)
        return sorted((r.topic, r.key and bytes(r.key), bytes(r.value).decode()) for r in sent.collect())
    return run


FIXED, CALENDAR, LATER = "fixed/query1_daily/1", "calendar/query2_weekly/1", "fixed/query1_daily/2"
TOPICS = {FIXED: ("flink-output-topic-query1-daily", None), CALENDAR: ("kafka-streams-output-topic-query2-weekly", b"k")}


def test_each_wrong_or_missing_line_is_corrected_once(publish):
    streamed, right = {FIXED: "old", CALENDAR: "same"}, {FIXED: "new", CALENDAR: "same", LATER: "first"}
    topic = TOPICS[FIXED]
    assert publish(streamed, right) == [(*topic, "first"), (*topic, "new")]
    assert publish(streamed, right) == []
    right[CALENDAR] = "late"
    assert publish(streamed, right) == [(*TOPICS[CALENDAR], "late")]
    # The stream closes a window that was corrected before and sends a line that lacks late incidents.
    streamed[LATER] = "partial"
    assert publish(streamed, right) == [(*topic, "first")]
    assert publish(streamed, right) == []
    # A line that goes back to what the stream sent is a correction too.
    right[FIXED] = "old"
    assert publish(streamed, right) == [(*topic, "old")]


def test_without_a_difference_nothing_is_sent(publish):
    assert publish({}, {}) == publish({FIXED: "x"}, {FIXED: "x"}) == []


def test_a_failed_sending_is_repeated_with_the_same_headers(publish):
    seen = []

    def fail_halfway(records):
        seen.append(records.collect())
        if len(seen) == 1:
            raise ConnectionError

    with pytest.raises(ConnectionError):
        publish({FIXED: "old"}, {FIXED: "new"}, fail_halfway)
    sent = publish({FIXED: "old"}, {FIXED: "newer"}, fail_halfway)
    assert [s[2] for s in sent] == ["new", "newer"]
    headers = [[{h.key: bytes(h.value).decode() for h in r.headers} for r in records] for records in seen]
    assert headers[0] == headers[1] == [{"sending": "1", "window": FIXED}] and headers[2][0]["sending"] == "2"
    assert publish({FIXED: "old"}, {FIXED: "newer"}, fail_halfway) == [] and len(seen) == 3
