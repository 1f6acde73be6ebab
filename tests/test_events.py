"""Tests for page parsing, event deduplication and message serialization. Malformed payloads are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgetide.operators import events, pages
from forgetide.operators.messages import (
    decode_messages,
    encode_messages,
    rejected_messages,
    decode_valid_events,
)
from forgetide.schemas import EVENT_SCHEMA, EVENT_FIELDS, POLL_SCHEMA
from forgetide.sources.pages import read_polls
from tests.support import (
    archive,
    at,
    make_event,
    create_df,
    create_messages_df,
    to_api_event,
    make_poll,
    collect_sorted_rows,
)


def test_page_explodes_to_one_flat_row_per_element(spark):
    page = [
        {
            "id": "4",
            "type": "ForkEvent",
            "repo": None,
            "payload": {"id": "inner", "type": "inner"},
        },
        to_api_event(make_event("12:01", id="3")),
        {"ID": "2", "repo": {"id": "20", "name": "beta/ui"}},
        {"id": "1", "repo": {"id": 2**63, "name": "beta/ui"}, "actor": "ana"},
        {},
    ]
    events_df = pages.explode_page_events(
        create_df(spark, [make_poll(1, page)], POLL_SCHEMA)
    )
    assert collect_sorted_rows(events_df, "position", *EVENT_FIELDS) == [
        (1, "4", "ForkEvent", None, None, None, None),
        (2, "3", "PushEvent", 1, "acme/api", "ana", "2024-01-01T12:01:00Z"),
        (3, None, None, None, "beta/ui", None, None),
        (4, "1", None, None, "beta/ui", None, None),
        (5, None, None, None, None, None, None),
    ]


def test_unreadable_pages_are_reported_and_yield_no_events(spark):
    valid_body = '[{"id": "1"}]'
    cases = [
        (valid_body, None, "no_response"),
        (valid_body, 403, "quota_used_up"),
        (valid_body, 502, "error_status"),
        (None, 200, "empty_body"),
        ("", 200, "empty_body"),
        *[
            (body, 200, "malformed_body")
            for body in (
                valid_body[:-1],
                valid_body + "]",
                '{"id": "1"}',
                "[{}, 7]",
                "[{}, [{}]]",
            )
        ],
    ]
    polls_df = create_df(
        spark,
        [make_poll(n, body, status) for n, (body, status, _) in enumerate(cases)]
        + [make_poll(99, [])],
        POLL_SCHEMA,
    )
    assert pages.explode_page_events(polls_df).isEmpty()
    assert collect_sorted_rows(
        pages.unreadable_pages(polls_df), "poll_id", "problem"
    ) == [(n, c[2]) for n, c in enumerate(cases)]


def test_reads_pages_from_json_directory(spark, tmp_path):
    (tmp_path / "later").mkdir()
    (tmp_path / "first.json").write_text(
        json.dumps([{"id": "2"}, {"id": "1"}], indent=2)
    )
    (tmp_path / "later" / "second.json").write_text('[{"id": "3"}]')
    (tmp_path / "cut.json").write_text('[{"id": "4"}, {"i')
    polls_df = read_polls(spark, str(tmp_path), "json")
    assert collect_sorted_rows(
        pages.explode_page_events(polls_df), "id", "position"
    ) == [("1", 2), ("2", 1), ("3", 1)]
    assert collect_sorted_rows(pages.unreadable_pages(polls_df), "problem") == [
        ("malformed_body",)
    ]
    with pytest.raises(ValueError, match="xml"):
        read_polls(spark, str(tmp_path), "xml")


def test_dedup_keeps_first_arrival_and_flags_conflicts(spark):
    rows = [
        make_event("12:00", id="same"),
        make_event("12:00", id="same"),
        make_event("12:01", id="moved", repo="x", actor=None),
        make_event("12:01", id="moved", repo=None, actor="x"),
        make_event("12:02", id=" "),
        make_event("12:03", id=""),
        make_event("12:03", id=None),
    ]
    deduplicated_df = events.dedup_events(archive(spark, rows))
    assert collect_sorted_rows(
        deduplicated_df, "arrival_id", "id", "repo_name", "copies", "conflicting"
    ) == [
        (0, "same", "acme/api", 2, False),
        (20, "moved", "x", 2, True),
        (40, " ", "acme/api", 1, False),
    ]


def test_valid_duplicate_does_not_replace_invalid_first_arrival(spark):
    rows = [
        make_event("12:00", id="1", created_at="soon"),
        make_event("12:00", id="1"),
        make_event("12:01", id="2"),
    ]
    assert collect_sorted_rows(
        events.get_valid_first_arrivals(archive(spark, rows), "created_time")
    ) == [(at("12:01"),)]


def test_decoding_preserves_valid_fields(spark):
    values = [
        b'{"id": 7, "type": "P", "repo_id": "x", "repo_name": "a/\\u00e9", "z": 1}',
        b'{"repo_id": "12", "id": "8"}',
        b'{"repo_id": 1.5, "Type": "P", "actor_login": ""}',
        b' {"repo_id": 9223372036854775807} ',
    ]
    assert collect_sorted_rows(
        decode_messages(create_messages_df(spark, values)),
        "message_offset",
        *EVENT_FIELDS
    ) == [
        (0, "7", "P", None, "a/é", None, None),
        (1, "8", None, None, None, None, None),
        (2, None, None, None, None, "", None),
        (3, None, None, 2**63 - 1, None, None, None),
    ]


def test_every_message_is_either_valid_or_rejected(spark):
    unreadable = [
        None,
        b"",
        b"{oops",
        b'[{"id": "1"}]',
        b"null",
        b'{"id": "\xff"}',
        b"{'id': '1'}",
        b"{} x",
        b"{},{}",
    ]
    incomplete = [
        b"{}",
        make_event("12:00", repo=None, kind=None),
        make_event("12:00", kind=None),
    ]
    messages_df = create_messages_df(
        spark,
        [*unreadable, *incomplete, make_event("12:00", repo="", kind="", actor=None)],
    )
    rejected = rejected_messages(messages_df).orderBy("message_offset").collect()
    assert [row.reason for row in rejected] == ["unreadable"] * 9 + [
        "bad_time",
        "no_repository",
        "no_type",
    ]
    assert [row.value for row in rejected[:9]] == unreadable
    assert collect_sorted_rows(decode_valid_events(messages_df), "message_offset") == [
        (12,)
    ]


any_text = st.none() | st.text()
any_long = st.none() | st.integers(-(2**63), 2**63 - 1)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.text(min_size=1), any_text, any_long, any_text, any_text, any_text
        ),
        min_size=5,
    )
)
def test_encode_decode_round_trip(spark, rows):
    decoded = decode_messages(
        encode_messages(create_df(spark, rows, EVENT_SCHEMA))
    ).collect()
    assert [
        tuple(message[name] for name in EVENT_FIELDS) for message in decoded
    ] == rows
    assert [json.loads(message.value) for message in decoded] == [
        dict(zip(EVENT_FIELDS, row)) for row in rows
    ]
    assert [message.key for message in decoded] == [row[0].encode() for row in rows]
