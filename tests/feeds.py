"""Synthetic test feeds: one empty, and one with deliberately malformed rows."""

import json
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from forgetide.schemas import MAIN_TYPES, PULL_REQUEST, WATCH
from forgetide.sources.dataset import TABLE_SCHEMAS, table_path
from tests.support import create_arrow_table, to_api_event, format_timestamp

# The feed spans New York's DST transition (02:00 to 03:00) and several date boundaries.
_BUSY_TIMES = [
    datetime(2024, 3, day, hour, 50) for day in range(7, 12) for hour in (1, 23)
]
_NAMES = [
    "acme/api",
    "Acme/API",
    "",
    "solo",
    "a/b/core",
    "ÉTOLI/x.js",
    "a/b-js",
    'q"uote\\/ ',
    "😀/￿",
    "z/\n",
]
_ACTORS = ["ana", "Ana", "bo", "cy", "dee", "é", "😀", "ci[bot]", "", None]
_TYPES = [*MAIN_TYPES, WATCH, WATCH, PULL_REQUEST, "pushevent", "PushEvent ", ""]
_BAD_TIMES = [
    None,
    "",
    "soon",
    "2024-02-30T12:00:00Z",
    "2024-03-09T24:00:00Z",
    "2024-03-09T12:00:00.5Z",
]
_BAD_VALUES = [
    None,
    b"",
    b"{}",
    b"[]",
    b"null",
    b"7",
    b'{"id": "1"',
    b'{"type": "\xff"}',
    b"{} {}",
    b'{"Type": "x"}',
]
_BAD_BODIES = [
    None,
    "",
    "[]",
    "{}",
    '[{"id": "1"}',
    '[{"id": "1"}, 7]',
    "[null]",
    '[{"id": "1"}] x',
    "<html>",
]
_BAD_VALUES += [
    b'{"type": "x", "repo_name": "a/b", "created_at": "2024-03-09T12:00:00Z"},null] junk'
]
_BAD_BODIES += ['[{"id": "closed early"}],null]']


def write_feed(output_dir, tables):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            table_path(output_dir, name),
        )
    return str(output_dir)


def make_edge_case_tables(seed=7):
    """Generate unordered, skewed tables in which one id, one repository and one actor each have a third of the rows."""
    rng = random.Random(seed)

    def sample_skewed(hot_key, other_keys):
        return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)

    def maybe_corrupt(edge_cases, default):
        return rng.choice(edge_cases) if rng.random() < 0.06 else default

    def sample_timestamp():
        return rng.choice(_BUSY_TIMES) + timedelta(seconds=30 * rng.randrange(50))

    def make_flat_event(index):
        event_time = sample_timestamp()
        return {
            "arrival_id": 3 * index - 100,
            "received_at": event_time
            + timedelta(seconds=rng.choice([-2, 0.25, 5, 700, 90_000])),
            "id": maybe_corrupt(
                [None, "", " "], sample_skewed("1", [str(rng.randrange(3_000))])
            ),
            "type": maybe_corrupt([None], rng.choice(_TYPES)),
            "repo_id": maybe_corrupt([None, -1, 2**62], sample_skewed(7, range(12))),
            "repo_name": maybe_corrupt([None], sample_skewed("acme/api", _NAMES)),
            "actor_login": sample_skewed("ana", _ACTORS),
            "created_at": maybe_corrupt(_BAD_TIMES, format_timestamp(event_time)),
        }

    def make_raw_event(row):
        overrides = maybe_corrupt([{"repo": None}, {"actor": None}], {})
        return {
            "arrival_id": row["arrival_id"],
            "received_at": row["received_at"],
            **to_api_event(row),
            **overrides,
        }

    def make_message(offset, row):
        fields = {
            **row,
            "received_at": None,
            **maybe_corrupt([{"id": 12}, {"repo_id": "7"}, {"repo_id": 2**63}], {}),
        }
        key = maybe_corrupt([None, b"\xff"], row["id"] and row["id"].encode() or None)
        value = maybe_corrupt(
            _BAD_VALUES, json.dumps(fields, ensure_ascii=offset % 2 == 0).encode()
        )
        return sample_skewed(0, range(3)), offset**2, row["received_at"], key, value

    def make_poll(index):
        page = [
            {**to_api_event(row), **maybe_corrupt([{"repo": None}], {})}
            for row in rng.sample(events, rng.randrange(1, 6))
        ]
        body = (
            _BAD_BODIES[index]
            if index < len(_BAD_BODIES)
            else json.dumps(page, indent=rng.choice([None, 1]))
        )
        status = 200 if index < 60 else rng.choice([200, 403, 502, None])
        rate_limit_reset = rng.choice([None, 0, 1_710_036_000])
        return (
            index,
            sample_skewed(1, range(3)),
            sample_timestamp(),
            status,
            rng.choice([None, 0, 9, 10]),
            rate_limit_reset,
            body,
        )

    def make_activity_key():
        start = sample_timestamp().replace(second=0)
        end = start + timedelta(minutes=maybe_corrupt([10], 5))
        return start, end, sample_skewed("acme/api", _NAMES), rng.choice(_TYPES)

    def make_update(start, end, repo_name, event_type):
        return (
            rng.randrange(6),
            start,
            end,
            maybe_corrupt([None], repo_name),
            maybe_corrupt([None], event_type),
            rng.randrange(4),
        )

    events = [make_flat_event(index) for index in range(1_200)]
    rng.shuffle(events)
    keys = list(dict.fromkeys(make_activity_key() for _ in range(900)))
    return {
        "flat_events": events,
        "raw_events": [make_raw_event(row) for row in events[:500]],
        "event_messages": [
            make_message(offset, row) for offset, row in enumerate(events[300:])
        ],
        "api_polls": [make_poll(index) for index in range(90)],
        "repository_activity": [
            (*key, maybe_corrupt([0, 3_000_000_000], rng.randrange(1, 4)))
            for key in keys[100:]
        ],
        "activity_updates": [
            make_update(*sample_skewed(keys[150], keys[:200])) for _ in range(500)
        ],
        "dashboard_filters": [
            (1, None, None),
            (2, [], ""),
            (3, [None, WATCH, WATCH], "API"),
            (4, [None], ""),
            (5, None, "(api"),
            (6, None, "étoli"),
            (7, ["PushEvent "], " "),
        ],
    }
