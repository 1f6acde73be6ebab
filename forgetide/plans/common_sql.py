"""DuckDB SQL fragments shared by the reference queries. ``*_CTE`` constants define common table expressions."""

from __future__ import annotations

EVENT_COLUMNS = "id, type, repo_id, repo_name, actor_login, created_at"
KEY_COLUMNS = "window_start, window_end, repository_name, event_type"
IS_MAIN_TYPE = "event_type IN ('PushEvent', 'WatchEvent', 'ForkEvent', 'CreateEvent')"
IS_TUMBLING_WINDOW = "window_end = window_start + INTERVAL 5 MINUTE AND epoch_us(window_start) % 300000000 = 0"
IS_WINDOW_OPEN = "watermark IS NULL OR window_end > watermark"

EVENT_TIME = r"""
    CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ') AND created_at >= '0001'
    THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END
"""


def json_long(document: str, path: str) -> str:
    return f"""
        CASE WHEN json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast({document} ->> '{path}' AS BIGINT) END
    """


def explode_windows(
    relation: str, window_minutes: int = 5, slide_minutes: int = 1
) -> str:
    """Build a subquery that repeats each row of ``relation`` for every window containing its ``created_time``."""
    return f"""(
        SELECT *, window_start + INTERVAL {window_minutes} MINUTE AS window_end
        FROM (
            SELECT *, time_bucket(INTERVAL {slide_minutes} MINUTE, created_time, TIMESTAMP '1970-01-01')
                - to_minutes(unnest(range(0, {window_minutes}, {slide_minutes}))) AS window_start
            FROM {relation}
        )
        WHERE created_time < window_start + INTERVAL {window_minutes} MINUTE
    )"""


def window_counts(
    relation: str, window_minutes: int = 5, slide_minutes: int = 1, where: str = "true"
) -> str:
    return f"""
        SELECT window_start, window_end, repo_name AS repository_name, type AS event_type, count(*) AS event_count
        FROM {explode_windows(relation, window_minutes, slide_minutes)} WHERE {where} GROUP BY ALL
    """


def batched_messages_cte(batch_expr: str) -> str:
    """Build the ``batched`` CTE: valid messages with their ``batch`` and the watermark set by earlier batches."""
    return f"""{VALID_MESSAGES_CTE}, assigned AS (SELECT *, {batch_expr} AS batch FROM valid_messages), watermarks AS (
        SELECT batch, max(max(created_time)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 10 MINUTE AS watermark
        FROM assigned GROUP BY batch
    ), batched AS (SELECT * FROM assigned JOIN watermarks USING (batch))"""


def union_panels(activity: str) -> str:
    return f"""
        SELECT 'kpi' AS panel, 'all' AS item, max(window_end) AS window_end, sum(event_count)::BIGINT AS event_count,
            count(DISTINCT repository_name) AS repositories, NULL::INTEGER AS position, NULL::DOUBLE AS share
        FROM {activity} HAVING count(*) > 0
        UNION ALL
        SELECT 'top', repository_name, NULL, sum(event_count)::BIGINT, NULL,
            row_number() OVER (ORDER BY sum(event_count) DESC, repository_name)::INTEGER AS place, NULL
        FROM {activity} GROUP BY repository_name QUALIFY place <= 10
        UNION ALL
        SELECT 'types', event_type, NULL, sum(event_count)::BIGINT, NULL, NULL,
            sum(event_count) / nullif(sum(sum(event_count)) OVER (), 0)
        FROM {activity} GROUP BY event_type
        UNION ALL
        SELECT 'timeline', event_type, window_end, sum(event_count)::BIGINT, NULL, NULL, NULL
        FROM {activity} GROUP BY event_type, window_end
    """


FIRST_ARRIVALS_CTE = f"""first_arrivals AS (
    SELECT *, {EVENT_TIME} AS created_time FROM flat_events WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_id) = 1
)"""

VALID_FIRST_ARRIVALS_CTE = f"""{FIRST_ARRIVALS_CTE}, countable AS (
    SELECT * FROM first_arrivals WHERE type IS NOT NULL AND repo_name IS NOT NULL AND created_time IS NOT NULL
)"""

LINKS_CTE = """links AS (
    SELECT DISTINCT actor_login, repo_id FROM flat_events
    WHERE repo_id IS NOT NULL AND actor_login <> '' AND NOT ends_with(actor_login, '[bot]')
)"""

DECODED_MESSAGES_CTE = f"""message_objects AS (
    SELECT * EXCLUDE (parsed), CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS object
    FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS parsed FROM event_messages)
), decoded AS (
    SELECT *, {EVENT_TIME} AS created_time
    FROM (
        SELECT *, object ->> 'id' AS id, object ->> 'type' AS type, {json_long("object", "$.repo_id")} AS repo_id,
            object ->> 'repo_name' AS repo_name, object ->> 'actor_login' AS actor_login,
            object ->> 'created_at' AS created_at
        FROM message_objects
    )
)"""

VALID_MESSAGES_CTE = f"""{DECODED_MESSAGES_CTE}, valid_messages AS (
    SELECT topic_partition, message_offset, appended_at, {EVENT_COLUMNS}, created_time FROM decoded
    WHERE type IS NOT NULL AND repo_name IS NOT NULL AND created_time IS NOT NULL
)"""

PAGE_EVENTS_CTE = f"""readable_pages AS (
    SELECT poll_id, poller_id, polled_at, json_extract(parsed, '$[*]') AS elements
    FROM (SELECT *, try_cast(body AS JSON) AS parsed FROM api_polls WHERE status_code = 200)
    WHERE json_type(parsed) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(parsed, '$[*]'))
), listed AS (
    SELECT poll_id, poller_id, polled_at, position::INTEGER AS position,
        element ->> 'id' AS id, element ->> 'type' AS type, {json_long("element", "$.repo.id")} AS repo_id,
        element ->> '$.repo.name' AS repo_name, element ->> '$.actor.login' AS actor_login,
        element ->> 'created_at' AS created_at
    FROM (
        SELECT * EXCLUDE (elements), unnest(elements) AS element, generate_subscripts(elements, 1) AS position
        FROM readable_pages
    )
)"""

FIRST_SEEN_EVENTS_CTE = f"""{PAGE_EVENTS_CTE}, first_sightings AS (
    SELECT {EVENT_COLUMNS}, {EVENT_TIME} AS created_time FROM listed WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at, poll_id, position DESC) = 1
)"""

UPSERTED_ACTIVITY_CTE = f"""latest_updates AS (
    SELECT {KEY_COLUMNS}, event_count FROM activity_updates
    WHERE repository_name IS NOT NULL AND event_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY batch_id DESC, event_count DESC) = 1
), upserted AS (
    SELECT * FROM latest_updates
    UNION ALL
    SELECT {KEY_COLUMNS}, event_count FROM repository_activity ANTI JOIN latest_updates USING ({KEY_COLUMNS})
)"""
