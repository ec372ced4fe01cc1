"""DuckDB reference queries for ``extraction``.

DuckDB has no HTML entity table, so only numeric and the most common named entities are decoded.
"""

from gatehold.plans import parsing_sql as text
from gatehold.schemas import NUMERIC_READINGS, OBSERVATION

_SPACE = r"[\s\pZ\x{85}\v]"
_TAG = r"""</?[a-z](?:"[^"]*"|''[^'']*''|[^>])*>"""
_TOKEN = (
    rf"(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script\s*>|$)|<![^>]*>|{_TAG}|[^<]+|<"
)
_NAMED_ENTITIES = (
    "MAP {'amp': 38, 'lt': 60, 'gt': 62, 'quot': 34, 'apos': 39, 'nbsp': 160}"
)


def _decode_entities(expr: str) -> str:
    return rf"""array_to_string([
        coalesce(chr(CASE
            WHEN p ILIKE '&#x%;' THEN TRY_CAST('0x' || p[4:-2] AS INT)
            WHEN p LIKE '&#%;' THEN TRY_CAST(p[3:-2] AS INT)
            WHEN p LIKE '&%;' THEN ({_NAMED_ENTITIES})[p[2:-2]] END), p)
        FOR p IN regexp_extract_all({expr}, '&#?\w+;|[^&]+|&')
    ], '')"""


def _extract_attribute(name: str) -> str:
    pattern = rf"""(?is)\s{name}\s*=\s*("[^"]*"|''[^'']*'')"""
    return f"nullif(regexp_extract(token, '{pattern}', 1), '')[2:-2]"


def _html_element_ctes(table: str) -> str:
    """Build CTEs for each page's ``tokens`` (with div depth) and ``divs`` (with token spans)."""
    return rf"""
    cut AS (
        SELECT page_id, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS place
        FROM (SELECT page_id, regexp_extract_all(html, '{_TOKEN}') AS pieces FROM {table})
    ), steps AS (
        SELECT *, CASE WHEN regexp_matches(token, '(?i)^<div[\s>]') THEN 1
            WHEN regexp_matches(token, '(?i)^</div[\s>]') THEN -1 ELSE 0 END AS step
        FROM cut
    ), tokens AS (
        SELECT *, sum(step) OVER (PARTITION BY page_id ORDER BY place) AS depth FROM steps
    ), divs AS (
        SELECT page_id, place AS opened,
            regexp_extract_all({_extract_attribute("class")}, '\S+') AS classes,
            lead(place, 1, 1e9) OVER (PARTITION BY page_id, depth - least(step, 0) ORDER BY place)
                AS closed
        FROM tokens WHERE step <> 0 QUALIFY step = 1
    )"""


EXTRACT_FLIGHT_LINKS = rf"""
WITH {_html_element_ctes("listing_pages")}, anchors AS (
    SELECT divs.page_id, opened, arg_min(token, place) AS token
    FROM divs JOIN tokens ON divs.page_id = tokens.page_id AND place BETWEEN opened AND closed
    WHERE classes = ['flight-col', 'flight-col__flight'] AND regexp_matches(token, '(?i)^<a[\s>]')
    GROUP BY ALL
), links AS (
    SELECT page_id, opened, {_extract_attribute("href")} AS href FROM anchors WHERE href IS NOT NULL
)
SELECT page_id,
    CAST(row_number() OVER (PARTITION BY page_id ORDER BY opened) - 1 AS INT) AS position,
    origin, feed, fetch_date,
    array_to_string(string_split(url, '/')[1:3], '/') || {_decode_entities("href")} AS link_url
FROM links JOIN listing_pages USING (page_id)
"""


def _extract_field_text(class_suffix: str, agg_func: str = "arg_min") -> str:
    return f"{agg_func}(content, opened) FILTER (list_contains(classes, 'flight-info__{class_suffix}'))"


EXTRACT_PAGE_FIELDS = f"""
WITH {_html_element_ctes("flight_pages")}, words AS (
    SELECT page_id, place, {_decode_entities("token")} AS word
    FROM tokens WHERE token = '<' OR token NOT LIKE '<%'
), texts AS (
    SELECT divs.page_id, opened, classes, regexp_replace(
        coalesce(string_agg(word, '' ORDER BY place), ''), '^{_SPACE}+|{_SPACE}+$', '', 'g'
    ) AS content
    FROM divs LEFT JOIN words ON divs.page_id = words.page_id AND place BETWEEN opened AND closed
    GROUP BY ALL
)
SELECT page_id, {_extract_field_text("date")} AS date_text, {_extract_field_text("sch-departed")} AS scheduled_text,
    {_extract_field_text("infobox-text")} AS actual_text, {_extract_field_text("infobox-title")} AS status_text,
    {_extract_field_text("city", "arg_max")} AS city_text
FROM flight_pages LEFT JOIN texts USING (page_id) GROUP BY page_id
"""


def _split_words(expr: str) -> str:
    return f"regexp_split_to_array({expr}, '{_SPACE}+')"


def _parse_12_hour_time(words: str) -> str:
    return rf"""
        CASE WHEN regexp_full_match({words}[1], '(0?[1-9]|1[0-2]):\d\d')
        THEN CAST(try_strptime(upper(array_to_string({words}, ' ')), '%I:%M %p') AS TIME) END"""


PARSE_FLIGHT_PAGES = f"""
WITH words AS (
    SELECT page_id, status_text, {text.iso_date("date_text")} AS day,
        split_part(string_split(url, '/')[-1], '?', 1) AS code,
        {_split_words("city_text")}[-1][2:-2] AS destination, {_split_words("scheduled_text")}[-2:] AS due,
        {_split_words("actual_text")} AS actual
    FROM ({EXTRACT_PAGE_FIELDS}) JOIN flight_pages USING (page_id)
), moments AS (
    SELECT *, day + {_parse_12_hour_time("due")} AS scheduled,
        CASE WHEN len(actual) = 2 THEN day WHEN len(actual) = 3 AND actual[3] LIKE '(%)'
            THEN {text.iso_date("actual[3][2:-2]")} END + {_parse_12_hour_time("actual[1:2]")} AS departed
    FROM words
), judged AS (
    SELECT *, TRY_CAST(date_sub('minute', scheduled, departed) AS INT) AS minutes, CASE
        WHEN day IS NULL THEN 'date'
        WHEN coalesce(destination, '') = '' THEN 'destination'
        WHEN scheduled IS NULL THEN 'scheduled'
        WHEN coalesce(status_text, '') = '' THEN 'status'
        WHEN status_text = 'Departed at:' AND minutes IS NULL THEN 'actual' END AS reject_reason
    FROM moments
)
SELECT page_id, day AS date, code[1:2] AS carrier_code, code[3:] AS flight_text,
    strftime(scheduled, '%H:%M') AS scheduled_time, destination AS destination_airport,
    if(status_text = 'Departed at:', minutes, NULL) AS delay, reject_reason
FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT page_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL
"""


def _latest_pages(table: str) -> str:
    return f"""
        SELECT origin, fetch_date, url AS link_url, max(page_id) AS id FROM {table} GROUP BY ALL"""


FLIGHTS_FROM_PAGES = f"""
SELECT links.page_id AS listing_page_id, position, origin, feed, fetch_date, link_url,
    date, carrier_code, flight_text, scheduled_time, destination_airport, delay,
    if(id IS NULL, 'no_page', reject_reason) AS reject_reason
FROM ({EXTRACT_FLIGHT_LINKS}) links
LEFT JOIN ({_latest_pages("flight_pages")}) USING (origin, fetch_date, link_url)
LEFT JOIN ({PARSE_FLIGHT_PAGES}) parsed ON parsed.page_id = id
WHERE links.page_id IN (SELECT id FROM ({_latest_pages("listing_pages")}))
"""

WEATHER_FROM_PAYLOADS = f"""
WITH lines AS (
    SELECT *, {text.csv_fields("line")} AS fields
    FROM ({text.body_lines("weather_payloads")}) WHERE line <> ''
), headers AS (
    SELECT payload_id, fields AS names FROM lines WHERE line_no = 0
)
SELECT payload_id, line_no, origin, feed, request_date,
    {text.select_each(OBSERVATION.names, text.by_header)}
FROM lines JOIN headers USING (payload_id)
WHERE line_no > 0 AND len(fields) = len(names)
    AND {text.HEADER_IS_VALID} AND list_contains(names, 'datetime')
"""

_TIMESTAMPED_PAYLOADS = f"""
SELECT * FROM (
    SELECT * REPLACE ({text.iso_timestamp("datetime")} AS datetime) FROM ({WEATHER_FROM_PAYLOADS})
) WHERE datetime IS NOT NULL
"""

CONFORM_WEATHER = text.typed_weather(
    _TIMESTAMPED_PAYLOADS, "payload_id, line_no, origin, feed, request_date, datetime"
)

_NUMERIC_CELLS = ", ".join(
    f"""{{reading: '{name}', raw: "{name}"}}""" for name in NUMERIC_READINGS
)

WEATHER_COERCION_AUDIT = f"""
WITH cells AS (
    SELECT origin, unnest([{_NUMERIC_CELLS}], recursive := true) FROM ({WEATHER_FROM_PAYLOADS})
), typed AS (
    SELECT *, {text.looks_numeric("raw")} AS is_numeric,
        if(is_numeric, TRY_CAST(raw AS DECIMAL(5, 1)), NULL) AS number
    FROM cells
)
SELECT origin, reading, count(*) - count(raw) AS missing, count(number) AS numbers,
    count(*) FILTER (is_numeric AND number IS NULL) AS unreadable,
    count(*) FILTER (NOT is_numeric) AS zeroed, count(*) FILTER (number < 0) AS negatives,
    CAST(coalesce(sum(number), 0) AS DECIMAL(20, 1)) AS signed_sum,
    CAST(sum(greatest(number, 0)) AS DECIMAL(20, 1)) AS unsigned_sum
FROM typed GROUP BY origin, reading
"""
