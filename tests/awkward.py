"""Synthetic edge-case and malformed rows for every input table."""

import datetime as dt

from tests.building import (
    weather_payload,
    payload_line,
    at,
    listing_page,
    flight_page,
    export_line,
    file_lines,
    flight,
    observation,
    score,
    staged_file,
    staged_line,
)

_INT_MAX = 2**31 - 1
# This hour falls in the daylight saving gap of the test session's time zone.
_DST_GAP_TIME = dt.datetime(2024, 3, 10, 2)
_CODES = ["", " x1", "x1", "Ü9", "\U0001f6eb", "\uff3a", 'a"b,c']

_FLIGHTS = [
    *(
        flight(10, 8, delay)
        for delay in (-5, 0, 59, 60, 60, 61, _INT_MAX, -_INT_MAX, None)
    ),
    *(flight(16, hour, 70) for hour in (5, 6, 17, 18)),
    *(flight(11, 9, 5, carrier_code=code, destination_airport=code) for code in _CODES),
    *(flight(12, 9, 90, **{column: None}) for column in list(flight())[1:-1]),
    flight(10, 6, 1, scheduled_datetime="06:00:00"),
    flight(10, 18, 1, scheduled_datetime="18:00:00"),
    *(flight(10, hour, 2, datetime_round=at(10, hour, 30)) for hour in (8, 9, 10, 11)),
    flight(10, 10, 2),
    flight(13, 8, 4, datetime_round=at(10, 8)),
    flight(delay=7, date=_DST_GAP_TIME.date(), datetime_round=_DST_GAP_TIME),
    flight(origin="*", delay=3),
    flight(origin="ONLY", date=None),
    flight(16, 8, 12, origin="NEW"),
]
_WEATHER = [
    observation(10, 8, temp=-3.5, windspeed=17, winddir=350, preciptype="freezingrain"),
    observation(10, 8, temp=-3.5, windspeed=17, winddir=350, preciptype="freezingrain"),
    observation(
        10, 8, temp=9999.9, windspeed=17.1, winddir=725, preciptype="Freezingrain"
    ),
    observation(10, 8, winddir=-190.5, conditions=""),
    observation(10, 11, temp=1),
    observation(datetime=at(10, 14, 45), temp=2),
    observation(datetime=_DST_GAP_TIME, temp=3),
    observation(datetime=None, temp=4),
    observation(16, 5, conditions=None),
    observation(origin="CALM", datetime=None),
]
_FORECAST = [
    *(
        observation(10, 8, temp=t, winddir=d)
        for t, d in [(0, 10), (-9999.9, 170), (5, 185.1)]
    ),
    observation(10, 9, temp=7),
    observation(17, 8, conditions="Hail"),
    observation(17, 8, conditions="Hail"),
    observation(datetime=None, temp=8),
]
_SCORES = [
    *(
        score("boosted", 10, prediction, on=10, delay=10)
        for prediction in (
            2.5,
            -2.5,
            -0.4,
            0.49999999999999994,
            60.0,
            60.5,
            _INT_MAX + 0.4,
        )
    ),
    *(
        score("boosted", 11, prediction, on=10, delay=None)
        for prediction in (
            float("nan"),
            float("inf"),
            float("-inf"),
            _INT_MAX + 0.5,
            None,
        )
    ),
    score("boosted", 9, 1.0, on=10, delay=60),
    score("boosted", 9, 1.0, date=None, delay=5),
    score("boosted", 10, 1.0, on=10, datetime_round=None),
    score("Boosted", 10, float("nan"), delay=3),
    score("Boosted", 10, 4e10, delay=3),
    *(score("steady", run_day, 7.0, delay=10) for run_day in (1, 3, 4, 10)),
    *(
        score("balanced", run_day, probability=probability, delay=61)
        for run_day in (1, 11)
        for probability in (0.0, 0.6, 0.6000001, 1.0, 1.1, -0.1, float("nan"))
    ),
    score("unsure", 10, probability=0.15, delay=60),
]
_EXPORTS = [
    *file_lines(
        1,
        "header",
        export_line(),
        export_line().replace('"', ""),
        export_line(tail="T2"),
        export_line(tail='T""3', date="1/5/2022", number="", delay=""),
        *(
            export_line(date=date)
            for date in ("02/30/2022", "", "11/2/21", "01/01/0000")
        ),
        export_line(date="10/31/2021", time="junk"),
        *(export_line(time=time) for time in ("24:00", "7:59", "")),
        *(
            export_line(delay=text)
            for text in ("3.0", "+3", " 3", "-0", "2147483648", "\u0663")
        ),
        export_line(number="-2147483648"),
        export_line() + ",",
        export_line(date="10/31/2021")[:-4],
        export_line()[:-1],
        export_line().replace('"X1"', 'X"1'),
        export_line().replace('"X1"', '" x,""\\1 "'),
        " ",
        "",
        None,
    ),
    *file_lines(2, export_line(), export_line(), export_line(time="24:00")),
    *file_lines(3, "header only", origin="EMPTY"),
]
_NUMBERS = (
    "12.25",
    "-12.25",
    "0.04",
    "-0.04",
    ".5",
    "5.",
    "-",
    ".",
    "1e2",
    "+3",
    " 3",
    "1.0.13",
)
_WEATHER_LINES = [
    *(
        payload_line(temp=text)
        for text in (*_NUMBERS, "9999.94", "9999.95", "-9999.95", '""')
    ),
    "2024-03-10 02:30:00,1",
    "2025-02-30T08:00:00,1",
    "2025-01-10T24:00:00,1",
    "2025-01-10T08:00,1",
    ",1",
    "",
    payload_line() + ",extra",
    '"unclosed,1',
]
_WEATHER_EXPORTS = [
    *file_lines(11, "datetime,temp", *_WEATHER_LINES, payload_line(), None),
    *file_lines(
        12,
        'extra,"temp",datetime',
        f"x,20,{at(10, 8).isoformat()}",
        f"y,20,{at(10, 8)}",
    ),
    *file_lines(13, "datetime,name,conditions", f'{at(10, 8)},n," Rain, ""heavy"" "'),
    *file_lines(14, "datetime,temp,temp", payload_line() + ",1"),
    *file_lines(15, '"datetime,temp', payload_line()),
    *file_lines(16, payload_line(), first=1),
    *file_lines(17, "Datetime,temp", payload_line()),
    *file_lines(18, None, payload_line()),
]
_INTEGERS = ("3", "3", "3.0", "3.00", "2.5", "", "x", "-0.0")
_INITIAL_LOADS = file_lines(
    21,
    "header",
    *(f"X1,{n},BBB,07:59,{n},2022-02-01" for n in _INTEGERS),
    ",1,,00:00,1,2024-02-29",
    "X1,1,BBB,02:30,1,2024-03-10",
    "X1,1,BBB,24:00,1,2022-02-01",
    "X1,1,BBB,07:59,1,2022-2-1",
    "X1,1,BBB,07:59,1",
)
_FLIGHT_TEXTS = ("L0042", "TBA", "9" * 11)
_STAGED = [
    staged_file(
        31, staged_line(10, 1, 5), staged_line(10, 1, 6), staged_line(14, 2, "3.0")
    ),
    staged_file(
        32, staged_line(10, 1), *(staged_line(10, n, 1) for n in _FLIGHT_TEXTS)
    ),
    staged_file(33, staged_line(10, 1, "2.5"), "", "broken"),
    staged_file(
        34,
        staged_line(20, 3, "junk"),
        staged_line(14, 3),
        feed="tomorrow",
        name="plain",
    ),
    staged_file(35, staged_line(21, 3), feed="tomorrow"),
    staged_file(36, staged_line(10, 3), feed="tomorrow"),
    staged_file(37, staged_line(), feed="Yesterday"),
    staged_file(38, body=None),
    staged_file(39, "0,2025-01-12,1,,09:15,4,", name="other/name=%"),
]
_PAYLOADS = [
    *(
        weather_payload(40 + offset, *_WEATHER_LINES, payload_line(20), feed=feed)
        for offset, feed in enumerate(("yesterday", "today", "tomorrow"))
    ),
    weather_payload(43, payload_line(temp="1.0.13")),
    weather_payload(44, payload_line(11, 1), payload_line(11, 2), on=11),
    weather_payload(45, payload_line(11, 1, 9), payload_line(10, 9), on=11),
    weather_payload(
        46, payload_line(11, 2), payload_line(11, 3), on=11, feed="tomorrow"
    ),
    weather_payload(
        47, 'soon," a,""b""\r\\ "', header="datetime,icon", on=12, feed="today"
    ),
    *(
        weather_payload(
            50 + offset, payload_line(12), header=header, on=12, feed="today"
        )
        for offset, header in enumerate(
            ("", "name,temp", "datetime,datetime", 'datetime,"temp')
        )
    ),
    weather_payload(60, body=None),
    weather_payload(61, "", "", on=15),
]
_DETAILS = {
    "X11": {"due": "11:50 PM", "left": "12:20 AM"},
    "X12": {"due": "at\u200311:50\u00a0pm", "left": "12:20 AM (2025-01-11)"},
    "X13": {"due": "12:05 AM", "left": "12:05 PM"},
    "X14": {"date": "2024-03-10", "due": "1:30 AM", "left": "3:30 AM"},
    "X15": {"status": "Cancelled", "left": None},
    "X16": {"left": "8:20 AM (9999-01-01)"},
    "X17": {"left": "13:00 PM"},
    "X18": {"due": "0:15 AM"},
    "X19": {"city": "()"},
    "X110": {"date": "2025-02-30", "city": None},
    "X111": {"status": " "},
    "UAL0042": {"city": "St. Bee&#39;s&nbsp;(B&amp;B)"},
    "X1TBA": {},
    "X1": {},
}
_FEEDS = ("yesterday", "today", "tomorrow")
_LISTING_PAGES = [
    *(
        listing_page(71 + n, *_DETAILS, "X11", "LOST", "X120", feed=feed)
        for n, feed in enumerate(_FEEDS)
    ),
    listing_page(70, "X13", "X13"),
    listing_page(75, "X11", fetched=12),
    listing_page(76, "X11", fetched=13),
    listing_page(77, fetched=13, html=None),
    listing_page(78, "X11", url="no slashes"),
]
_FLIGHT_PAGES = [
    *(
        flight_page(100 + 3 * index + offset, code, feed=feed, **overrides)
        for index, (code, overrides) in enumerate(_DETAILS.items())
        for offset, feed in enumerate(_FEEDS)
    ),
    flight_page(200, "X120"),
    flight_page(201, "X120") | {"html": None},
    flight_page(202, "X120", feed="tomorrow", date="2025-01-22"),
]

EDGE_CASE_ROWS = {
    "departures": _FLIGHTS,
    "departures_to_test": [
        *_FLIGHTS[::2],
        flight(17, 8, carrier_code="ZZ"),
        flight(9),
        flight(14),
    ],
    "weather": _WEATHER,
    "weather_predict": _FORECAST,
    "scored_flights": _SCORES,
    "departure_exports": _EXPORTS,
    "weather_exports": _WEATHER_EXPORTS,
    "initial_departures": _INITIAL_LOADS,
    "staged_flights": _STAGED,
    "weather_payloads": _PAYLOADS,
    "listing_pages": _LISTING_PAGES,
    "flight_pages": _FLIGHT_PAGES,
}
