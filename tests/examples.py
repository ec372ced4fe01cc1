"""Small synthetic inputs and hand-computed expected results for each report."""

import datetime as dt
import math
from typing import NamedTuple

from tests.building import (
    weather_payload,
    payload_line,
    at,
    listing_page,
    day,
    flight_page,
    export_line,
    file_lines,
    flight,
    observation,
    score,
)


class Example(NamedTuple):
    """Input ``tables`` and expected ``rows`` after applying ``where`` and selecting ``columns``."""

    tables: dict
    columns: str
    rows: list[tuple]
    where: str = "true"


def _export(delay: int, *causes: str) -> str:
    return ",".join([*export_line(delay=str(delay)).split(",")[:12], *causes])


# The absolute errors are 3, 4 and 0; the early flight counts as on time.
_SCORES = {
    "scored_flights": [
        score("flat", 1, 7.0, delay=10),
        score("flat", 9, 4.0, delay=-5),
        score("flat", 9, math.nan, delay=1),
        score("flat", 9, 1.0),
        score("forest", 9, 60.0, delay=60),
    ]
}
_PROBABILITIES = {
    "departures": [flight(1, delay=delay) for delay in (10, 70, 90)]
    + [flight(9, delay=500)],
    "scored_flights": [
        score("balanced", 9, probability=probability, delay=delay)
        for probability, delay in [
            (0.6, 61),
            (0.61, 61),
            (0.9, 60),
            (0.1, 0),
            (0.1, 5),
            (1.5, 99),
        ]
    ],
}
# Day 2 has two observations for the same hour, so the join duplicates its flight.
_HISTORY = {
    "departures": [
        flight(1, delay=-3),
        flight(1, 5, delay=60, carrier_code="a1"),
        flight(2, delay=90),
        flight(4, delay=10),
        flight(4, 9),
    ],
    "weather": [
        observation(1, windspeed=17, preciptype="freezingrain"),
        observation(2, windspeed=17.1, temp=-2),
        observation(2, windspeed=30, temp=4),
        observation(4, 9, conditions="Unmet"),
    ],
    "departures_to_test": [
        flight(4),
        flight(4, origin="CCC"),
        flight(5, carrier_code="Z9"),
    ],
    "weather_predict": [
        observation(4, 9),
        observation(5, temp=1),
        observation(5, temp=2),
    ],
}
_PAGES = {
    "listing_pages": [listing_page(1, "X10"), listing_page(2, "X11", "GONE")],
    "flight_pages": [
        flight_page(1, "X11", date=None),
        flight_page(2, "X11", due="Planned departure: 11:50 PM", left="12:20 AM"),
        flight_page(3, "X12", due="11:50 PM", left="12:20 AM (2025-01-11)"),
        flight_page(4, "X13", status="Cancelled"),
    ],
}
_TEMPERATURES = ["12.25", "-3.5", "n/a", "", "1.0.13"]
_PAYLOADS = {
    "weather_payloads": [
        weather_payload(1, *(payload_line(temp=temp) for temp in _TEMPERATURES))
    ]
}
_EXPORTS = {
    "departure_exports": file_lines(
        1,
        "header",
        *[export_line()] * 2,
        export_line(date="10/31/2021"),
        export_line(time="24:00"),
        "footer",
    )
}
_TABLES_WITH_GAPS = {
    "weather": [
        observation(hour=8, temp=3),
        observation(hour=8, temp=-1),
        observation(hour=11),
    ],
    "departures": [flight(hour=9), flight(hour=11)],
}
