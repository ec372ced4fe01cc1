"""Test data builders for small input tables. All flights, pages and files are synthetic."""

import datetime as dt
import uuid
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gatehold.schemas import INPUT_TABLES, NUMERIC_READINGS

SITE = "https://aaa.example"
STAGED_HEADER = ",Date,Flight,Carrier,Time,Delay,Destination"


def day(number: int) -> dt.date:
    """Return the given day of January 2025."""
    return dt.date(2025, 1, number)


def at(number: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, number, hour, minute)


def flight(on: int = 10, hour: int = 8, delay: int | None = None, **overrides) -> dict:
    return {
        "origin": "AAA",
        "carrier_code": "X1",
        "flight": 1,
        "destination_airport": "BBB",
        "scheduled_datetime": f"{hour:02}:15:00",
        "date": day(on),
        "datetime_round": at(on, hour),
        "delay": delay,
        **overrides,
    }


def observation(on: int = 10, hour: int = 8, **overrides) -> dict:
    row = {
        "origin": "AAA",
        "datetime": at(on, hour),
        "conditions": "Clear",
        **overrides,
    }
    non_null_readings = [name for name in NUMERIC_READINGS if row.get(name) is not None]
    return row | {name: Decimal(str(row[name])) for name in non_null_readings}


def score(
    model: str, run_day: int, prediction=None, probability=None, **overrides
) -> dict:
    outputs = {"prediction": prediction, "probability": probability}
    return {"model": model, "run_date": day(run_day), **flight(**overrides), **outputs}


def file_lines(
    file_id: int, *lines: str | None, origin: str = "AAA", first: int = 0
) -> list[dict]:
    return [
        {"file_id": file_id, "origin": origin, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, first)
    ]


def export_line(
    date="11/02/2021", number="7", tail="T1", time="07:59", delay="3"
) -> str:
    fields = [
        "X1",
        date,
        number,
        tail,
        "BBB",
        time,
        "08:02",
        "60",
        "60",
        delay,
        "08:10",
    ]
    return ",".join(f'"{field}"' for field in fields + ["0"] * 6)


def staged_file(
    file_id: int, *lines: str, feed="yesterday", name="f_2025-01-10.csv", **overrides
):
    return {
        "file_id": file_id,
        "origin": "AAA",
        "feed": feed,
        "file_name": name,
        "landed_at": at(11, 20),
        "body": "\n".join([STAGED_HEADER, *lines]),
        **overrides,
    }


def staged_line(
    on: int = 10, number: str | int = 1, delay: str | int = "", time="08:15"
) -> str:
    return f"0,{day(on)},{number},X1,{time},{delay},BBB"


def weather_payload(
    payload_id: int,
    *lines: str,
    feed="yesterday",
    on=10,
    header="datetime,temp",
    **overrides,
) -> dict:
    return {
        "payload_id": payload_id,
        "origin": "AAA",
        "feed": feed,
        "fetch_date": day(on),
        "request_date": day(on),
        "body": "\r\n".join([header, *lines]),
        **overrides,
    }


def payload_line(on: int = 10, hour: int = 8, temp: str | float = 20) -> str:
    return f"{at(on, hour).isoformat()},{temp}"


def listing_page(
    page_id: int, *codes: str, feed="yesterday", fetched=11, **overrides
) -> dict:
    template = '<div class="flight-col flight-col__flight"><a href="/f/{0}?day={1}">{0}</a></div>'
    return {
        "page_id": page_id,
        "origin": "AAA",
        "feed": feed,
        "fetch_date": day(fetched),
        "url": f"{SITE}/departures?day={feed}",
        "html": "".join(template.format(code, feed) for code in codes),
        **overrides,
    }


def flight_page(
    page_id: int,
    code: str,
    *,
    feed="yesterday",
    fetched=11,
    date="2025-01-10",
    due="Planned departure: 8:15 AM",
    status="Departed at:",
    left="8:20 AM",
    city="Beeville (BBB)",
) -> dict:
    fields = {
        "date": date,
        "sch-departed": due,
        "infobox-title": status,
        "infobox-text": left,
        "city": city,
    }
    divs = [
        f'<div class="flight-info__{k}">{v}</div>'
        for k, v in fields.items()
        if v is not None
    ]
    return {
        "page_id": page_id,
        "origin": "AAA",
        "fetch_date": day(fetched),
        "url": f"{SITE}/f/{code}?day={feed}",
        "html": "".join(divs),
    }


class LandingZone:
    """A directory of all input tables, initially empty. Rows are appended as new Parquet files."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self.add(**{name: [] for name in INPUT_TABLES})

    def add(self, **tables: list[dict] | pa.Table) -> str:
        for name, rows in tables.items():
            if not isinstance(rows, pa.Table):
                rows = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name]))
            table_dir = Path(self.path, f"{name}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(rows, table_dir / f"{uuid.uuid4().hex}.parquet")
        return self.path
