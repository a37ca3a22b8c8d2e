"""Small input tables covering edge cases. All rows, including the corrupted text, are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.spreadsheets import HEADERS, build_workbook
from tideloom.sources.tables import SCHEMAS, table_path

NAN, INF = float("nan"), float("inf")
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "  padded\t",
        '"',
        '""',
        'say "hi", twice',
        '"quoted"',
        "back\\slash\\",
        '\\"',
        ",",
        "#note",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "\n",
        "\r",
        "ends\r",
        "\ufeffmark",
        "藍色 ü 🙂",
        "a\u2028b\x85",
    ),
    *("null", "NaN", "\\N", "nul\0byte", "x" * 9000),
]


def to_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(SCHEMAS[name], rows), table_path(str(output_dir), name)
        )
    return str(output_dir)


def make_invoice_line(
    code: str | None,
    day: datetime,
    quantity: int,
    country: str | None = "Norland",
    sheet: str = "A",
) -> tuple:
    return ("100", code, "thing", quantity, day, 1.5, 7, country, sheet)


def make_meter_reading(meter_id: int, ts: datetime, power: str | None) -> tuple:
    return (meter_id, f"{ts.day}/{ts.month}/{ts.year}", f"{ts.hour}:{ts:%M:%S}", power)


def request_counts(dice: random.Random) -> list[tuple]:
    """Generate request count series.

    Series 1 has gaps, corrections and off-grid timestamps; 2 is constant with many duplicates; 3 has leading and
    trailing nulls; the rest have very few rows.
    """
    start = datetime(2024, 3, 7, 0, 4)
    received_at = datetime(2024, 3, 20)
    rows = []
    for step in range(12 * 130):
        ts = start + 5 * MINUTE * step
        seasonal_value = round(
            100 + 60 * math.sin(step * math.pi / 144) + dice.uniform(-9, 9), 2
        )
        if not 280 < step < 600 and not 975 < step < 990:
            rows.append(
                (
                    1,
                    ts,
                    dice.choice([seasonal_value] * 20 + [None, NAN, INF, -INF]),
                    received_at,
                )
            )
            rows += [
                (
                    1,
                    ts,
                    dice.choice([None, 5.0, 900.0]),
                    received_at + dice.choice([-1, 0, 1]) * DAY,
                )
            ] * (step % 17 == 0)
        rows += [
            (1, ts + dice.choice([MINUTE, timedelta(microseconds=1)]), 7.0, received_at)
        ] * (step % 41 == 5)
        rows.append((2, ts, 2.5, received_at))
        if step % 9 == 0:
            rows.append(
                (
                    3,
                    ts + timedelta(seconds=0.25),
                    -step / 7 if 300 <= step <= 1500 else None,
                    received_at,
                )
            )
    rows += [(2, start, 2.5, received_at)] * 1500
    rows += [
        (4, start, 3.0, received_at),
        (5, start, None, received_at),
        (5, start + 130 * HOUR, NAN, received_at),
    ]
    rows += [
        (
            -6,
            datetime(1969, 12, 31, 22, 58) + 35 * MINUTE * step,
            float(step),
            received_at,
        )
        for step in range(6)
    ]
    rows += [
        (7, start + HOUR * step, float(step % 24), received_at) for step in range(49)
    ]
    return [*rows, (7, start - 2 * MINUTE, None, received_at)]


def invoice_lines(dice: random.Random) -> list[tuple]:
    """Generate invoice lines with product codes named after the case they test.

    Codes such as "a", "A" and "a " differ only in case or whitespace.
    """
    start = datetime(2011, 8, 25, 9)
    rows = []
    for offset in range(105):
        day = start + offset * DAY
        rows += [
            make_invoice_line("steady", day, 4),
            make_invoice_line(
                "ramp", day, 10 + 2 * offset + 5 * (offset % 7), "norland "
            ),
        ]
        for code in ("a", "A", "a ", "", None):
            if day.weekday() != 5 and dice.random() < 0.6:
                rows.append(
                    make_invoice_line(
                        code,
                        day,
                        dice.randint(1, 30),
                        dice.choice(["Norland", "Sudland", None]),
                    )
                )
    rows += [make_invoice_line("a", start, 2, sheet="B")] * 300 + [
        make_invoice_line("a", start, 2, sheet=name) for name in "AAC"
    ]
    rows += [
        make_invoice_line("once", start, 1),
        make_invoice_line("early", datetime(2009, 12, 31, 23, 59, 59), 1),
    ]
    rows += [
        make_invoice_line("spanning", datetime(year, 6, 1), 3) for year in (1900, 2200)
    ]
    rows += [
        make_invoice_line("edge", datetime(2011, 11, 30, 23, 59, 59, 999999), 6),
        make_invoice_line("edge", datetime(2011, 12, 1), 8),
    ]
    for length in (14, 15, 21, 28, 56, 57):
        rows += [
            make_invoice_line(f"days{length}", start + offset * DAY, 2 + offset)
            for offset in (0, length - 1)
        ]
    dst_gap_ts = datetime(2010, 3, 14, 2, 30, 0, 123456)
    for invoice in ("C1", "c1", " C1", "", None, "007"):
        for quantity, price in (
            (1, 1.0),
            (0, 1.0),
            (-2, 1.0),
            (None, 1.0),
            (1, 0.0),
            (1, NAN),
            (1, None),
            (1, INF),
        ):
            rows += [
                (invoice, "rules", None, quantity, ts, price, None, "X", "A")
                for ts in (dst_gap_ts, None)
            ]
    rows += [
        (text, "texts", text, 1, start, 0.1 + 0.2, 2**63 - 1, text, text)
        for text in EDGE_CASE_TEXTS
    ]
    return rows


def demand_plans(dice: random.Random) -> list[tuple]:
    """Generate demand plans, one planner per error type. Origins fall before, at and after the series boundaries."""
    rows = []
    origins = (
        date(2011, 8, 20),
        date(2011, 8, 24),
        date(2011, 8, 27),
        date(2011, 11, 16),
        date(2011, 11, 20),
    )
    for code in ("steady", "a", "a ", "spanning", "unknown"):
        for origin in (*origins, date(2013, 1, 1)):
            forecast = [
                (origin + h * DAY, round(dice.uniform(-3, 20), 1)) for h in range(1, 15)
            ]
            variants = {
                "whole": forecast,
                "Whole": forecast,
                "low": [(day, 0.0) for day, _ in forecast],
                "short": forecast[1:],
                "repeated": [*forecast, forecast[0]],
                "swapped": [*forecast[1:], forecast[1]],
                "shifted": [(day - DAY, units) for day, units in forecast],
                "void": [
                    *forecast[3:],
                    *(
                        (day, units)
                        for (day, _), units in zip(forecast, (None, NAN, INF))
                    ),
                ],
            }
            rows += [
                (code, planner, origin, *entry)
                for planner, entries in variants.items()
                for entry in entries
            ]
    return rows


def meter_readings(dice: random.Random) -> list[tuple]:
    """Generate meter readings.

    Meter 1 has outages, 2 is constant, 3 follows a noise-free pattern, 4 exceeds the history cutoff, 5 to 7 have very
    few rows and 8 is malformed.
    """
    start = datetime(2024, 2, 27)
    rows = []
    for hour in range(330):
        ts = start + hour * HOUR
        if not 100 < hour < 131 and not 279 < hour < 285:
            rows += [
                make_meter_reading(
                    1,
                    ts + dice.randrange(60) * MINUTE,
                    f"{dice.random() + hour % 24 / 9:.3f}",
                )
                for _ in "ab"
            ]
            rows.append((1, f"{ts:%d/%m/%Y}", f"{ts:%H:%M:%S}", "0"))
        rows += [make_meter_reading(2, ts, "0.1")] * (1 + hour % 7)
        rows.append(make_meter_reading(3, ts, f"{1 + hour / 100 + hour % 24 / 10:.2f}"))
    rows += [
        make_meter_reading(4, start - hour * HOUR, str(hour % 5))
        for hour in range(2400)
        if hour % 20
    ]
    rows += [
        make_meter_reading(5, start, "-0.0000125"),
        make_meter_reading(6, start, "?"),
    ]
    rows += [make_meter_reading(7, start + hour * HOUR, "2") for hour in (0, 30)]
    powers = (
        None,
        "",
        "ERR",
        "1,250",
        "1e3",
        " 1",
        "1\n",
        ".5",
        "5.",
        "+1",
        "٣",
        "007",
    )
    rows += [make_meter_reading(8, start, power) for power in powers]
    dates = (
        "30/2/2024",
        "29/2/2023",
        "1/13/2024",
        "0/1/2024",
        "1/1/24",
        "2024-02-27",
        "27/2/2024\n",
        "027/2/2024",
    )
    rows += [(8, text, "1:00:00", "1") for text in (*dates, None)]
    times = (
        "24:00:00",
        "1:60:00",
        "1:00:60",
        "1:0:00",
        "01:00",
        "1:00:00 ",
        "1:00:00.5",
        "1:00:00\n",
        "",
        None,
    )
    return rows + [(8, "27/2/2024", text, "1") for text in times]


def request_files() -> list[tuple]:
    malformed_values = ("NaN", " 1", "1e2", '"1"', "?", "1,2")
    texts = [
        "timestamp,value\n2024-03-07 00:04:00,1.5\n2024-03-07 00:04:00,1.5\n\n"
        "2024-03-10 02:31:00,-3\n2024-03-07 00:09:00,",
        "\ufeff\r\nvalue,timestamp\r\n2.5,2024-03-07 00:14:00\r\nvalue,timestamp\r\n9,2024-03-07 00:19:00\r",
        "value,note,timestamp,value\n1,x,2024-03-07 00:24:00,junk\n1,2024-03-07 00:24:00\n \n,,,\n",
        "timestamp,value\n2024-02-30 00:00:00,1\n2024-3-7 00:00:00,1\n2024-03-07 24:00:00,1\n2024-03-07T00:00:00,1\n",
        "timestamp,value\n"
        + "".join(f"2024-03-07 00:29:00,{value}\n" for value in malformed_values),
        *("", "\ufeff", "\n\r\n", "timestamp,value", "\n\ufefftimestamp,value\n1"),
        "Timestamp,value\n2024-03-07 00:04:00,1\n",
    ]
    return [
        (file_id, 2, "export.csv", datetime(2024, 3, 20), text)
        for file_id, text in enumerate(texts * 2)
    ]


def meter_files() -> list[tuple]:
    texts = [
        "Date;Time;Global_active_power;Voltage\n"
        "27/2/2024;0:10:00;1.5;230\n27/02/2024;00:10:00;1.5;?\n1/1/1500;1:00:00;2;",
        "\ufeffGlobal_active_power;Sub_metering_3;Time;Date;Date\r\n"
        "?;1;23:59:59;1/2/2024;x\r\n1,5;ERR;0:00:00;2/2/2024;x\r\n",
        "Date;Time;Global_active_power\n31/4/2024;0:00:00;1\n"
        "Date;Time;Global_active_power\n10/3/2024;2:30:00;4\n1/2/2024;0:0",
        *(
            "",
            "Date;Time;Voltage\n1/2/2024;0:00:00;230",
            "Date;Time;Global_active_power\n",
        ),
    ]
    files = [(meter_id, text) for meter_id in (1, 1, 9) for text in texts]
    return [
        (file_id, meter_id, "export.txt", datetime(2024, 4, 1), text)
        for file_id, (meter_id, text) in enumerate(files)
    ]


def invoice_workbooks() -> list[tuple]:
    def make_workbook(*lines: tuple[str, float, int]) -> bytes:
        rows = [
            [500, code, "thing", units, day, 2.0, 7, "Norland"]
            for code, day, units in lines
        ]
        return build_workbook({"FY": [HEADERS, *rows]})

    full_workbook = make_workbook(
        *(("a", 40780.5 + day, 5 + day % 7) for day in range(80)),
        ("a", 40780.5, -1),
        (None, 40780.5, 1),
    )
    received_at = datetime(2012, 1, 1)
    return [
        (1, "north.xlsx", received_at, full_workbook),
        (
            2,
            "south.xlsx",
            received_at,
            make_workbook(("withdrawn", 39000.5, 9), ("steady", 40780.5, 1)),
        ),
        (
            3,
            "south.xlsx",
            received_at + 2 * DAY,
            make_workbook(("steady", 40780.5, 20)),
        ),
        (
            4,
            "south.xlsx",
            received_at + 2 * DAY,
            make_workbook(("steady", 40780.5, 300), ("steady", 40780.5, 300)),
        ),
        (5, "south.xlsx", received_at + 3 * DAY, full_workbook[:200]),
        (6, "South.xlsx", received_at + DAY, make_workbook(("steady", 40780.5, 4000))),
        (7, "west.xlsx", received_at, make_workbook(("emptied", 40000.5, 1))),
        (8, "west.xlsx", received_at + 3 * DAY, make_workbook()),
    ]


def lineitem() -> list[tuple]:
    end = datetime(2001, 11, 2, 12)
    rows = [
        (0.1 * (day % 11 + 1), 9.0, "N", "O", end - day * DAY)
        for day in range(40)
        if day % 4
    ]
    rows += [
        (1.0, 9.0, "r", status, end - day * DAY)
        for status, span in (("F", 22), ("f", 21))
        for day in (0, span)
    ]
    edge_cases = [(NAN, 1.0, "N", "O"), (1.0, NAN, "N", "O")]
    edge_cases += [(1.0, 1.0, None, "O"), (1.0, 1.0, "RX", "O"), (1.0, 1.0, "N", None)]
    return (
        rows
        + [(*row, end - 5 * DAY) for row in edge_cases]
        + [(1.0, 1.0, "N", "O", None)]
    )


def build_all_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    tables = {
        **{
            factory.__name__: factory(rng)
            for factory in (request_counts, invoice_lines, demand_plans, meter_readings)
        },
        **{
            factory.__name__: factory()
            for factory in (request_files, meter_files, invoice_workbooks, lineitem)
        },
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
