"""Generate a small test archive with a high proportion of edge cases.

All data is synthetic, and much of it is deliberately malformed: invalid numbers and dates,
unbalanced quotes, control characters and path traversal attempts in file names.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from haulbook.sources.tables import (
    LINES,
    PAGES,
    REPORT_FILES,
    UPLOADS,
    WIDE_LINES,
    Table,
)
from tests.support import TABLES

NBSP = "\N{NO-BREAK SPACE}"
ARABIC_THREE = "\N{ARABIC-INDIC DIGIT THREE}"

PLATES = ["AB123", "AB124", "AB12", "AB1245", "XB124", "ab 123", "ZZ9", "Q", "R"]
MALFORMED_VEHICLE_LINES = [
    "Nr rej. ",
    "Nr rej.AB123",
    "Nr rej. --",
    "Nr rej. Data 01-01-25",
    "Nr rej. Razem",
    "Nr rej. Nr rej. AB123",
    'Nr rej. A,"B"\r\nC|<&>',
    'Nr rej. "_x0041_\x07\\',
    "Nr rej. \N{DELIVERY TRUCK}",
    "Nr rej. \N{FULLWIDTH LATIN CAPITAL LETTER A}ß",
    "Nr rej.  ",
    "Dopłaty Razem 45,00",
    " Razem 1 0 1 / 1 1 1 PLN",
    "Zwrot Data 01-02-25",
]
MALFORMED_DATE_LINES = [
    "Data brak",
    "Data ",
    "Data:05-09-24",
    f"Data{NBSP}05-09-24",
    "Data:06-09-24 Razem",
    "Data 04-10-2024",
    "Data 2024-09-02",
    "Data 09-13-24",
    "Data 45-09-13",
    "Data 113-09-245 14-09-24",
    "Data wydruku\n13-09-24",
    "Data 1999-09-13",
]
MALFORMED_TOTALS_LINES = [
    "Razem",
    "Razem ",
    "Razem 7,0 PLN",
    "Razem 1 0 1 / 1",
    "Razem 1 0 1 / 1 2",
    "Razem: 3 0 1 / 1 2 b/d",
    "Razem 2  0 1 / 1 2 5,00 PLN",
    "Razem 2 0 1 / 1 2 5,00 PLN ",
    "Razem -1,25 0 1 / 1 -2 -5.5 PLN",
    "Razem +0,000000001 0 1 / 1 +0 0 PLN",
    "Razem 999999999,999 0 1 / 1 999999999 1 PLN",
    "Razem 0 x x x x 0",
    "Razem 5 11 Ko 22 Ło 3 000000000000007 1 5 A 2 1 / 1 1 1 1 1",
]
PARSE_ERROR_LINES = [
    ["Razem 1,2,3 0 1 / 1 2"],
    ["Razem 1 0 1 / 1 4,0 1"],
    ["Razem 1 0 1 / 1 4\n"],
    ["Razem 1234567890 0 1 / 1 4"],
    [f"Razem {ARABIC_THREE} 0 1 / 1 4"],
    ["Razem 1 0 1 / 1 "],
    ["Data 31-02-25", "Razem 77 0 1 / 1 4"],
    ["Data 00-00-00", "Razem 78 0 1 / 1 4"],
]
OTHER_LINES = [
    None,
    "",
    " \t",
    "Str. 1",
    'Uwagi: "pilne", c:\\d 1/2',
    "1234567890123456",
]
CARRIERS = ["acme", "acme", "acme", "Acme", "../up", "_x/.y*%+ ż", ""]
FILE_NAMES = ["2024_09.csv"] * 3 + [
    "2024_10.csv",
    "2024_12.csv",
    "2025_01.csv",
    "2025_02.csv",
]
INVALID_FILE_NAMES = [
    "2024_13.csv",
    "1999_01.csv",
    "2024_09.CSV",
    "a/2024_09.csv",
    "2024_09.csv\n",
    ".csv",
]

_ARROW_TYPES = {
    "long": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_empty_archive(folder: Path) -> str:
    for table in TABLES:
        _write_table(folder, table, [])
    return str(folder)


def write_edge_case_archive(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    reports = {
        key: _generate_statement(rng, key, 400 if key == 0 else 50)
        for key in range(-2, 38)
    }
    for duplicate_id in range(38, 50):
        original = reports[rng.randrange(1, 6)]
        reports[duplicate_id] = original[: rng.choice([None, None, 25, 40])]
    reports[50] = [None, "Str. 1"]
    wide_reports = {
        key: _generate_statement(rng, key, 40, iso=True) for key in range(48, 58)
    }

    file_rows = [(key, *_generate_file_metadata(rng)) for key in range(1, 62)] + [
        (0, "big", "2024_09.csv", _generate_timestamp(rng))
    ]
    tables = {
        LINES: [
            row
            for key, lines in reports.items()
            for row in _generate_line_rows(rng, key, lines)
        ],
        WIDE_LINES: [
            (*row, "Razem 9 0 1 / 1 9", *[None] * 13)
            for key, lines in wide_reports.items()
            for row in _generate_line_rows(rng, key, lines)
        ],
        PAGES: _add_duplicates(
            rng,
            [
                p
                for key in range(45)
                for p in _generate_page_rows(rng, key, reports[key])
            ],
        ),
        REPORT_FILES: file_rows,
        UPLOADS: _add_duplicates(
            rng, [_generate_upload(rng, key) for key in range(120)]
        ),
    }
    for table, data in tables.items():
        rng.shuffle(data)
        _write_table(folder, table, data)
    return str(folder)


def _generate_statement(
    rng: random.Random, report_id: int, n_lines: int, iso: bool = False
) -> list[str | None]:
    def generate_date_line() -> str:
        day = rng.randint(1, 28)
        month = rng.choice([9, 9, 9, 10])
        if iso:
            return rng.choice(
                [
                    f"Data 2024-{month:02}-{day:02}{suffix}"
                    for suffix in ("", "\t", NBSP)
                ]
            )
        return f"Data {day:02}-{month:02}-24 Trasa"

    weighted_generators = [
        (6, lambda: f"Nr rej. {rng.choice(PLATES)}"),
        (2, lambda: rng.choice(MALFORMED_VEHICLE_LINES)),
        (14, generate_date_line),
        (3, lambda: "Data Data " if iso else rng.choice(MALFORMED_DATE_LINES)),
        (
            25,
            lambda: f"Razem {rng.randint(1, 9)},5 0 1 / 1 {rng.randint(1, 4)} 20,10 PLN",
        ),
        (5, lambda: rng.choice(MALFORMED_TOTALS_LINES)),
        (40, lambda: _generate_delivery_line(rng, report_id)),
        (5, lambda: rng.choice(OTHER_LINES)),
    ]
    weights, generators = zip(*weighted_generators)
    lines = [generate() for generate in rng.choices(generators, weights, k=n_lines)]
    return lines + (rng.choice(PARSE_ERROR_LINES) if report_id % 5 == 4 else [])


def _generate_delivery_line(rng: random.Random, report_id: int) -> str:
    def maybe_corrupt(value: object, *edge_cases: str) -> str:
        return rng.choice(edge_cases) if rng.random() < 0.08 else str(value)

    shipment_no = (
        rng.randrange(150)
        if rng.random() < 0.04
        else (report_id + 10) * 1000 + rng.randrange(200)
    )
    fields = [
        maybe_corrupt(
            rng.randint(10, 13), "010", "25-116", ARABIC_THREE * 2, "x 1234567"
        ),
        maybe_corrupt("Ćwolów", "Nowy Sącz-Zdrój", "Köln"),
        maybe_corrupt(rng.randint(11, 19), "010", "90-001"),
        maybe_corrupt("Łódź", "Nowe  Miasto"),
        maybe_corrupt(rng.choice(["Skład", "Hala 2"]), "P.H. A & Syn"),
        f"{shipment_no:015d}",
        maybe_corrupt(f"{rng.randint(1, 4)},5", "1,2,3", "1234567890", "0,000000001"),
        maybe_corrupt(rng.randint(0, 9), "1234567890"),
        maybe_corrupt(
            f"{rng.choice('AB')} {rng.randint(15, 17)}",
            " 16",
            "16",
            "B ",
            "",
            "Ż½ 3",
            "B16",
        ),
        maybe_corrupt("900 / 950", "9,0,0/ 950", f"900{NBSP}/\t950"),
        "1",
        maybe_corrupt(f"{rng.randint(1, 99)},25", "", "1,2,3", "0,000000007"),
        maybe_corrupt("7100 620", " ", "7100 ", " 620", "7200 621;x\r"),
    ]
    return " ".join(fields)


def _generate_line_rows(
    rng: random.Random, report_id: int, lines: list[str | None]
) -> list[tuple]:
    line_numbers = sorted(rng.sample(range(-7, 2 * len(lines)), len(lines)))
    multiplier = 10**12 if report_id == 3 else 1
    return [
        (report_id, line_no * multiplier, line)
        for line_no, line in zip(line_numbers, lines)
    ]


def _generate_page_rows(
    rng: random.Random, report_id: int, lines: list[str | None]
) -> list[tuple]:
    pages = []
    for page_no, start in enumerate(
        range(0, len(lines), 8), rng.choice([1, 1, 1, -1, 3])
    ):
        text = "".join(f"{line or ''}\n" for line in lines[start : start + 8])
        if rng.random() > 0.05:
            text = rng.choice([text] * 20 + [None, "", text[:-1]])
            pages.append((report_id, page_no, text, _generate_timestamp(rng)))
    return pages


def _generate_upload(rng: random.Random, upload_id: int) -> tuple:
    def to_csv_field(line: str | None) -> str:
        line = line or ""
        skip_quoting = rng.random() < 0.5 and not set(line) & set(",\r\n")
        return line if skip_quoting else '"' + line.replace('"', '""') + '"'

    records = ["Tytuł"] * rng.randint(0, 1) + [
        to_csv_field(line) for line in _generate_statement(rng, upload_id, 30)
    ]
    if upload_id % 10 == 3:
        weights = [9, 9, 9, 9, upload_id % 20 // 10]
        widths = [14] + rng.choices([14, 14, 3, 0, 15], weights, k=len(records))
        records = [record + "," * width for record, width in zip(records, widths)]
    text = rng.choice(["\n", "\r\n", "\r"]).join(records)
    text = rng.choice(["", "", "\N{BYTE ORDER MARK}", '\n""\n']) + text
    text += rng.choice(
        ["", "\n", "\r\n \r\n"] * 8 + ['\n"cut', '\n"a"b', "\n1,5", '\n"a" \n']
    )
    carrier, file_name, received_at = _generate_file_metadata(rng)
    return (
        upload_id,
        rng.choice([carrier] * 12 + [None]),
        rng.choice([file_name] * 20 + [None, ""]),
        received_at,
        rng.choice([text] * 40 + [None, "", " \n\t", "Tytuł", "\N{BYTE ORDER MARK}"]),
    )


def _generate_file_metadata(rng: random.Random) -> tuple[str, str, datetime]:
    return (
        rng.choice(CARRIERS),
        rng.choice(FILE_NAMES * 6 + INVALID_FILE_NAMES),
        _generate_timestamp(rng),
    )


def _generate_timestamp(rng: random.Random) -> datetime:
    return datetime(2024, 10, 1, 23, 59) + timedelta(hours=7 * rng.randrange(6))


def _add_duplicates(rng: random.Random, data: list[tuple]) -> list[tuple]:
    return data + rng.choices(data, k=len(data) // 5)


def _write_table(folder: Path, table: Table, data: list[tuple]) -> None:
    fields = [field.split() for field in table.schema.split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in data]
    pq.write_table(
        pa.Table.from_pylist(records, schema), folder / f"{table.name}.parquet"
    )
