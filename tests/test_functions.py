"""Tests for column functions on lines, numbers, dates and names. Malformed values are synthetic."""

import random
import re
import time
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from haulbook.functions import (
    colors,
    dates,
    delivery_line,
    file_names,
    markers,
    numbers,
)
from haulbook.functions.text import POLISH_LETTERS
from haulbook.session import overridden
from tests.support import make_delivery_line, create_df


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, cases, value_type="string"):
        df = create_df(spark, f"value {value_type}", [(value,) for value in cases])
        assert dict(df.select("value", column_fn(col("value"))).collect()) == cases

    return assert_outputs


def test_markers_match_anywhere_in_line_and_are_case_sensitive(check):
    matching = dict.fromkeys(["Nr rej. A", "Data 1", "Razem", "Suma Razem 99"], True)
    check(
        markers.has_marker, matching | {"Data:1": False, "razem 1": False, None: None}
    )


def test_vehicle_prefix_is_removed_only_from_lines_that_start_with_it(check):
    cases = {
        "Nr rej. QA1": "QA1",
        "Nr rej. Nr rej. B ": "B ",
        "x Nr rej. C": "x Nr rej. C",
    }
    check(markers.strip_vehicle_prefix, cases)


def test_other_marker_lines_parse_as_vehicle_unless_strict(check):
    common_cases = {
        "Nr rej. QA1": "QA1",
        "Nr rej. ": None,
        "Data 1": None,
        "Nr rej. Razem": None,
    }
    check(
        markers.vehicle_from_header, common_cases | {"Suma Razem 99": "Suma Razem 99"}
    )
    check(markers.strict_vehicle_from_header, common_cases | {"Suma Razem 99": None})


def test_plates_are_normalised(check):
    check(
        markers.plate_from_header,
        {"Nr rej.qa 1-ż": "QA1", "Nr rej. ": "", "x Nr rej. A": None},
    )


def test_date_from_header_matches_inside_longer_numbers(check):
    cases = {
        "Data 04-10-24 Trasa": "04-10-24",
        "Data 2024-10-04": "24-10-04",
        "Data 04-10-2024": "04-10-20",
        "Data 04.10.24": None,
        "Zwrot Data 04-10-24": None,
    }
    check(markers.date_from_header, cases)


def test_iso_text_from_header_matches_whole_date_and_normalises_to_iso(check):
    lines = [
        "Data 04-10-24",
        "Data 04-10-2024",
        "Data 2024-10-04",
        "Data 101-01-25 04-10-24 x",
    ]
    cases = dict.fromkeys(lines, "2024-10-04") | {
        "Data brak": "",
        "Data:04-10-24": None,
    }
    check(markers.iso_text_from_header, cases)


def test_date_remainder_from_header_returns_rest_of_line(check):
    cases = {
        "Data \t2024-09-02\xa0": "2024-09-02",
        "Data Data ": None,
        "Data a  b": "a  b",
    }
    check(markers.date_remainder_from_header, cases)


def test_double_space_shifts_tokens_unless_empty_tokens_are_dropped(check):
    single_spaced = "Razem 16,9 0 5896 / 7015 5 643,09 PLN"
    double_spaced = "Razem 16,9  0 5896 / 7015 5"
    short_cases = {"Razem 1 2 3 4 5": None, "Razem": None}
    check(
        lambda line: markers.get_token(markers.totals_tokens(line), 5),
        {
            single_spaced: "5",
            double_spaced: "7015",
            "Razem 1 2 3 4 5 ": "",
            **short_cases,
        },
    )
    check(
        lambda line: markers.get_token(markers.non_empty_totals_tokens(line), 5),
        {
            single_spaced: "5",
            double_spaced: "5",
            "Razem 1 2 3 4 5 ": None,
            **short_cases,
        },
    )


def test_number_parsing_requires_full_match(check):
    invalid = dict.fromkeys(["", "1,2,3", "1,", "1e3", " 1", "1\n", "1234567890", None])
    check(
        numbers.parse_decimal,
        {"10,5": Decimal("10.5"), "-2.25": Decimal("-2.25"), **invalid},
    )
    check(numbers.parse_whole, {"+2": 2, "4,0": None, **invalid})


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_are_formatted_without_precision_loss(spark, check, ansi):
    texts = [
        "0",
        "12",
        "100",
        "12.5",
        "-0.25",
        "0.000000001",
        "-0.0000002",
        "9876543210123.5",
    ]
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        check(
            numbers.plain_number,
            {Decimal(text): text for text in texts},
            numbers.TOTAL_TYPE,
        )


def test_date_format_is_inferred_from_first_number(check):
    cases = {
        "03-04-25": date(2025, 3, 4),
        "13-04-25": date(2025, 4, 13),
        "95-04-25": date(2095, 4, 25),
        "31-04-25": None,
        "00-01-25": None,
    }
    check(dates.guessed_date, cases)
    check(dates.day_first_date, {"03-04-25": date(2025, 4, 3), "03-13-25": None})


def test_iso_date_parsing_is_strict(check):
    invalid = dict.fromkeys(["2023-02-29", "1999-12-31", "2024-9-2", "2024-09-02 x"])
    check(dates.iso_date, {"2024-02-29": date(2024, 2, 29), **invalid})


def test_trip_counts_map_to_background_colors(check):
    expected = {
        0: "orange",
        1: "red",
        2: "green",
        3: "blue",
        9: "blue",
        -1: "white",
        None: "white",
    }
    styles = {count: f"background-color: {color}" for count, color in expected.items()}
    check(
        lambda count: colors.background_style(colors.trip_count_color(count)),
        styles,
        "long",
    )


def test_file_name_validation_and_parsing(check):
    errors = {
        None: "no_file",
        "": "empty_name",
        "a.CSV": "not_csv",
        "a.csv ": "not_csv",
    }
    check(file_names.name_fault, errors | {".csv": None})
    check(file_names.output_name, {"a.csv.csv": "a.csv_processed", "a.txt": None})
    invalid_months = dict.fromkeys(["2024_13.csv", "_2024_09.csv", "2024_09.csv\n"])
    check(
        file_names.statement_month, invalid_months | {"2024_09.csv": date(2024, 9, 1)}
    )


def test_folder_names_are_safe_and_distinct(spark):
    texts = [
        "",
        ".",
        "..",
        "../x",
        "_a",
        "a b+c%20*",
        "żółw",
        "%",
        "~",
        "ż" * 300,
        "ż" * 301,
    ]
    df = create_df(spark, "text string", zip(texts))
    names = {
        name for (name,) in df.select(file_names.to_folder_name(col("text"))).collect()
    }
    assert len(names) == len(texts)
    assert all(
        re.fullmatch(r"[^._/][^/*]{0,254}", name) and name.isascii() for name in names
    )


def test_delivery_match_extracts_fields(check):
    def make_line(destination="Łódź Skład", zone="A 15", suffix="150,00 4010 501"):
        return f"25116 Kielce 90001 {destination} 000000000000042 3,5 120 {zone} 1200 / 1400 1 {suffix}"

    no_match = ["", "", "", "", ""]
    cases = {
        make_line(): ["Łódź", "Skład", "A", "15", "501"],
        make_line(destination="Nowy Sącz Market Centrum"): [
            "Nowy Sącz Market",
            "Centrum",
            "A",
            "15",
            "501",
        ],
        make_line(zone="15"): ["Łódź", "Skład", "15", "", "501"],
        "a\nb "
        + make_line(zone="Ż\xa015")
        + " $1\n": ["Łódź", "Skład", "Ż", "15", "501"],
        make_line(suffix="150,00"): no_match,
        make_line(destination="Köln Skład"): no_match,
        "": no_match,
    }
    fields = ["stop_miasto", "miejsce", "stref", "staw", "konto"]
    check(lambda text: delivery_line.delivery_match(text, fields), cases)


def test_shortest_valid_delivery_is_not_filtered_out(check):
    shortest = "11 a 22 b c 123456789012345 1 1  1/ 1 1   "
    too_short = [shortest[:i] + shortest[i + 1 :] for i in range(len(shortest))]
    check(delivery_line.is_delivery, {shortest: True})
    check(
        lambda text: delivery_line.delivery_match(text, ["nr"])[0],
        dict.fromkeys(too_short, ""),
    )


def test_delivery_match_agrees_with_reference_regex_on_fuzzed_lines(check):
    pattern = re.compile(
        delivery_line.DELIVERY_PATTERN.replace("L", rf"A-Za-z{POLISH_LETTERS}\- ")
    )
    rng = random.Random(0)
    fields = make_delivery_line(7).split()
    noise_tokens = [
        "",
        "",
        "",
        "",
        "a b c",
        "c\td",
        "7",
        "x 12 y",
        "&.",
        "1,",
        "٣٣",
        "/",
        "9" * 15,
        "ö",
    ]

    def make_fuzzed_line():
        rate = rng.choice([0.05, 0.3, 0.7])
        rates = [
            rate if index in (1, 3, 4, 8, 9, 14, 15, 16) else 0.03
            for index in range(17)
        ]
        parts = [
            rng.choice(noise_tokens) if rng.random() < p else f
            for f, p in zip(fields, rates)
        ]
        separators = [
            "".join(rng.choices("      \t\xa0", k=rng.choice([1, 1, 2, 4])))
            for _ in parts
        ]
        return "".join(
            part + sep * (rng.random() > 0.03) for part, sep in zip(parts, separators)
        )

    matches = {
        line: pattern.search(line)
        for line in (make_fuzzed_line() for _ in range(40_000))
    }
    assert 0.2 < sum(map(bool, matches.values())) / len(matches) < 0.8
    cases = {
        line: list(m.groups("")) if m else [""] * 15 for line, m in matches.items()
    }
    check(delivery_line.delivery_match, cases)


def test_repeated_spaces_or_words_do_not_cause_catastrophic_backtracking(check):
    padding = " " * 5000
    fields = make_delivery_line(7).split()
    padded = [" ".join([*fields[:i], padding, *fields[i:]]) for i in range(len(fields))]
    padded.append(padding.join(fields))
    fillers = padding, " a" * 50_000
    notes = [
        f"12 palet 34{filler}rampa {nr} 1/2"
        for nr in ("", "7" * 15)
        for filler in fillers
    ]
    malformed = [line.replace("950", "?") for line in padded]
    start_time = time.monotonic()
    check(
        delivery_line.is_delivery,
        {line: line in padded for line in padded + notes + malformed},
    )
    assert time.monotonic() - start_time < 10


def test_repeated_partial_matches_do_not_cause_catastrophic_backtracking(check):
    repeated_prefix = "11 a 22 b " * 20_000
    delivery_number = f"{7:015d}"
    cases = {
        f"{repeated_prefix}1/2": ["", ""],
        f"{repeated_prefix}{delivery_number} 1/2": ["", ""],
        f"{repeated_prefix}, {make_delivery_line(7)}": ["Kielce", delivery_number],
        f"{repeated_prefix}{make_delivery_line(7)}": ["a", delivery_number],
    }
    start_time = time.monotonic()
    check(
        lambda line: delivery_line.delivery_match(line, ["start_miasto", "nr"]), cases
    )
    assert time.monotonic() - start_time < 10
