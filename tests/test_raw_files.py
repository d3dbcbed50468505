"""Test parsing and conforming of daily files. The malformed CSV samples are synthetic."""

import csv
import io
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from airtrust.functions import parsing
from airtrust.functions.text import lower_case
from airtrust.operators import conform, delivery, raw_files
from airtrust.schema import CANONICAL_UNIT, RAW_COLUMNS
from tests.builders import HEADER, at, day, make_df, rows, version


def files(spark, *bodies):
    records = [(1, day(n), body) for n, body in enumerate(bodies, 1)]
    return make_df(spark, "location_id bigint, file_date date, body string", records)


def apply_parser(spark, parser, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(rows(df.withColumn("result", parser(col("text")))))


def test_archive_key_zero_pads_month_and_day_but_not_location_id(spark):
    file_date = date(2024, 3, 7)
    manifest_df = delivery.expected_manifest(
        make_df(spark, "location_id bigint", [(42,)]), file_date, file_date
    )
    assert rows(manifest_df, "object_key") == [
        ("records/csv.gz/locationid=42/year=2024/month=03/location-42-20240307.csv.gz",)
    ]


def test_current_version_is_latest_with_ties_broken_by_highest_id(spark):
    archive_df = make_df(
        spark,
        "archive_files",
        [version(9, 1, 1, []), version(2, 1, 1, [], 5), version(3, 1, 1, [], 5)],
    )
    assert rows(raw_files.current_files(archive_df), "version_id") == [(3,)]


def test_columns_are_resolved_from_each_file_header(spark):
    raw_df = raw_files.raw_rows(
        files(
            spark,
            "units,value\nppm,1\n",
            '\N{ZERO WIDTH NO-BREAK SPACE}\r\n"VALUE", Units ,value,extra\r\n2,ppb,9,x,surplus\r\n\r\n3\r\n',
            'unit,value\n"ppm",""\n',
            "units,value",
            "",
        )
    )
    assert rows(raw_df, "file_date", "value", "units") == [
        (day(1), "1", "ppm"),
        (day(2), "2", "ppb"),
        (day(2), "3", None),
        (day(3), None, None),
    ]


def test_malformed_quoting_and_whitespace_only_lines_yield_one_row_each(spark):
    raw_df = raw_files.raw_rows(
        files(
            spark, 'location,value\n"never closed,1\nsaid "so" twice,2\n \n"\nfine,5\n'
        )
    )
    assert raw_df.count() == 5
    assert rows(raw_df.filter("location = 'fine'"), "value") == [("5",)]


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a,"\\ µ;', k=rng.randint(1, 6))) for _ in RAW_COLUMNS]
        for _ in range(300)
    ]
    records.append(['"' * 50_000] * len(RAW_COLUMNS))
    buffer = io.StringIO()
    csv.writer(buffer).writerows([RAW_COLUMNS, *records])
    assert rows(
        raw_files.raw_rows(files(spark, buffer.getvalue())), *RAW_COLUMNS
    ) == sorted(map(tuple, records))


def test_schema_change_detection_skips_files_without_header(spark):
    renamed_header = HEADER.replace("units", "unit")
    structures_df = raw_files.file_structures(
        files(spark, f"{HEADER}\nx\nx", "", renamed_header, renamed_header)
    )
    changes_df = raw_files.structural_changes(structures_df)
    assert rows(
        changes_df,
        "file_date",
        "row_count",
        "missing_columns",
        "extra_columns",
        "schema_changed",
    ) == [
        (day(1), 2, [], [], False),
        (day(2), 0, list(RAW_COLUMNS), [], False),
        (day(3), 0, ["units"], ["unit"], True),
        (day(4), 0, ["units"], ["unit"], False),
    ]


def test_parse_decimal_accepts_only_finite_decimal_numbers(spark):
    valid = {" -5 ": -5.0, "+7": 7.0, "1.": 1.0, ".5": 0.5, "1.5E2": 150.0}
    invalid = [
        "",
        "abc",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        "<0.5",
        "1d",
        "0x1p3",
        "1\t",
        ".",
    ]
    assert apply_parser(spark, parsing.parse_decimal, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_lower_case_handles_non_ascii_characters(spark):
    texts = [
        "PM2.5",
        "µG/M³",
        "°C",
        "ÖZON",
        "\N{KELVIN SIGN}",
        "\N{GREEK CAPITAL LETTER MU}G",
        "ǅ",
        "Ⅳ",
    ]
    assert apply_parser(spark, lower_case, texts) == {
        text: text.lower() for text in texts
    }


def test_parse_id_accepts_only_digits_within_bigint_range(spark):
    valid = {" 007 ": 7, str(2**63 - 1): 2**63 - 1}
    invalid = ["-1", "+1", "1.0", "s-1", str(2**63)]
    assert apply_parser(spark, parsing.parse_id, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_parse_instant_normalizes_timestamps_to_utc(spark):
    valid = {
        "2024-01-02T00:30:00+09:30": at(1, 15),
        "2024-01-02 03:00:00": at(2, 3),
        "2024-01-02T03:00:00.25Z": datetime(2024, 1, 2, 3, 0, 0, 250_000, UTC),
    }
    invalid = [
        "2024-02-30T00:00:00",
        "2024-01-02T24:00:00",
        "2024-01-02",
        "2024-01-02T03:00",
        "02/01/2024 03:00",
        "now",
    ]
    assert apply_parser(spark, parsing.parse_instant, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_units_are_converted_without_dropping_rows(spark):
    greek_mu_unit = "\N{GREEK SMALL LETTER MU}g/m³"
    body = f"parameter,units,value\nNO2, PPM ,2\nPM2.5,{greek_mu_unit},-5\npm25,ppm ,1\npm25,,abc\n_,ppm,3\n"
    factors_df = make_df(
        spark, "unit_factors", [("no2", "ppm", 1881.8), ("pm25", "ug/m3", 1.0)]
    )
    silver_df = conform.conform_measurements(
        raw_files.raw_rows(files(spark, body)), factors_df
    )
    assert rows(silver_df, "parameter", "value", "unit") == [
        (None, 3.0, "ppm"),
        ("no2", pytest.approx(3763.6), CANONICAL_UNIT),
        ("pm25", None, None),
        ("pm25", -5.0, CANONICAL_UNIT),
        ("pm25", 1.0, "ppm"),
    ]
