import csv
import io
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from smeltline.functions import csv_text, times
from smeltline.functions.names import sanitize_column_name, string_literal
from smeltline.functions.parsing import inferred_type, parse_rfc3339, parse_text
from smeltline.schemas import BIGINT, DOUBLE, INT, TIMESTAMP
from tests.building import at
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def check(frame):
    """Provide a helper that checks an expression on ``text`` against ``{input: expected}``."""

    def assert_cases(expression, cases):
        input_df = frame("text string", [(text,) for text in cases])
        assert dict(collect_rows(input_df.select("text", expression))) == cases

    return assert_cases


@pytest.fixture(params=["UTC", "America/Los_Angeles"])
def any_zone(request, configure):
    configure({"spark.sql.session.timeZone": request.param})


def test_integer_parsing_accepts_only_sign_and_digits(check):
    invalid = [None, "", " 1", "1\n", "1.0", "1e3", "1L", "٣", "2147483648", "+"]
    cases = {"+7": 7, "007": 7, "-2147483648": -(2**31)} | dict.fromkeys(invalid)
    check(parse_text("text", INT), cases)


def test_parses_zero_fractions_without_precision_loss(check):
    cases = {"109.0": 109, "9007199254740993.00": 2**53 + 1, "109.5": None, ".0": None}
    check(parse_text("text", BIGINT, zero_fractions=True), cases)


def test_double_parsing_accepts_only_decimal_numbers(check):
    invalid = ["$9.5", "NaN", "Infinity", "12d", "0x1p3", "1,5", "."]
    cases = {"9.5": 9.5, "-.5e1": -5.0, "3": 3.0} | dict.fromkeys(invalid)
    check(parse_text("text", DOUBLE), cases)


def test_timestamps_without_time_zone_default_to_utc(check, any_zone):
    cases = {
        "2025-03-09 02:30:00": at(8, hours=2.5),
        "2025-03-01 00:00:00.000001+00:00": at(microseconds=1),
        "2025-03-01T02:00:00+0200": at(),
    }
    invalid = ["2025", "2025-03-01", "10:00:00", "2025-02-30 00:00:00", "now"]
    check(parse_text("text", TIMESTAMP), cases | dict.fromkeys(invalid))


def test_parse_rfc3339(check, any_zone):
    same_instant = [
        "2025-03-01T00:00:00Z",
        "2025-03-01t00:00:00z",
        "2025-03-01T00:00:00.0000009+00:00",
        "2025-03-01T00:00:00-00:00",
        "2025-03-01T05:30:00+05:30",
        "2025-03-01T23:59:00+23:59",
        "2025-02-28T04:30:00-19:30",
    ]
    invalid = [
        "2025-03-01T00:00:00",
        "2025-03-01T00:00Z",
        "2025-02-30T00:00:00Z",
        "2025-03-01T24:00:00Z",
        "2025-03-01T00:00:00+24:00",
        " 2025-03-01T00:00:00Z",
    ]
    check(
        parse_rfc3339("text"),
        dict.fromkeys(same_instant, at()) | dict.fromkeys(invalid),
    )


def test_single_incompatible_value_widens_inferred_type(frame):
    cases = [
        (["1", "", None, "-2"], "bigint"),
        (["1", "109.0"], "double"),
        (["1", str(2**63)], "double"),
        (["2025-03-01 10:00:00", "2025-03-01 10:00:00.5+01:00"], "timestamp"),
        (["2025-03-01 10:00:00", "1"], "string"),
        (["2025-02-30 10:00:00"], "string"),
        (["", None], "string"),
    ]
    df = frame(
        "id int, text string", [(i, v) for i, case in enumerate(cases) for v in case[0]]
    )
    result_df = df.groupBy("id").agg(inferred_type("text"))
    assert_same_rows(
        result_df, [(index, dtype) for index, (_, dtype) in enumerate(cases)]
    )


def test_datetime_functions_use_utc(frame, any_zone):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)
    result_df = frame("at timestamp", [(pre_epoch,), (None,)]).select(
        times.week_start(times.utc_date("at")),
        times.utc_hour("at"),
        times.utc_hour_start("at"),
        times.format_iso_utc(F.col("at")),
    )
    hour = datetime(1969, 12, 31, 23, tzinfo=UTC)
    iso_text = "1969-12-31T23:59:59.500000+00:00"
    assert_same_rows(result_df, [(date(1969, 12, 29), 23, hour, iso_text), (None,) * 4])


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a,"é \\$', max_size=4), min_size=1, max_size=4), min_size=40
    )
)
def test_split_fields_round_trips_quoted_csv(frame, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    df = frame("line string", [(line,) for line in buffer.getvalue().splitlines()])
    assert [
        row[0] for row in collect_rows(df.select(csv_text.split_fields("line")))
    ] == records


def test_header_is_first_non_blank_line(check):
    headers = {
        "": None,
        "\ufeff \r\n": None,
        "\ufeff\n\r\n a,b\r\n\n": " a,b",
        "a\n \n1": "a",
    }
    check(csv_text.extract_header("text"), headers)
    check(csv_text.has_records("text"), {text: text.endswith("1") for text in headers})


def test_sanitized_column_names_are_valid_and_unique():
    assert sanitize_column_name("unit price (€)", []) == "unit_price____"
    assert sanitize_column_name("Price", ["price", "PRICE_2"]) == "Price_3"
    assert sanitize_column_name("", []) == "unnamed"


def test_string_literal_round_trips_through_sql_parser(spark):
    text = "it's a \\n path"
    assert spark.sql(f"SELECT {string_literal(text)}").first()[0] == text
