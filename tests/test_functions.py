"""Edge-case tests for column expressions."""

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from shopreach.functions import identifiers, measures, parsing, times
from shopreach.session import changed_settings
from tests.shops import INVALID_TIMESTAMPS, client
from tests.support import make_df

few_examples = settings(max_examples=5, deadline=None, database=None)

# 02:30 on this date does not exist in the session time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 250000)

PARSING_CASES = {
    parsing.read_time: {
        "2019-10-01 00:00:04 UTC": datetime(2019, 10, 1, 0, 0, 4),
        " 2024-03-10T02:30:00.25+03:00 ": DST_GAP_TIMESTAMP,
        "2024-02-29": datetime(2024, 2, 29),
        "0001-01-02 00:00:00Z": datetime(1, 1, 2),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-1-1",
                "2024-01-01 10:00:60",
                "\t2024-01-01",
                "now",
                *INVALID_TIMESTAMPS,
            ]
        ),
    },
    parsing.read_whole: {
        "12.0": 12,
        " +007 ": 7,
        "1515915625651478851": 1515915625651478851,
        "-9223372036854775808.000": -(2**63),
        **dict.fromkeys(
            ["9223372036854775808", "2.5", "12.", ".0", "1e3", "١٢", "12\n", ""]
        ),
    },
    parsing.read_int: {"2147483647.0": 2**31 - 1, "2147483648": None},
    parsing.read_number: {
        "-2500.5": -2500.5,
        "3": 3.0,
        **dict.fromkeys(["NaN", "Infinity", "1d", "0x10", "9" * 400]),
    },
    parsing.read_price: {
        "$1,234.50": Decimal("1234.50"),
        "7.125": Decimal("7.13"),
        "-$7.125": Decimal("-7.13"),
        "0.004" + "9" * 60: Decimal("0.00"),
        "9" * 17 + ".994": Decimal("9" * 17 + ".99"),
        **dict.fromkeys(["9" * 17 + ".995", "n/a", "€9.99", "12.3.4", "$", ""]),
    },
    parsing.read_flag: {
        " True ": True,
        "Y": True,
        "1": True,
        "f": False,
        "NO": False,
        "1.0": None,
        "\ttrue": None,
    },
    parsing.read_uuid: {
        "0123abcd-ABCD-0000-1111-0123456789ab": "0123abcd-ABCD-0000-1111-0123456789ab",
        **dict.fromkeys(
            [
                " 0123abcd-ABCD-0000-1111-0123456789ab",
                "0123abcd-ABCD-0000-1111-0123456789ab\n",
                "0" * 32,
            ]
        ),
    },
    parsing.empty_to_null: {"": None, " ": " ", "a": "a"},
}


def evaluate(spark, data_type, values, expression):
    return [
        row[0]
        for row in make_df(spark, f"value {data_type}", zip(values))
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", PARSING_CASES, ids=lambda parser: parser.__name__)
def test_parsers_accept_only_valid_formats(spark, read, ansi):
    cases = {**PARSING_CASES[read], None: None}
    with changed_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(zip(cases, evaluate(spark, "string", cases, read("value")))) == cases
        )


def test_decodes_valid_and_malformed_client_ids(spark):
    cases = {
        "1515915625651478851": (565147885, 1),
        "151591562565147885": (565147885, None),
        "15159156256514788512": (565147885, 12),
        "151591562123": (123, None),
        "151591562abcdefghi7": (None, 7),
        **dict.fromkeys(
            ["151591562", "999", "-1515915625651478851", None], (None, None)
        ),
    }
    decoded = struct(
        identifiers.extract_user_id("value"), identifiers.extract_device_id("value")
    )
    assert evaluate(spark, "string", cases, decoded) == list(cases.values())


@few_examples
@given(st.lists(st.tuples(st.integers(0, 10**9 - 1), st.integers(0, 9)), min_size=20))
def test_client_id_encoding_round_trips(spark, pairs):
    decoded = struct(
        identifiers.extract_user_id("value"), identifiers.extract_device_id("value")
    )
    assert (
        evaluate(spark, "bigint", [client(*pair) for pair in pairs], decoded) == pairs
    )


def test_composite_key_is_null_if_any_part_is_null(spark):
    df = make_df(
        spark, "kind string, id bigint", [("bulk", 17), (None, 17), ("bulk", None)]
    )
    assert df.select(identifiers.composite_key("kind", "id")).collect() == [
        ("bulk_17",),
        (None,),
        (None,),
    ]


def test_document_ids_are_distinct_at_microsecond_precision(spark):
    timestamps = [
        DST_GAP_TIMESTAMP,
        DST_GAP_TIMESTAMP + timedelta(microseconds=1),
        DST_GAP_TIMESTAMP + timedelta(hours=1),
        None,
    ]
    ids = evaluate(spark, "timestamp_ntz", timestamps, identifiers.document_id("value"))
    assert len(set(ids)) == 4
    assert all(
        len(bytes.fromhex(doc_id)) == 12 and doc_id == doc_id.lower() for doc_id in ids
    )


@pytest.mark.parametrize(
    "half_even, mode", [(False, ROUND_HALF_UP), (True, ROUND_HALF_EVEN)]
)
def test_percentage_rounds_ties_exactly(spark, half_even, mode):
    pairs = [
        (numerator, denominator)
        for denominator in (3, 32, 160, 800)
        for numerator in range(denominator + 1)
    ]
    pairs += [(10**11 + delta, 32 * 10**11) for delta in (-1, 0, 1)]
    percentage = measures.percentage(col("part"), col("whole"), half_even=half_even)
    rows = (
        make_df(spark, "part bigint, whole bigint", [*pairs, (0, 0)])
        .select(percentage)
        .collect()
    )
    expected = [
        float((Decimal(100 * numerator) / denominator).quantize(Decimal("0.01"), mode))
        for numerator, denominator in pairs
    ]
    assert [row[0] for row in rows] == [*expected, None]


@few_examples
@given(st.lists(st.datetimes(min_value=datetime(1, 1, 2)), min_size=20))
def test_wrapped_timestamps_use_iso_format_and_round_trip(spark, generated_timestamps):
    timestamps = [
        *generated_timestamps,
        DST_GAP_TIMESTAMP,
        datetime(2024, 3, 1),
        datetime(1969, 12, 31, 23, 59, 59, 10),
    ]
    wrapped_df = make_df(spark, "value timestamp_ntz", zip([*timestamps, None])).select(
        times.wrap_time("value").alias("at")
    )
    results = wrapped_df.select("at", times.unwrap_time("at")).collect()
    assert results == [
        *(((timestamp.isoformat(),), timestamp) for timestamp in timestamps),
        (None, None),
    ]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    timestamp = col("value")
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    expression = struct(
        times.hour_start(timestamp),
        times.month_start(timestamp),
        times.seconds_between(midnight, timestamp),
        times.epoch_micros(timestamp),
    )
    epoch_micros = (DST_GAP_TIMESTAMP - datetime(1970, 1, 1)) // timedelta(
        microseconds=1
    )
    assert evaluate(spark, "timestamp_ntz", [DST_GAP_TIMESTAMP], expression) == [
        (datetime(2024, 3, 10, 2), date(2024, 3, 1), 9000.25, epoch_micros)
    ]
