"""Decoding the wire formats. The broken payloads here are made up for the tests."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from skywx.functions.times import parse_aviation_time, parse_weather_time
from skywx.operators.decoding import (
    decode_headers,
    decode_reports,
    decode_weather,
    decode_weather_leniently,
)
from tests.brute_force import parse_json_object
from tests.comparison import assert_same_rows, get_physical_plan, to_tuples
from tests.samples import at, create_df

LINE = (
    '{"ac":[{"flight":"TST1  ","lat":41.5,"lon":-2,"alt_baro":"ground","modes":["a",{"b":null}]},'
    '{"flight":747,"lat":"41.5","alt_baro":1e3,"category":"A\\u0033"}],"now":1743379200999,"total":2}'
)


def messages(spark, *values):
    return create_df(spark, "id INT, value BINARY", enumerate(values))


def create_lines_df(spark, *values):
    return create_df(spark, "id INT, value STRING", enumerate(values))


def test_decode_reports_preserves_array_index_and_nulls_only_mistyped_fields(spark):
    assert to_tuples(decode_reports(create_lines_df(spark, LINE))) == [
        (0, "1743379200999", at(0), 0, "TST1  ", 41.5, -2.0, None, None),
        (0, "1743379200999", at(0), 1, "747", None, None, 1000.0, "A3"),
    ]


def test_lines_without_aircraft_yield_no_reports(spark):
    assert (
        to_tuples(
            decode_reports(
                create_lines_df(
                    spark, '{"ac":[]}', '{"ac":null}', "{}", '{"ac":"x"}', '{"AC":[{}]}'
                )
            )
        )
        == []
    )


def test_rejects_lines_with_injected_end_marker(spark):
    forged_lines = [
        f'{LINE},{{"_end":{marker}}}{suffix}'
        for marker in ("true", 0, 42)
        for suffix in ("", "]}")
    ]
    assert to_tuples(decode_reports(create_lines_df(spark, *forged_lines))) == []


def test_line_is_readable_iff_it_is_a_single_json_object(spark):
    rng = Random(1)
    truncated = [LINE[:end] for end in range(len(LINE) + 1)] + [
        LINE[start:] for start in range(len(LINE))
    ]
    mutated = [
        LINE[:offset]
        + rng.choice(["", *"{}[]\",:' x\t\\"])
        + LINE[offset + rng.randrange(2) :]
        for offset in list(range(len(LINE))) * 12
    ]
    suffixed = [
        LINE + suffix
        for suffix in (
            " \n",
            "x",
            "}",
            "]",
            "]}",
            ",",
            ",{}",
            ",{}]",
            LINE,
            '],"more":[{}',
        )
    ]
    edge_cases = [
        "{'now':1}",
        '{"total":NaN}',
        '{"total":01}',
        '{"ac":[],}',
        '{"ac":[{"lat":NaN}]}',
        "[{}]",
        "null",
        None,
    ]
    payloads = truncated + mutated + suffixed + edge_cases
    assert_same_rows(
        decode_headers(create_lines_df(spark, *payloads)).select("value", "readable"),
        [(payload, parse_json_object(payload) is not None) for payload in payloads],
    )


def test_non_utf8_payload_decodes_to_nulls(spark):
    text = '{"ciudad":"Lleó","temperatura":1}'
    decoded_df = decode_weather(
        messages(
            spark, text.encode(), text.encode("latin-1"), text.encode("utf-16"), None
        )
    )
    assert to_tuples(decoded_df.select("ciudad", "temperatura")) == [
        ("Lleó", 1.0),
        (None, None),
        (None, None),
        (None, None),
    ]


def test_only_lenient_decoder_parses_quoted_numbers(spark):
    cases = {
        "12.5": (12.5, 12.5),
        "-3": (-3.0, -3.0),
        "1E-2": (0.01, 0.01),
        '"12.5"': (None, 12.5),
        '" +.5e1 "': (None, 5.0),
        **{
            text: (None, None)
            for text in (
                '"12,5"',
                '"n/d"',
                '""',
                '"1d"',
                '"NaN"',
                '"Infinity"',
                "true",
                "null",
                "[1]",
                '{"a":1}',
            )
        },
    }
    messages_df = messages(
        spark,
        *[f'{{"temperatura":{text},"velocidad_viento":7}}'.encode() for text in cases],
    )
    for index, decode in enumerate([decode_weather, decode_weather_leniently]):
        decoded_df = decode(messages_df).select("temperatura", "velocidad_viento")
        assert to_tuples(decoded_df) == [
            (expected[index], 7.0) for expected in cases.values()
        ]


@pytest.mark.parametrize(
    ("parse", "own_form", "other_form"),
    [
        (parse_weather_time, "2025-03-31T00:01", "1743379260999"),
        (parse_aviation_time, "1743379260999", "2025-03-31T00:01"),
    ],
)
def test_timestamp_parsers_accept_only_their_feed_formats(
    spark, parse, own_form, other_form
):
    invalid = [
        "2025-02-30 00:00:00",
        "2025-03-31 24:00:00",
        "2025-03-31 00:00:60",
        "2025-3-31 00:01:00",
        "1743379260",
    ]
    invalid += [
        other_form,
        f" {own_form}",
        f"{own_form}\n",
        "2025-03-31T00:01:00",
        "2025-03-31",
        "",
        None,
    ]
    df = create_df(
        spark,
        "text STRING",
        [(text,) for text in (own_form, "2025-03-31 00:01:00", *invalid)],
    )
    assert to_tuples(df.select(parse(F.col("text")))) == [(at(60),)] * 2 + [
        (None,)
    ] * len(invalid)


def test_decodes_long_line_without_truncation(spark):
    line = json.dumps(
        {"ac": [{"flight": f"TST{i}", "note": "x" * 100} for i in range(20_000)]}
    )
    assert to_tuples(
        decode_reports(create_lines_df(spark, line)).agg(F.count_distinct("flight"))
    ) == [(20_000,)]


def test_payload_is_parsed_once_when_filtering_on_multiple_fields(spark):
    filtered_df = decode_weather(messages(spark, b"{}")).where(
        "temperatura > 0 AND weather_time IS NOT NULL"
    )
    assert get_physical_plan(filtered_df).count("from_json(") == 1
