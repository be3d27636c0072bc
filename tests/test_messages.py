import json

from skyledger.operators.messages import (
    decode_messages,
    encode_readings,
    to_archive_rows,
    to_live_rows,
)
from skyledger.operators.responses import validate_fetches, to_readings
from skyledger.schemas import ARCHIVE_COLUMNS, READING_COLUMNS
from tests.awkward_data import EDGE_CASE_NAMES
from tests.builders import make_fetch_log, messages, payload, readings, make_response
from tests.comparison import assert_same_rows

TIME = "2024-04-15 10:00:00"
NULL_ROW = (None, None, None, None)
PLACEHOLDER = ("Rabat", 25.0, 50)


def test_invalid_field_becomes_null_and_malformed_payload_nulls_all_fields(spark):
    # The malformed payloads are synthetic test data.
    cases = {
        payload(Extra=[1]): ("Rabat", 20.5, 70, TIME, None),
        payload(temperature=21): ("Rabat", 21.0, 70, TIME, None),
        payload(temperature="21.5"): ("Rabat", None, 70, TIME, None),
        payload(temperature="NaN"): ("Rabat", None, 70, TIME, None),
        payload(temperature={"Humidity": 1}): ("Rabat", None, 70, TIME, None),
        payload(humidity=60.5): ("Rabat", 20.5, None, TIME, None),
        payload(humidity=2**31): ("Rabat", 20.5, None, TIME, None),
        payload(name=7): ("7", 20.5, 70, TIME, None),
        b'{"cityname": "Rabat"}': (*NULL_ROW, None),
        b"[" + payload() + b"]": (*NULL_ROW, "not_object"),
        b"null": (*NULL_ROW, "not_object"),
        payload()[:-1]: (*NULL_ROW, "undecodable"),
        payload() + b" and more": (*NULL_ROW, "undecodable"),
        payload() + b',"x":1': (*NULL_ROW, "undecodable"),
        payload() + b',"complete":true} junk': (*NULL_ROW, "undecodable"),
        b'1,"value":' + payload("Ghost"): (*NULL_ROW, "undecodable"),
        b'"Rabat", "Temperature": 20.5': (*NULL_ROW, "undecodable"),
        b'{"CityName": "R\xffbat"}': (*NULL_ROW, "undecodable"),
        b"": (*NULL_ROW, "undecodable"),
        None: (*NULL_ROW, "undecodable"),
    }
    decoded_df = (
        decode_messages(messages(spark, cases))
        .orderBy("msg_offset")
        .select(*READING_COLUMNS, "defect")
    )
    assert dict(zip(cases, map(tuple, decoded_df.collect()))) == cases


def make_corrupted_variants(text: str) -> list[str]:
    """Return synthetic variants of the text: truncations, single-character edits and added prefixes or suffixes."""
    replaced = {
        text[:i] + char + text[i + 1 :]
        for i in range(len(text))
        for char in ["", *'{}[]",:-n\n']
    }
    truncated = {part for i in range(len(text)) for part in (text[:i], text[i:])}
    prefixes = [
        "",
        " ",
        "[",
        "{}",
        "{},",
        '{"a":',
        '1,"value":',
        '{},"value":',
        '1],"x":[',
        '1,"complete":true}',
    ]
    suffixes = [
        "",
        "\n",
        "]",
        "}",
        ",",
        ",{}",
        ',"x":1',
        ',"x":{}',
        ',"complete":true}',
        '],"complete":true}',
    ]
    extended = {
        prefix + text + suffix + extra
        for prefix in prefixes
        for suffix in suffixes
        for extra in suffixes
    }
    return sorted(replaced | truncated | extended)


def is_json(text: str | bytes) -> bool:
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def test_payload_is_undecodable_iff_strict_parser_rejects_it(spark):
    payloads = [
        text.encode()
        for text in make_corrupted_variants(
            payload(temperature=None, humidity=[1], Origin={"a": True}).decode()
        )
    ]
    actual_df = (
        decode_messages(messages(spark, payloads))
        .filter("defect = 'undecodable'")
        .select("payload")
    )
    assert_same_rows(
        actual_df,
        [(raw_payload,) for raw_payload in payloads if not is_json(raw_payload)],
    )


def test_response_body_is_flagged_not_object_iff_invalid_json_or_array(spark):
    bodies = make_corrupted_variants(make_response(humidity=None))
    actual_df = validate_fetches(
        make_fetch_log(spark, [(200, body) for body in bodies])
    ).filter("cause = 'not_object'")
    assert_same_rows(
        actual_df.select("body"),
        [(body,) for body in bodies if not is_json(body) or body[0] == "["],
    )


def test_readings_round_trip_through_encoding(spark):
    rows = [(name, i / 7, i, TIME) for i, name in enumerate(EDGE_CASE_NAMES)] + [
        NULL_ROW
    ]
    encoded_df = encode_readings(readings(spark, rows))
    assert_same_rows(decode_messages(encoded_df).select(*READING_COLUMNS), rows)
    assert {tuple(json.loads(row.payload)) for row in encoded_df.collect()} == {
        ("CityName", "Temperature", "Humidity", "CreationTime")
    }


def test_archive_rows_derive_date_and_keep_malformed_messages(spark):
    messages_df = messages(
        spark,
        [
            payload(" Rabat\t", CreationDate="ignored"),
            payload("", time="nope"),
            b"oops",
        ],
    )
    expected = [
        ("Rabat", 20.5, 70, TIME, "2024-04-15T10:00:00.000Z"),
        (None, 20.5, 70, "nope", None),
        (*NULL_ROW, None),
    ]
    assert_same_rows(to_archive_rows(messages_df), expected)


def test_live_rows_prefer_payload_date_and_drop_messages_without_city_name(spark):
    payloads = [
        payload(CreationDate="given"),
        payload(" ", time=None),
        payload(time="nope"),
        payload(""),
        payload(None),
    ]
    expected = [
        ("Rabat", 20.5, 70, TIME, "given"),
        (" ", 20.5, 70, "", ""),
        ("Rabat", 20.5, 70, "nope", "nope"),
    ]
    assert_same_rows(
        to_live_rows(messages(spark, payloads)).select(*ARCHIVE_COLUMNS), expected
    )


def test_placeholder_is_used_for_failed_fetches_but_not_null_values(spark):
    cases = {
        (200, make_response("Marrakesh", 26, 30)): ("Marrakesh", 26.0, 30, None),
        (304, make_response(None, None, "30")): (None, None, None, None),
        (200, '{"name": "Fès", "main": {"temp": null}}'): (*PLACEHOLDER, "missing_key"),
        (200, json.dumps({"name": "Fès", "main": '{"temp": 1, "humidity": 2}'})): (
            *PLACEHOLDER,
            "missing_key",
        ),
        (200, "<html>"): (*PLACEHOLDER, "not_object"),
        (429, make_response()): (*PLACEHOLDER, "client_error"),
        (500, make_response()): (*PLACEHOLDER, "server_error"),
        (None, None): (*PLACEHOLDER, "no_answer"),
    }
    sorted_df = to_readings(make_fetch_log(spark, cases)).orderBy("fetch_id")
    actual_df = sorted_df.select("city_name", "temperature", "humidity", "cause")
    assert dict(zip(cases, map(tuple, actual_df.collect()))) == cases
