"""Edge-case tests for column expressions. The malformed JSON is synthetic."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, explode, from_json, lit, struct

from careloop.config import PROGRAM
from careloop.functions.dates import (
    from_micros,
    moment,
    month_of,
    parse_iso_timestamp,
    format_iso_timestamp,
    to_micros,
)
from careloop.functions.json_text import json_type
from careloop.functions.payload import (
    cell_count,
    data_value,
    first_call_cell,
    has_data_element,
    keep_elements,
    merge_payloads,
    payload_from_list,
    parse_bp_reading,
)
from careloop.functions.rules import is_removal, recode_removal_reason


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression with each input string as the ``payload`` column."""

    def evaluate_expression(expression, inputs):
        df = spark.range(1).select(
            explode(lit(list(inputs)).cast("array<string>")).alias("payload")
        )
        return dict(df.select("payload", expression).collect())

    return evaluate_expression


def parse_json_losslessly(text):
    """Parse JSON, preserving the original text of numeric literals."""
    return json.loads(
        text,
        parse_int=lambda literal: ("number", literal),
        parse_float=lambda literal: ("number", literal),
    )


def test_data_value_extracts_values_losslessly(evaluate):
    expected = {
        '{"a": {"value": "x\\n\\"\\u00e9"}}': 'x\n"é',
        '{"a": {"value": 140}}': "140",
        '{"a": {"value": 7.50}}': "7.50",
        '{"a": {"value" : -1E3}, "b": {"value": "at 09:12:44.120"}}': "-1E3",
        '{"a": {"value": -0}}': "-0",
        '{"a": {"value": false}}': "false",
        '{"a": {"value": "null"}}': "null",
        '{"\\u0061": {"value": ""}}': "",
        '{"a": {"value": null}}': None,
        '{"a": {"device": {"value": "tablet"}}}': None,
        '{"A": {"value": "other case"}}': None,
        '{"a": null}': None,
        '{"a": "bare"}': None,
        '[{"a": {"value": 1}}]': None,
        None: None,
    }
    assert evaluate(data_value("payload", "a"), expected) == expected


def test_long_strings_and_number_formatting_are_preserved(evaluate):
    note = 'say "7.50", \\ é\n' * 30_000
    text = json.dumps({"note": {"value": note}})[:-1] + ', "a": {"value": 7.50}}'
    merged = merge_payloads("payload", lit('{"a": {"value": 1.0}}'))
    actual = evaluate(
        array(
            data_value("payload", "a"),
            data_value(merged, "a"),
            data_value(merged, "note"),
        ),
        [text],
    )
    assert actual[text] == ["7.50", "1.0", note]


def test_cells_are_detected_and_counted_regardless_of_value(evaluate):
    expected = {
        '{"a": {"value": null}, "b": {}}': (True, 2),
        '{"\\u0061": null}': (True, 1),
        '{"b": {"a": {"value": "a"}}}': (False, 1),
        "{}": (False, 0),
        '["a"]': (False, 0),
        None: (False, 0),
    }
    assert (
        evaluate(
            struct(has_data_element("payload", "a"), cell_count("payload")), expected
        )
        == expected
    )


def test_merge_upserts_whole_cells_losslessly(evaluate):
    patch = '{"b": {"value": 1.10, "device": {"build": [1e3, -0]}}}'
    unchanged_cells = (
        '"a\\"": {"value": 7.50, "note": "}, 2.0 \\\\"}, "bare": "text", "none": null'
    )
    base_payloads = [
        f"{{{unchanged_cells}}}",
        f' {{ {unchanged_cells}, "b": {{"value": 2, "storedBy": "nurse"}} }}\n',
    ]
    for merged in evaluate(
        merge_payloads("payload", lit(patch)), base_payloads
    ).values():
        assert parse_json_losslessly(merged) == parse_json_losslessly(
            f"{{{unchanged_cells}}}"
        ) | parse_json_losslessly(patch)
        assert merged.count('"b"') == 1


def test_noop_merge_preserves_original_json(evaluate):
    text = '{ "b": {"y": 2, "value": 1.0},  "a": null, "c": {"value": 3} }'
    for patch in ('{"b":{"value":1.0,"y":2}}', '{"c":{"value":3}}'):
        assert evaluate(merge_payloads("payload", lit(patch)), [text]) == {text: text}


def test_merge_treats_missing_base_as_empty_and_propagates_null_patch(evaluate):
    merged = evaluate(
        merge_payloads("payload", lit('{"a":{}}')), [None, "{ }", "[1]", "3"]
    )
    assert set(merged.values()) == {'{"a":{}}'}
    assert evaluate(merge_payloads(lit("{}"), "payload"), [None, "{}"]) == {
        None: None,
        "{}": "{}",
    }


def test_keep_elements_drops_unlisted_elements(evaluate):
    text = '{"a": {"value": 1.0}, "b": {"value": 2}}'
    assert evaluate(keep_elements("payload", "a", "c"), [text]) == {
        text: '{"a":{"value":1.0}}'
    }


def test_payload_from_list_keeps_last_entry_per_element(evaluate):
    entries = from_json("payload", "array<struct<dataElement:string,value:string>>")
    entries_json = '[{"dataElement": "a", "value": "1"}, {"value": "2"}, null, {"dataElement": "a"}]'
    payloads = evaluate(
        payload_from_list(entries, moment(datetime(2024, 5, 6))),
        [entries_json, "[]", None],
    )
    audit_fields = {
        "created": "2024-05-06T00:00:00",
        "lastUpdated": "2024-05-06T00:00:00",
        "providedElsewhere": False,
    }
    assert json.loads(payloads.pop(entries_json)) == {
        "a": {"value": None} | audit_fields
    }
    assert set(payloads.values()) == {"{}"}


def test_first_call_cell_keeps_null_timestamps_and_trims_trailing_zeros(evaluate):
    cell_expr = first_call_cell(
        "s",
        moment(datetime(2024, 3, 10, 2, 30)),
        "NULL",
        parse_iso_timestamp("payload"),
    )
    (text,) = evaluate(cell_expr, ["2024-05-06T09:05:00.250"]).values()
    expected_cell = {
        "value": "2024-03-10T02:30:00",
        "created": None,
        "lastUpdated": "2024-05-06T09:05:00.25",
    }
    assert json.loads(text) == {"s": expected_cell | {"providedElsewhere": False}}


def test_parse_bp_reading_requires_two_or_three_ascii_digits(evaluate):
    readings = {
        "95": 95,
        140: 140,
        "007": 7,
        "9": None,
        "1400": None,
        " 95": None,
        "95\n": None,
        "٩٥": None,
    }
    expected = {
        json.dumps({"a": {"value": value}}): number
        for value, number in readings.items()
    }
    assert evaluate(parse_bp_reading("payload", "a"), expected) == expected


def test_parse_iso_timestamp_rejects_invalid_dates_and_formats(evaluate):
    valid = [
        "2024-02-29",
        "2024-03-10T02:30:00",
        "2024-05-06T09:12:44.1",
        "2024-05-06T09:12:44.123456",
    ]
    invalid = [
        "2024",
        "2023-02-29",
        "2024-5-6",
        "2024-05-06 09:12:44",
        "2024-05-06T24:00:00",
        "2024-05-06\n",
        "",
    ]
    invalid += [
        "2024-05-06T09:12",
        "2024-05-06T09:12:44Z",
        "2024-05-06T09:12:44.1234567",
        "0000-01-01",
        None,
    ]
    expected = {text: datetime.fromisoformat(text) for text in valid} | dict.fromkeys(
        invalid
    )
    assert evaluate(parse_iso_timestamp("payload"), expected) == expected


def test_timestamps_in_dst_gap_are_not_shifted(evaluate):
    timestamp = parse_iso_timestamp("payload")
    round_trip = format_iso_timestamp(from_micros(to_micros(timestamp)))
    actual = evaluate(
        struct(to_micros(timestamp), round_trip, month_of(timestamp)),
        ["2024-03-10T02:30:00.000001"],
    )
    assert list(actual.values()) == [
        (1_710_037_800_000_001, "2024-03-10T02:30:00.000001", date(2024, 3, 1))
    ]


def test_json_type_requires_exactly_one_well_formed_value(evaluate):
    valid = {
        ' {"a": 1, "a": 2}\n': "object",
        "[]": "array",
        '"ok"': "scalar",
        "null": "scalar",
        "-1.5e3": "scalar",
    }
    invalid = [
        None,
        "",
        " ",
        '{"a": 1',
        "[1",
        '"',
        "{} x",
        "{}{}",
        "{}]",
        "1,2",
        "1 2",
        "[1,]",
        "{'a': 1}",
    ]
    invalid += ["NaN", "01", '"a\tb"', "<html></html>", '1,"2"] x']
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(json_type("payload"), expected) == expected


def test_is_removal_handles_unicode_escapes(evaluate):
    expected = {
        f'{{"{PROGRAM.result_element}": {{"value": "REMOVE\\u005fFROM_OVERDUE"}}}}': True,
        '{"note": {"value": "REMOVE_FROM_OVERDUE"}}': False,
    }
    assert evaluate(is_removal(PROGRAM).eqNullSafe(True), expected) == expected


def test_recode_removal_reason_requires_exact_match(evaluate):
    expected = {
        "DIED": "DIED",
        "MOVED": "TRANSFER",
        "died": "ACTIVE",
        "OTHER": "ACTIVE",
        None: "ACTIVE",
    }
    assert (
        evaluate(recode_removal_reason("payload", lit("ACTIVE")), expected) == expected
    )
