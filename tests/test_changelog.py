"""Test CDC message parsing and user-defined predicates. All payloads, valid or malformed, are synthetic."""

from __future__ import annotations

import pytest

from lakeward.changelog.messages import parse_messages
from lakeward.changelog.rows import to_changelog_rows, filter_changelog, is_not_delete
from lakeward.entities import CHILD, PARENT
from tests.helpers import at, change, parent, get_query_plan, values

VALID_PAYLOAD = '{"seq":1,"op":"c","after":{"id":"a"}}'
EXPECTED_REJECTION_REASONS = {
    VALID_PAYLOAD: None,
    f" {VALID_PAYLOAD}\n": None,
    '{"after":{"extra":[1],"id":""},"before":7,"op":"u","seq":-1}': None,
    '{"seq":1,"op":"d","before":{"id":"a"},"after":null}': None,
    '{"seq":1,"op":"c","after":{"create_time":"soon","log":{"a":1},"id":"a"}}': None,
    '{"seq":1,"op":"c","after":{"id":"a","create_time":9223372036854775807}}': None,
    None: "not_a_json_object",
    "": "not_a_json_object",
    "null": "not_a_json_object",
    "[" * 5000: "not_a_json_object",
    VALID_PAYLOAD[:-1]: "not_a_json_object",
    f"{VALID_PAYLOAD} junk": "not_a_json_object",
    f"{VALID_PAYLOAD}]": "not_a_json_object",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}": "not_a_json_object",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}]": "not_a_json_object",
    f"[{VALID_PAYLOAD}]": "not_a_json_object",
    VALID_PAYLOAD.replace('"', "'"): "not_a_json_object",
    '{"heartbeat":true}': "missing_seq",
    VALID_PAYLOAD.replace("1", '"1"'): "missing_seq",
    VALID_PAYLOAD.replace("1", "1.5"): "missing_seq",
    VALID_PAYLOAD.replace("1", "9" * 30): "missing_seq",
    VALID_PAYLOAD.replace("seq", "SEQ"): "missing_seq",
    VALID_PAYLOAD.replace('"c"', '"C"'): "unknown_op",
    VALID_PAYLOAD.replace('"c"', '"d"'): "missing_image",
    VALID_PAYLOAD.replace('"a"', "5"): "missing_id",
    VALID_PAYLOAD.replace('"a"', "null"): "missing_id",
    VALID_PAYLOAD.replace("id", "ID"): "missing_id",
}


def parse_payloads(spark, payloads):
    return parse_messages(
        CHILD,
        spark.createDataFrame([(payload,) for payload in payloads], "payload string"),
    )


def test_payloads_are_accepted_or_rejected_with_expected_reason(spark):
    parsed_df = parse_payloads(spark, EXPECTED_REJECTION_REASONS)
    assert dict(values(parsed_df, "payload", "reason")) == EXPECTED_REJECTION_REASONS
    assert parsed_df.filter(
        "reason IS NOT NULL AND coalesce(string(seq), op, id) IS NOT NULL"
    ).isEmpty()


def test_decodes_json_escapes_and_timestamps(spark):
    after_image = (
        r'{"id":"caf\u00e9 \ud83d\ude00\"","log":"a\nb","create_time":1678588200000001}'
    )
    payload = f'{{"seq":7,"op":"r","after":{after_image}}}'
    assert values(
        parse_payloads(spark, [payload]),
        "seq",
        "id",
        "log",
        "create_time",
        "update_time",
    ) == [(7, 'café \U0001f600"', "a\nb", at("2023-03-12 02:30:00.000001"), None)]


def test_payloads_are_parsed_once(spark):
    assert (
        get_query_plan(
            parse_payloads(spark, [VALID_PAYLOAD]).filter("reason IS NULL AND op = 'c'")
        ).count("from_json")
        == 1
    )


@pytest.fixture
def rows(make_dataset):
    row = parent("a", priority=None)
    changes = [
        change(1, "c", after=row),
        change(2, "u", row, row | {"priority": 5}),
        change(3, "d", before=row),
    ]
    return to_changelog_rows(
        PARENT, make_dataset(workflow_changes=changes).read("workflow_changes")
    )


def test_filter_accepts_column_sql_and_python_predicates(rows):
    for predicate in (is_not_delete(), "kind <> '-D'", lambda row: row.kind != "-D"):
        assert values(filter_changelog(rows, predicate), "seq", "kind") == [
            (1, "+I"),
            (2, "+U"),
            (2, "-U"),
        ]
    assert "Python" not in get_query_plan(filter_changelog(rows, is_not_delete()))


def test_python_predicate_receives_typed_fields_and_nulls(rows):
    filtered_df = filter_changelog(
        rows,
        lambda row: row.priority and row.create_time.hour == 10 and row.log is None,
    )
    assert values(filtered_df, "seq", "kind") == [(2, "+U")]
