"""Tests for message decoding and encoding. All malformed payloads are synthetic."""

from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from rowtide.functions.avro import SchemaError
from rowtide.functions.json_types import JsonEncoding
from rowtide.operators.codec import PAYLOAD_FAULT_COL, Decoder, encode
from rowtide.plans.staging import create_small_df
from rowtide.reports.payloads import find_mistyped_integers
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.pairs import PAIR_DDL, PAIR_DECODER, messages

EXPECTED_BY_PAYLOAD = {
    b'{"k": "a", "v": 1}': ("a", 1, None),
    b'{"k": "a"}': ("a", None, None),
    b'{"k": null, "v": 1}': (None, 1, None),
    b'{"k": " a ", "v": -0, "other": {"v": "x"}}': (" a ", 0, None),
    b'{"K": "a", "v": 1}': (None, 1, None),
    b'{"k": 7, "v": 1}': ("7", 1, None),
    b'{"k": {"z": "1", "a": [true]}, "v": 1}': ('{"z":"1","a":[true]}', 1, None),
    b'{"k": 1e400}': ("1e400", None, None),
    b'{"k": 12345678901234567890.1}': ("12345678901234567890.1", None, None),
    b'{"k": [0.00010, -2E+3, 4, "\\":5.0,"]}': (
        '[0.00010,-2E+3,4,"\\":5.0,"]',
        None,
        None,
    ),
    b'{"k": "[1.50]", "other": 1.5}': ("[1.50]", None, None),
    b'{"k": 01.5}': (None, None, "unreadable"),
    b'{"k": 1.5, 2.5: 1}': (None, None, "unreadable"),
    b'{"k": "a", "k": "b", "v": 1}': ("b", 1, None),
    b'{"k": "a", "v": "x", "v": 2}': ("a", 2, None),
    b'{"k": "a", "v": 1} and more': ("a", 1, None),
    b'{"k": "a\xffb", "v": 1}': ("a\N{REPLACEMENT CHARACTER}b", 1, None),
    b'{"k": "a", "v": 2, "v": "x"}': ("a", None, "mistyped"),
    b'{"v": "12", "k": "say \\"a\\""}': ('say "a"', None, "mistyped"),
    b'{"v": 7.0, "k": "a"}': ("a", None, "mistyped"),
    b'{"v": true, "k": "a"}': ("a", None, "mistyped"),
    b'{"v": [1], "k": "a"}': ("a", None, "mistyped"),
    b'{"v": 2147483648, "k": "a"}': ("a", None, "mistyped"),
    b'{"k": "a", "v": 1': (None, None, "unreadable"),
    b'{"v": "x", "k": "a", ': (None, None, "unreadable"),
    b'[{"k": "a", "v": 1}]': (None, None, "unreadable"),
    b"null": (None, None, "unreadable"),
    b" ": (None, None, "unreadable"),
    b"": (None, None, "empty"),
    None: (None, None, "tombstone"),
}


def decoded(spark, ddl, payloads, encoding=JsonEncoding(), keep=()):
    decoder = Decoder(StructType.fromDDL(ddl), encoding)
    return collect_rows(decoder.decode(messages(spark, payloads), keep))


def test_each_payload_decodes_to_one_record_with_fault_code(spark):
    assert decoded(
        spark, PAIR_DDL, EXPECTED_BY_PAYLOAD, keep=[PAYLOAD_FAULT_COL]
    ) == list(EXPECTED_BY_PAYLOAD.values())


def test_non_flat_schema_follows_same_decoding_rules(spark):
    rows = decoded(
        spark, f"day date, {PAIR_DDL}", EXPECTED_BY_PAYLOAD, keep=[PAYLOAD_FAULT_COL]
    )
    assert rows == [(None, *expected) for expected in EXPECTED_BY_PAYLOAD.values()]


def test_oversized_field_does_not_affect_other_fields(spark):
    nested_array = b"[" * 2_000 + b"]" * 2_000
    long_number = b"9" * 2_000
    payloads = [
        b'{"other": %b, "k": "a"}' % nested_array,
        b'{"v": %b, "k": "b"}' % long_number,
    ]
    assert decoded(spark, PAIR_DDL, payloads) == [("a", None), ("b", None)]


def test_recovers_mistyped_integers_without_rounding(spark):
    expected_by_literal = {
        b"7.0": 7,
        b"-0.07e2": -7,
        b"0e99999999999": 0,
        b"7." + b"0" * 60: 7,
        b"6.99999999999999999999": None,
        b"7.00000000000000000001": None,
        b"1e99999999999": None,
        b"3e9": None,
    }
    messages_df = messages(
        spark, [b'{"v": %b}' % literal for literal in expected_by_literal]
    )
    recovered_df = find_mistyped_integers(messages_df, PAIR_DECODER, "k").select(
        "msg_offset", "recovered"
    )
    assert_same_rows(recovered_df, enumerate(expected_by_literal.values()))


def test_mistyped_nested_value_is_null_and_siblings_are_preserved(spark):
    payload = b'{"r": {"a": "x", "b": 2}, "l": [1, "2", null], "m": {"p": 1, "q": []}, "s": 3}'
    ddl = "r struct<a: int, b: int>, l array<int>, m map<string, int>, s struct<a: int>"
    assert decoded(spark, ddl, [payload]) == [
        ({"a": None, "b": 2}, [1, None, None], [("p", 1), ("q", None)], None)
    ]


@pytest.mark.parametrize(
    ("spelling", "expected"),
    [
        (JsonEncoding(), (None, datetime(1970, 1, 1, 0, 0, 2, tzinfo=UTC))),
        (
            JsonEncoding(avro_times=True),
            (date(1970, 1, 3), datetime(1970, 1, 1, 0, 0, 0, 2, UTC)),
        ),
    ],
)
def test_integer_dates_and_timestamps_follow_json_encoding(spark, spelling, expected):
    assert decoded(spark, "d date, t timestamp", [b'{"d": 2, "t": 2}'], spelling) == [
        expected
    ]


def test_field_names_allow_special_characters(spark):
    payloads = [b'{"a.b": 1, "c` \\"d": 2}', b'{"a.b": "x", "c` \\"d": 2}']
    rows = decoded(spark, '`a.b` int, `c`` "d` int', payloads, keep=[PAYLOAD_FAULT_COL])
    assert rows == [(1, 2, None), (None, 2, "mistyped")]


def test_rejects_field_that_shadows_message_column(spark):
    with pytest.raises(SchemaError, match="msg_offset"):
        decoded(spark, "MSG_OFFSET int", [], keep=["msg_offset"])


def test_invalid_schema_error_includes_file_name(spark, tmp_path):
    (tmp_path / "bad.avsc").write_text("{}")
    with pytest.raises(SchemaError, match=r"bad\.avsc"):
        Decoder.from_file(spark, tmp_path / "bad.avsc")


def test_encode_writes_explicit_nulls(frame):
    assert collect_rows(encode(frame([("a", None)]), "t")) == [
        (None, b'{"k":"a","v":null}', "t")
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.none() | st.text() | st.text('"\\ u02{}'),
            st.none() | st.integers(-(2**63), 2**63 - 1),
            st.none() | st.floats(),
            st.none() | st.dates(),
            st.none() | st.datetimes(timezones=st.just(UTC)),
        ),
        min_size=30,
    )
)
def test_encode_decode_round_trip(spark, rows):
    records_df = create_small_df(
        spark, rows, "s string, n bigint, x double, d date, t timestamp"
    )
    decoder = Decoder(records_df.schema, JsonEncoding(quoted_non_finite=True))
    assert_same_rows(decoder.decode(encode(records_df, "t"), keep=()), rows)
