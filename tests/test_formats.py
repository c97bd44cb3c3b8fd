"""Tests for parsing and rejection reasons of messages, CSV lines and legacy audit lines."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, sample_dir
from tillflow.operators.audit_lines import parse_audit_lines
from tillflow.operators.csv_lines import parse_csv, split_fields
from tillflow.operators.messages import decode, encode
from tillflow.records import ORDER, PURCHASE, USER
from tillflow.sinks.rejects import filter_accepted
from tillflow.sources.tables import read_table

# All records in these tests, including the corrupted ones, are synthetic.
TIMESTAMP_TEXT = "2024-01-25T10:02:54Z"
EXPECTED_TIMESTAMP = datetime(2024, 1, 25, 10, 2, 54, tzinfo=timezone.utc)


def make_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def test_decodes_user_messages(spark):
    expected = {
        b"1,a,b,c,d,e,f": (None, "f"),
        b"+01,,,,,,null,,": (None, "null"),
        b'1,a,b,c,d,e,"f,g"': (None, '"f'),
        b"1,a,b,c,d,e,,extra": (None, ""),
        b"1,a,b,c,d,e,\xff": (None, "\ufffd"),
        b"1,a,b,c,d,e,": ("too_few_fields", None),
        b"": ("too_few_fields", None),
        b"x,a,b,c,d,e,f": ("bad_integer", "f"),
        None: ("no_payload", None),
    }
    messages_df = spark.createDataFrame(
        [(payload,) for payload in expected], "payload binary"
    )
    decoded = collect_sorted_rows(
        decode(messages_df, USER).select("payload", "reason", "address")
    )
    assert {payload: tuple(rest) for payload, *rest in decoded} == expected


def test_malformed_timestamps_are_repaired_only_for_orders(spark):
    malformed_timestamp = "+55988-11-28T21:33:20Z"
    messages_df = spark.createDataFrame(
        [(f"1,2,c,{malformed_timestamp},e,{malformed_timestamp}".encode(),)],
        "payload binary",
    )
    assert collect_sorted_rows(
        decode(messages_df, ORDER).select("reason", "repaired")
    ) == [(None, True)]
    assert collect_sorted_rows(decode(messages_df, PURCHASE).select("reason")) == [
        ("bad_time",)
    ]


def test_encode_rejects_unserializable_records(spark):
    orders = [
        (1, None, "", EXPECTED_TIMESTAMP),
        (2, "3, Oak", "lamp", EXPECTED_TIMESTAMP),
        (3, "Oak", "lamp", None),
        (None, "Oak", "lamp", EXPECTED_TIMESTAMP),
    ]
    encoded_df = encode(spark.createDataFrame(orders, ORDER.schema), ORDER)
    expected_reasons = {None: "no_account", 1: None, 2: "comma_in_value", 3: "no_time"}
    assert (
        dict(collect_sorted_rows(encoded_df.select("uid", "reason")))
        == expected_reasons
    )
    assert collect_sorted_rows(filter_accepted(encoded_df).select("message")) == [
        (f"1,null,,{TIMESTAMP_TEXT}",)
    ]


def test_purchase_encoding_round_trips(spark, awkward_dir):
    for data_dir in (awkward_dir, sample_dir("sf0.001")):
        encoded_df = filter_accepted(
            encode(read_table(spark, data_dir, "purchases").dropna(), PURCHASE)
        )
        decoded_df = decode(
            encoded_df.select(F.col("message").cast("binary").alias("payload")),
            PURCHASE,
        )
        expected = collect_sorted_rows(encoded_df.select(*PURCHASE.fields))
        assert len(expected) > 50
        assert (
            collect_sorted_rows(filter_accepted(decoded_df).select(*PURCHASE.fields))
            == expected
        )


def test_csv_quoting(spark):
    expected = {
        "": [""],
        ",a, b,": ["", "a", " b", ""],
        '"a,b","","c""d"': ["a,b", "", 'c"d'],
        'a"b, "c",""""': ['a"b', ' "c"', '"'],
        '"a",,': ["a", "", ""],
        '"' + 'x"",' * 20_000 + '"': ['x",' * 20_000],
        '"a",' * 20_000: ["a"] * 20_000 + [""],
        **dict.fromkeys(['"', '"a', '"a"b', '"a" ,b', '"a""', 'a,"b"c"']),
    }
    fields_df = make_lines_df(spark, expected).select(
        "line", split_fields(F.col("line"))
    )
    assert dict(collect_sorted_rows(fields_df)) == expected


def test_parse_csv_reports_first_matching_rejection_reason(spark):
    expected = {
        f'"1",2,"a,b",,,{TIMESTAMP_TEXT}': None,
        "1,2,a,free,c,1706176974": None,
        'x,"2': "bad_quoting",
        f"x,2,a,b,c,{TIMESTAMP_TEXT},": "field_count",
        "uid,credit_card,invoice_address,price,product,time": "bad_integer",
        "1,2,a,b,c,yesterday": "bad_time",
    }
    parsed_df = parse_csv(make_lines_df(spark, expected), PURCHASE)
    assert dict(collect_sorted_rows(parsed_df.select("line", "reason"))) == expected
    accepted_df = filter_accepted(parsed_df).select("product", "event_time")
    assert collect_sorted_rows(accepted_df) == [
        ("", EXPECTED_TIMESTAMP),
        ("c", EXPECTED_TIMESTAMP),
    ]


def test_parses_legacy_audit_lines(spark):
    def make_line(time=TIMESTAMP_TEXT, uid="-7", product="lamp"):
        return f'INFO {{ "logTimestamp": "{time}", "day": 8, "uid": {uid}, "product": {product}, }}'

    expected = {
        make_line(): (None, "lamp"),
        make_line(product=""): (None, ""),
        make_line(product='a, "b"\u2028$1\\, }'): (None, 'a, "b"\u2028$1\\, }'),
        make_line(uid="9" * 19): ("bad_integer", "lamp"),
        make_line(time="soon"): ("bad_time", "lamp"),
        make_line()[:-1]: ("no_record", None),
        "": ("no_record", None),
    }
    parsed_df = parse_audit_lines(make_lines_df(spark, expected)).select(
        "line", "reason", "product"
    )
    assert {
        line: tuple(rest) for line, *rest in collect_sorted_rows(parsed_df)
    } == expected
