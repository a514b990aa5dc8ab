"""Loading CSV exports: lossless round trips, validation of every field, all-or-nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from conflux.sources import csv_feeds

STRIPE_HEADER = (
    "id,amount,currency,status,payment_method_type,payment_method_brand,payment_method_last4,"
    "customer_email,customer_country,merchant_id,created_at,metadata\n"
)
PROCESSOR_HEADER = "id,name,display_name,environment,is_active\n"


def write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


# All rows below are made up for the tests.
GOOD_STRIPE = STRIPE_HEADER + (
    'ch_1,100,usd,succeeded,card,visa,0007,a@example.com,US,acct_1,2024-01-01 00:00:01,"{""order_id"": ""o1""}"\n'
    'ch_2,,"",pending,wallet,,,"  b@example.com ",GB,,2024-12-31 23:59:59,"{""note"": ""a,b""}"\n'
    'ch_3,-5,EUR  ,failed,card,mc,1234,c@example.com,DE,acct_2,2024-06-01 12:00:00,"{""order_id"":\n""o3""}"\n'
)


def test_round_trip_keeps_nulls_empties_and_text(spark, scratch):
    exports = {"stripe_transactions": write(scratch, "stripe.csv", GOOD_STRIPE)}
    raw = os.path.join(scratch, "raw")
    counts = csv_feeds.load_exports(spark, exports, raw, os.path.join(scratch, "staging")).collect()
    assert [(r.table_name, r.row_count) for r in counts] == [("stripe_transactions", 3)]
    rows = {r.id: r for r in csv_feeds.read_loaded(spark, raw, "stripe_transactions").collect()}
    assert rows["ch_1"].payment_method_last4 == "0007"
    assert rows["ch_1"].metadata == '{"order_id": "o1"}'
    assert rows["ch_2"].amount is None and rows["ch_2"].currency == "" and rows["ch_2"].merchant_id is None
    assert rows["ch_2"].customer_email == "  b@example.com "
    assert rows["ch_2"].created_at == dt.datetime(2024, 12, 31, 23, 59, 59)
    assert rows["ch_3"].currency == "EUR" and rows["ch_3"].amount == -5
    assert rows["ch_3"].metadata == '{"order_id":\n"o3"}'


def test_loading_twice_appends_and_overwrite_replaces(spark, scratch):
    exports = {"stripe_transactions": write(scratch, "stripe.csv", GOOD_STRIPE)}
    raw = os.path.join(scratch, "raw")
    csv_feeds.load_exports(spark, exports, raw, os.path.join(scratch, "s1"))
    csv_feeds.load_exports(spark, exports, raw, os.path.join(scratch, "s2"))
    assert csv_feeds.read_loaded(spark, raw, "stripe_transactions").count() == 6
    csv_feeds.load_exports(spark, exports, raw, os.path.join(scratch, "s3"), mode="overwrite")
    assert csv_feeds.read_loaded(spark, raw, "stripe_transactions").count() == 3


def test_uuids_and_booleans(spark, scratch):
    text = PROCESSOR_HEADER + (
        "1D4A264E-D8A2-4D96-A52F-FFFF00000000,stripe,Stripe,production,t\n"
        "61c112b495fc49baa99bffff00000001,adyen,Adyen,production,OFF\n"
        "b750380f-17ec-4eba-97f6-ffff00000002,rapyd,Rapyd,production,\n"
        "9b8c6287-98f5-43c7-9099-ffff00000003,checkout,Checkout.com,production,Yes\n"
    )
    exports = {"processors": write(scratch, "processors.csv", text)}
    raw = os.path.join(scratch, "raw")
    csv_feeds.load_exports(spark, exports, raw, os.path.join(scratch, "staging"))
    got = sorted((r.name, r.id, r.is_active) for r in csv_feeds.read_loaded(spark, raw, "processors").collect())
    assert got == [
        ("adyen", "61c112b4-95fc-49ba-a99b-ffff00000001", False),
        ("checkout", "9b8c6287-98f5-43c7-9099-ffff00000003", True),
        ("rapyd", "b750380f-17ec-4eba-97f6-ffff00000002", None),
        ("stripe", "1d4a264e-d8a2-4d96-a52f-ffff00000000", True),
    ]


# Deliberately malformed rows, made up for the tests.
BAD_STRIPE = STRIPE_HEADER + (
    "ch_1,2147483648,usd,succeeded,card,visa,0007,a@example.com,US,acct_1,2024-01-01 00:00:01,{}\n"
    "ch_2,1.5,usd,succeeded,card,visa,0007,a@example.com,US,acct_1,2024-01-01 00:00:01,{}\n"
    'ch_3,1,usd,succeeded,card,visa,0007,a@example.com,US,acct_1,2024-01-01 00:00:01,"{not json"\n'
    "ch_4,1,USDX,succeeded,card,visa,0007,a@example.com,US,acct_1,2024-02-30 00:00:01,{}\n"
    "ch_5,1,usd,succeeded\n"
    "ch_6,1,usd,succeeded,card,visa,0007,a@example.com,US,acct_1,2024-01-01 00:00:01,{},extra\n"
)
BAD_PROCESSORS = PROCESSOR_HEADER + "not-a-uuid,stripe,Stripe,production,maybe\n"


def test_bad_fields_fail_every_load_and_write_nothing(spark, scratch):
    exports = {
        "stripe_transactions": write(scratch, "stripe.csv", BAD_STRIPE),
        "processors": write(scratch, "processors.csv", BAD_PROCESSORS),
        "merchants": write(scratch, "merchants.csv",
                           "id,processor_id,external_merchant_id,merchant_code,legal_name,display_name,country,status\n"),
    }
    raw = os.path.join(scratch, "raw")
    with pytest.raises(csv_feeds.LoadRejected) as failure:
        csv_feeds.load_exports(spark, exports, raw, os.path.join(scratch, "staging"))
    assert not os.path.exists(raw)
    rules = {(t, c, r): n for t, c, r, n in failure.value.violations}
    assert rules[("stripe_transactions", "amount", "integer")] == 2
    assert rules[("stripe_transactions", "metadata", "json")] == 1
    assert rules[("stripe_transactions", "currency", "length")] == 1
    assert rules[("stripe_transactions", "created_at", "timestamp")] == 1
    assert rules[("stripe_transactions", "*", "field_count")] == 2
    assert rules[("processors", "id", "uuid")] == 1
    assert rules[("processors", "is_active", "boolean")] == 1


def test_check_types_reports_type_rules_only(spark, scratch):
    exports = {"stripe_transactions": write(scratch, "stripe.csv", BAD_STRIPE)}
    got = {(r.column_name, r.rule): r.rejected for r in csv_feeds.check_types(spark, exports).collect()}
    assert got == {
        ("amount", "integer"): 2,
        ("metadata", "json"): 1,
        ("created_at", "timestamp"): 1,
        ("*", "field_count"): 2,
    }
    good = {"stripe_transactions": write(scratch, "good.csv", GOOD_STRIPE)}
    assert csv_feeds.check_types(spark, good).count() == 0


def test_empty_integer_and_time_fields_load_as_null(spark, scratch):
    # Made-up rows: quoted empty strings in integer, timestamp and JSON columns.
    text = STRIPE_HEADER + 'ch_1,"",usd,succeeded,card,visa,0007,a@example.com,US,acct_1,"",""\n'
    exports = {"stripe_transactions": write(scratch, "stripe.csv", text)}
    assert csv_feeds.check_types(spark, exports).count() == 0
    raw = os.path.join(scratch, "raw")
    csv_feeds.load_exports(spark, exports, raw, os.path.join(scratch, "staging"))
    row = csv_feeds.read_loaded(spark, raw, "stripe_transactions").collect()[0]
    assert row.amount is None and row.created_at is None and row.metadata == ""


@pytest.mark.parametrize(
    ("column", "value", "rule"),
    [
        ("amount", "12\n", "integer"), ("created_at", "2024-06-01 00:00:00\n", "timestamp"), ("currency", "EUR \n", "length"),
        *(("metadata", text, "json") for text in ("{} junk", "{}{}", "{},{}", "{}] x", "[1", "")),
        *(("metadata", text, "json") for text in ('{"a": [1, 2]}', "[]", "null", "1.50", '"text"')),
    ],
)
def test_whole_fields_must_parse(spark, column, value, rule):
    # Made-up rows: text after a complete value, and final line feeds, which patterns easily miss.
    names = csv_feeds.text_schema("stripe_transactions").fieldNames()
    text = spark.createDataFrame([tuple(value if n == column else None for n in names)], csv_feeds.text_schema("stripe_transactions"))
    rejects = [(r.column_name, r.rule) for r in csv_feeds.validate(text, "stripe_transactions").first()[csv_feeds.REJECTS]]
    valid = column == "metadata" and value in ("", '{"a": [1, 2]}', "[]", "null", "1.50", '"text"')
    assert rejects == ([] if valid else [(column, rule)])


def test_uuid_with_a_line_feed_is_rejected(spark):
    names = csv_feeds.text_schema("processors").fieldNames()
    value = "123e4567-e89b-12d3-a456-426614174000\n"
    text = spark.createDataFrame([tuple(value if n == "id" else None for n in names)], csv_feeds.text_schema("processors"))
    assert [r.rule for r in csv_feeds.validate(text, "processors").first()[csv_feeds.REJECTS]] == ["uuid"]


def test_exports_without_spanning_fields_are_split_and_blank_lines_rejected(spark, scratch):
    # Made-up rows, enough for several splits once a split is small.
    line = 'ch_{},1,usd,succeeded,card,visa,0007,a@example.com,US,acct_1,2024-01-01 00:00:01,"{{""a"": ""b,c""}}"\n'
    plain = write(scratch, "plain.csv", STRIPE_HEADER + "".join(map(line.format, range(2000))))
    spanning = write(scratch, "spanning.csv", GOOD_STRIPE)
    assert csv_feeds.inspect_lines(spark, plain) == csv_feeds.ExportLines(False, 0)
    assert csv_feeds.inspect_lines(spark, spanning) == csv_feeds.ExportLines(True, 0)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
        split, whole = (csv_feeds.read_export_text(spark, plain, "stripe_transactions", multiline) for multiline in (False, True))
        assert split.rdd.getNumPartitions() > 1 and whole.rdd.getNumPartitions() == 1
        assert split.count() == 2000 and split.exceptAll(whole).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    blank = {"stripe_transactions": write(scratch, "blank.csv", STRIPE_HEADER + line.format(1) + "\n" + line.format(2) + "  \n")}
    assert [tuple(r) for r in csv_feeds.check_types(spark, blank).collect()] == [("stripe_transactions", "*", "field_count", 2)]
    with pytest.raises(csv_feeds.LoadRejected):
        csv_feeds.load_exports(spark, blank, os.path.join(scratch, "raw"), os.path.join(scratch, "staging"))
    assert not os.path.exists(os.path.join(scratch, "raw"))
