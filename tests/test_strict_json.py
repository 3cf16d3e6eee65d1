"""Messages that are not exactly one JSON object (all made up for the test)."""

import datetime as dt

import pytest

from ledgerflow.functions.codec import inspect_json, parse_transactions

WHOLE = '{"id_transaction": "a", "montant": 1.5, "date": "2024-01-02T03:04:05"}'


def parse(spark, text):
    return parse_transactions(spark.createDataFrame([(bytearray(text.encode()),)], "value binary")).first()


@pytest.mark.parametrize("text", [
    WHOLE.replace('"', "'"), WHOLE + " x", WHOLE + WHOLE, WHOLE + ", " + WHOLE, WHOLE + "] x", WHOLE + "], [" + WHOLE,
    WHOLE + "] }", "[" + WHOLE + "]", "1", "null", "",
])
def test_anything_else_gives_nulls(spark, text):
    assert set(parse(spark, text)) == {None}


def test_misfits_are_null_and_the_rest_stays(spark):
    row = parse(spark, '{"id_transaction": "a", "montant": "NaN", "date": 1700000000, "lieu": 12}')
    assert (row.id_transaction, row.montant, row.date, row.lieu) == ("a", None, None, "12")
    assert parse(spark, '{"id_transaction": "a", "montant": NaN}').montant is None
    assert parse(spark, '{"date": "2024-01-02\\n"}').date is None
    assert parse(spark, WHOLE).date == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert parse(spark, '{"id_transaction": "a", "tags": [{"b": 1}]}').id_transaction == "a"


@pytest.mark.parametrize("text, valid", [
    (WHOLE, True), ("[1, 2]", True), ("null", True), (" 3 ", True), ('"x"', True), ('{"a": 1, "a": 2}', True), ("[{}]", True),
    ("{'a': 1}", False), ('{"a": 1} x', False), ("{} {}", False), ("1, 2", False), ("1], [2", False), ("{}] x", False), ("", False),
])
def test_inspection_accepts_one_document(spark, text, valid):
    row = inspect_json(spark.createDataFrame([(bytearray(text.encode()),)], "value binary")).first()
    assert row.is_valid == valid
