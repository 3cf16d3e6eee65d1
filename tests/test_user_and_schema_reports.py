"""All that is held about one user, and the fields that producers send, against plain versions on small made-up messages."""

import datetime as dt
import json
import re
from collections import Counter

import pytest

from ledgerflow.jobs import publishing
from ledgerflow.plans.access import export_user, json_string_pattern
from ledgerflow.plans.profile import message_schema_profile, value_kinds
from ledgerflow.schema import ENVELOPE
from ledgerflow.sources.tables import load_table


def envelopes(spark, values):
    """One message for each value, a minute apart."""
    start = dt.datetime(2024, 1, 1)
    rows = [(None, v.encode() if isinstance(v, str) else v, "capteur", 0, i, start + dt.timedelta(minutes=i), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


def names_user(value, user):
    if isinstance(value, dict):
        return value.get("id_utilisateur") == user or any(names_user(v, user) for v in value.values())
    return isinstance(value, list) and any(names_user(v, user) for v in value)


def test_messages_of_a_user_are_found_at_any_depth_and_in_any_spelling(spark):
    mine = ['{"utilisateur": {"id_utilisateur": "User7"}}', '[[{"id_utilisateur"\n:\t"User7"}]]', '{"a":1,"id_utilisateur":"User7"}',
            r'{"id\u005Futilisateur": "\u0055ser7", "inconnu": 1}', '{"id_utilisateur":"User7","x":"' + "y" * 200_000 + '"}']
    others = ['{"id_utilisateur": "User70"}', '{"id_utilisateur": "user7"}', '{"id_utilisateur": null}', '{"id_utilisateur": ["User7"]}',
              r'{"x": ", \"id_utilisateur\": \"User7\""}', r'{"x\"id_utilisateur": "User7"}', '{"id_utilisateur": "User7"', "", None,
              '{"nom": "User7"}', r'{"id_utilisateur": "\\u0055ser7"}', b'{"id_utilisateur": "User7", "x": "\xff"}']
    got = export_user(envelopes(spark, mine + others), {}, "User7").collect()
    assert sorted(r.record for r in got) == sorted(mine)
    assert {r.place for r in got} == {f"capteur/0/{i}" for i in range(len(mine))}


@pytest.mark.parametrize("user", ["", 'a"b\\c/d', "é\n\t\x01", "😀 $^.*", "\\E[x]"])
def test_unusual_user_ids_are_found_in_each_spelling(spark, user):
    values = [json.dumps({"id_utilisateur": user}, ensure_ascii=a) for a in (True, False)]
    values.append('{"id_utilisateur":"%s"}' % "".join(f"\\u{user.encode('utf-16-be').hex()[i:i + 4].upper()}"
                                                   for i in range(0, 2 * len(user.encode("utf-16-be")), 4)))
    values.append(json.dumps({"id_utilisateur": user + "x"}))
    assert export_user(envelopes(spark, values), {}, user).count() == 3
    assert json_string_pattern(user).count('"') == 2


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_export_holds_every_row_of_the_user(spark, request, folder):
    tables = request.getfixturevalue(folder)

    def document(value):
        try:
            return json.loads(bytes(value).decode())
        except (TypeError, ValueError):
            return None

    expected = Counter()
    for m in load_table(spark, tables, "topic_messages").collect():
        if names_user(document(m.value), "User7"):
            expected["topic", f"{m.topic}/{m.partition}/{m.offset}", bytes(m.value).decode()] += 1
    for source, table in (("landed", "landed_rows"), ("legacy", "landed_rows_legacy")):
        for r in load_table(spark, tables, table).where("utilisateur_id_utilisateur = 'User7'").collect():
            row = r.asDict()
            place, date = row.pop("file_name"), row["date"]
            row["date"] = date and date.isoformat(timespec="microseconds")
            expected[source, place, _comparable(row)] += 1
    got = Counter((r.source, r.place, r.record if r.source == "topic" else _comparable(json.loads(r.record)))
                  for r in publishing.export_user(spark, tables).collect())
    assert got == expected and {s for s, _, _ in got} == {"topic", "landed", "legacy"}


def _comparable(row):
    return json.dumps({k: float(f"{v:.6g}") if isinstance(v, (int, float)) else v for k, v in row.items()}, sort_keys=True)


def test_kinds_of_values():
    found = value_kinds('{"a": [1, 2.5, {"b": null}], "c": {"d": true, "": "x"}, "e": {}}')
    assert found == {("", "object"), ("a", "array"), ("a[]", "integer"), ("a[]", "fraction"), ("a[]", "object"), ("a[].b", "null"),
                     ("c", "object"), ("c.d", "boolean"), ("c.", "string"), ("e", "object")}
    assert value_kinds('[{"devise": "integer"}]') == {("", "array"), ("[]", "object"), ("[].devise", "string")}


@pytest.mark.parametrize("number, kind", [
    ("100", "integer"), ("100.0", "integer"), ("-0.0", "integer"), ("1.5e1", "integer"), ("1.55e1", "fraction"), ("100e-2", "integer"),
    ("100e-3", "fraction"), ("1E400", "integer"), ("1e-400", "fraction"), ("0.10", "fraction"), ("0.5", "fraction"), ("0e-5", "integer"),
    ("9" * 900, "integer")])
def test_numbers_are_whole_by_value(number, kind):
    assert value_kinds(number) == {("", kind)}


def test_profile_counts_messages_not_values(spark):
    values = ['{"Lieu": "x", "details": {"quantite": 1}}', '{"details": {"quantite": 2.5}, "tags": ["a", "b"]}', "{bad", None, "",
              '{"details": {"quantite": 3.0}}', r'{"\ud800": 1}', "null"]
    got = {(r.path, r.kind): r for r in message_schema_profile(envelopes(spark, values)).collect()}
    assert got["tags[]", "string"].messages == 1 and not got["tags[]", "string"].known
    whole = got["details.quantite", "integer"]
    assert (whole.messages, whole.known, whole.first_seen.minute, whole.last_seen.minute) == (2, True, 0, 5)
    assert not got["Lieu", "string"].known and got["", "null"].messages == 1 and got["", "object"].messages == 4
    assert all(re.fullmatch(r"[\w.\[\]?]*", path) for path, _ in got)
