"""The clean job against a plain-Python statement of its rules, on seeded
random messages with the kinds of dirt producers send. The messages are
made up for this test."""

import datetime as dt
import json
import random
import struct

import pytest

from ledgerflow.plans.clean import clean_transactions
from ledgerflow.schema import CLEAN_COLUMNS, ENVELOPE

PLACES = ["Rue Haute, Dijon", "None, Dijon", "Rue Basse, None", "Rue Haute, Senones", "Rue Haute, none",
          "Rue des Écoles, Orléans", "Rue Basse , Lyon", "Rue Haute, NONE"]


def f32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


def random_date(rnd):
    base = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rnd.randint(0, 366 * 86400), microseconds=rnd.randint(0, 999999))
    kind = rnd.randint(0, 6)
    if kind == 0:
        return base.strftime("%Y-%m-%d"), dt.datetime(base.year, base.month, base.day)
    if kind == 1:
        return base.strftime("%Y-%m-%dT%H:%M:%S") + "Z", base.replace(microsecond=0)
    if kind == 2:
        off = rnd.choice([-5, 1, 2])
        text = base.strftime("%Y-%m-%dT%H:%M:%S.%f") + f"{'+' if off >= 0 else '-'}{abs(off):02d}:00"
        return text, base - dt.timedelta(hours=off)
    if kind == 3:
        return "nope", None
    if kind == 4:
        return None, None
    return base.isoformat(), base


def random_message(rnd):
    """(text, expected clean row or None)."""
    kind = rnd.random()
    if kind < 0.04:
        return rnd.choice([None, "", "{bad", "null", "[]", "[{}]", '"x"']), None
    m, exp = {}, {c: None for c in CLEAN_COLUMNS}

    def maybe(key, value, present=0.93):
        if rnd.random() < present:
            m[key] = value
            return True
        return False

    if maybe("id_transaction", rnd.choice([f"tx-{rnd.randint(0, 99)}", None])):
        exp["id_transaction"] = m["id_transaction"]
    if maybe("type_transaction", rnd.choice(["achat", "remboursement", "transfert"])):
        exp["type_transaction"] = m["type_transaction"]
    amount = rnd.choice([round(rnd.uniform(10, 1000), 2), rnd.randint(10, 1000), "12.5", None])
    if maybe("montant", amount) and isinstance(amount, (int, float)):
        exp["montant"] = f32(amount)
    if maybe("devise", rnd.choice(["USD", "EUR", "usd", " USD", None])):
        exp["devise"] = m["devise"]
    text, when = random_date(rnd)
    if maybe("date", text):
        exp["date"] = when
    if maybe("lieu", rnd.choice(PLACES + [None])):
        exp["lieu"] = m["lieu"]
    if maybe("moyen_paiement", rnd.choice(["especes", "erreur", "Erreur", " especes", None])):
        exp["moyen_paiement"] = m["moyen_paiement"]
    if rnd.random() < 0.9:
        qty = rnd.choice([rnd.randint(1, 10), 2.5, "3"])
        price = round(rnd.uniform(5, 200), 2)
        m["details"] = {"produit": f"Produit{rnd.randint(1, 100)}", "quantite": qty, "prix_unitaire": price}
        exp.update(produit=m["details"]["produit"], quantite=qty if type(qty) is int else None, prix_unitaire=f32(price))
    if rnd.random() < 0.92:
        m["utilisateur"] = {"id_utilisateur": "User7", "nom": "Utilisateur7",
                            "adresse": rnd.choice(["3 " + p for p in PLACES] + [None]), "email": "u7@example.com"}
        exp.update(utilisateur_id_utilisateur="User7", utilisateur_nom="Utilisateur7",
                   utilisateur_adresse=m["utilisateur"]["adresse"], utilisateur_email="u7@example.com")
    if rnd.random() < 0.1:
        m["canal"] = "web"
    text = json.dumps(m, ensure_ascii=rnd.random() < 0.5)
    keep = (exp["moyen_paiement"] is not None and exp["moyen_paiement"] != "erreur"
            and exp["lieu"] is not None and "none" not in exp["lieu"]
            and exp["utilisateur_adresse"] is not None and "none" not in exp["utilisateur_adresse"])
    if not keep:
        return text, None
    if exp["montant"] is not None:
        exp["montant"] = exp["montant"] * 0.92 if exp["devise"] == "USD" else exp["montant"]
    if exp["devise"] == "USD":
        exp["devise"] = "EUR"
    if exp["date"] is not None:
        exp["date"] = exp["date"] + dt.timedelta(hours=1)
    return text, tuple(exp[c] for c in CLEAN_COLUMNS)


@pytest.mark.parametrize("seed", [1, 2])
def test_clean_job_matches_the_rules(spark, seed):
    rnd = random.Random(seed)
    cases = [random_message(rnd) for _ in range(1500)]
    rows = [(None, None if t is None else t.encode("utf-8"), "capteur", 0, i, dt.datetime(2024, 1, 1), 0)
            for i, (t, _) in enumerate(cases)]
    got = sorted(map(tuple, clean_transactions(spark.createDataFrame(rows, ENVELOPE)).collect()), key=repr)
    want = sorted((e for _, e in cases if e is not None), key=repr)
    assert len(got) == len(want)
    assert got == want
