"""DuckDB SQL stating what the parsing and cleaning jobs return.

Each constant reads the tables as views named after them. The parse follows
the fixed schema field by field: a value that is not one JSON object gives
null fields; a number is read only from a JSON number, an integer only from
an integer, a time only from ISO-8601 text; any misfit is null alone.
"""

from __future__ import annotations


def _str(path: str) -> str:
    return (
        f"CASE json_type(t, '{path}') WHEN 'VARCHAR' THEN json_extract_string(t, '{path}') "
        f"WHEN 'NULL' THEN NULL ELSE json_extract(t, '{path}')::VARCHAR END"
    )


def _float(path: str) -> str:
    return (
        f"CASE WHEN json_type(t, '{path}') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') "
        f"THEN json_extract_string(t, '{path}')::FLOAT END"
    )


def _int(path: str) -> str:
    return (
        f"CASE WHEN json_type(t, '{path}') IN ('UBIGINT', 'BIGINT', 'HUGEINT') "
        f"THEN TRY_CAST(json_extract_string(t, '{path}') AS INTEGER) END"
    )


def _time(path: str) -> str:
    text = f"json_extract_string(t, '{path}')"
    return (
        f"CASE WHEN json_type(t, '{path}') <> 'VARCHAR' THEN NULL "
        f"WHEN regexp_matches({text}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') "
        f"THEN timezone('UTC', TRY_CAST({text} AS TIMESTAMPTZ)) "
        f"ELSE TRY_CAST({text} AS TIMESTAMP) END"
    )


def _leaf(struct: str, expr: str) -> str:
    return f"CASE WHEN json_type(t, '$.{struct}') = 'OBJECT' THEN {expr} END"


# Messages decoded; ``t`` is the text when it holds one JSON object, else null.
OBJECT_MESSAGES = """
msg AS (
  SELECT topic, "partition", "offset", value, try(decode(value)) AS raw FROM topic_messages
),
obj AS (
  SELECT topic, "partition", "offset", value, raw,
         CASE WHEN raw IS NOT NULL AND json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw END AS t
  FROM msg
)"""

# Messages parsed and flattened: envelope position, raw text, the 14 columns.
PARSED_MESSAGES = f"""{OBJECT_MESSAGES},
parsed AS (
  SELECT topic, "partition", "offset", value, raw, t, t IS NOT NULL AS is_object,
    {_str('$.id_transaction')} AS id_transaction,
    {_str('$.type_transaction')} AS type_transaction,
    {_float('$.montant')} AS montant,
    {_str('$.devise')} AS devise,
    {_time('$.date')} AS date,
    {_str('$.lieu')} AS lieu,
    {_str('$.moyen_paiement')} AS moyen_paiement,
    {_leaf('details', _str('$.details.produit'))} AS produit,
    {_leaf('details', _int('$.details.quantite'))} AS quantite,
    {_leaf('details', _float('$.details.prix_unitaire'))} AS prix_unitaire,
    {_leaf('utilisateur', _str('$.utilisateur.id_utilisateur'))} AS utilisateur_id_utilisateur,
    {_leaf('utilisateur', _str('$.utilisateur.nom'))} AS utilisateur_nom,
    {_leaf('utilisateur', _str('$.utilisateur.adresse'))} AS utilisateur_adresse,
    {_leaf('utilisateur', _str('$.utilisateur.email'))} AS utilisateur_email
  FROM obj
)"""

FLAT = """id_transaction, type_transaction, montant, devise, date, lieu, moyen_paiement, produit, quantite,
  prix_unitaire, utilisateur_id_utilisateur, utilisateur_nom, utilisateur_adresse, utilisateur_email"""

_CONVERTED = """id_transaction, type_transaction,
  CASE WHEN devise = 'USD' THEN montant::DOUBLE * 0.92::DOUBLE ELSE montant::DOUBLE END AS montant,
  CASE WHEN devise = 'USD' THEN 'EUR' ELSE devise END AS devise"""


def _kept_place(needle: str) -> str:
    return (
        f"coalesce(NOT contains(lieu, '{needle}'), false) "
        f"AND coalesce(NOT contains(utilisateur_adresse, '{needle}'), false)"
    )


KEPT_PAYMENT = "coalesce(moyen_paiement <> 'erreur', false)"

FLATTEN_TRANSACTIONS_SQL = f"WITH {PARSED_MESSAGES} SELECT {FLAT} FROM parsed"

CONVERT_CURRENCY_SQL = f"""WITH {PARSED_MESSAGES}
SELECT {_CONVERTED}, date, lieu, moyen_paiement, produit, quantite, prix_unitaire,
  utilisateur_id_utilisateur, utilisateur_nom, utilisateur_adresse, utilisateur_email
FROM parsed"""

CONVERT_CURRENCY_WITH_UNIT_PRICE_SQL = f"""WITH {PARSED_MESSAGES}
SELECT {_CONVERTED}, date, lieu, moyen_paiement, produit, quantite,
  CASE WHEN devise = 'USD' THEN prix_unitaire::DOUBLE * 0.92::DOUBLE ELSE prix_unitaire::DOUBLE END AS prix_unitaire,
  utilisateur_id_utilisateur, utilisateur_nom, utilisateur_adresse, utilisateur_email
FROM parsed"""

DROP_FAILED_PAYMENTS_SQL = f"WITH {PARSED_MESSAGES} SELECT {FLAT} FROM parsed WHERE {KEPT_PAYMENT}"

DROP_PLACEHOLDER_ADDRESSES_SQL = f"WITH {PARSED_MESSAGES} SELECT {FLAT} FROM parsed WHERE {_kept_place('none')}"

DROP_PLACEHOLDER_ADDRESSES_INTENDED_SQL = (
    f"WITH {PARSED_MESSAGES} SELECT {FLAT} FROM parsed WHERE {_kept_place('None')}"
)

CLEAN_TRANSACTIONS_SQL = f"""WITH {PARSED_MESSAGES}
SELECT {_CONVERTED}, date + INTERVAL 1 HOUR AS date, lieu, moyen_paiement, produit, quantite, prix_unitaire,
  utilisateur_id_utilisateur, utilisateur_nom, utilisateur_adresse, utilisateur_email
FROM parsed WHERE {KEPT_PAYMENT} AND {_kept_place('none')}"""

CLEAN_TRANSACTIONS_INTENDED_SQL = f"""WITH {PARSED_MESSAGES}
SELECT {_CONVERTED}, timezone('Europe/Paris', timezone('UTC', date)) AS date, lieu, moyen_paiement,
  produit, quantite, prix_unitaire,
  utilisateur_id_utilisateur, utilisateur_nom, utilisateur_adresse, utilisateur_email
FROM parsed WHERE {KEPT_PAYMENT} AND {_kept_place('None')}"""

SHIFT_TIMESTAMP_SQL = f"""WITH {PARSED_MESSAGES}
SELECT "partition", "offset", date, date + INTERVAL 1 HOUR AS shifted FROM parsed"""

SHIFT_TIMESTAMP_PARIS_SQL = f"""WITH {PARSED_MESSAGES}
SELECT "partition", "offset", date, timezone('Europe/Paris', timezone('UTC', date)) AS local_date FROM parsed"""

DECODE_VALUE_SQL = "SELECT try(decode(value)) AS transaction FROM topic_messages"

NORMALIZE_TIMESTAMP_SQL = f"""WITH {OBJECT_MESSAGES},
texts AS (
  SELECT "partition", "offset",
         CASE WHEN json_type(t, '$.date') = 'VARCHAR' THEN json_extract_string(t, '$.date') END AS date_text
  FROM obj
)
SELECT "partition", "offset", date_text,
  CASE WHEN NOT regexp_full_match(coalesce(date_text, ''),
         '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'
         || '(T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?)?')
       THEN NULL
       WHEN regexp_matches(date_text, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')
       THEN timezone('UTC', TRY_CAST(date_text AS TIMESTAMPTZ))
       ELSE TRY_CAST(date_text AS TIMESTAMP) END AS date
FROM texts"""

CLEAN_KEEP_COUNTS_SQL = f"""WITH {PARSED_MESSAGES}
SELECT count(*)::BIGINT AS input_rows,
  count(*) FILTER (WHERE {KEPT_PAYMENT})::BIGINT AS kept_payment,
  count(*) FILTER (WHERE {_kept_place('none')})::BIGINT AS kept_place,
  count(*) FILTER (WHERE {_kept_place('None')})::BIGINT AS kept_place_intended,
  count(*) FILTER (WHERE {KEPT_PAYMENT} AND {_kept_place('none')})::BIGINT AS kept,
  count(*) FILTER (WHERE devise = 'USD')::BIGINT AS converted
FROM parsed"""

REJECTED_MESSAGES_SQL = f"""WITH {PARSED_MESSAGES}
SELECT "partition", "offset", raw,
  CASE WHEN NOT is_object THEN 'unparsable' WHEN NOT {KEPT_PAYMENT} THEN 'payment' ELSE 'place' END AS reason
FROM parsed WHERE NOT ({KEPT_PAYMENT} AND {_kept_place('none')})"""

SCHEMA_DRIFT_KEYS_SQL = f"""WITH {OBJECT_MESSAGES}
SELECT "partition", "offset", extra_keys FROM (
  SELECT "partition", "offset",
    list_sort(list_distinct(list_filter(json_keys(t), lambda k: k NOT IN
      ('id_transaction', 'type_transaction', 'montant', 'devise', 'date', 'lieu', 'moyen_paiement',
       'details', 'utilisateur')))) AS extra_keys
  FROM obj WHERE t IS NOT NULL
) WHERE len(extra_keys) > 0"""

INSPECT_MESSAGES_SQL = """SELECT "partition", "offset",
  CASE WHEN raw IS NOT NULL AND json_valid(raw) THEN raw END AS json,
  coalesce(raw IS NOT NULL AND json_valid(raw), false) AS is_valid
FROM (SELECT "partition", "offset", try(decode(value)) AS raw FROM topic_messages)"""

EXPAND_STRUCT_SQL = f"""WITH {PARSED_MESSAGES}
SELECT id_transaction, type_transaction, montant, devise, date, lieu, moyen_paiement,
  CASE WHEN json_type(t, '$.details') = 'OBJECT'
       THEN struct_pack(produit := produit, quantite := quantite, prix_unitaire := prix_unitaire) END AS details,
  CASE WHEN json_type(t, '$.utilisateur') = 'OBJECT'
       THEN struct_pack(id_utilisateur := utilisateur_id_utilisateur, nom := utilisateur_nom,
                        adresse := utilisateur_adresse, email := utilisateur_email) END AS utilisateur
FROM parsed"""

_KNOWN_PATHS = ", ".join(f"'{p}'" for p in (
    "id_transaction", "type_transaction", "montant", "devise", "date", "lieu", "moyen_paiement",
    "details", "details.produit", "details.quantite", "details.prix_unitaire",
    "utilisateur", "utilisateur.id_utilisateur", "utilisateur.nom", "utilisateur.adresse", "utilisateur.email"))

# Paths are right for keys without dots, quotes and brackets.
MESSAGE_SCHEMA_PROFILE_SQL = f"""WITH numbered AS (
  SELECT row_number() OVER () AS n, timestamp AS sent, try(decode(value)) AS raw FROM topic_messages
),
valid AS (SELECT n, sent, CASE WHEN json_valid(raw) THEN raw END AS t FROM numbered WHERE raw IS NOT NULL AND json_valid(raw)),
found AS (
  SELECT DISTINCT n, sent,
    regexp_replace(regexp_replace(replace(fullkey, '"', ''), '^\\$\\.?', ''), '\\[[0-9]+\\]', '[]', 'g') AS path,
    CASE j.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'DOUBLE'
      THEN CASE WHEN j.atom::VARCHAR::DOUBLE = floor(j.atom::VARCHAR::DOUBLE) THEN 'integer' ELSE 'fraction' END
      ELSE 'integer' END AS kind
  FROM valid, json_tree(valid.t) j
)
SELECT path, kind, count(*)::BIGINT AS messages, min(sent) AS first_seen, max(sent) AS last_seen, path IN ({_KNOWN_PATHS}) AS known
FROM found GROUP BY path, kind"""
