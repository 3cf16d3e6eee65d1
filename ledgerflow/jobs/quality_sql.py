"""DuckDB SQL stating what the data-quality jobs return."""

from __future__ import annotations

from ledgerflow.jobs.cleaning_sql import CLEAN_TRANSACTIONS_SQL

DUPLICATE_TRANSACTIONS_SQL = """WITH c AS (
  SELECT * FROM landed_rows WHERE file_name IN (SELECT file_name FROM sink_log) AND id_transaction IS NOT NULL
)
SELECT id_transaction, count(*)::BIGINT AS copies, count(DISTINCT file_name)::BIGINT AS files,
  count(DISTINCT struct_pack(type_transaction, montant, devise, date, lieu, moyen_paiement, produit, quantite,
    prix_unitaire, utilisateur_id_utilisateur, utilisateur_nom, utilisateur_adresse, utilisateur_email))::BIGINT
    AS versions
FROM c GROUP BY id_transaction HAVING count(*) > 1"""

LATE_MESSAGES_SQL = """WITH m AS (
  SELECT topic, "partition", "timestamp", try(decode(value)) AS t FROM topic_messages
),
d AS (
  SELECT topic, "partition", "timestamp",
    CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' AND json_type(t, '$.date') = 'VARCHAR'
         THEN json_extract_string(t, '$.date') END AS txt
  FROM m
),
i AS (
  SELECT topic, "partition", "timestamp",
    CASE WHEN NOT regexp_full_match(coalesce(txt, ''),
           '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
         THEN NULL
         WHEN regexp_matches(txt, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN TRY_CAST(txt AS TIMESTAMPTZ)
         ELSE timezone('Europe/Paris', TRY_CAST(txt AS TIMESTAMP)) END AS instant
  FROM d
),
l AS (SELECT topic, "partition", (epoch_us("timestamp") - epoch_us(instant)) / 1e6 AS lag FROM i)
SELECT topic, "partition", count(lag)::BIGINT AS dated_rows, count(*) FILTER (WHERE lag > 3600)::BIGINT AS late_rows,
  max(lag) AS max_lag_seconds, avg(lag) AS mean_lag_seconds
FROM l GROUP BY ALL"""

DAILY_TOTALS_SQL = """SELECT CAST(timezone('UTC', date) - INTERVAL 1 HOUR AS DATE) AS day, devise, type_transaction,
  count(*)::BIGINT AS transactions, count(montant)::BIGINT AS priced,
  round(sum(CAST(montant AS DECIMAL(20, 6))), 2)::DOUBLE AS total
FROM landed_rows
WHERE file_name IN (SELECT file_name FROM sink_log) AND date IS NOT NULL
GROUP BY ALL"""

LATEST_TRANSACTIONS_SQL = """WITH c AS (
  SELECT l.*, s.batch_id FROM landed_rows l JOIN sink_log s USING (file_name)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id_transaction ORDER BY batch_id DESC, file_name DESC,
    type_transaction DESC NULLS LAST, montant DESC NULLS LAST, devise DESC NULLS LAST, date DESC NULLS LAST,
    lieu DESC NULLS LAST, moyen_paiement DESC NULLS LAST, produit DESC NULLS LAST, quantite DESC NULLS LAST,
    prix_unitaire DESC NULLS LAST, utilisateur_id_utilisateur DESC NULLS LAST, utilisateur_nom DESC NULLS LAST,
    utilisateur_adresse DESC NULLS LAST, utilisateur_email DESC NULLS LAST) AS rn
  FROM c WHERE id_transaction IS NOT NULL
)
SELECT file_name, id_transaction, type_transaction, montant, devise, timezone('UTC', date) AS date, lieu,
  moyen_paiement, produit, quantite, prix_unitaire, utilisateur_id_utilisateur, utilisateur_nom, utilisateur_adresse,
  utilisateur_email
FROM ranked WHERE rn = 1
UNION ALL
SELECT file_name, id_transaction, type_transaction, montant, devise, timezone('UTC', date) AS date, lieu,
  moyen_paiement, produit, quantite, prix_unitaire, utilisateur_id_utilisateur, utilisateur_nom, utilisateur_adresse,
  utilisateur_email
FROM c WHERE id_transaction IS NULL"""

SUSPICIOUS_AMOUNTS_SQL = f"""WITH c AS ({CLEAN_TRANSACTIONS_SQL}),
usual AS (SELECT devise, median(montant) AS usual_montant FROM c WHERE montant IS NOT NULL GROUP BY devise)
SELECT id_transaction, utilisateur_id_utilisateur, date, c.devise, montant, usual_montant
FROM c JOIN usual u ON c.devise IS NOT DISTINCT FROM u.devise WHERE montant > 10 * usual_montant"""
