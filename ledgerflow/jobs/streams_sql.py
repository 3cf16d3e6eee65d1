"""DuckDB SQL stating what the streaming jobs leave in their outputs."""

from __future__ import annotations

from ledgerflow.jobs.cleaning_sql import CLEAN_TRANSACTIONS_SQL, PARSED_MESSAGES
from ledgerflow.jobs.landing_sql import LANDED_COLUMNS, MIRROR_FILE_LIST_SQL

INGEST_TOPIC_TO_TABLE_SQL = CLEAN_TRANSACTIONS_SQL

TOPIC_SOURCE_SQL = """SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
  "timestampType" FROM topic_messages"""

PARQUET_STREAM_SINK_SQL = f"SELECT {LANDED_COLUMNS} FROM landed_rows"

MIRROR_TABLE_SQL = f"""WITH names AS ({MIRROR_FILE_LIST_SQL}),
landed AS (
  SELECT {LANDED_COLUMNS} FROM landed_rows
  UNION ALL
  SELECT file_name, id_transaction, type_transaction, montant::DOUBLE, devise, timezone('UTC', date), lieu,
    moyen_paiement, produit, quantite, prix_unitaire, utilisateur_id_utilisateur, utilisateur_nom,
    utilisateur_adresse, NULL::VARCHAR FROM landed_rows_legacy
)
SELECT l.file_name AS source_file, l.* EXCLUDE (file_name) FROM landed l JOIN names n USING (file_name)"""

HOURLY_PAYMENT_FAILURES_SQL = f"""WITH {PARSED_MESSAGES},
times AS (
  SELECT topic, "partition", "offset", date_trunc('hour', timezone('UTC', max("timestamp"))) AS hour
  FROM topic_messages GROUP BY ALL
),
paid AS (SELECT DISTINCT topic, "partition", "offset", moyen_paiement FROM parsed WHERE moyen_paiement IS NOT NULL)
SELECT hour, count(*)::BIGINT AS payments, count(*) FILTER (WHERE moyen_paiement = 'erreur')::BIGINT AS failed,
  count(*) FILTER (WHERE moyen_paiement = 'erreur') / count(*) AS failed_share
FROM paid JOIN times USING (topic, "partition", "offset") GROUP BY hour"""
