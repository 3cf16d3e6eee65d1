"""DuckDB SQL stating what the publishing jobs report."""

from __future__ import annotations

from ledgerflow.jobs.landing_sql import PARQUET_SCAN_SQL

_PLAN = """WITH counts AS (
  SELECT file_name, count(*) AS source_rows FROM landed_rows
  WHERE file_name IN (SELECT file_name FROM sink_log) GROUP BY file_name
)
SELECT c.file_name, c.source_rows, b.row_count AS rows_before
FROM counts c LEFT JOIN bucket_objects b ON b.object_name = c.file_name"""

PUBLISH_TABLE_SQL = f"""SELECT file_name,
  (CASE WHEN rows_before IS NULL THEN source_rows ELSE 0 END)::BIGINT AS rows_copied,
  rows_before IS NOT NULL AS already_present
FROM ({_PLAN})"""

ARCHIVE_TABLE_SQL = f"""SELECT file_name, source_rows::BIGINT AS source_rows,
  coalesce(rows_before, 0)::BIGINT AS rows_before, rows_before IS DISTINCT FROM source_rows AS copied,
  source_rows::BIGINT AS dest_rows, true AS matched
FROM ({_PLAN})"""

COMPACT_LANDED_TABLE_SQL = f"""WITH t AS (
  SELECT * EXCLUDE (file_name) FROM ({PARQUET_SCAN_SQL})
  UNION ALL
  SELECT id_transaction, type_transaction, montant::DOUBLE, devise, timezone('UTC', date), lieu, moyen_paiement, produit,
    quantite, prix_unitaire, utilisateur_id_utilisateur, utilisateur_nom, utilisateur_adresse, NULL::VARCHAR
  FROM landed_rows_legacy
)
SELECT *, date_trunc('month', date)::DATE AS month FROM t"""
