"""DuckDB SQL stating what the landing-directory jobs return."""

from __future__ import annotations

# Stored times are instants; they are returned as UTC wall-clock timestamps.
LANDED_COLUMNS = """file_name, id_transaction, type_transaction, montant, devise, timezone('UTC', date) AS date, lieu,
  moyen_paiement, produit, quantite, prix_unitaire, utilisateur_id_utilisateur, utilisateur_nom,
  utilisateur_adresse, utilisateur_email"""

_COMMITTED = "SELECT * FROM landed_rows WHERE file_name IN (SELECT file_name FROM sink_log)"

PARQUET_SCAN_SQL = f"SELECT {LANDED_COLUMNS} FROM ({_COMMITTED})"

PARQUET_FILE_SCAN_SQL = f"SELECT {LANDED_COLUMNS} FROM landed_rows"

PREVIEW_BY_ID_SQL = f"""SELECT * EXCLUDE (file_name) FROM (SELECT {LANDED_COLUMNS} FROM ({_COMMITTED}))
ORDER BY id_transaction ASC NULLS LAST LIMIT 100"""

VIEW_ALL_LANDED_FILES_SQL = f"""SELECT {LANDED_COLUMNS} FROM landed_rows
UNION ALL
SELECT file_name, id_transaction, type_transaction, montant::DOUBLE, devise, timezone('UTC', date), lieu,
  moyen_paiement, produit, quantite, prix_unitaire, utilisateur_id_utilisateur, utilisateur_nom,
  utilisateur_adresse, NULL::VARCHAR FROM landed_rows_legacy"""

LANDING_CONSISTENCY_REPORT_SQL = """WITH
counts AS (SELECT file_name, count(*) AS n FROM landed_rows GROUP BY file_name),
logged AS (SELECT DISTINCT file_name FROM sink_log)
SELECT coalesce(c.file_name, l.file_name) AS file_name, coalesce(c.n, 0)::BIGINT AS row_count,
  l.file_name IS NOT NULL AS committed,
  CASE WHEN c.n IS NOT NULL AND l.file_name IS NOT NULL THEN 'committed'
       WHEN c.n IS NOT NULL THEN 'uncommitted' ELSE 'missing' END AS status
FROM counts c FULL JOIN logged l ON c.file_name = l.file_name"""

ARCHIVE_VERIFICATION_SQL = f"""WITH src AS (SELECT file_name AS name, count(*) AS n FROM ({_COMMITTED}) GROUP BY 1),
dst AS (SELECT object_name AS name, row_count FROM bucket_objects)
SELECT coalesce(s.name, d.name) AS name, s.n::BIGINT AS source_rows, d.row_count::BIGINT AS dest_rows,
  CASE WHEN s.n IS NULL THEN 'orphan' WHEN d.row_count IS NULL THEN 'missing'
       WHEN d.row_count < s.n THEN 'short' WHEN d.row_count > s.n THEN 'over' ELSE 'matched' END AS status
FROM src s FULL JOIN dst d ON s.name = d.name"""

MIRROR_FILE_LIST_SQL = """WITH paths AS (
  SELECT event_time, CASE event_type WHEN 'created' THEN src_path WHEN 'moved' THEN dest_path END AS p
  FROM dir_events WHERE NOT is_directory
),
names AS (
  SELECT event_time, substr(p, length('/data/landing/') + 1) AS file_name FROM paths
  WHERE starts_with(p, '/data/landing/')
)
SELECT file_name, timezone('UTC', min(event_time)) AS first_seen, count(*)::BIGINT AS events FROM names
WHERE length(file_name) > 0 AND NOT contains(file_name, '/') AND NOT starts_with(file_name, '.')
  AND ends_with(file_name, '.parquet')
GROUP BY file_name"""

MIRROR_LAG_SQL = f"""WITH files AS ({MIRROR_FILE_LIST_SQL}),
counts AS (
  SELECT file_name, count(*)::BIGINT AS source_rows
  FROM (SELECT file_name FROM landed_rows UNION ALL SELECT file_name FROM landed_rows_legacy) GROUP BY file_name
),
whole AS (
  SELECT c.file_name, timezone('UTC', min(u.event_time)) AS matched_at
  FROM counts c JOIN mirror_uploads u ON u.object_name = c.file_name AND u.row_count = c.source_rows GROUP BY c.file_name
)
SELECT f.file_name, f.first_seen AS created_at, c.source_rows, w.matched_at,
  (epoch_us(w.matched_at) - epoch_us(f.first_seen)) / 1e6 AS lag_seconds
FROM files f JOIN counts c USING (file_name) LEFT JOIN whole w USING (file_name)"""
