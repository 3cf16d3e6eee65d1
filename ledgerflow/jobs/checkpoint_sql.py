"""DuckDB SQL stating what the checkpoint jobs return."""

from __future__ import annotations

from ledgerflow.jobs.cleaning_sql import CLEAN_TRANSACTIONS_SQL, FLAT, KEPT_PAYMENT, PARSED_MESSAGES, _kept_place

_DONE = """EXISTS (SELECT 1 FROM offset_log l
  WHERE l.committed AND l.topic = m.topic AND l."partition" = m."partition"
    AND m."offset" >= l.start_offset AND m."offset" < l.end_offset)"""

BATCH_INGEST_COUNTS_SQL = f"""WITH {PARSED_MESSAGES},
flags AS (
  SELECT topic, "partition", "offset", {KEPT_PAYMENT} AND {_kept_place('none')} AS kept
  FROM parsed
),
batches AS (SELECT DISTINCT batch_id FROM offset_log WHERE committed),
hits AS (
  SELECT l.batch_id, count(*) AS input_rows, count(*) FILTER (WHERE f.kept) AS kept_rows
  FROM flags f JOIN offset_log l
    ON l.committed AND l.topic = f.topic AND l."partition" = f."partition"
   AND f."offset" >= l.start_offset AND f."offset" < l.end_offset
  GROUP BY l.batch_id
)
SELECT b.batch_id, coalesce(h.input_rows, 0)::BIGINT AS input_rows, coalesce(h.kept_rows, 0)::BIGINT AS kept_rows
FROM batches b LEFT JOIN hits h USING (batch_id)"""

RESTART_POSITIONS_SQL = f"""WITH pairs AS (
  SELECT topic, "partition" FROM offset_log UNION SELECT topic, "partition" FROM topic_messages
),
resume AS (SELECT topic, "partition", max(end_offset) AS resume_offset FROM offset_log WHERE committed GROUP BY ALL),
pending AS (
  SELECT topic, "partition", count(*) AS pending_rows FROM topic_messages m WHERE NOT {_DONE} GROUP BY ALL
)
SELECT p.topic, p."partition", r.resume_offset::BIGINT AS resume_offset,
       coalesce(q.pending_rows, 0)::BIGINT AS pending_rows
FROM pairs p LEFT JOIN resume r USING (topic, "partition") LEFT JOIN pending q USING (topic, "partition")"""

RESUME_INGEST_AFTER_STOP_SQL = CLEAN_TRANSACTIONS_SQL.replace(
    "FROM topic_messages", f"FROM topic_messages m WHERE NOT {_DONE}", 1
)

RECOVER_LOST_INGEST_SQL = f"""WITH cleaned AS ({CLEAN_TRANSACTIONS_SQL}),
committed AS (SELECT {FLAT} FROM landed_rows WHERE file_name IN (SELECT file_name FROM sink_log))
SELECT DISTINCT {FLAT} FROM cleaned
WHERE id_transaction IS NOT NULL AND id_transaction NOT IN (
  SELECT id_transaction FROM committed WHERE id_transaction IS NOT NULL)
UNION ALL
(SELECT {FLAT} FROM cleaned WHERE id_transaction IS NULL EXCEPT SELECT {FLAT} FROM committed)"""
