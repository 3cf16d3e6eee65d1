"""DuckDB SQL stating what the jobs on sales, refunds and failed payments return."""

from __future__ import annotations

from ledgerflow.jobs.cleaning_sql import PARSED_MESSAGES

_TRANSACTIONS = """SELECT DISTINCT * EXCLUDE (file_name) FROM landed_rows
  WHERE file_name IN (SELECT file_name FROM sink_log) AND type_transaction IN ('achat', 'remboursement')"""

SALES_REPORT_SQL = f"""WITH t AS (
  SELECT date_trunc('month', timezone('UTC', date))::DATE AS month, devise, produit, type_transaction AS kind,
    montant::DECIMAL(28, 10) AS amount, utilisateur_id_utilisateur AS buyer,
    CASE WHEN contains(lieu, ', ') THEN nfc_normalize(string_split(lieu, ', ')[-1]) END AS town
  FROM ({_TRANSACTIONS})
)
SELECT month, devise, grouping(town) = 0 AS by_town, grouping(produit) = 0 AS by_product, town, produit,
  count(*) FILTER (WHERE kind = 'achat') AS purchases, coalesce(sum(amount) FILTER (WHERE kind = 'achat'), 0)::DOUBLE AS purchase_total,
  count(*) FILTER (WHERE kind = 'remboursement') AS refunds,
  coalesce(sum(amount) FILTER (WHERE kind = 'remboursement'), 0)::DOUBLE AS refund_total,
  count(DISTINCT buyer) FILTER (WHERE kind = 'achat') AS buyers
FROM t GROUP BY GROUPING SETS ((month, devise), (month, devise, town), (month, devise, produit), (month, devise, town, produit))"""

EXCESS_REFUNDS_SQL = f"""WITH t AS (
  SELECT * FROM ({_TRANSACTIONS}) WHERE utilisateur_id_utilisateur IS NOT NULL AND date IS NOT NULL AND montant IS NOT NULL
),
totals AS (
  SELECT *, coalesce(sum(montant::DECIMAL(28, 10)) FILTER (WHERE type_transaction = 'achat') OVER w, 0)::DOUBLE AS paid,
    sum(montant::DECIMAL(28, 10)) FILTER (WHERE type_transaction = 'remboursement') OVER w::DOUBLE AS refunded
  FROM t WINDOW w AS (PARTITION BY utilisateur_id_utilisateur, devise ORDER BY date RANGE UNBOUNDED PRECEDING)
)
SELECT id_transaction, utilisateur_id_utilisateur, devise, timezone('UTC', date) AS date, montant, paid, refunded
FROM totals WHERE type_transaction = 'remboursement' AND refunded > paid + 0.01"""

FAILED_PAYMENT_RECOVERY_SQL = f"""WITH {PARSED_MESSAGES},
times AS (SELECT topic, "partition", "offset", timezone('UTC', max("timestamp")) AS sent_at FROM topic_messages GROUP BY ALL),
paid AS (
  SELECT DISTINCT topic, "partition", "offset", sent_at, utilisateur_id_utilisateur, type_transaction, moyen_paiement,
    CASE WHEN devise = 'USD' THEN montant::DOUBLE * 0.92 ELSE montant::DOUBLE END AS montant,
    CASE WHEN devise = 'USD' THEN 'EUR' ELSE devise END AS devise
  FROM parsed JOIN times USING (topic, "partition", "offset") WHERE moyen_paiement IS NOT NULL
)
SELECT f.topic, f."partition", f."offset", f.sent_at AS failed_at, f.utilisateur_id_utilisateur, f.type_transaction,
  any_value(f.montant) AS montant, any_value(f.devise) AS devise, min(s.sent_at) AS recovered_at
FROM paid f LEFT JOIN paid s ON s.moyen_paiement <> 'erreur' AND s.utilisateur_id_utilisateur = f.utilisateur_id_utilisateur
  AND s.type_transaction = f.type_transaction AND s.sent_at > f.sent_at AND s.sent_at <= f.sent_at + INTERVAL 24 HOUR
WHERE f.moyen_paiement = 'erreur' GROUP BY ALL"""
