"""DuckDB SQL equivalents of the ``ingest`` jobs."""

from firmscope.plans.common_sql import utc
from firmscope.plans.lists_sql import PREFIXES

FETCH_LEDGER = f"""
SELECT fetch_id, row_id, {utc("fetched_at")}::DATE AS fetch_date,
    CASE WHEN attempt NOT BETWEEN 1 AND 4 THEN 'bad_attempt'
         WHEN fetch_id > min(fetch_id) OVER (PARTITION BY row_id, attempt) THEN 'superseded'
         WHEN url <> prefix || domain THEN 'wrong_url'
         WHEN status_code IS NULL AND error_class IS NULL THEN 'no_outcome'
         WHEN status_code IS NOT NULL AND error_class IS NOT NULL THEN 'two_outcomes'
         WHEN status_code NOT BETWEEN 100 AND 599 THEN 'bad_code' ELSE 'ok' END AS verdict,
    epoch_us(logged_at) - epoch_us(fetched_at) > 3_600_000_000 AS late, n_copies
FROM (SELECT *, count(*) AS n_copies FROM fetch_log GROUP BY ALL)
LEFT JOIN {PREFIXES} USING (attempt)"""

REPLY_LEDGER = f"""
SELECT reply_id, row_id, {utc("started")}::DATE AS call_date,
    CASE WHEN attempt NOT BETWEEN 1 AND 3 THEN 'bad_attempt'
         WHEN reply_id > min(reply_id) OVER (PARTITION BY row_id, attempt) THEN 'superseded'
         WHEN reply IS NOT NULL AND error_text IS NOT NULL THEN 'two_outcomes'
         WHEN ended IS NULL THEN 'no_end' WHEN ended < started THEN 'ends_before_start'
         WHEN attempt > 1 AND NOT EXISTS (
             FROM reply_log other WHERE other.row_id = e.row_id AND other.attempt = e.attempt - 1)
         THEN 'after_gap' ELSE 'ok' END AS verdict,
    epoch_us(logged_at) - epoch_us(started) > 3_600_000_000 AS late, n_copies
FROM (SELECT *, count(*) AS n_copies FROM reply_log GROUP BY ALL) e"""
