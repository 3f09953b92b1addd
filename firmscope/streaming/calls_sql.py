"""DuckDB SQL equivalents of the final results of the ``calls`` streaming jobs."""

from firmscope.plans.answers_sql import ROUTED_ATTEMPTS
from firmscope.plans.sites_sql import CLASSIFIED_FETCHES

QUOTA_WINDOWS = f"""
SELECT key_name, to_timestamp(300 * (epoch_us(started) // 300_000_000 - back)) AS window_start,
    count(*) AS n_tries, count(*) FILTER (route = 'quota') AS n_quota,
    count(*) FILTER (route = 'disabled') AS n_disabled, n_quota + n_disabled > n_tries / 2 AS alert
FROM ({ROUTED_ATTEMPTS}), (VALUES (0), (1)) AS slides(back) GROUP BY 1, 2"""

RESPONSE_ANSWER_PAIRS = f"""
SELECT fetch_id, reply_id, row_id, website_status, json_span,
    epoch_us(started) - epoch_us(fetched_at) AS wait_micros
FROM ({CLASSIFIED_FETCHES}) JOIN ({ROUTED_ATTEMPTS}) USING (row_id)
WHERE answered AND route = 'ok' AND wait_micros BETWEEN 0 AND 600_000_000"""
