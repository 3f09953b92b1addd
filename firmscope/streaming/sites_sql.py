"""DuckDB SQL equivalents of the final results of the ``sites`` streaming jobs."""

from firmscope.plans.common_sql import IS_PAGE
from firmscope.plans.sites_sql import RESOLVED_FETCHES

SITE_STATUS = f"""
SELECT row_id, fetch_id, attempt, website_status, website_reason, n_attempts::INTEGER AS n_attempts
FROM ({RESOLVED_FETCHES})"""

DOMAIN_STATUS = f"""
SELECT domain, min(fetched_at) AS first_tried_at, max(fetched_at) AS last_tried_at,
    last(status_code ORDER BY fetched_at, fetch_id) FILTER (answered) AS last_status_code,
    last(url ORDER BY fetched_at, fetch_id) FILTER (answered) AS last_url,
    max(fetched_at) FILTER ({IS_PAGE}) AS last_reachable_at
FROM (SELECT *, status_code IS NOT NULL AS answered FROM fetch_log) GROUP BY domain"""
