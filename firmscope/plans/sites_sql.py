"""DuckDB SQL equivalents of the jobs in ``sites``."""

from firmscope.plans.common_sql import IS_PAGE, host, page_text
from firmscope.plans.lists_sql import PREFIXES, TODO_ROWS

CLASSIFIED_FETCHES = f"""
SELECT DISTINCT ON (fetch_id) *, status_code IS NOT NULL AS answered,
    if({IS_PAGE}, 'reachable', 'unreachable') AS website_status,
    CASE WHEN status_code IS NOT NULL THEN status_code::VARCHAR
         WHEN error_class IN ('Timeout', 'ConnectTimeout', 'ReadTimeout') THEN 'Timeout'
         WHEN error_class = 'SSLError' THEN 'SSL Error'
         WHEN error_class IN ('ConnectionError', 'ProxyError') THEN 'Connection Error'
         ELSE error_text END AS website_reason
FROM fetch_log"""

VALID_FETCHES = f"""
SELECT * FROM ({CLASSIFIED_FETCHES}) WHERE attempt BETWEEN 1 AND 4
QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY row_id, attempt)"""

RESOLVED_FETCHES = f"""
SELECT *, count(*) OVER (PARTITION BY row_id) AS n_attempts FROM ({VALID_FETCHES})
QUALIFY row_number() OVER (
    PARTITION BY row_id ORDER BY answered DESC, if(answered, attempt, -attempt)) = 1"""

ATTEMPT_OUTCOMES = f"""
SELECT fetch_id, row_id, attempt, answered, website_status, website_reason
FROM ({CLASSIFIED_FETCHES})"""

PAGE_TEXTS = f"""
SELECT *, length(page_text)::INTEGER AS n_chars FROM (
    SELECT DISTINCT fetch_id, {page_text("body")} AS page_text
    FROM fetch_log WHERE body IS NOT NULL)"""

WEBSITE_CHECKS = f"""
SELECT row_id, fetch_id, domain, attempt, website_status, website_reason,
    left({page_text(f"if({IS_PAGE}, coalesce(body, ''), '')")}, 4000) AS site_text
FROM ({RESOLVED_FETCHES})"""

DOMAIN_TEXTS = f"""
SELECT domain, arg_max(site_text, row_id) AS site_text
FROM ({WEBSITE_CHECKS}) WHERE website_status = 'reachable' GROUP BY ALL"""

CRAWL_SNIPPETS = f"""
SELECT page_id, {host("url")} AS domain, left(text, 4000) AS snippet,
    length(text)::INTEGER AS n_chars, n_chars > 4000 AS cut_at_4000, n_chars > 3000 AS cut_at_3000
FROM (SELECT *, {page_text("coalesce(html, '')")} AS text FROM pages)"""

PROMPTS = f"""
SELECT *, length(prompt)::INTEGER AS n_chars FROM (
    SELECT row_id, profile_name, coalesce(array_to_string(list_transform(
        regexp_extract_all(prompt_template, '[{{](?:domain|status|text)[}}]|[{{]|[^{{]+'),
        lambda piece: CASE piece WHEN '{{domain}}' THEN todo.domain
            WHEN '{{status}}' THEN website_status
            WHEN '{{text}}' THEN left(site_text, greatest(snippet_len, 0))
            ELSE piece END), ''), '') AS prompt
    FROM ({TODO_ROWS}) todo JOIN ({WEBSITE_CHECKS}) USING (row_id), prompt_profiles)"""

ADDRESS_YIELDS = f"""
WITH needed AS (
    SELECT * FROM ({VALID_FETCHES})
    QUALIFY attempt <= coalesce(min(attempt) FILTER (answered) OVER (PARTITION BY row_id), 4)
)
SELECT attempt, count(row_id) AS n_tried, count(status_code) AS n_answered,
    count(*) FILTER ({IS_PAGE}) AS n_reachable,
    sum(n_reachable) OVER (ORDER BY attempt)
        / (SELECT nullif(count(DISTINCT row_id), 0) FROM needed) AS reachable_so_far
FROM {PREFIXES} LEFT JOIN needed USING (attempt) GROUP BY attempt"""

UNREACHABLE_REASONS = f"""
WITH checks AS (
    SELECT run_name, domain, website_status, count(*) OVER (PARTITION BY run_name) AS in_run,
        CASE WHEN status_code < 400 THEN 'not_html' WHEN status_code < 500 THEN 'client_error'
             WHEN answered THEN 'server_error'
             WHEN website_reason IN ('Timeout', 'SSL Error', 'Connection Error') THEN website_reason
             ELSE 'other' END AS reason_group
    FROM ({RESOLVED_FETCHES})
)
SELECT run_name, reason_group, count(*) AS n_rows, count(DISTINCT domain) AS n_domains,
    count(*) / min(in_run) AS run_share,
    sum(count(*)) OVER (PARTITION BY reason_group) / (SELECT count(*) FROM checks) AS overall_share
FROM checks WHERE website_status = 'unreachable' GROUP BY run_name, reason_group"""

STATUS_PERIODS = f"""
WITH flagged AS (
    SELECT *, website_status IS DISTINCT FROM lag(website_status) OVER (
        PARTITION BY domain ORDER BY fetched_at, row_id) AS begins
    FROM ({RESOLVED_FETCHES})
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (
        PARTITION BY domain ORDER BY fetched_at, row_id)::INTEGER AS period_no
    FROM flagged
)
SELECT domain, period_no, website_status, min(website_reason) FILTER (begins) AS first_reason,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY domain ORDER BY period_no) AS valid_to,
    count(*) AS n_checks
FROM numbered GROUP BY domain, period_no, website_status"""

PLACEHOLDER_GROUPS = f"""
SELECT *, min(domain) OVER alike AS first_domain, count(*) OVER alike AS n_domains
FROM (SELECT domain, replace(site_text, domain, '*') AS shared_text FROM ({DOMAIN_TEXTS}))
WINDOW alike AS (PARTITION BY shared_text) QUALIFY n_domains >= 3"""
