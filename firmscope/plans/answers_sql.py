"""DuckDB reference queries for the ``answers`` module."""

from firmscope.plans.common_sql import (
    drop_www,
    expand_template,
    normalize_domain,
    is_pending,
    strip,
)
from firmscope.plans.lists_sql import CLEANED_LIST, TODO_ROWS
from firmscope.plans.sites_sql import RESOLVED_FETCHES
from firmscope.record import ANSWER_COLUMNS

ROUTED_ATTEMPTS = rf"""
WITH stripped AS (
    SELECT DISTINCT ON (reply_id) *, {strip("coalesce(reply, '')")} AS text FROM reply_log
), unfenced AS (
    SELECT *, if(text LIKE '```%', string_split(text, '```')[2], text) AS kept FROM stripped
), spanned AS (
    SELECT *, coalesce(error_text, if(text = '', 'Empty response', kept)) AS message,
        if(error_text IS NULL, nullif(regexp_extract(kept, '(?s)\{{.*\}}'), ''), NULL) AS json_span
    FROM unfenced
)
SELECT * EXCLUDE (text, kept, message),
    CASE WHEN json_span IS NOT NULL THEN 'ok'
         WHEN contains(message, '429') OR contains(lower(message), 'quota') THEN 'quota'
         WHEN contains(message, '403') OR contains(message, 'SERVICE_DISABLED') THEN 'disabled'
         WHEN contains(message, 'Empty response') THEN 'empty' ELSE 'fatal' END AS route
FROM spanned"""

ATTEMPT_ROUTES = (
    f"SELECT reply_id, row_id, attempt, route, json_span FROM ({ROUTED_ATTEMPTS})"
)

USED_ATTEMPTS = f"""
SELECT * FROM (
    SELECT * FROM ({ROUTED_ATTEMPTS}) WHERE attempt BETWEEN 1 AND 3
    QUALIFY reply_id = min(reply_id) OVER (PARTITION BY row_id, attempt))
QUALIFY attempt <= coalesce(
    min(attempt) FILTER (route IN ('ok', 'fatal')) OVER (PARTITION BY row_id), 3)"""

CALL_OUTCOMES = f"""
SELECT row_id,
    coalesce(min(route) FILTER (route IN ('ok', 'fatal')),
             if(count(*) = 3, 'exhausted', 'waiting')) AS outcome,
    count(*)::INTEGER AS tries_used,
    (count(*) FILTER (route IN ('quota', 'disabled')))::INTEGER AS rotations,
    sum(CASE route WHEN 'quota' THEN 60 WHEN 'empty' THEN 20 ELSE 0 END)::INTEGER AS backoff_seconds,
    min(json_span) AS json_span
FROM ({USED_ATTEMPTS}) GROUP BY row_id"""

# DuckDB's json_valid accepts trailing commas, NaN and Infinity, so reject them explicitly.
_IS_STRICT_JSON = r"""
coalesce(json_valid(json_span) AND NOT regexp_matches(
    regexp_replace(json_span, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'), false)"""

# One row per JSON key, keeping the last duplicate. Expects a relation "spans" with "id" and "json_span".
_JSON_MEMBERS = f"""
SELECT spans.id, m.key, m.value ->> '$' AS text,
    CASE m.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
FROM spans, json_each(if({_IS_STRICT_JSON}, json_span, '{{}}')) m
QUALIFY m.id = max(m.id) OVER (PARTITION BY spans.id, m.key)"""


def _text_field(name: str, default: str) -> str:
    return f"if(failure IS NULL AND '{name}' IN texts, texts['{name}'], '{default}') AS {name}"


_PARSED_CALLS = f"""
WITH spans AS (SELECT *, row_id AS id FROM ({CALL_OUTCOMES})), objects AS (
    SELECT id, map(list(key), list(text)) AS texts,
        min(CASE
            WHEN json_type = 'boolean' THEN if(text = 'true', 1, 0)
            WHEN regexp_full_match({strip("text")}, '[+-]?[0-9]+(_[0-9]+)*')
                THEN try_cast(replace({strip("text")}, '_', '') AS BIGINT)
            WHEN json_type = 'number' THEN try_cast(trunc(try_cast(text AS DOUBLE)) AS BIGINT)
            END) FILTER (key = 'confidence') AS score
    FROM ({_JSON_MEMBERS}) GROUP BY id
), judged AS (
    SELECT *, CASE WHEN outcome <> 'ok' THEN outcome WHEN NOT {_IS_STRICT_JSON} THEN 'invalid_json'
        WHEN 'confidence' IN texts AND score IS NULL THEN 'bad_confidence' END AS failure
    FROM spans LEFT JOIN objects USING (id)
)
SELECT row_id, outcome, tries_used, backoff_seconds, failure,
    {_text_field("category", "Unknown")},
    {_text_field("company_size", "Unknown")},
    {_text_field("email_provider", "Unknown")},
    coalesce(score, 0) AS confidence,
    {_text_field("other_industry_category", "N/A")},
    {_text_field("website", "Unknown")}
FROM judged"""

MODEL_RECORDS = f"""
SELECT row_id, failure IS NOT NULL AS failed, {expand_template("@", ANSWER_COLUMNS)}
FROM ({_PARSED_CALLS}) WHERE outcome <> 'waiting'"""

FAILURE_CAUSES = f"""
SELECT *, n_calls / sum(n_calls) OVER (PARTITION BY website_status) AS status_share FROM (
    SELECT coalesce(failure, if({is_pending("category")}, 'no_category', 'none')) AS cause,
        coalesce(website_status, 'unchecked') AS website_status, count(*) AS n_calls,
        sum(tries_used)::BIGINT AS n_tries, sum(backoff_seconds)::BIGINT AS backoff_seconds
    FROM ({_PARSED_CALLS}) LEFT JOIN ({RESOLVED_FETCHES}) USING (row_id) GROUP BY 1, 2)"""

KEY_DRIFT = f"""
WITH spans AS (
    SELECT reply_id AS id, run_name, json_span, count(*) OVER (PARTITION BY run_name) AS in_run
    FROM ({ROUTED_ATTEMPTS}) WHERE {_IS_STRICT_JSON}
), wanted AS (
    SELECT id, unnest(['domain', {expand_template("'@'", ANSWER_COLUMNS)}]) AS key, true AS is_wanted FROM spans
)
SELECT run_name, key AS json_key, coalesce(json_type, 'absent') AS json_type,
    is_wanted IS NOT NULL AS expected, count(*) AS n_replies, count(*) / min(in_run) AS run_share
FROM ({_JSON_MEMBERS}) FULL JOIN wanted USING (id, key) JOIN spans USING (id) GROUP BY 1, 2, 3, 4"""

ECHO_MISMATCHES = f"""
WITH spans AS (SELECT *, row_id AS id FROM ({USED_ATTEMPTS}) WHERE {_IS_STRICT_JSON}), echoes AS (
    SELECT row_id, domain, json_type, if(json_type = 'string', text, NULL) AS echoed
    FROM spans LEFT JOIN (SELECT * FROM ({_JSON_MEMBERS}) WHERE key = 'domain') USING (id)
)
SELECT row_id, domain, echoed,
    CASE WHEN json_type IS NULL THEN 'absent' WHEN echoed IS NULL THEN 'not_text'
         WHEN {drop_www(normalize_domain("echoed"))} = {drop_www(normalize_domain("domain"))} THEN 'spelling'
         ELSE 'different' END AS kind
FROM echoes WHERE echoed IS DISTINCT FROM domain"""

RESOLVED_RECORDS = f"""
WITH reruns AS (
    WITH reply_log AS (
        SELECT * REPLACE ([row_id, pass_no] AS row_id), rerun_id AS reply_id
        FROM rerun_log WHERE pass_no >= 2)
    SELECT * FROM ({MODEL_RECORDS})
), passes AS (
    SELECT *, 1 AS pass_no FROM ({MODEL_RECORDS}) SEMI JOIN ({RESOLVED_FETCHES}) USING (row_id)
    UNION ALL
    SELECT * REPLACE (row_id[1] AS row_id), row_id[2] FROM reruns
), applied AS (
    SELECT * FROM passes
    QUALIFY count(*) FILTER (NOT {is_pending("category")}) OVER (
        PARTITION BY row_id ORDER BY pass_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
)
SELECT row_id, {expand_template("@", ANSWER_COLUMNS)},
    count(pass_no) OVER (PARTITION BY row_id)::INTEGER AS n_passes, pass_no::INTEGER AS last_pass,
    NOT {is_pending("category")} AS settled
FROM (({CLEANED_LIST}) UNION ALL BY NAME (FROM applied)) SEMI JOIN ({TODO_ROWS}) USING (row_id)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY pass_no DESC NULLS LAST) = 1"""
