"""DuckDB reference queries for the ``enrichment`` module."""

from firmscope.plans.answers_sql import CALL_OUTCOMES, MODEL_RECORDS
from firmscope.plans.common_sql import expand_template, is_pending, null_if_missing
from firmscope.plans.lists_sql import CLEANED_LIST, TODO_ROWS
from firmscope.plans.sites_sql import RESOLVED_FETCHES, PROMPTS, WEBSITE_CHECKS
from firmscope.record import RESULT_COLUMNS, TEXT_RESULT_COLUMNS

LOOKUPS = f"""
SELECT answers.*, website_status, website_reason
FROM ({MODEL_RECORDS}) answers JOIN ({RESOLVED_FETCHES}) USING (row_id)"""

# These expressions expect a list aliased "l" joined to records aliased "r".
MERGED_RESULTS = expand_template("if(r.row_id IS NULL, l.@, r.@) AS @", RESULT_COLUMNS)
NEEDS_LOOKUP = f"{is_pending('l.category')} AND l.domain IS NOT NULL"

ENRICHED_LIST = f"""
SELECT l.row_id, l.domain, {MERGED_RESULTS}, r.row_id IS NOT NULL AS processed
FROM ({CLEANED_LIST}) l LEFT JOIN ({LOOKUPS}) r ON r.row_id = if({NEEDS_LOOKUP}, l.row_id, NULL)"""

AUDITED_LIST = f"""
SELECT enriched.*, if(processed, prompt, NULL) AS prompt, if(processed, json_span, NULL) AS json_span
FROM ({ENRICHED_LIST}) enriched
LEFT JOIN (SELECT * FROM ({PROMPTS}) WHERE profile_name = 'evidence') USING (row_id)
LEFT JOIN ({CALL_OUTCOMES}) USING (row_id)"""

FILLED_SIZES = f"""
WITH matched AS (
    SELECT row_id, failed, company_size AS model_size, lower(left(site_text, 3000)) AS words,
        CASE WHEN regexp_matches(words, 'freelancer|consultant|independent') THEN 'solo'
             WHEN regexp_matches(words, 'startup|small team|boutique|agency') THEN '1 to 5'
        END AS hint,
        coalesce(company_size IN ('Unknown', '', 'N/A', 'nan'), false) AS unsized
    FROM ({MODEL_RECORDS}) JOIN ({WEBSITE_CHECKS}) USING (row_id)
)
SELECT row_id, model_size,
    CASE WHEN failed THEN '1 to 5' WHEN unsized THEN coalesce(hint, '5 to 20')
         ELSE model_size END AS company_size,
    CASE WHEN failed THEN 'failure' WHEN NOT unsized THEN 'model'
         WHEN hint IS NULL THEN 'default' ELSE 'keyword' END AS size_source
FROM matched"""

ENRICHED_SIGNUPS = f"""
WITH l AS (
    SELECT row_id, {expand_template(null_if_missing("@") + " AS @", ["country", "domain"])}, 0 AS confidence,
        {expand_template("'' AS @", TEXT_RESULT_COLUMNS)}
    FROM signups
), r AS (
    SELECT lookups.* EXCLUDE (company_size), sizes.company_size
    FROM ({LOOKUPS}) lookups JOIN ({FILLED_SIZES}) sizes USING (row_id)
)
SELECT l.row_id, country, domain, {MERGED_RESULTS}, r.row_id IS NOT NULL AS processed
FROM l LEFT JOIN r ON r.row_id = if(domain IS NULL, NULL, l.row_id)"""

LIST_WITH_SHARED_RECORDS = f"""
WITH r AS (
    SELECT * FROM ({LOOKUPS}) JOIN ({TODO_ROWS}) USING (row_id)
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY failed, row_id) = 1
)
SELECT l.row_id, l.domain, {MERGED_RESULTS}, r.row_id AS source_row_id
FROM ({CLEANED_LIST}) l LEFT JOIN r ON r.domain = if({NEEDS_LOOKUP}, l.domain, NULL)"""
