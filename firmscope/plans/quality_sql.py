"""DuckDB SQL equivalents of the ``quality`` jobs."""

from firmscope.plans.common_sql import (
    IS_PAGE,
    expand_template,
    is_pending,
    null_if_missing,
    normalize_whitespace,
)
from firmscope.plans.enrichment_sql import ENRICHED_LIST, FILLED_SIZES
from firmscope.plans.industries_sql import UNIFIED_INDUSTRIES
from firmscope.plans.lists_sql import FINISHED_ROWS, LATEST_RECORDS
from firmscope.record import CHOICES, TEXT_RESULT_COLUMNS

_BAND = """
CASE WHEN confidence NOT BETWEEN 0 AND 100 THEN 'invalid' WHEN confidence < 40 THEN 'very_low'
     WHEN confidence < 70 THEN 'low' WHEN confidence < 90 THEN 'moderate'
     ELSE 'very_confident' END"""

_VIOLATED_RULES = """[
    if(category = 'Other' AND other_industry_category IS NULL, 'other_missing', NULL),
    if(category IS DISTINCT FROM 'Other' AND other_industry_category IS NOT NULL,
       'other_unexpected', NULL),
    if(website_status = 'unreachable' AND website <> 'unreachable', 'rated_though_down', NULL),
    if(website_status = 'reachable' AND website = 'unreachable', 'unrated_though_up', NULL)]"""

_NAME_IF_NOT_ALLOWED = (
    "if(@ IN (SELECT allowed_value FROM vocabulary WHERE field_name = '@'), NULL, '@')"
)


def latest_labels(field: str) -> str:
    """Return SQL selecting each reviewed domain's latest non-null label for ``field``."""
    return f"""
    SELECT domain, last({field} ORDER BY reviewed_at, review_id) AS label
    FROM domain_reviews WHERE {field} IS NOT NULL GROUP BY domain"""


VOCABULARY_VIOLATIONS = f"""
WITH finished AS ({FINISHED_ROWS}), cells AS (
    FROM finished UNPIVOT INCLUDE NULLS (bad_value FOR field_name IN ({expand_template("@", CHOICES)}))
)
SELECT field_name, bad_value, count(*) AS n_rows, min(row_id) AS first_row_id,
    count(*) / (SELECT count(*) FROM finished) AS row_share
FROM cells ANTI JOIN vocabulary v ON v.field_name = cells.field_name AND allowed_value = bad_value
GROUP BY field_name, bad_value"""

CONTRADICTIONS = f"""
SELECT * FROM (SELECT row_id, unnest({_VIOLATED_RULES}) AS rule_name, domain FROM ({FINISHED_ROWS}))
WHERE rule_name IS NOT NULL"""

CONFIDENCE_BANDS = f"""
SELECT website, band, count(*) AS n_rows, avg(confidence) AS mean_confidence,
    count(*) / sum(count(*)) OVER (PARTITION BY website) AS website_share
FROM (SELECT *, {_BAND} AS band FROM ({FINISHED_ROWS})) GROUP BY website, band"""

CALIBRATION = f"""
SELECT {_BAND} AS band, count(*) AS n_domains, count(*) FILTER (category = label) AS n_agree,
    n_agree / n_domains AS accuracy, avg(confidence) AS mean_confidence,
    avg(pow(confidence / 100 - if(category = label, 1, 0), 2)) AS squared_error
FROM ({LATEST_RECORDS}) JOIN ({latest_labels("category")}) USING (domain) GROUP BY band"""

SIZE_ACCURACY = f"""
WITH sizes AS (
    SELECT domain, size_source, company_size, [{expand_template("'@'", CHOICES["company_size"])}] AS ranges
    FROM ({FILLED_SIZES}) JOIN signups USING (row_id) WHERE {null_if_missing("domain")} IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY domain, size_source)
)
SELECT size_source, count(*) AS n_domains, avg(if(company_size = label, 1, 0)) AS accuracy,
    avg(abs(list_position(ranges, company_size) - list_position(ranges, label))) AS mean_error
FROM sizes JOIN ({latest_labels("company_size")}) USING (domain)
WHERE list_contains(ranges, label) GROUP BY size_source"""

PUBLISHING_DECISIONS = f"""
WITH settled AS (
    SELECT * FROM ({ENRICHED_LIST}) WHERE processed OR NOT {is_pending("category")}
), cleaned AS (
    SELECT * REPLACE ({expand_template(null_if_missing("@") + " AS @", ["domain", *TEXT_RESULT_COLUMNS])}) FROM settled
), checked AS (
    SELECT row_id, list_sort(list_distinct({_VIOLATED_RULES} || [
        {expand_template(_NAME_IF_NOT_ALLOWED, CHOICES)},
        if(confidence BETWEEN 0 AND 100, NULL, 'confidence'),
        if(domain IS NULL, 'domain', NULL)])) AS problems
    FROM cleaned
)
SELECT row_id, domain, category, problems, len(problems) = 0 AS published
FROM settled JOIN checked USING (row_id)"""

RECHECK_QUEUE = f"""
SELECT * FROM (
    SELECT domain, row_id, confidence, list_sort(list_distinct([
        if(confidence < 70, 'low_confidence', NULL),
        if(company_size <> 'Unknown', NULL, 'no_size'),
        if(website_status = 'unreachable' AND EXISTS (
            FROM fetch_log f WHERE f.domain = r.domain AND fetched_at > added_at AND {IS_PAGE}),
           'site_back', NULL)])) AS reasons
    FROM ({LATEST_RECORDS}) r)
WHERE len(reasons) > 0"""

_INDUSTRY = normalize_whitespace(f"lower({null_if_missing('other_industry_category')})")
_CHOICES_WITH_LABELS = " UNION ALL ".join(
    f"SELECT '{field}' AS field_name, {field} AS answer, label "
    f"FROM records JOIN ({latest_labels(field)}) USING (domain)"
    for field in CHOICES
)

ANSWER_SCORES = f"""
WITH records AS ({LATEST_RECORDS}), pairs AS (
    {_CHOICES_WITH_LABELS}
    UNION ALL SELECT 'other_industry_category', unified, label FROM records
    JOIN (SELECT domain, last({_INDUSTRY} ORDER BY reviewed_at, industry_review_id) AS label
          FROM industry_reviews WHERE {_INDUSTRY} <> '' GROUP BY domain) USING (domain)
    LEFT JOIN ({UNIFIED_INDUSTRIES}) ON industry = {_INDUSTRY}
)
SELECT field_name, field_value, count(*) FILTER (is_answer) AS n_answered,
    count(*) FILTER (NOT is_answer) AS n_labelled, count(*) FILTER (agrees) AS n_agree,
    n_agree / nullif(n_answered, 0) AS answer_precision, n_agree / nullif(n_labelled, 0) AS label_recall
FROM (SELECT field_name, answer AS field_value, true AS is_answer, answer = label AS agrees FROM pairs
      UNION ALL SELECT field_name, label, false, false FROM pairs)
GROUP BY field_name, field_value"""
