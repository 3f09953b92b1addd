"""DuckDB SQL equivalents of the ``industries`` jobs."""

from firmscope.plans.common_sql import normalize_whitespace
from firmscope.plans.lists_sql import CLEANED_LIST

_ROWS_WITH_INDUSTRY = f"""
SELECT domain, category, other_industry_category AS spelling,
    {normalize_whitespace("lower(other_industry_category)")} AS industry
FROM ({CLEANED_LIST}) WHERE industry <> ''"""

TOP_INDUSTRIES = f"""
SELECT industry,
    row_number() OVER (ORDER BY count(DISTINCT domain) DESC, industry)::INTEGER AS place,
    first(spelling ORDER BY uses DESC, spelling) AS usual_spelling,
    count(DISTINCT domain) AS n_domains, count(*) AS n_rows
FROM (SELECT *, count(*) OVER (PARTITION BY spelling) AS uses
      FROM ({_ROWS_WITH_INDUSTRY}) WHERE category = 'Other' AND domain IS NOT NULL)
GROUP BY industry QUALIFY place <= 20"""

# DuckDB's levenshtein counts bytes, so each pair's characters are first remapped to single-byte ASCII.
UNIFIED_INDUSTRIES = f"""
WITH counts AS (SELECT industry, count(*) AS n_rows FROM ({_ROWS_WITH_INDUSTRY}) GROUP BY ALL), pairs AS (
    SELECT a.industry, a.n_rows, b.industry AS unified, b.n_rows AS unified_rows,
        array_to_string(list_distinct(string_split(a.industry || b.industry, '')), '') AS letters,
        array_to_string(list_transform(range(1, 128), lambda n: chr(n::INTEGER)), '') AS codes
    FROM counts a JOIN counts b ON abs(length(a.industry) - length(b.industry)) <= 2
)
SELECT industry, n_rows, unified, levenshtein(
    translate(industry, letters, codes), translate(unified, letters, codes))::INTEGER AS distance
FROM pairs WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY industry ORDER BY unified_rows DESC, distance, unified) = 1"""
