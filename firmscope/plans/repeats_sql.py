"""DuckDB SQL equivalents of the ``repeats`` jobs."""

from firmscope.plans.common_sql import normalize_domain, null_if_missing
from firmscope.plans.lists_sql import FINISHED_ROWS

CATEGORY_CONFLICTS = f"""
WITH counts AS (
    SELECT domain, category, count(*) AS n, count(*) OVER (PARTITION BY category) AS reach
    FROM ({FINISHED_ROWS}) WHERE domain IS NOT NULL GROUP BY domain, category
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_domains,
    sum(a.n * b.n)::BIGINT AS n_row_pairs, count(*) / (min(a.reach + b.reach) - count(*)) AS overlap
FROM counts a JOIN counts b ON a.domain = b.domain AND a.category < b.category GROUP BY 1, 2"""

DOMAIN_CONSENSUS = f"""
WITH finished AS (FROM ({FINISHED_ROWS}) WHERE domain IS NOT NULL), votes AS (
    SELECT domain, field_name, allowed_value AS vote, sort_no,
        if(field_name = 'category', least(greatest(confidence, 1), 100), 1) AS weight
    FROM (FROM finished
          UNPIVOT (allowed_value FOR field_name IN (category, company_size, email_provider)))
    JOIN vocabulary USING (field_name, allowed_value)
), winners AS (
    SELECT domain, field_name, first(vote ORDER BY total DESC, vote) AS winner,
        max(total) / sum(total) AS agreement
    FROM (SELECT domain, field_name, vote, sum(weight) AS total FROM votes GROUP BY ALL)
    GROUP BY domain, field_name
), medians AS (
    SELECT domain, list(vote ORDER BY sort_no, vote)[(count(*) + 1) // 2] AS company_size
    FROM votes WHERE field_name = 'company_size' GROUP BY domain
)
SELECT domain, n_rows, c.winner AS category, c.agreement, company_size, e.winner AS email_provider
FROM (SELECT domain, count(*) AS n_rows FROM finished GROUP BY domain)
LEFT JOIN (FROM winners WHERE field_name = 'category') c USING (domain)
LEFT JOIN (FROM winners WHERE field_name = 'email_provider') e USING (domain)
LEFT JOIN medians USING (domain)"""

KNOWN_RECORDS_AT_SIGNUP = f"""
WITH known AS (
    SELECT * FROM (SELECT * REPLACE ({normalize_domain("domain")} AS domain) FROM ({FINISHED_ROWS}))
    QUALIFY row_id = max(row_id) OVER (PARTITION BY domain, added_at)
), s AS (SELECT * REPLACE (nullif({normalize_domain(null_if_missing("domain"))}, '') AS domain) FROM signups)
SELECT s.row_id, s.domain, known.row_id AS source_row_id, added_at AS known_since, category,
    company_size, email_provider, confidence
FROM s ASOF LEFT JOIN known ON s.domain = known.domain AND signed_up_at >= added_at"""
