"""DuckDB SQL equivalents of the ``segments`` jobs."""

from firmscope.plans.common_sql import utc
from firmscope.plans.enrichment_sql import ENRICHED_SIGNUPS
from firmscope.plans.lists_sql import LATEST_RECORDS
from firmscope.plans.segments import SIZE_COLUMNS

SIGNUP_CUBE = f"""
SELECT grouping(country, category, company_size)::INTEGER AS summed_over, country, category,
    company_size, count(*) AS n_signups, count(DISTINCT domain) AS n_domains,
    avg(confidence) AS mean_confidence
FROM ({ENRICHED_SIGNUPS}) WHERE processed AND email_provider IS DISTINCT FROM 'Yes'
GROUP BY CUBE (country, category, company_size) HAVING n_signups > 0"""

_SIZE_COUNTS = ", ".join(
    f"count(*) FILTER (company_size = '{size}') AS {name}"
    for name, size in SIZE_COLUMNS.items()
)

SIZE_MIX = f"""
WITH headings AS (
    SELECT allowed_value AS heading FROM vocabulary WHERE field_name = 'category'
    UNION ALL SELECT NULL
)
SELECT heading AS category, {_SIZE_COUNTS},
    count(domain) - {" - ".join(SIZE_COLUMNS)} AS n_unsized, count(domain) AS n_domains
FROM headings FULL JOIN ({LATEST_RECORDS}) records ON heading = records.category GROUP BY heading"""

PROVIDER_SHARES = f"""
WITH weeks AS (
    SELECT e.country, date_trunc('week', {utc("signed_up_at")})::DATE AS week_start,
        count(*) AS n_signups, count(*) FILTER (email_provider = 'Yes') AS n_provider,
        count(*) FILTER (email_provider = 'No') AS n_company
    FROM ({ENRICHED_SIGNUPS}) e JOIN signups USING (row_id) GROUP BY 1, 2
)
SELECT *, n_provider / nullif(n_provider + n_company, 0) AS provider_share, (
    SELECT sum(r.n_provider) / nullif(sum(r.n_provider + r.n_company), 0) FROM weeks r
    WHERE r.country IS NOT DISTINCT FROM w.country AND w.week_start - r.week_start BETWEEN 0 AND 21
    ) AS four_week_share
FROM weeks w"""
