"""DuckDB SQL equivalents of the ``incremental`` jobs."""

from firmscope.plans.common_sql import expand_template, normalize_domain
from firmscope.plans.enrichment_sql import ENRICHED_LIST
from firmscope.plans.lists_sql import FINISHED_ROWS, CLEANED_LIST
from firmscope.record import RESULT_COLUMNS

CHANGED_CELLS = f"""
SELECT * FROM (
    SELECT row_id, unnest([{expand_template("'@'", RESULT_COLUMNS)}]) AS field_name,
        unnest([{expand_template("earlier.@::VARCHAR", RESULT_COLUMNS)}]) AS old_value,
        unnest([{expand_template("later.@::VARCHAR", RESULT_COLUMNS)}]) AS new_value
    FROM ({CLEANED_LIST}) earlier JOIN ({ENRICHED_LIST}) later USING (row_id))
WHERE old_value IS DISTINCT FROM new_value"""

DOMAIN_DIRECTORY = f"""
SELECT domain, row_id, {expand_template("@", RESULT_COLUMNS)}, min(added_at) OVER alike AS first_added,
    max(added_at) OVER alike AS last_added, count(*) OVER alike AS n_rows
FROM (SELECT * REPLACE ({normalize_domain("domain")} AS domain) FROM ({FINISHED_ROWS})) WHERE domain <> ''
WINDOW alike AS (PARTITION BY domain)
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY added_at DESC, row_id DESC) = 1"""
