"""DuckDB SQL equivalents of the ``lists`` jobs."""

from firmscope.plans.common_sql import (
    drop_www,
    expand_template,
    normalize_domain,
    is_pending,
    null_if_missing,
    strip,
)
from firmscope.record import RESULT_COLUMNS, TEXT_RESULT_COLUMNS

CONFIDENCE = r"""
coalesce(CASE
    WHEN regexp_full_match(confidence, '[\t-\r ]*[+-]?[0-9]+[\t-\r ]*')
        THEN try_cast(confidence AS BIGINT)
    WHEN regexp_full_match(
            confidence, '[\t-\r ]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[\t-\r ]*')
        THEN try_cast(trunc(try_cast(confidence AS DOUBLE)) AS BIGINT) END, 0)"""

_CLEANED_WITH_TIME = f"""
SELECT * REPLACE (
    {expand_template(null_if_missing("@") + " AS @", ["domain", *TEXT_RESULT_COLUMNS])}, {CONFIDENCE} AS confidence)
FROM domain_list"""

CLEANED_LIST = f"SELECT * EXCLUDE (added_at) FROM ({_CLEANED_WITH_TIME})"

FINISHED_ROWS = (
    f"SELECT * FROM ({_CLEANED_WITH_TIME}) WHERE NOT {is_pending('category')}"
)

LATEST_RECORDS = f"""
SELECT * FROM ({FINISHED_ROWS}) WHERE domain IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY added_at DESC, row_id DESC) = 1"""

ROW_ROUTES = f"""
SELECT row_id, domain,
    CASE WHEN NOT {is_pending("category")} THEN 'done'
         WHEN domain IS NULL THEN 'no_domain' ELSE 'todo' END AS route
FROM ({CLEANED_LIST})"""

TODO_ROWS = f"SELECT row_id, domain FROM ({ROW_ROUTES}) WHERE route = 'todo'"

PREFIXES = """
(VALUES (1, 'https://'), (2, 'http://'), (3, 'https://www.'), (4, 'http://www.'))
    AS prefixes(attempt, prefix)"""

CANDIDATE_URLS = (
    f"SELECT row_id, attempt, prefix || domain AS url FROM ({TODO_ROWS}), {PREFIXES}"
)

CSV_RECORDS = rf"""
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS record_no,
    array_to_string(list_transform(
        [coalesce(domain, ''), {expand_template("coalesce(@::VARCHAR, 'nan')", RESULT_COLUMNS)}],
        lambda v: if(regexp_matches(v, '[,"\r\n]'), '"' || replace(v, '"', '""') || '"', v)),
        ',') AS csv_record
FROM ({CLEANED_LIST})"""

RENUMBERED_LIST = f"""
SELECT * REPLACE (row_number() OVER (ORDER BY row_id) - 1 AS row_id) FROM ({CLEANED_LIST})"""

COLUMN_COMPLETENESS = f"""
WITH cells AS (
    SELECT 'domain_list' AS list_name, column_name, cell FROM domain_list
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (domain, {expand_template("@", RESULT_COLUMNS)}))
    UNION ALL
    SELECT 'signups', column_name, cell FROM signups
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (country, domain))
), classified AS (
    SELECT *, CASE WHEN cell IS NULL THEN 'null' WHEN {null_if_missing("cell")} IS NULL THEN 'mark'
        WHEN {strip("cell")} = '' THEN 'blank' WHEN {strip("cell")} = 'Unknown' THEN 'unknown'
        ELSE 'value' END AS kind
    FROM cells
)
SELECT list_name, column_name,
    {expand_template("count(*) FILTER (kind = '@') AS n_@", ["null", "mark", "blank", "unknown", "value"])},
    count(DISTINCT cell) FILTER (kind = 'value') AS n_distinct,
    (max(length(cell)) FILTER (kind = 'value'))::INTEGER AS max_length
FROM classified GROUP BY ALL"""

_WITHOUT_SCHEME = f"regexp_replace({normalize_domain('domain')}, '^https?://', '')"
_WITHOUT_PATH = f"regexp_replace({_WITHOUT_SCHEME}, '(?s)[/?#].*', '')"

MISSPELT_DOMAINS = rf"""
WITH typed AS (
    SELECT domain, count(*) AS n_rows
    FROM (SELECT domain FROM domain_list UNION ALL SELECT domain FROM signups)
    WHERE {null_if_missing("domain")} IS NOT NULL GROUP BY ALL
), cleaned AS (
    SELECT *, {drop_www(f"string_split({_WITHOUT_PATH}, '@')[-1]")} AS clean_domain FROM typed
)
SELECT domain, clean_domain,
    length(clean_domain) <= 253 AND contains(clean_domain, '.') AND list_bool_and(list_transform(
        string_split(clean_domain, '.'),
        lambda label: length(label) <= 63 AND regexp_full_match(label, '[\pL0-9-]+'))) AS usable,
    clean_domain <> domain AND clean_domain IN (SELECT domain FROM typed) AS clean_is_listed,
    n_rows
FROM cleaned WHERE clean_domain <> domain OR NOT usable"""
