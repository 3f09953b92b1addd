"""DuckDB SQL equivalents of selected ``jobs``."""

from firmscope.llm.jobs import SITE_RULES
from firmscope.llm.url_filter import BLOCKLIST_RULES
from firmscope.plans.common_sql import ascii_lower, quoted

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 2, least(len(words), 1))),
        lambda skipped: array_to_string(words[skipped + 1:skipped + 3], ' '))) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({ascii_lower("coalesce(text, '')")}, '[^\x20\x09-\x0D]+') AS words
          FROM documents)
), held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS peer FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT reachable.doc_id, peer FROM reachable JOIN links ON links.doc_id = other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)"""

_RULES = ", ".join(
    f"({quoted(rule.name)}, {quoted(rule.verdict)})" for rule in SITE_RULES
)
_BLOCKLIST = ", ".join(
    f"({index}, {quoted(rule.glob)})" for index, rule in enumerate(BLOCKLIST_RULES)
)

URL_VERDICTS = rf"""
WITH ruled AS (
    SELECT * FROM (
        SELECT page_id, {ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path, row_number() OVER () AS place
        FROM pages)
    LEFT JOIN (VALUES {_RULES}) AS rules(rule, verdict)
        ON ends_with('.' || host, '.' || split_part(rule, '/', 1)) AND starts_with(path, rule[strpos(rule, '/'):])
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(rule) DESC) = 1
), blocklist AS (
    SELECT *, replace(replace(replace(blocklist_glob, '.', '\.'), '*', '[^/]*'), '[^/]*[^/]*', '.*') AS pattern
    FROM (VALUES {_BLOCKLIST}) AS globs(number, blocklist_glob)
)
SELECT page_id, host, path, rule, coalesce(verdict, if(number IS NULL, 'allow', 'block')) AS verdict, blocklist_glob
FROM ruled LEFT JOIN blocklist ON rule IS NULL AND regexp_full_match('.' || host || path, pattern, 's')
QUALIFY row_number() OVER (PARTITION BY place ORDER BY number) = 1"""

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, first(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY squeezed) AS group_size,
    row_number() OVER ranked = 1 AS kept, sha256(squeezed) AS text_sha256
FROM (SELECT doc_id, coalesce(text, '') AS whole, regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS squeezed
      FROM documents)
WINDOW ranked AS (PARTITION BY squeezed ORDER BY length(whole) DESC, doc_id)"""
