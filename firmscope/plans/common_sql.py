"""DuckDB expression builders shared by the ``*_sql`` modules. Each takes and returns SQL strings."""

import json
import string
from collections.abc import Iterable
from html.entities import html5

from firmscope.functions.cells import NA_VALUES
from firmscope.functions.html import BARE_ENTITY_NAMES, HIDDEN_ELEMENTS, CP1252_CHARS

SPACE = r"[\pZ\t-\r\x1c-\x1f\x85]"
IS_PAGE = "coalesce(status_code < 400 AND contains(content_type, 'text/html'), false)"


def quoted(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def expand_template(template: str, names: Iterable[str]) -> str:
    """Substitute each name for ``@`` in the template and join the results with commas."""
    return ", ".join(template.replace("@", name) for name in names)


def null_if_missing(value: str) -> str:
    """Convert NA markers to null."""
    return f"if({value} IN ({', '.join(map(quoted, NA_VALUES))}), NULL, {value})"


def strip(text: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def normalize_whitespace(text: str) -> str:
    """Collapse consecutive whitespace into single spaces and strip the result."""
    return strip(f"regexp_replace({text}, '{SPACE}+', ' ', 'g')")


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def normalize_domain(domain: str) -> str:
    """Strip surrounding whitespace from a domain and lowercase its ASCII letters."""
    return ascii_lower(strip(domain))


def drop_www(domain: str) -> str:
    """Remove one leading ``www.`` from a domain."""
    return f"regexp_replace({domain}, '^www[.]', '')"


def host(url: str) -> str:
    """Extract the normalized host from a URL, or null if it has none."""
    raw_host = f"regexp_extract({url}, '://([^/:?#]*)', 1)"
    return f"nullif({drop_www(ascii_lower(raw_host))}, '')"


def is_pending(category: str) -> str:
    """Check whether the category is missing or unknown, which marks a row as pending."""
    return f"(coalesce({strip(null_if_missing(category))}, '') IN ('', 'Unknown', 'nan', 'NaN'))"


def utc(timestamp: str) -> str:
    """Convert a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def page_text(page_html: str) -> str:
    """Extract the visible text from an HTML page, decoding entities and normalizing whitespace."""
    tag_suffix = r"""(?:=\s*"[^"]*"?|=\s*'[^']*'?|[^>])*>?"""
    after_tag_name = rf"(?:>|$|[\s/]{tag_suffix})"
    hidden_patterns = [
        f"<{name}{after_tag_name}.*?(?:</{name}{after_tag_name}|$)"
        for name in HIDDEN_ELEMENTS
    ]
    markup_pattern = f"(?s)<!--.*?(?:-->|$)|(?i:{'|'.join(hidden_patterns)})|<[A-Za-z/!?]{tag_suffix}"

    def lookup(mapping: dict, key: str) -> str:
        return f"({quoted(json.dumps(mapping))}::JSON::MAP(VARCHAR, VARCHAR))[{key}]"

    code_point = "try_cast('0' || lower(rtrim(t[3:], ';')) AS INTEGER)"
    bare_entity = f"regexp_extract(t, '^&({'|'.join(BARE_ENTITY_NAMES)})', 1)"
    return normalize_whitespace(f"""
        array_to_string(list_transform(
            regexp_extract_all(
                regexp_replace({page_html}, {quoted(markup_pattern)}, ' ', 'g') || ' ',
                '&#[0-9]+;?|&#[xX][0-9a-fA-F]+;?|&[A-Za-z0-9]+;?|&|[^&]+'),
            lambda t: CASE
                WHEN t NOT LIKE '&_%' THEN t
                WHEN t NOT LIKE '&#%' THEN coalesce(
                    {lookup(html5, "t[2:]")},
                    {lookup({name: html5[name] for name in BARE_ENTITY_NAMES}, bare_entity)}
                        || t[length({bare_entity}) + 2:],
                    t)
                WHEN {code_point} BETWEEN 1 AND 55295 OR {code_point} BETWEEN 57344 AND 1114111
                    THEN coalesce({lookup(CP1252_CHARS, f"{code_point}::VARCHAR")}, chr({code_point}))
                ELSE chr(65533) END), '')""")
