"""Extraction of visible text and links from HTML."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmscope.functions.text import squeeze, strip

# Elements whose content is not rendered.
HIDDEN_ELEMENTS = ("script", "style", "noscript")

# Matches the rest of a tag, through the first ">" outside quoted attribute values. Every part tolerates
# truncated input, so matching never backtracks, and possessive quantifiers avoid stack growth.
_TAG_REST = r"""[^>=]*(?:=\s*(?:"[^"]*"?|'[^']*'?)?[^>=]*)*+>?"""
_TAG_NAME_END = r"(?![^\s/>])"
# Matches a complete <a> start tag through its first href value (double-quoted, single-quoted or unquoted).
_LINK = (
    rf"""(?is)\A<a(?=[\s/])(?=(?>{_TAG_REST.removesuffix(">?")})>)"""
    r"""(?:[\s/]++|(?!href[\s/>=])(?:[^\s/>=]++\s*+|(?==))(?:=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+)*+"""
    r"""href\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?"""
)

# HTML interprets numeric entities 128 to 159 as Windows-1252 bytes.
CP1252_CHARS = {
    code: bytes([code]).decode("cp1252", "ignore") or chr(code)
    for code in range(128, 160)
}
# Legacy entity names that may omit the trailing semicolon, longest first.
BARE_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)


def visible_text(page: Column, hidden: tuple[str, ...] = HIDDEN_ELEMENTS) -> Column:
    """Return the page's full text on one line, with markup stripped and entities decoded."""
    return squeeze(decode_entities(strip_markup(page, hidden)))


def strip_markup(page: Column, hidden: tuple[str, ...] = HIDDEN_ELEMENTS) -> Column:
    """Replace each run of comments, ``hidden`` elements and tags with a single space.

    The page is scanned once from left to right, so the construct that opens first takes precedence: a
    script tag inside a comment is ignored. Unterminated markup extends to the end, and ``a < b`` is text.
    """
    first_pattern = _markup_pattern(hidden, group=1)
    repeat_pattern = _markup_pattern(hidden, group=2)
    return F.regexp_replace(page, f"(?s){first_pattern}(?:{repeat_pattern})*+", " ")


def link_targets(page: Column, hidden: tuple[str, ...] = HIDDEN_ELEMENTS) -> Column:
    """Extract the first ``href`` of each complete ``a`` tag, entity-decoded and trimmed.

    Links inside comments and ``hidden`` elements are ignored.
    """
    markup = F.regexp_extract_all(
        page, F.lit(f"(?s){_markup_pattern(hidden, group=1)}"), 0
    )
    links = F.filter(markup, lambda tag: tag.rlike(_LINK))
    hrefs = F.transform(
        links,
        lambda tag: F.concat(
            *[F.regexp_extract(tag, _LINK, group) for group in (1, 2, 3)]
        ),
    )
    return F.transform(hrefs, lambda href: strip(decode_entities(href)))


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML5 entities in a single pass."""

    def decode(chunk: Column, index: Column) -> Column:
        decoded = F.coalesce(
            _decode_named_entity(chunk),
            _decode_numeric_entity(chunk),
            _decode_bare_entity(chunk),
            F.concat(F.lit("&"), chunk),
        )
        return F.when(index == 0, chunk).otherwise(decoded)

    return F.array_join(F.transform(F.split(text, "&"), decode), "")


def _markup_pattern(hidden: tuple[str, ...], group: int) -> str:
    comment = r"!--.*?(?:-->|\z)"
    content = rf"[^<]*(?:<(?!/(?i:\{group}){_TAG_NAME_END})[^<]*)*+"
    names = "|".join(hidden) or "(?!)"
    element = f"(?i:({names})){_TAG_NAME_END}{_TAG_REST}{content}(?:<{_TAG_REST})?"
    return rf"<(?:{comment}|{element}|[A-Za-z/!?]{_TAG_REST})\s*"


def _map_literal(mapping: dict, ddl: str) -> Column:
    """Build a large map from a single JSON literal, which Spark constant-folds during planning."""
    return F.from_json(F.lit(json.dumps(mapping)), ddl)


def _drop_prefix(chunk: Column, length: Column) -> Column:
    return F.substr(chunk, length + 1)


def _decode_named_entity(chunk: Column) -> Column:
    # Spark map lookups are linear scans, so group the 2,000 names by their first letter.
    entities_by_initial: dict[str, dict[str, str]] = {}
    for entity, characters in html5.items():
        if entity.endswith(";"):
            entities_by_initial.setdefault(entity[0], {})[entity[:-1]] = characters
    name = F.substring_index(chunk, ";", 1)
    decoded = _map_literal(entities_by_initial, "map<string,map<string,string>>")[
        F.substring(chunk, 1, 1)
    ][name]
    return F.when(
        chunk.contains(";"), F.concat(decoded, _drop_prefix(chunk, F.length(name) + 1))
    )


def _decode_bare_entity(chunk: Column) -> Column:
    entity_map = _map_literal(
        {name: html5[name] for name in BARE_ENTITY_NAMES}, "map<string,string>"
    )
    name = F.regexp_extract(chunk, f"^(?:{'|'.join(BARE_ENTITY_NAMES)})", 0)
    return F.concat(entity_map[name], _drop_prefix(chunk, F.length(name)))


def _decode_numeric_entity(chunk: Column) -> Column:
    entity = F.regexp_extract(chunk, "^#(?:[0-9]+|[xX][0-9a-fA-F]+);?", 0)
    digits = F.regexp_extract(entity, "^#[xX]?0*([0-9a-fA-F]+)", 1)
    decimal = F.when(entity.rlike("^#[xX]"), F.conv(digits, 16, 10)).otherwise(digits)
    code_point = F.when(F.length(digits) <= 7, decimal.cast("int"))
    return F.when(
        entity != "",
        F.concat(_decode_code_point(code_point), _drop_prefix(chunk, F.length(entity))),
    )


def _decode_code_point(code_point: Column) -> Column:
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    # Prepend a byte order mark so that a literal U+FEFF is not consumed as one.
    character = F.decode(F.unhex(F.format_string("0000FEFF%08X", code_point)), "UTF-32")
    controls = "".join(map(chr, CP1252_CHARS))
    glyphs = "".join(CP1252_CHARS.values())
    return F.when(is_valid, F.translate(character, controls, glyphs)).otherwise(
        "\ufffd"
    )
