"""Domain and URL parsing, normalization and resolution."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmscope.functions.binding import bind_once
from firmscope.functions.text import ascii_lower, strip

# Prefixes prepended to a domain on fetch attempts 1 to 4.
URL_PREFIXES = ("https://", "http://", "https://www.", "http://www.")

# Maximum number of redirects the HTTP client follows.
MAX_REDIRECTS = 30

_LABEL = r"[\p{L}0-9-]{1,63}"
# Captures the scheme, authority, path and query of a URL reference, each with its delimiter.
_PARTS = r"^([A-Za-z][A-Za-z0-9+.-]*+:)?(//[^/?#]*+)?([^?#]*+)(\?[^#]*+)?"


def candidate_addresses(domain: Column) -> Column:
    """Return an array of candidate URLs in attempt order. The domain is not normalized."""
    return F.array(*[F.concat(F.lit(prefix), domain) for prefix in URL_PREFIXES])


def normalize_domain(domain: Column) -> Column:
    """Trim the domain and lowercase its ASCII letters."""
    return ascii_lower(strip(domain))


def drop_www(domain: Column) -> Column:
    """Remove one leading ``www.`` from the domain."""
    return F.regexp_replace(domain, r"^www\.", "")


def url_host(url: Column) -> Column:
    """Return the lowercased host of an absolute URL without ``www.``, or null if there is none."""
    host = F.regexp_extract(url, r"://(?i:www\.)?+([^/:?#]*)", 1)
    return ascii_lower(F.nullif(host, F.lit("")))


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a URL reference against ``base`` per RFC 3986, dropping the fragment."""
    scheme, authority, path, query = (
        F.regexp_extract(reference, _PARTS, group) for group in range(1, 5)
    )
    base_scheme, base_authority, base_path, base_query = (
        F.regexp_extract(base, _PARTS, group) for group in range(1, 5)
    )
    base_dir = F.when(base_path == "", "/").otherwise(
        F.regexp_replace(base_path, r"(?<=/)[^/]++\z", "")
    )
    is_relative = (scheme == "") & (authority == "")
    is_same_page = is_relative & (path == "")
    merged_path = F.when(
        is_relative & ~path.startswith("/"), F.concat(base_dir, path)
    ).otherwise(path)
    return F.concat(
        F.when(scheme == "", base_scheme).otherwise(scheme),
        F.when(is_relative, base_authority).otherwise(authority),
        F.when(is_same_page, base_path).otherwise(
            bind_once(merged_path, _remove_dot_segments)
        ),
        F.when(is_same_page & (query == ""), base_query).otherwise(query),
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    normalized_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return F.when(path.contains("/."), normalized_path).otherwise(path)


def bare_domain(typed: Column) -> Column:
    """Extract the domain from a value entered as a URL or email address. The result may be empty."""
    return F.regexp_extract(
        normalize_domain(typed),
        r"^(?:https?://)?+(?:[^/?#]*@)?+(?:www\.)?+([^/?#]*)",
        1,
    )


def is_host_name(domain: Column) -> Column:
    """Return whether the value has the format of a hostname with at least two labels."""
    return (F.length(domain) <= 253) & domain.rlike(rf"^{_LABEL}(?:\.{_LABEL})++\z")
