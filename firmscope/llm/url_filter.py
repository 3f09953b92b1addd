"""URL filtering with allow and block globs, evaluated together in a single Shift-And automaton.

Each character of each rule maps to one bit of a state vector that spans as many 64-bit words as
needed. Each URL byte advances all rules with one shift and two table lookups, vectorized over a batch
of URLs with NumPy. There is no backtracking, so no rule or URL can cause pathological matching times.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.functions.binding import bind_once
from firmscope.llm.arrays import flatten_bytes
from firmscope.llm.frames import text_or_empty, with_fields

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Percent-encoded letters, digits and - . _ ~, which are equivalent to their decoded forms (RFC 3986).
_UNRESERVED_ESCAPE = "(?i:2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"
# URLs are matched in chunks whose state vectors total this many 64-bit words.
_WORDS_PER_CHUNK = 1 << 18

_BYTES = np.arange(256)
_NO_SLASH = _BYTES != ord("/")
_CONTINUATION = _BYTES >> 6 == 0b10


@dataclass(frozen=True)
class Rule:
    """A glob matched against the canonical URL: a leading dot, the lowercase host, and the path.

    In ``glob``, ``?`` matches one character and ``*`` matches zero or more, both excluding ``/``, while
    ``**`` matches anything. When several rules match, the highest ``priority`` takes precedence, then
    block over allow, then the first listed.
    """

    name: str
    glob: str
    verdict: str
    priority: int = 0

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")


def site_rule(verdict: str, site: str) -> Rule:
    """A rule such as ``example.com/en/`` for a host, its subdomains, and the paths with that start.

    Both parts may hold wildcards. The longer of two such rules wins.
    """
    host, slash, path = site.partition("/")
    if not slash:
        raise ValueError(f"{site!r} needs a path, at least /")
    lowercase_host = host.encode().lower().decode()
    return Rule(site, f"*.{lowercase_host}/{path}**", verdict, priority=len(site))


# Globs for gambling, pornography, pharmacy spam and advertising hosts, and for non-text files.
_BLOCKED_HOSTS = "*casino* *porn* *.xxx *.pills* *-pills* *viagra* *.ads.* *.ads-* *.adserver*".split()
_BLOCKED_FILES = "**/*.apk **/*.dmg **/*.exe **/*.iso **/*.msi".split()

# Baseline blocklist. Any site rule takes precedence over it.
BLOCKLIST_RULES = tuple(
    Rule(glob, glob, "block")
    for glob in [
        *(host + path for host in _BLOCKED_HOSTS for path in ("", "/**")),
        *_BLOCKED_FILES,
    ]
)


class _Automaton:
    """A multi-pattern Shift-And automaton. Each glob has a start bit plus one bit per required byte."""

    def __init__(self, globs: Sequence[str]):
        n_words = sum(len(glob.encode()) + 1 for glob in globs) // 64 + 1
        # Transition masks per input byte: the states it can advance into, and the states that self-loop on it.
        self.enter = np.zeros((256, n_words), np.uint64)
        self.stay = np.zeros((256, n_words), np.uint64)
        self.start, self.accept = np.zeros((2, n_words), np.uint64)
        self.glob_of_bit = np.zeros(64 * n_words, np.int64)
        bit = 0
        for glob_index, glob in enumerate(globs):
            self._set(self.start, bit)
            for token in re.findall(rb"(?s)\*+|.", glob.encode()):
                if token.startswith(b"*"):
                    self._set(self.stay, bit, _NO_SLASH if token == b"*" else _BYTES)
                    continue
                bit += 1
                if token == b"?":
                    self._set(self.enter, bit, _NO_SLASH & ~_CONTINUATION)
                    self._set(self.stay, bit, _CONTINUATION)
                else:
                    self._set(self.enter, bit, token[0])
            self._set(self.accept, bit)
            self.glob_of_bit[bit] = glob_index
            bit += 1

    @staticmethod
    def _set(masks: np.ndarray, bit: int, byte_selector=...) -> None:
        masks[byte_selector, bit // 64] |= np.uint64(1 << bit % 64)

    def first_fit(self, urls: pa.Array) -> pa.Array:
        """Return the index of the first glob that fully matches each URL, or null if none does."""
        data, offsets = flatten_bytes(urls)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        glob_indices = np.full(len(urls), -1)
        chunk_size = max(_WORDS_PER_CHUNK // len(self.start), 1)
        for chunk_start in range(0, len(urls), chunk_size):
            chunk = longest_first[chunk_start : chunk_start + chunk_size]
            accepted = self._run(data, offsets[chunk], lengths[chunk]) & self.accept
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(chunk)), word_index]
            lowest_bit = np.bitwise_count(bits ^ (bits - np.uint64(1))) - 1
            glob_indices[chunk] = np.where(
                bits != 0, self.glob_of_bit[64 * word_index + lowest_bit], -1
            )
        return pa.array(glob_indices, mask=glob_indices < 0)

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the final state of each URL. URLs must be sorted by descending length."""
        states = np.tile(self.start, (len(starts), 1))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        for offset, n_urls in enumerate(active_counts):
            state = states[:n_urls]
            byte = data[starts[:n_urls] + offset]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state &= self.stay[byte]
            state |= shifted & self.enter[byte]
        return states


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    default: str = "allow",
    url_column: str = "url",
    normalize: bool = False,
) -> DataFrame:
    """Add ``host``, ``path``, the name of the highest-precedence matching ``rule`` and the ``verdict``.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; it includes
    any port or userinfo. The path follows, up to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``. If no rule matches, ``rule`` is null and the verdict is ``default``. URLs are never
    truncated, duplicate rows get the same verdict, and empty input produces empty output.

    With ``normalize``, equivalent forms of a URL cannot bypass its rules. Userinfo, port and trailing
    dot are stripped from the host. In the path, unreserved characters are percent-decoded and ``.`` and
    ``..`` segments are resolved. An empty path becomes ``/`` if there is a host.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-rule.priority, rule.verdict != "block")
    )
    automaton = _Automaton([rule.glob for rule in sorted_rules])
    names = pa.array([rule.name for rule in sorted_rules], pa.string())
    verdicts = pa.array([rule.verdict for rule in sorted_rules], pa.string())

    @F.arrow_udf("rule string, verdict string")
    def match_rules(urls: pa.Array) -> pa.Array:
        rule_indices = automaton.first_fit(urls)
        fields = [
            names.take(rule_indices),
            verdicts.take(rule_indices).fill_null(default),
        ]
        return pa.StructArray.from_arrays(fields, ["rule", "verdict"])

    host, path = (
        F.regexp_extract(text_or_empty(url_column), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    if normalize:
        host, path = _normalize_host(host), F.when(
            (host != "") & (path == ""), "/"
        ).otherwise(_normalize_path(path))
    parsed = pages.withColumns(
        {"host": F.translate(host, _UPPER, _UPPER.lower()), "path": path}
    )
    return with_fields(parsed, match_rules(F.concat(F.lit("."), "host", "path")))


def _normalize_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(?::[0-9]*+)?\z", "")


def _normalize_path(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    def remove_dot_segments(decoded: Column) -> Column:
        segments = F.split(F.regexp_replace(decoded, r"/\.\.?\z", "$0/"), "/")
        resolved = F.array_join(
            F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
        )
        return F.when(decoded.contains("/."), resolved).otherwise(decoded)

    # Escape first: url_decode would otherwise decode all other percent-escapes too, and turn + into a space.
    escaped = F.replace(
        F.regexp_replace(path, f"%(?!{_UNRESERVED_ESCAPE})", "%25"),
        F.lit("+"),
        F.lit("%2B"),
    )
    return bind_once(F.url_decode(escaped), remove_dot_segments)
