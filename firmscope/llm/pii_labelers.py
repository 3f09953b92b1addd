"""Column expressions that extract candidate PII spans and apply labeling functions (labelers) to them.

A labeler votes 1 for PII, -1 for not PII, or 0 to abstain. Two apply regular expressions to the span
(``format`` and ``validity``), one is a gazetteer lookup, and two check the context (``cue`` and
``boundary``). All patterns run in time linear in the text length and never recurse.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmscope.functions.binding import bind_once

LABELERS = ("format", "validity", "gazetteer", "cue", "boundary")
N_FEATURES = 4
_CONTEXT_CHARACTERS = 32

# Lowercase gazetteers: common given names, email providers, role-based mailboxes and placeholder secrets.
GIVEN_NAMES = """
    ahmed alice ana andrea anna antonio barbara carlos carmen charles daniel david elena elizabeth emily
    emma fatima francisco hans isabel james jane jean jennifer jessica john josé joseph juan julia
    klaus laura linda lucía lukas manuel maria maría marie mary michael michel mohammed monika nathalie
    olivia patricia paul peter pierre priya richard robert sabine sarah sophie stefan susan thomas
    ursula william wolfgang""".split()
MAIL_HOSTS = (
    "aol gmail gmx hotmail icloud live mail orange outlook proton web yahoo".split()
)
ROLE_MAILBOXES = (
    "abuse admin info no-reply noreply postmaster sales support webmaster".split()
)
PLACEHOLDER_VALUES = "changeme example false none null password placeholder redacted required secret true xxx your".split()

# Context words indicating that the following number or name is not PII.
_NEGATIVE_CUES = "build|chapter|invoice|isbn|issue|item|model|order|part|release|section|serial|sku|version"
_TITLES = r"(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.? "
_NAME_WORD = r"\p{Lu}\p{Ll}{1,30}+"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _digit_count_between(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda text: F.length(_digits(text)).between(min_digits, max_digits)


def _is_card_number(text: Column) -> Column:
    """Check that the text has 12 to 19 digits and a valid Luhn checksum."""
    reversed_digits = F.split(F.reverse(_digits(text)), "")
    luhn_digits = F.transform(
        reversed_digits,
        lambda digit, i: F.when(
            i % 2 == 1, F.translate(digit, "123456789", "246813579")
        ).otherwise(digit),
    )
    checksum = F.aggregate(
        luhn_digits, F.lit(0), lambda acc, digit: acc + digit.cast("int")
    )
    return F.when(_digit_count_between(12, 19)(text), checksum % 10 == 0).otherwise(
        False
    )


def _is_ip_address(text: Column) -> Column:
    return ~text.rlike(r"[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]")


def _is_iban(text: Column) -> Column:
    """Validate the IBAN mod-97 checksum, moving the first four characters to the end and mapping A-Z to 10-35."""
    chars = F.split(
        F.regexp_replace(F.replace(text, F.lit(" ")), "^(.{4})(.*)", "$2$1"), ""
    )
    values = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
    )
    return remainder == 1


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Attributes:
        pattern: Regex whose leftmost non-overlapping matches are the candidates.
        needs: Prefilter characters. Only texts containing at least one are searched; None searches all texts.
        typical: Regex for the strict format. Candidates that do not match get the ``atypical`` vote.
        is_valid: Optional checksum or range check.
        certain: If true, candidates are accepted or rejected on validity alone.
        known, harmless: Positive and negative gazetteer patterns, matched against the lowercased span.
        cues: Context words that indicate PII when they precede a span.
    """

    name: str
    pattern: str
    needs: str | None
    typical: str
    cues: str
    atypical: int = -1
    is_valid: Callable[[Column], Column] | None = None
    certain: bool = False
    known: str = "(?!)"
    harmless: str = "(?!)"


_ANY_DIGIT = "0123456789"
_MAIL_CUES = "e-?mail|mail|contact|write|kontakt|courriel|correo"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telephone|telefon|téléphone|teléfono"
_GIVEN_NAME_PATTERN = rf"(?:{_TITLES.lower()})?(?:{'|'.join(GIVEN_NAMES)}) "
_NAME_START_PATTERN = (
    rf"{_TITLES}|(?=\p{{Lu}})(?:{'|'.join(GIVEN_NAMES).title()}) \p{{Lu}}"
)

PII_KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        typical=r"[^.][^@]{0,63}@.{1,240}\.[A-Za-z]{2,12}",
        cues=_MAIL_CUES,
        certain=True,
        known=rf"@(?:{'|'.join(MAIL_HOSTS)})|^(?:{'|'.join(GIVEN_NAMES)})",
        harmless=rf"^(?:{'|'.join(ROLE_MAILBOXES)})@",
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        needs=_ANY_DIGIT,
        typical=r"[1-9][0-9]{1,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}",
        cues="address|adresse|client|from|host|ip|server",
        is_valid=_is_ip_address,
        certain=True,
        harmless=r"^(?:0|10|127|192\.168|255)\.",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        needs=_ANY_DIGIT,
        typical=r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{3,6}){2,4}",
        cues="amex|card|carte|credit|karte|mastercard|tarjeta|visa",
        is_valid=_is_card_number,
        certain=True,
        known=r"^(?:4|5[1-5]|3[47]|6011|65).{11}",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="+",
        typical=r"\+[1-9][0-9]{0,2}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9][0-9 .-]{5,16}",
        cues=_PHONE_CUES,
        is_valid=_digit_count_between(9, 15),
        certain=True,
        known=r"^\+(?:1|7|3[1349]|4[1349]|5[25]|61|8[16]|91)",
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![0-9+][(0-9])(?<![0-9][ .-][(0-9])(?<!\([0-9])"
        r"[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}){1,4}+(?![ .-]?[0-9])",
        needs=_ANY_DIGIT,
        typical=r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}|0[1-9][0-9 /-]{8,14}",
        cues=_PHONE_CUES,
        harmless=r"^\(?8(?:00|77|88)\b",
    ),
    PiiKind(
        "spelled_email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
        needs="[(",
        typical=r".*[^A-Za-z0-9][A-Za-z]{2,12}",
        cues=_MAIL_CUES,
        known=rf"at[\])] ?(?:{'|'.join(MAIL_HOSTS)})",
        harmless=rf"^(?:{'|'.join(ROLE_MAILBOXES)})\b",
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        needs="-",
        typical=r"(?!000|666|9)...-(?!00)..-(?!0000)....",
        cues="id|social security|ssn|taxpayer",
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
        needs=_ANY_DIGIT,
        typical=r".{4}(?: .{4})++(?: .{1,3})?",
        atypical=0,
        cues="account|compte|cuenta|iban|konto",
        is_valid=_is_iban,
    ),
    PiiKind(
        "secret",
        r"[Aa](?:KIA[A-Z0-9]{16}|(?i:pi_?key) ?[=:] ?\S++)|[PpSsTt](?i:assword|asswd|ecret|oken) ?[=:] ?\S++",
        needs="=:K",
        typical=r"AKIA.*|[^=:]++[=:] ?+(?=[^0-9]*+[0-9])\S{8,}+",
        cues="auth|credentials?|export|login|user|username",
        harmless=rf"[=:] ?[\"'<$]?(?:{'|'.join(PLACEHOLDER_VALUES)})",
    ),
    PiiKind(
        "street",
        rf"[0-9](?<![0-9]{{2}})[0-9]{{0,4}} (?:{_NAME_WORD} ){{1,3}}(?:Street|Avenue|Road|Lane|Drive|St|Ave|Rd)\b",
        needs=_ANY_DIGIT,
        typical=r".* \p{L}{4,}",
        cues="address|at|lives?|ship",
    ),
    PiiKind(
        "person",
        rf"(?=\p{{Lu}})(?:{_TITLES}{_NAME_WORD}(?: {_NAME_WORD})?|{_NAME_WORD} (?!{_NAME_START_PATTERN}){_NAME_WORD})",
        needs=None,
        typical=rf"{_TITLES}.*",
        atypical=0,
        cues="author|dear|name|name is|named|nom|nombre|patient|signed",
        known=f"^{_GIVEN_NAME_PATTERN}",
        harmless=f"^(?!{_TITLES.lower()}|{_GIVEN_NAME_PATTERN})",
    ),
)


def find_candidate_spans(text: Column) -> Column:
    """Return the candidate spans in a text, sorted by start and then kind.

    Each span has ``start`` and ``end`` offsets in code points, a ``kind`` index, the labelers' ``votes``
    and a few binary features in ``traits``.
    """
    return F.array_sort(
        F.concat(
            *[
                _find_candidates_for_kind(text, i, kind)
                for i, kind in enumerate(PII_KINDS)
            ]
        )
    )


def _find_candidates_for_kind(text: Column, kind_index: int, kind: PiiKind) -> Column:
    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        ends = F.slice(array_scan(lengths, operator.add), 2, F.size(matches))
        return F.transform(
            ends, lambda end, i: build_candidate(end, matches[i], gaps[i], gaps[i + 1])
        )

    def build_candidate(
        end: Column, span: Column, before: Column, after: Column
    ) -> Column:
        before = F.right(before, F.lit(_CONTEXT_CHARACTERS))
        after = F.left(after, F.lit(1))
        features = [
            F.length(span) > 10,
            F.length(span) > 24,
            span.contains(" "),
            before.rlike(r"[:=] ?\z"),
        ]
        return F.struct(
            (end - F.length(span)).alias("start"),
            F.lit(kind_index).alias("kind"),
            end.alias("end"),
            F.array(*_votes(kind, span, before, after)).alias("votes"),
            F.array(*features).cast("array<int>").alias("traits"),
        )

    candidates = bind_once(
        F.regexp_extract_all(text, F.lit(kind.pattern), 0),
        lambda matches: F.when(
            F.size(matches) > 0,
            bind_once(
                F.split(text, kind.pattern), lambda gaps: locate_matches(matches, gaps)
            ),
        ),
    )
    if kind.needs:
        candidates = F.when(
            F.exists(F.lit(list(kind.needs)), lambda char: text.contains(char)),
            candidates,
        )
    return F.coalesce(candidates, F.array())


def _votes(kind: PiiKind, span: Column, before: Column, after: Column) -> list[Column]:
    """Return each labeler's vote, in ``LABELERS`` order."""

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(
            rf"(?iU)\b(?:{cues})\b\W{{0,3}}(?:(?:at|is|me|no|number|on|us)\W{{1,3}}){{0,2}}\z"
        )

    return [
        F.when(span.rlike(rf"\A(?:{kind.typical})\z"), 1).otherwise(kind.atypical),
        F.when(kind.is_valid(span), 1).otherwise(-1) if kind.is_valid else F.lit(0),
        F.when(F.lower(span).rlike(kind.harmless), -1)
        .when(F.lower(span).rlike(kind.known), 1)
        .otherwise(0),
        F.when(is_preceded_by(kind.cues), 1)
        .when(is_preceded_by(_NEGATIVE_CUES), -1)
        .otherwise(0),
        F.when(
            F.concat(F.right(before, F.lit(1)), after).rlike(r"[\p{L}\p{N}_]"), -1
        ).otherwise(0),
    ]


def array_scan(
    values: Column, combine: Callable[[Column, Column], Column], block_size: int = 256
) -> Column:
    """Return the prefix scan of ``values`` under ``combine``, including the initial value 0.

    Appending copies the array, so results are accumulated in blocks.
    """

    def scan_block(blocks: Column, chunk: Column) -> Column:
        carry = F.array(F.element_at(F.element_at(blocks, -1), -1))
        scanned = F.aggregate(
            chunk,
            carry,
            lambda acc, value: F.array_append(
                acc, combine(F.element_at(acc, -1), value)
            ),
        )
        return F.array_append(blocks, F.slice(scanned, 2, block_size))

    def scan(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(block_size))
        chunks = F.transform(starts, lambda start: F.slice(array, start, block_size))
        return F.flatten(F.aggregate(chunks, F.array(F.array(F.lit(0))), scan_block))

    return bind_once(values, scan)
