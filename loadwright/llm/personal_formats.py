"""PII formats: strict rules, loose rules for candidate generation, and feature extraction.

Every pattern runs in time linear in the text length. ``(*SKIP)`` stops the regex engine from
retrying at each character of a run that cannot start a match, and does not change what matches.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate

import regex

from loadwright.llm.boosting import N_BINS
from loadwright.llm.spans import SpanRule, Span

KINDS = ("email", "ip", "card", "phone")
DIGIT_COUNTS_BY_KIND = {"card": range(13, 20), "phone": range(7, 16)}
# No common card or phone number format has more digit groups than this.
MAX_GROUPS = 7
CONTEXT_CHARS = 48

# Context keywords that indicate each kind of PII, or a non-PII value with a similar format.
CUES = {
    "email": "email mail mailto contact write reply courriel correo kontakt",
    "ip": "ip ipv host server client proxy gateway login addr",
    "card": "card visa mastercard amex credit debit payment karte carte tarjeta",
    "phone": "phone tel telephone call mobile cell fax telefon téléphone teléfono handy",
    "harmless": "order invoice ref reference id isbn ean sku serial tracking ticket version v "
    "release build section chapter date total price population timestamp visit website docs "
    "install image bytes ms km eur usd",
}
COMMON_TOP_LEVEL_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "io",
    "de",
    "fr",
    "es",
    "uk",
)

_CUE_BY_WORD = {word: cue for cue, words in CUES.items() for word in words.split()}
_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({](?:dot|\.)[\])}] ?| dot |\.)"
_DATE = re.compile(
    r"(19|20)\d\d[-.][01]\d[-.][0-3]\d|[0-3]\d[-.][0-3]\d[-.](19|20)\d\d"
)
_DIGIT_GROUP = re.compile(r"\+?(?:\([0-9]+\)|[0-9]+)")
_DIGITS = re.compile(r"[0-9]+")
_LETTERS = re.compile(r"[^\W\d_]+")


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return "".join(_DIGITS.findall(text))


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _has_valid_octets(match: regex.Match) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split("."))


def _is_card_number(match: regex.Match) -> bool:
    digits = extract_digits(match[0])
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone_number(match: regex.Match) -> bool:
    return 10 <= len(extract_digits(match[0])) <= 15


STRICT_RULES = (
    SpanRule(
        "email", r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"
    ),
    SpanRule(
        "ip",
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        r"[0-9]\.[0-9]+\.[0-9]",
        _has_valid_octets,
    ),
    SpanRule("card", r"[0-9]++(?:[ -][0-9]++)*+", r"([0-9][ -]?){14}", _is_card_number),
    SpanRule("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _is_phone_number),
)
LOOSE_RULES = (
    SpanRule(
        "email",
        rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+(?:{_DOT}\w{{1,64}}+){{0,2}}{_AT}"
        rf"[\w-]{{1,64}}+(?:{_DOT}[\w-]{{1,64}}+){{1,5}}",
        rf"(?i){_AT}[^\s.]+{_DOT}[^\s.]",
    ),
    SpanRule(
        "ip",
        r"[0-9]++(*SKIP)(?:(?:\.|\[\.\]|\(\.\))[0-9]++){2,}+",
        r"[0-9][\[(]?\.[\])]?[0-9]",
    ),
    SpanRule(
        "ip",
        r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){1,7}+(?!\w)",
        r"(?i)[0-9a-f]:[0-9a-f]*:[0-9a-f]",
        lambda match: match[0].count(":") >= 2,
    ),
    SpanRule(
        "number",
        r"\+?\(?[0-9]++(?:\)?[ .-]?\(?[0-9]++)*+\)?",
        r"([0-9][ ().-]{0,3}){7}",
    ),
)


def expand_candidates(text: str, loose_spans: Iterable[Span]) -> Iterator[Span]:
    """Yield the loose spans, expanding numbers into all digit-group runs of card or phone length."""
    for span in loose_spans:
        if span.kind != "number":
            yield span
            continue
        groups = list(_DIGIT_GROUP.finditer(text, span.start, span.end))
        group_sizes = [len(group[0].strip("+()")) for group in groups]
        for first, first_group in enumerate(groups):
            for last, n_digits in enumerate(
                accumulate(group_sizes[first : first + MAX_GROUPS]), first
            ):
                for kind, valid_lengths in DIGIT_COUNTS_BY_KIND.items():
                    if n_digits in valid_lengths:
                        yield Span(kind, first_group.start(), groups[last].end())


def features(text: str, span: Span) -> list[int]:
    """Return a candidate's format and context features as integers capped at ``N_BINS - 1``."""
    left_context = text[max(0, span.start - CONTEXT_CHARS) : span.start].lower()
    right_context = text[span.end : span.end + CONTEXT_CHARS].lower()
    raw_features = [
        *(span.kind == kind for kind in KINDS),
        *_extract_format_features(text[span.start : span.end].lower()),
        *_extract_context_features(
            left_context[::-1], _LETTERS.findall(left_context)[::-1]
        ),
        *_extract_context_features(right_context, _LETTERS.findall(right_context)),
    ]
    return [min(value, N_BINS - 1) for value in raw_features]


def _extract_format_features(value: str) -> list[int]:
    digits = extract_digits(value)
    words = _LETTERS.findall(value) or [""]
    group_sizes = [len(group) for group in _DIGITS.findall(value)] or [0]
    return [
        len(value),
        len(digits),
        len(group_sizes),
        group_sizes[0],
        group_sizes[-1],
        min(group_sizes),
        max(group_sizes),
        *map(value.count, " -.(+:@["),
        int(digits[:1] or 10),
        bool(digits) and passes_luhn(digits),
        _is_ip_address(value),
        bool(_DATE.search(value)),
        " at " in value,
        "dot" in words,
        value[-1].isalpha(),
        words[-1] in COMMON_TOP_LEVEL_DOMAINS,
    ]


def _extract_context_features(context: str, words: list[str]) -> list[int]:
    """Return adjacent-character and cue-distance features for one side of a candidate.

    Both ``context`` and ``words`` must be ordered nearest first.
    """
    cues = [_CUE_BY_WORD.get(word) for word in words]
    return [
        context[:1].isalnum(),
        context[:1] in tuple("-_/=#$€"),
        context[:3].lstrip(" ().-")[:1].isdigit(),
        *(cues.index(cue) if cue in cues else N_BINS for cue in CUES),
    ]


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(re.sub(r"[\[\]()]", "", value))
    except ValueError:
        return False
    return True
