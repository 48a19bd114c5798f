"""Detect PII mentions in text and normalise each to a canonical entity."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from permitloom.llm.pii.names import FAMILY, FAMILY_NAME_SUFFIXES, GENDER_OF_TITLE

EMAIL = "email"
SECRET = "secret"
IP_ADDRESS = "ip_address"
IPV6_ADDRESS = "ipv6_address"
CARD = "card"
SOCIAL_SECURITY = "social_security"
PHONE = "phone"
IBAN = "iban"
# Entity kinds in which spaces and punctuation are only formatting.
NUMBER_KINDS = (CARD, SOCIAL_SECURITY, PHONE, IBAN)

_SECRET_LABEL = (
    r"""(?i:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)["']? *[:=] *"""
)
_SECRET_PREFIX = r"\b(?:AKIA|gh[pousr]_|sk[-_]|xox[abps]-|Bearer )"
_KEY_BLOCK = "PRIVATE KEY-----"
# To avoid matching prose, an unquoted value must directly follow "=" or contain a digit.
_UNQUOTED_VALUE = (
    r"(?:(?<==)|(?=[^\s0-9]{0,99}+[0-9]))(?=\S{6})[\w/+-]++(?:[!#$%*@.]++[\w/+-]++)*+"
)
_SECRET_PATTERNS = [
    rf"""{_SECRET_LABEL}(?:["'](?P<{SECRET}>[^\s"']{{6,}}+)["']|(?P<{SECRET}>{_UNQUOTED_VALUE}))""",
    rf"{_SECRET_PREFIX}(?P<{SECRET}>(?=[a-z_-]{{0,99}}+[0-9A-Z])[\w-]{{16,}}(?:\.[\w-]{{8,}})*)",
    rf"{_KEY_BLOCK}\s++(?P<{SECRET}>[\w+/=\s]++)-----END",
]
# A domain name has at most 127 labels.
_EMAIL = r"[\w.+%-]++@(?:[\w-]++\.){1,126}\p{L}{2,}"
_IBAN = r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9][A-Z0-9]{0,2})?\b"
_HEX = "[0-9a-fA-F]{1,4}"
_IPV6 = rf"{_HEX}(?::{_HEX}){{7}}|[0-9a-fA-F]{{4}}(?::{_HEX}){{0,5}}:(?::{_HEX}){{1,6}}"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_CARD = r"[0-9]{4}(?:[ -]?[0-9]{4}){3}|3[0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{5}"
_TEN_DIGIT_PHONE = r"(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
_NUMERIC_PII_PATTERN = rf"""(?x) (?=[0-9(+]) (?<!\w) (?<![0-9][.-]) (?:
      (?P<{IP_ADDRESS}> {_OCTET} (?:\.{_OCTET}){{3}} )
    | (?P<{CARD}> {_CARD} )
    | (?P<{SOCIAL_SECURITY}> [0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}} )
    | (?:\+?1[ .-]?)? (?P<{PHONE}> {_TEN_DIGIT_PHONE} )
    | \+ (?:[17]|[2-9][0-9]) [ .-]? (?P<{PHONE}> \(?[0-9] (?:[ .()-]{{0,2}}[0-9]){{6,11}} )
) (?!\w|[.-][0-9])"""

# (prefilter, pattern) pairs. The prefilter scans a whole block in linear time, and the pattern runs
# only on the texts it matches. Group names are entity kinds. Earlier rules win on overlap.
_DETECTION_RULES = [
    (
        f"{_SECRET_LABEL}|{_SECRET_PREFIX}|{_KEY_BLOCK}",
        regex.compile("|".join(_SECRET_PATTERNS)),
    ),
    (
        f"{_IBAN}|{_IPV6}",
        regex.compile(rf"(?P<{IBAN}>{_IBAN})|\b(?P<{IPV6_ADDRESS}>{_IPV6})\b"),
    ),
    ("@", regex.compile(rf"(?<![\w.+%-])(?P<{EMAIL}>{_EMAIL})")),
    (r"[0-9](?:[ .()-]{0,2}[0-9]){3}", regex.compile(_NUMERIC_PII_PATTERN)),
]

_TITLE = "|".join(title.capitalize() for title in GENDER_OF_TITLE)
_NAME_PREFILTER = rf"(?:\p{{Lu}}\p{{Ll}}+|(?:{_TITLE})\.) \p{{Lu}}"
_NAME_PART = r"(?:\p{Lu}[\p{Ll}\p{M}]++)++\b"
_NAME_WORD = regex.compile(rf"\b(?:\p{{Lu}}['’])?{_NAME_PART}(?:-{_NAME_PART})*+")
_NAME_GAP = regex.compile(r" (?:\p{Lu}\. )?")
_TITLE_GAP = regex.compile(r"\.? (?:\p{Lu}\. )?")
_CAPITALISED_WORD = regex.compile(rf"{_NAME_WORD.pattern}|\b\p{{Lu}}{{3,}}\b")
_FAMILY_NAME_SUFFIX = regex.compile(
    f"(?<=...)(?:{'|'.join(FAMILY_NAME_SUFFIXES)})$", regex.IGNORECASE
)


class Mention(NamedTuple):
    """A text span referring to an entity. All spellings of an entity share one ``identity``."""

    start: int
    end: int
    kind: str
    identity: str


def find_mentions(
    texts: pa.Array, given_names: Mapping[str, str]
) -> dict[int, list[Mention]]:
    """Return sorted, non-overlapping mentions by row index, for valid texts that have any."""
    rules = [*_DETECTION_RULES, (_NAME_PREFILTER, None)]
    candidate_rows = np.flatnonzero(
        pc.match_substring_regex(texts, "|".join(dict(rules)))
    )
    texts = texts.take(candidate_rows)
    mentions_by_row = {}
    for prefilter, pattern in rules:
        for index in np.flatnonzero(pc.match_substring_regex(texts, prefilter)):
            text = texts[index].as_py()
            mentions = (
                _find_pattern_mentions(text, pattern)
                if pattern
                else _find_name_mentions(text, given_names)
            )
            mentions_by_row.setdefault(int(candidate_rows[index]), []).extend(mentions)
    return {
        row: _remove_overlaps(mentions)
        for row, mentions in mentions_by_row.items()
        if mentions
    }


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces: 1 if its check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_pattern_mentions(text: str, pattern: "regex.Pattern") -> Iterator[Mention]:
    for match in pattern.finditer(text):
        kind = match.lastgroup
        identity = match[match.lastgroup]
        if kind in NUMBER_KINDS:
            identity = "".join(filter(str.isalnum, identity))
        elif kind != SECRET:
            identity = identity.lower()
        if kind != IBAN or iban_remainder(identity) == 1:
            yield Mention(*match.span(kind), kind, identity)


def _find_name_mentions(text: str, given_names: Mapping[str, str]) -> Iterator[Mention]:
    """Detect names by a title or known given name, then yield all their capitalised occurrences."""
    words = list(_NAME_WORD.finditer(text))

    def get_next_name(index: int, separator: regex.Pattern) -> str | None:
        if index + 1 == len(words):
            return None
        current, following = words[index : index + 2]
        is_adjacent = separator.fullmatch(text, current.end(), following.start())
        word = following[0].lower()
        return word if is_adjacent and word not in GENDER_OF_TITLE else None

    first_names, family_stems = {}, set()
    for index, word in enumerate(match[0].lower() for match in words):
        is_first_name = word in given_names or word in first_names
        if word in GENDER_OF_TITLE and (name := get_next_name(index, _TITLE_GAP)):
            if name in given_names or get_next_name(index + 1, _NAME_GAP):
                first_names[name] = (
                    given_names.get(name) or GENDER_OF_TITLE[word] or FAMILY
                )
            else:
                family_stems.add(_stem_family_name(name))
        elif is_first_name and (name := get_next_name(index, _NAME_GAP)):
            first_names.setdefault(word, given_names.get(word))
            family_stems.add(_stem_family_name(name))

    for match in (
        _CAPITALISED_WORD.finditer(text) if first_names or family_stems else ()
    ):
        word, stem = match[0].lower(), _stem_family_name(match[0])
        if word in first_names:
            yield Mention(*match.span(), first_names[word], word)
        elif stem.lower() in family_stems:
            yield Mention(
                match.start(), match.start() + len(stem), FAMILY, stem.lower()
            )


def _stem_family_name(family_name: str) -> str:
    return _FAMILY_NAME_SUFFIX.sub("", family_name)


def _remove_overlaps(mentions: list[Mention]) -> list[Mention]:
    non_overlapping = []
    is_covered = bytearray(max(mention.end for mention in mentions))
    for mention in mentions:
        if not any(is_covered[mention.start : mention.end]):
            is_covered[mention.start : mention.end] = b"\1" * (
                mention.end - mention.start
            )
            non_overlapping.append(mention)
    return sorted(non_overlapping)
