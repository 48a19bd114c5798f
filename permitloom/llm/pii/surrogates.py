"""Generate entity surrogates from a secret key and format them to match the original."""

import hmac
import string
import unicodedata
from functools import cache
from itertools import chain, repeat
from random import Random

from permitloom.llm.pii.detection import (
    CARD,
    EMAIL,
    IBAN,
    IP_ADDRESS,
    NUMBER_KINDS,
    SECRET,
    iban_remainder,
)
from permitloom.llm.pii.names import (
    GIVEN_NAME_SUFFIXES,
    GIVEN_NAMES,
    NAME_KINDS,
    SYLLABLES,
)

# Number of attempts that preserve the original length. Later attempts generate longer values, so
# every entity gets a surrogate even when its format's value space is exhausted.
FORMAT_PRESERVING_ATTEMPTS = 8
# Number of attempts that pick a real given name before falling back to synthetic names.
_REAL_NAME_ATTEMPTS = 2
_OCTETS_BY_LENGTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}


def generate_surrogate(key: bytes, kind: str, identity: str, attempt: int) -> str:
    """Generate an entity's surrogate for ``attempt``. Without the key, only the format leaks."""
    rng = Random(hmac.digest(key, f"{kind}/{attempt}/{identity}".encode(), "sha256"))
    extra_length = max(attempt + 1 - FORMAT_PRESERVING_ATTEMPTS, 0)
    if kind in NAME_KINDS:
        return _generate_name(rng, kind, identity, attempt)
    if kind == EMAIL:
        user, _, domain = identity.rpartition("@")
        *labels, tld = domain.split(".")
        new_labels = (
            label if label == "example" else _randomize_characters(rng, label)
            for label in labels
        )
        return f"{_randomize_characters(rng, user + 'a' * extra_length)}@{'.'.join(new_labels)}.{tld}"
    if kind == IP_ADDRESS:
        octet_ranges = (_OCTETS_BY_LENGTH[len(octet)] for octet in identity.split("."))
        octets = (
            rng.choice(range(1, 128 << extra_length) if extra_length else octet_range)
            for octet_range in octet_ranges
        )
        return ".".join(map(str, octets))
    surrogate = _randomize_characters(rng, identity + "0" * extra_length)
    if kind == CARD:
        payload = identity[0] + surrogate[1:-1]
        return payload + str(
            (luhn_remainder(identity) - luhn_remainder(payload + "0")) % 10
        )
    if kind == IBAN:
        country, account = identity[:2], surrogate[4:]
        return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
    return surrogate


def match_original_format(original: str, kind: str, surrogate: str) -> str:
    """Apply the original mention's digit grouping or letter case to the surrogate."""
    if kind in (SECRET, IP_ADDRESS):
        return surrogate
    if kind in NUMBER_KINDS:
        digits = iter(surrogate)
        return "".join(
            chain((next(digits) if c.isalnum() else c for c in original), digits)
        )
    if original.isupper():
        return surrogate.upper()
    if kind in NAME_KINDS:
        return surrogate.title()
    pairs = zip(surrogate, chain(original, repeat("")))
    return "".join(new.upper() if old.isupper() else new for new, old in pairs)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum of a card number: 0 if its check digit is valid."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def _generate_name(rng: Random, kind: str, identity: str, attempt: int) -> str:
    script = _get_script(identity[0])
    if script not in SYLLABLES:
        return _randomize_characters(
            rng, identity + identity[0] * (attempt // FORMAT_PRESERVING_ATTEMPTS)
        )
    if attempt < _REAL_NAME_ATTEMPTS and (script, kind) in GIVEN_NAMES:
        return "-".join(
            rng.choice(GIVEN_NAMES[script, kind]) for _ in identity.split("-")
        )
    consonants, vowels = SYLLABLES[script]
    letter_choices = [consonants, vowels] * (2 + attempt // 3) + [consonants]
    suffix = GIVEN_NAME_SUFFIXES[script].get(kind, "")
    return "-".join(
        "".join(map(rng.choice, letter_choices)) + suffix for _ in identity.split("-")
    )


def _randomize_characters(rng: Random, text: str) -> str:
    """Replace each letter or digit with a random one of the same script and case; hex stays hex."""
    is_hex = (len(text) >= 16 or ":" in text) and set(text) <= {*string.hexdigits, ":"}
    letters = "abcdef" if is_hex else string.ascii_lowercase
    charsets = (string.digits, letters, letters.upper())

    def get_charset(character: str) -> str:
        if character.isascii() or not character.isalnum():
            return next(
                (charset for charset in charsets if character in charset), character
            )
        return _get_alphabet(
            ord(character) & ~0x7F, _get_script_and_category(character)
        )

    return "".join(rng.choice(get_charset(character)) for character in text)


@cache
def _get_alphabet(page_start: int, style: tuple[str, str]) -> str:
    """Return the characters of a given script and Unicode category in a 128-code-point page."""
    page = map(chr, range(page_start, page_start + 0x80))
    return "".join(
        character for character in page if _get_script_and_category(character) == style
    )


def _get_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]


def _get_script_and_category(character: str) -> tuple[str, str]:
    return _get_script(character), unicodedata.category(character)
