"""Generate surrogate values that preserve an entity's type, gender, script and format."""

import hmac
import math
import string
import unicodedata
from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from random import Random

from crashlens.llm.entities import iban_remainder, luhn_remainder

# Number of attempts that sample from the known given names, and number that preserve a value's length. Later attempts
# synthesize a name or lengthen a variable-length value, so an unused surrogate is found however many are already taken.
_LISTED_NAME_ATTEMPTS = 2
_SAME_LENGTH_ATTEMPTS = 8

# Script -> (consonants, vowels, synthetic name suffixes by style).
_NAME_PARTS_BY_SCRIPT = {
    "LATIN": (
        "bdfgklmnprstv",
        "aeiou",
        {"female": "na", "male": "ro", "neutral": "n", "family": "ley"},
    ),
    "CYRILLIC": (
        "бвгдзклмнпрст",
        "аеиоу",
        {"female": "на", "male": "мир", "neutral": "ша", "family": "нко"},
    ),
    "GREEK": (
        "βγδκλμνπρστ",
        "αειο",
        {"female": "να", "male": "νος", "neutral": "ς", "family": "λου"},
    ),
}
# Family name suffixes that indicate gender and are therefore preserved.
_GENDERED_ENDINGS = (
    "ова ева ина ская ов ев ин ский ου ος ης ας ová ova eva ska ski dóttir".split()
)


def _get_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


@cache
def _get_alphabet(sign: str) -> str:
    """Return the letters or digits with the same script and case as `sign`. Other characters map to themselves."""
    if not sign.isalnum():
        return sign
    block_start = ord(sign) // 128 * 128
    char_class = _get_script(sign), unicodedata.category(sign)
    return "".join(
        char
        for char in map(chr, range(block_start, block_start + 128))
        if (_get_script(char), unicodedata.category(char)) == char_class
    )


def _randomize_chars(value: str, rng: Random) -> str:
    return "".join(rng.choice(_get_alphabet(char)) for char in value)


def _get_hex_alphabet(sign: str) -> str:
    """Return the hex characters of the same class as `sign`, excluding zero so each value has one representation."""
    return next(
        (
            alphabet
            for alphabet in ("123456789", "abcdef", "ABCDEF")
            if sign.replace("0", "1") in alphabet
        ),
        sign,
    )


def _generate_synthetic_name(
    name: str, style: str, num_syllables: int, rng: Random
) -> str:
    if _get_script(name[0]) not in _NAME_PARTS_BY_SCRIPT:
        return _randomize_chars(name[0] * 2 * num_syllables, rng) + name[-1]
    consonants, vowels, suffixes = _NAME_PARTS_BY_SCRIPT[_get_script(name[0])]
    stem = "".join(
        rng.choice(consonants) + rng.choice(vowels) for _ in range(num_syllables)
    )
    if style == "family" and (
        gendered_suffix := next(filter(name.endswith, _GENDERED_ENDINGS), None)
    ):
        return stem + rng.choice(consonants) + gendered_suffix
    return stem + suffixes[style]


def _get_permuted_value(
    alphabets: Sequence[Sequence[str]], index: int, rng: Random
) -> list[str] | None:
    """Return element `index` of a keyed permutation of the alphabets' Cartesian product, or None if out of range."""
    num_values = math.prod(map(len, alphabets))
    if index >= num_values:
        return None
    start = rng.randrange(num_values)
    step = rng.randrange(num_values)
    while math.gcd(step, num_values) != 1:
        step += 1
    permuted_index = (start + index * step) % num_values
    symbols = []
    for alphabet in alphabets:
        permuted_index, digit = divmod(permuted_index, len(alphabet))
        symbols.append(alphabet[digit])
    return symbols


@cache
def _list_octets(width: int | None) -> list[str]:
    return [octet for octet in map(str, range(1, 256)) if width in (None, len(octet))]


def _generate_fixed_format_value(
    kind: str, identity: str, attempt: int, rng: Random
) -> str | None:
    """Generate a value in the format of `identity`, with valid check digits.

    Successive attempts return each possible value once, then None.
    """

    def sample_value(
        alphabets: Iterable[Sequence[str]], index: int = attempt, separator: str = ""
    ) -> str | None:
        symbols = _get_permuted_value(list(alphabets), index, rng)
        return symbols and separator.join(symbols)

    match kind:
        case "phone":
            return sample_value(["23456789", *map(_get_alphabet, identity[1:])])
        case "card":
            payload = sample_value([identity[0], *map(_get_alphabet, identity[1:-1])])
            return payload and payload + str(
                (luhn_remainder(identity) - luhn_remainder(payload + "0")) % 10
            )
        case "iban":
            country = identity[:2]
            account = sample_value(map(_get_alphabet, identity[4:]))
            return (
                account
                and f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"
            )
        case "ipv4" if attempt < _SAME_LENGTH_ATTEMPTS:
            return sample_value(
                (_list_octets(len(octet)) for octet in identity.split(".")),
                separator=".",
            )
        case "ipv4":
            return sample_value(
                [_list_octets(None)] * 4, attempt - _SAME_LENGTH_ATTEMPTS, "."
            )
        case "ipv6":
            return sample_value(map(_get_hex_alphabet, identity))
    return sample_value(map(_get_alphabet, identity))


class SurrogateGenerator:
    """Derives surrogates from a secret key. Without the key, the originals cannot be recovered by brute force."""

    def __init__(self, key: bytes, given_names: Mapping[str, str]) -> None:
        if not key:
            raise ValueError("surrogates need a secret key")
        self._key = key
        self._listed: dict[tuple[str, str], list[str]] = {}
        for name, gender in sorted(given_names.items()):
            self._listed.setdefault((_get_script(name[0]), gender), []).append(
                name.lower()
            )

    def propose(self, kind: str, identity: str, style: str, attempt: int) -> str | None:
        """Return the candidate surrogate for `attempt`, normalized like `identity`, or None if none are left."""
        if kind not in ("name", "email", "secret"):
            permutation_rng = Random(
                hmac.digest(self._key, f"{kind}|{identity}".encode(), "sha256")
            )
            return _generate_fixed_format_value(
                kind, identity, attempt, permutation_rng
            )
        rng = Random(
            hmac.digest(self._key, f"{kind}|{attempt}|{identity}".encode(), "sha256")
        )
        num_extra_digits = max(attempt + 1 - _SAME_LENGTH_ATTEMPTS, 0)
        extra_digits = "".join(rng.choices(string.digits, k=num_extra_digits))
        match kind:
            case "name":
                known_names = self._listed.get((_get_script(identity[0]), style))
                if known_names and attempt < _LISTED_NAME_ATTEMPTS:
                    return rng.choice(known_names)
                return "-".join(
                    _generate_synthetic_name(part, style, 2 + attempt // 3, rng)
                    for part in identity.split("-")
                )
            case "email":
                address, dot, tld = identity.rpartition(".")
                return _randomize_chars(address, rng) + extra_digits + dot + tld
            case "secret" if set(identity) <= set(string.hexdigits):
                return (
                    "".join(rng.choice(_get_hex_alphabet(char)) for char in identity)
                    + extra_digits
                )
        return _randomize_chars(identity, rng) + extra_digits


def spelled_like(written: str, kind: str, identity: str, surrogate: str) -> str:
    """Format a surrogate to match the case and separators of the original mention, `written`."""
    if kind in ("phone", "card", "iban", "ssn"):
        chars = list(written)
        positions = [i for i, char in enumerate(written) if char.isalnum()][
            -len(identity) :
        ]
        for i, char in zip(positions, surrogate, strict=False):
            chars[i] = char
        return "".join(chars) + surrogate[len(identity) :]
    if kind == "secret":
        return surrogate
    if written.isupper():
        return surrogate.upper()
    if kind == "name":
        return surrogate.title()
    return "".join(
        char.upper() if written[i : i + 1].isupper() else char
        for i, char in enumerate(surrogate)
    )
