"""Detect PII and credentials in text, and resolve which mentions refer to the same entity."""

import ipaddress
from collections.abc import Iterator, Mapping
from functools import cache
from typing import NamedTuple

import regex

# Common given names by gender, in three scripts. Pass a fuller list for production use in a given language.
_FEMALE_NAMES = """
    Alice Amanda Anna Barbara Camille Carmen Claire Elizabeth Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica
    Julia Karen Laura Linda Lucia Margaret Maria Marie Mary Monika Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan
    Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
    Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία"""
_MALE_NAMES = """
    Ahmed Andrew Antonio Carlos Charles Daniel David Edward François George Hans James Javier John José Joseph Juan
    Klaus Luis Matthew Michael Miguel Mohammed Paul Peter Pierre Rahul Richard Robert Stefan Steven Thomas William
    Wolfgang
    Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей
    Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης"""
GIVEN_NAMES = dict.fromkeys(_FEMALE_NAMES.split(), "female") | dict.fromkeys(
    _MALE_NAMES.split(), "male"
)

# Honorifics, mapped to the gender they imply.
_TITLES = (
    dict.fromkeys(
        ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Sra", "Señora"), "female"
    )
    | dict.fromkeys(("Mr", "Herr", "Monsieur", "Sr", "Señor"), "male")
    | dict.fromkeys(("Dr", "Prof", "Mx"), "neutral")
)

# Lowercase particles that occur within family names.
_NAME_PARTICLES = (
    "al bin da das de del della den der di dos du el ibn la le ten ter van von".split()
)
# Capitalized words that start a sentence or a date and are not part of an adjacent name.
_STOP_WORDS = frozenset(
    """About After All Also An And As Ask At Before But By Call Contact Dear For From Hello Her Hi His How If In Is It
    Its Meet My No Not Of On Or Our Please See So Thanks That The Their Then There These They This To Today Was We What
    When Where While Who Why With Yes Yesterday You Your Der Die Das Ein Eine Le La Les Un Une El Los Las Una
    Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March July September October November
    December""".split()
)
# Words indicating that a capitalized phrase names a place, an institution, a work or a product.
_NON_PERSON_WORDS = frozenset(
    """Act Agency Airport Association Avenue Award Bank Bay Bridge Center Centre Church City Club Code College Committee
    Commons Company Conference Copyright Corp Corporation Council County Court Day Department Domain East Foundation
    General Government Group Hospital Hotel House Inc Institute International Island Journal Kingdom Lake League Library
    Licence License Ltd Ministry Mount Museum National New News North Ocean Office Park Party Policy Press Project
    Public Republic Reserved Rights River Road Saint San Santa School Sea Service Services Society Software South Square
    State States Station Street System Systems Terms Times Union United University Valley Version War West
    World""".split()
)

_NATIONAL_PHONE_DIGITS = 10
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_STRUCTURED_PII_PATTERN = regex.compile(
    rf"""(?<!\w)(?:
        (?<![.%+-])[.%+-]*+(?P<email>\w[\w.%+-]*+@(?:[\w-]++\.){{1,126}}\p{{L}}{{2,}})
      | (?:AKIA|ASIA)(?P<secret>[A-Z0-9]{{16}})(?!\w)
      | (?:gh[oprsu]_|sk_live_|sk-|xox[abp]-)(?P<secret>[A-Za-z0-9_-]{{20,}})
      | (?i:(?:[a-z]{{1,20}}_){{0,3}}(?:password|passwd|secret|token|api_?key|access_key))["']?
        (?:[ ]?=|:(?=[ ]?\S{{0,64}}[0-9]))[ ]?["']?(?P<secret>[^\s"']{{5,}}[^\W_])
      | (?i:bearer)[ ](?=\S{{0,64}}[0-9])(?P<secret>[\w.~+/-]{{15,}}\w)
      | (?<=://)[^\s:/@]{{0,64}}:(?P<secret>[^\s/@]{{1,256}})@
      | PRIVATE[ ]KEY(?:[ ]BLOCK)?-----\s*+(?P<secret>[A-Za-z0-9+/=\s]{{15,}}[A-Za-z0-9+/=])
      | (?P<iban>[A-Z]{{2}}[0-9]{{2}}(?:[ ]?[A-Z0-9]{{4}}){{2,7}}(?:[ ]?[A-Z0-9]{{1,3}})?)(?!\w)
      | (?P<ipv6>(?:(?:[0-9A-Fa-f]{{1,4}}::?){{2,7}}|[23Ff][0-9A-Fa-f]{{2}}[0-9]::)[0-9A-Fa-f]{{1,4}})(?!\w)
      | (?<![0-9]\.)(?:
            (?P<card>[0-9]{{13,19}}|[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{5}})
          | (?P<ssn>[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})
          | (?P<ipv4>{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}})
          | (?P<phone>(?:\+[0-9]{{1,3}}[ .-]?)?(?:\([0-9]{{3}}\)[ ]?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}
              | \+[0-9](?:[ .()-]{{0,2}}[0-9]){{7,14}})
        )(?!\w|\.[0-9])
    )""",
    regex.VERBOSE,
)
_STRUCTURED_PII_PREFILTER = (
    "[0-9@=]|:[A-Fa-f]|gh[oprsu]_|sk[_-]|xox|A[KS]IA|PRIVATE KEY"
)
_CAPITALIZED_WORD = (
    r"\p{Lu}\p{Ll}+(?:\p{Lu}\p{Ll}+)?(?:-\p{Lu}\p{Ll}+)?|O'\p{Lu}\p{Ll}+"
)
_NAME_SEPARATOR = rf" (?:\p{{Lu}}\. |(?:{'|'.join(_NAME_PARTICLES)}) ){{0,3}}"
_NAME_WORD = rf"(?P<word>{_CAPITALIZED_WORD})(?!\w)(?<!\b\L<not_names>)"
_FULL_NAME_PATTERN = regex.compile(
    rf"(?<!\w)(?=\p{{Lu}})(?:(?P<title>\L<titles>)\.? |{_NAME_WORD}{_NAME_SEPARATOR})"
    rf"{_NAME_WORD}(?:{_NAME_SEPARATOR}{_NAME_WORD}){{0,2}}",
    titles=list(_TITLES),
    not_names=[*_STOP_WORDS, *_TITLES],
)
_SENTENCE_START = regex.compile(r"(?<=(?:\A|[.!?]\s|\n)\s{0,8})")
_SUBJECT_CONTEXT_PATTERN = regex.compile(
    r"[,:'’]|$| [(<]"
    r"| (?:and|can|did|from|had|has|is|left|met|of|said|was|went|who|will|would|wrote|[a-z]+(?:ed|s))\b",
    regex.MULTILINE,
)
_LOWER_CASE_WORD = regex.compile(r"(?<![\w@./-])\p{Ll}+(?![\w@]|\.\w)")
_NAME_CANDIDATE_PATTERN = regex.compile(
    rf"(?<!\w)(?:{_CAPITALIZED_WORD}|\p{{Lu}}{{2,}})(?!\w)"
)
_NOT_ALPHANUMERIC = regex.compile(r"[\W_]")


class Mention(NamedTuple):
    """A character span. Mentions with equal `kind` and `identity` refer to one entity, regardless of formatting."""

    start: int
    end: int
    kind: str
    identity: str
    style: str = ""  # names only: "family", or the gender of a given name


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _canonicalize_value(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of a value, or None if it fails validation for its kind."""
    stripped = _NOT_ALPHANUMERIC.sub("", raw_value)
    match kind:
        case "phone":
            # Drop the country code: it is neither replaced nor needed to match equivalent numbers.
            return (
                stripped[-_NATIONAL_PHONE_DIGITS:]
                if len(stripped) > _NATIONAL_PHONE_DIGITS or raw_value[0] != "+"
                else stripped[2:]
            )
        case "card":
            # Accept 16 digits even if the Luhn check fails, since a mistyped number still identifies its owner.
            return (
                stripped
                if len(stripped) == 16 or luhn_remainder(stripped) == 0
                else None
            )
        case "iban":
            return stripped if iban_remainder(stripped) == 1 else None
        case "ssn":
            return stripped
        case "ipv4":
            return ".".join(str(int(octet)) for octet in raw_value.split("."))
        case "ipv6":
            try:
                return ipaddress.IPv6Address(raw_value).compressed
            except ValueError:
                return None
        case "email":
            return raw_value.lower()
    return raw_value


def _is_plausible_name(match: regex.Match) -> bool:
    """Return whether a capitalized phrase could be a person's name.

    Any word is capitalized at the start of a sentence, so a two-word match there must be a subject or a whole line.
    """
    words = match.captures("word")
    if len(set(words)) < len(words) or not _NON_PERSON_WORDS.isdisjoint(words):
        return False
    starts_sentence = _SENTENCE_START.match(match.string, match.start())
    return (
        len(words) > 2
        or not starts_sentence
        or bool(_SUBJECT_CONTEXT_PATTERN.match(match.string, match.end()))
    )


class PiiDetector:
    """Detects email and IP addresses, phone, card, bank and social security numbers, credentials and person names.

    A name is a sequence of capitalized words with optional initials and particles. An honorific or a known given name
    confirms the match. Any other sequence of two to four words is accepted heuristically, unless one of them indicates
    a place or an institution, or also appears in lowercase in the same text. This favors recall, so some titles and
    brands are flagged too. Once a person is detected in a text, each part of their name is also matched on its own.
    """

    def __init__(self, given_names: Mapping[str, str] = GIVEN_NAMES) -> None:
        self.given_names = dict(given_names)
        # Prefilter pattern: matches every text that contains an entity and is much cheaper than full detection.
        self.cue = "|".join(
            [
                _STRUCTURED_PII_PREFILTER,
                rf"\p{{Lu}}\p{{Ll}}+{_NAME_SEPARATOR}\p{{Lu}}",
                *map(regex.escape, _TITLES),
            ]
        )

    def _people(self, text: str) -> Iterator[tuple[str | None, list[str]]]:
        """Yield the honorific (or None) and name parts of each person detected in the text."""
        get_lowercase_words = cache(lambda: set(_LOWER_CASE_WORD.findall(text)))
        for match in _FULL_NAME_PATTERN.finditer(text):
            title, words = match["title"], match.captures("word")
            given_name_indices = [
                index
                for index, word in enumerate(words[:-1])
                if word in self.given_names
            ]
            if title or given_name_indices:
                yield title, words[0 if title else given_name_indices[0] :]
            elif _is_plausible_name(match) and not any(
                word.lower() in get_lowercase_words() for word in words
            ):
                yield None, words

    def _names(self, text: str) -> Iterator[Mention]:
        styles = {}
        for title, (*given_names, family_name) in self._people(text):
            if family_name not in given_names:
                styles.setdefault(family_name.lower(), "family")
                gender = next(
                    filter(None, map(self.given_names.get, given_names)),
                    _TITLES.get(title, "neutral"),
                )
                styles |= {
                    name.lower(): self.given_names.get(name, gender)
                    for name in given_names
                }
        for match in _NAME_CANDIDATE_PATTERN.finditer(text) if styles else ():
            if style := styles.get(identity := match[0].lower()):
                yield Mention(*match.span(), "name", identity, style)

    def mentions(self, text: str) -> list[Mention]:
        """Return non-overlapping mentions in text order. On overlap, prefer the earliest, then the longest."""
        candidates = list(self._names(text))
        for match in _STRUCTURED_PII_PATTERN.finditer(text):
            if identity := _canonicalize_value(kind := match.lastgroup, match[kind]):
                candidates.append(Mention(*match.span(kind), kind, identity))
        non_overlapping = []
        for mention in sorted(
            candidates, key=lambda mention: (mention.start, -mention.end)
        ):
            if not non_overlapping or mention.start >= non_overlapping[-1].end:
                non_overlapping.append(mention)
        return non_overlapping
