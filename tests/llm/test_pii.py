"""All names, addresses, numbers and credentials in these tests are synthetic."""

import ipaddress
import re
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from crashlens.llm import queries
from crashlens.llm.entities import (
    GIVEN_NAMES,
    PiiDetector,
    iban_remainder,
    luhn_remainder,
)
from crashlens.llm.pii import assign_surrogates, replace_personal_data
from crashlens.llm.surrogates import SurrogateGenerator, spelled_like
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    generate_words,
    get_physical_plan,
    read_stored_rows,
    with_clashing_columns,
)
from tests.rows import table, values

KEY = b"made-up key"
DETECTOR = PiiDetector()
PRIVATE_KEY_BODY = "MadeUp0123456789+/\nMadeUp=="
ACCESS_KEY = "AKIA" + "MADEUP0123456789"


def generate_surrogates(text, attempt=0, key=KEY):
    generator = SurrogateGenerator(key, GIVEN_NAMES)
    return [
        spelled_like(
            text[start:end],
            kind,
            identity,
            generator.propose(kind, identity, style, attempt),
        )
        for start, end, kind, identity, style in DETECTOR.mentions(text)
    ]


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        (
            "Write to <Jo.Doe+x@mail7.example.com>.",
            "email",
            "Jo.Doe+x@mail7.example.com",
        ),
        ("Call +1 (279) 555-0024!!", "phone", "+1 (279) 555-0024"),
        ("or +44 20 7946 0000.", "phone", "+44 20 7946 0000"),
        ("Card 4111 1111 1111 1111,", "card", "4111 1111 1111 1111"),
        ("Mistyped 7417225527243826###", "card", "7417225527243826"),
        ("Number 000-12-3456", "ssn", "000-12-3456"),
        ("From 203.0.113.25.", "ipv4", "203.0.113.25"),
        ("From 2001:db8::7a:1 only", "ipv6", "2001:db8::7a:1"),
        ("Pay GB82 WEST 1234 5698 7654 32 now", "iban", "GB82 WEST 1234 5698 7654 32"),
        (f"key {ACCESS_KEY} here", "secret", ACCESS_KEY[4:]),
        ('TOKEN = "9233A8ECF7C5B09F"!!', "secret", "9233A8ECF7C5B09F"),
        ("db_password=Made-up99; next", "secret", "Made-up99"),
        ("Ring 279 555 0024 today", "phone", "279 555 0024"),
        ("Link fe80::1 is up", "ipv6", "fe80::1"),
        (
            "Authorization: Bearer madeUp.token-0123456789.",
            "secret",
            "madeUp.token-0123456789",
        ),
        ("postgres://bob:made-up@localhost/db", "secret", "made-up"),
        (
            f"-----BEGIN RSA PRIVATE KEY-----\n{PRIVATE_KEY_BODY}\n-----END RSA PRIVATE KEY-----",
            "secret",
            PRIVATE_KEY_BODY,
        ),
    ],
)
def test_detects_entity_and_surrogate_preserves_format(text, kind, value):
    assert [
        (mention.kind, text[mention.start : mention.end])
        for mention in DETECTOR.mentions(text)
    ] == [(kind, value)]
    assert pc.match_substring_regex(pa.array([text]), DETECTOR.cue)[0].as_py()
    (surrogate,) = generate_surrogates(text)
    assert shape(surrogate) == shape(value)
    assert (
        len(
            {
                value,
                surrogate,
                *generate_surrogates(text, key=b"another key"),
                *generate_surrogates(text, attempt=12),
            }
        )
        == 4
    )


def test_ignores_non_pii_numbers_and_words():
    text = "Version 2.0 of 2024-03-12, 10:05:00: pi is 3.1415926535897932, id 1709545987101, 1.2.3.4.5, 999.1.1.1, a@b."
    assert (
        DETECTOR.mentions(
            f"{text} The secret: nobody knows. Apache License. Mary had a lamb. "
            + "a-" * 200_000
        )
        == []
    )


def test_scans_very_long_domain_in_linear_time():
    assert DETECTOR.mentions("x@" + "a." * 500_000) == []


def test_surrogates_have_valid_check_digits_and_ranges():
    card, iban, ip_address = generate_surrogates(
        "4111111111111111, GB82WEST12345698765432, 203.0.113.25"
    )
    assert (card[0], luhn_remainder(card), iban[:2], iban_remainder(iban)) == (
        "4",
        0,
        "GB",
        1,
    )
    assert ipaddress.ip_address(ip_address)


@pytest.mark.parametrize("attempt", [8, 40, 100_000])
def test_formats_stay_valid_after_many_collisions(attempt):
    card, ssn, ip_address = generate_surrogates(
        "4111111111111111, 000-12-3456, 203.0.113.25", attempt
    )
    assert (len(card), luhn_remainder(card), shape(ssn)) == (16, 0, "999-99-9999")
    assert ipaddress.ip_address(ip_address)


def test_assigns_last_free_values_and_raises_when_format_is_exhausted(spark):
    def assign(real_digits):
        entities_df = table(
            spark,
            "kind string, identity string, style string",
            [("ssn", digit, "") for digit in real_digits],
        )
        return values(
            assign_surrogates(entities_df, SurrogateGenerator(KEY, {})), "surrogate"
        )

    assert assign("01234") == list("56789")
    with pytest.raises(ValueError, match="no free value"):
        assign("012345")


def test_detects_unlisted_names_by_pattern():
    def detect_names(text):
        return [
            text[mention.start : mention.end] for mention in DETECTOR.mentions(text)
        ]

    rng = Random(1)
    templates = (
        "{} wrote back.",
        "Yesterday {} left",
        "We met {}, who is tall.",
        "Signed: {}",
    )
    people = [
        "Kevin Quill",
        "Nancy Brook",
        "Wei Zhou",
        "Maria de Vane",
        "John Fitzroy Kendry",
        "Ines K. van der Holt",
    ]
    people += [
        " ".join(generate_words(rng, rng.randint(2, 3))).title() for _ in range(200)
    ]
    detected = [
        detect_names(template.format(person)) == re.findall(r"\b[A-Z]\w+", person)
        for person in people
        for template in templates
    ]
    assert all(detected[: 6 * len(templates)]) and sum(detected) >= 0.95 * len(detected)
    assert (
        detect_names(
            "In New York, the Free Software Foundation met. On Monday Quiet Rivers ran: quiet they are."
        )
        == []
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    rewritten_df = replace_personal_data(documents(spark, []), KEY)
    assert values(rewritten_df) == []
    assert not re.search("Python|Arrow", get_physical_plan(rewritten_df))


def test_name_surrogates_preserve_gender_and_script():
    text = "Mary Quill, John McVane, Анна Ветрова, Νικόλαος Λαμπρος and Mrs. Xyla Brook"
    assert pc.match_substring_regex(pa.array(["Анна Ветрова"]), DETECTOR.cue)[0].as_py()
    listed_names = generate_surrogates(text)
    synthetic_names = generate_surrogates(text, attempt=2)
    assert [GIVEN_NAMES[name] for name in listed_names[::2]] == [
        "female",
        "male",
        "female",
        "male",
        "female",
    ]
    assert [name[-2:] for name in synthetic_names[::2]] == [
        "na",
        "ro",
        "на",
        "ος",
        "na",
    ]
    assert re.fullmatch(
        "([A-Z][a-zéç]+ ){4}[А-Я][а-я]+ [А-Я][а-я]+ова [Ά-ώ]+ [Ά-ώ]+ος( [A-Z][a-z]+){2}",
        " ".join(listed_names),
    )


def test_surrogates_are_consistent_across_documents_and_spellings(spark):
    rows = [
        (21, "Mary Quill|+1 (279) 555-0024|Jo@example.com|QUILL"),
        (22, "Dr. Quill|279.555.0024|JO@EXAMPLE.COM"),
        (22, "Dr. Quill|279.555.0024|JO@EXAMPLE.COM"),
        (None, "é " * 500_000 + "|jo@example.com"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), *rows])
    )
    rewritten_df = replace_personal_data(docs_df, KEY)
    *unchanged, first, second, duplicate, last = values(
        rewritten_df, "doc_id", "text", "entities"
    )
    assert unchanged == [
        (doc_id, text, []) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    given_name, surname, phone, email, upper_surname = (
        first[1][span["start"] : span["end"]] for span in first[2]
    )
    assert first[1] == f"{given_name} {surname}|{phone}|{email}|{upper_surname}"
    assert not re.search("Mary|Quill|555-0024|example", first[1])
    assert upper_surname == surname.upper()
    assert (
        second[1]
        == duplicate[1]
        == f"Dr. {surname}|{'.'.join(re.findall('[0-9]+', phone)[1:])}|{email.upper()}"
    )
    assert last[1] == "é " * 500_000 + "|" + email.lower()
    assert_clashing_columns_preserved(rewritten_df)


def test_retries_collisions_until_surrogates_are_unique_and_differ_from_real_values(
    spark,
):
    names = [name for name in GIVEN_NAMES if name.isascii()]
    originals = [
        *(f"{name} Quill" for name in names),
        *(".".join(f"{number:04d}") for number in range(1111, 1411)),
    ]
    rewritten = values(
        replace_personal_data(documents(spark, enumerate(originals)), KEY), "text"
    )
    surrogates = {text.split()[0] for text in rewritten}
    assert len(surrogates) == len(originals)
    assert not surrogates & {text.split()[0] for text in originals}


def test_query_replaces_all_pii_and_leaves_other_documents_unchanged(spark, medium_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\([0-9]{3}\) 555-[0-9]{4}|(?:[0-9]+\.){3}[0-9]+|[0-9a-f]{16,}",
        re.IGNORECASE,
    )
    before = dict(read_stored_rows(medium_dir, "documents", "doc_id", "text"))
    after = dict(
        values(
            queries.surrogate_texts(spark, medium_dir, "made-up key"), "doc_id", "text"
        )
    )
    pii_values = {
        value for text in before.values() for value in pii_pattern.findall(text)
    }
    output_text = "".join(after.values())
    assert len(pii_values) > 40
    assert not any(value in output_text for value in pii_values)
    assert {n for n in before if before[n] != after[n]} == {
        n for n in before if pii_pattern.search(before[n])
    }


def test_query_requires_secret_key(spark, small_dir, monkeypatch):
    monkeypatch.delenv("SURROGATE_KEY", raising=False)
    with pytest.raises(ValueError, match="secret key"):
        queries.surrogate_texts(spark, small_dir)
