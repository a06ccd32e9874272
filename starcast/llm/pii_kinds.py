"""PII entity kinds and their detection, normalization, generation and formatting rules."""

from collections.abc import Callable
from dataclasses import dataclass
from string import digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    least,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from starcast.llm.rows import let

# Common given names by script and gender. Each is replaced by another from the same list.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Claudia Elizabeth Emily Emma Fatima Isabel "
        "Jennifer Julia Laura Linda Lucía Margaret Maria Mary Olivia Priya Sarah Sophie Susan"
    ),
    ("latin", "male"): (
        "Ahmed Andrew Carlos Charles Daniel David Diego François Jacques James Javier John José "
        "Joseph Klaus Luis Michael Paul Peter Pierre Richard Robert Thomas William Wolfgang"
    ),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία",
    ("greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}

# Honorifics that precede a name. They are preserved, along with any gender they indicate.
TITLES = (
    "Dr",
    "Frau",
    "Herr",
    "Miss",
    "Mlle",
    "Mme",
    "Mr",
    "Mrs",
    "Ms",
    "Prof",
    "Sr",
    "Sra",
)
# Mr and Mrs in Arabic and Hindi. Without capitalization, only the next word is known to be a name.
CASELESS_TITLES = ("السيد", "السيدة", "श्री", "श्रीमती")

# Gender-specific suffixes of Russian, Polish and Greek surnames.
GENDERED_ENDING = "(?:[оеё]ва?|ина?|ский|ская|[oe]va?|sk[ia]|ος|ης|ας|ου)$"

# Each character is replaced by one from the same class: (class pattern, replacement characters).
ALPHABETS = (
    (r"\p{N}", digits),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстх"),
    ("[αεηιουωάέήίόύώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"[\p{IsArabic}&&\p{L}]", "بتجحدرزسشصعفقكلمنهوي"),
    (r"\p{IsArmenian}", "աբգդեզթիլկհմնոպսվտր"),
    (r"[\p{IsDevanagari}&&\p{L}]", "कगचजतदनपबमयरलवशसह"),
    (r"\p{IsGeorgian}", "აბგდევზთიკლმნოპრსტუ"),
    (r"\p{IsHan}", "山川田中本木林森高石井村明文安平"),
    (r"\p{IsHangul}", "강김민박서수영오윤이임장정조준지최한"),
    (r"[\p{IsHebrew}&&\p{L}]", "אבגדהוזחטילסעקרשת"),
    (r"\p{IsHiragana}", "あいかきこさしたとなのはひまみゆり"),
    (r"\p{IsKatakana}", "アイカキコサシタトナノハヒマミユリ"),
    (r"[\p{IsThai}&&\p{L}]", "กคงจชดตทนบปพมยรลวส"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)

# Mentions cannot be adjacent to these characters. Caseless scripts may omit spaces around numbers.
WORD_CHARACTER = r"[\p{LC}\p{N}]"

_NAME_WORD = r"\p{Lu}['’]?\p{L}++"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_MAILBOX = r"[\p{L}\p{N}._%+-]"
_LABEL = r"[\p{L}\p{N}-]++"
_HEXTET = r"(?::\p{XDigit}{1,4}+)"
_NONZERO_HEX = "1-9a-fA-F"


@dataclass(frozen=True)
class EntityKind:
    """An entity kind whose mentions match a preserved prefix, ``lead``, followed by ``value``.

    Mentions with the same ``canonical`` form are one entity. ``invent`` generates a surrogate from
    that form and a seed, and ``render`` formats it to match a given mention.
    """

    name: str
    lead: str
    value: str
    canonical: Callable[[Column], Column]
    invent: Callable[[Column, Column], Column]
    render: Callable[[Column, Column], Column]


def build_person_kind(given_names: list[str]) -> EntityKind:
    """Build a kind for names of up to three capitalized words, found by title or known given name.

    Each word is a separate entity, so "Anna Miller" and "Mrs. Miller" get the same surname.
    """
    title_pattern = rf"(?:{'|'.join(TITLES)})\.? {_NAME_WORD}"
    given_name_pattern = rf"(?:{'|'.join(given_names)})(?!\p{{L}})"
    cased = rf"(?=\p{{Lu}})(?:{title_pattern}|{given_name_pattern})(?:[ -]{_NAME_WORD}(?!{_MAILBOX}*+@)){{0,2}}"
    letter = r"[\p{Lo}\p{M}]"
    caseless = (
        rf"(?=\p{{Lo}})(?<!{letter})(?:{'|'.join(CASELESS_TITLES)}) \p{{Lo}}{letter}++"
    )
    return EntityKind(
        "name", "", f"(?:{cased}|{caseless})", lower, _generate_surname, _match_case
    )


def _seeded_index(seed: Column, index: Column, num_choices: Column) -> Column:
    return pmod(xxhash64(seed, index), num_choices).cast("int")


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(split(text, ""), func), "")


def _scramble(text: Column, seed: Column, alphabets: tuple = ALPHABETS) -> Column:
    def replace_character(character: Column, index: Column) -> Column:
        lowercase = lower(character)
        matching_alphabets = (
            when(lowercase.rlike(pattern), alphabet) for pattern, alphabet in alphabets
        )
        replacement = let(
            coalesce(*matching_alphabets, character),
            lambda alphabet: substring(
                alphabet, _seeded_index(seed, index, length(alphabet)) + 1, 1
            ),
        )
        return when(character == lowercase, replacement).otherwise(upper(replacement))

    return _map_characters(text, replace_character)


def _scramble_before_suffix(suffix_pattern: str, text: Column, seed: Column) -> Column:
    stem = regexp_replace(text, suffix_pattern, "")
    return concat(_scramble(stem, seed), regexp_extract(text, suffix_pattern, 0))


def _generate_surname(name: Column, seed: Column) -> Column:
    return _scramble_before_suffix(f"(?<=..){GENDERED_ENDING}", name, seed)


def _generate_email(address: Column, seed: Column) -> Column:
    return _scramble_before_suffix(r"\.[^.]*$", address, seed)


def _generate_secret(secret: Column, seed: Column) -> Column:
    hex_surrogate = _scramble(secret, seed, ((r"\d", digits), ("[a-f]", "abcdef")))
    return when(secret.rlike(r"^\p{XDigit}+$"), hex_surrogate).otherwise(
        _scramble(secret, seed)
    )


def _generate_digits(number: Column, seed: Column) -> Column:
    return _map_characters(
        number, lambda _, index: _seeded_index(seed, index, lit(10)).cast("string")
    )


def _generate_ipv4_address(_: Column, seed: Column) -> Column:
    return concat_ws(
        ".", *(_seeded_index(seed, lit(octet), lit(254)) + 1 for octet in range(4))
    )


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a card number with the same length and first digit, and a valid Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        weighted = transform(
            split(reverse(payload), ""),
            lambda digit, index: digit.cast("int") * (2 - index % 2),
        )
        total = aggregate(
            weighted, lit(0), lambda acc, n: acc + n + (n > 9).cast("int")
        )
        return concat(payload, pmod(-total, lit(10)).cast("string"))

    middle = substring(number, 2, length(number) - 2)
    return let(
        concat(substring(number, 1, 1), _generate_digits(middle, seed)),
        append_check_digit,
    )


def _generate_iban(account: Column, seed: Column) -> Column:
    """Generate an IBAN of the same country and length with valid ISO 7064 mod 97-10 check digits."""
    country = substring(account, 1, 2)

    def accumulate_mod97(acc: Column, character: Column) -> Column:
        return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

    def add_check_digits(bban: Column) -> Column:
        remainder = aggregate(
            split(concat(bban, country, lit("00")), ""), lit(0), accumulate_mod97
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), bban)

    return let(
        _scramble(substr(account, lit(5)), seed, ((r"\d", digits),)), add_check_digits
    )


def _extract_digits(mention: Column, kept: str = "0-9") -> Column:
    return regexp_replace(mention, f"[^{kept}]", "")


def _match_digit_format(mention: Column, number: Column, filled: str = "0-9") -> Column:
    """Replace the mention's digits with ``number``, right-aligned, prepending any extra digits."""

    def replace_digit(character: Column, index: Column) -> Column:
        offset_from_end = length(_extract_digits(substr(mention, index + 1), filled))
        digit = substring(number, -offset_from_end, 1)
        return when(character.rlike(f"[{filled}]"), digit).otherwise(character)

    num_extra_digits = length(number) - length(_extract_digits(mention, filled))
    return concat(
        left(number, num_extra_digits), _map_characters(mention, replace_digit)
    )


def _match_case(mention: Column, surrogate: Column) -> Column:
    def apply_case(character: Column, index: Column) -> Column:
        original = substring(mention, least(index + 1, length(mention)), 1)
        return when(original == lower(original), character).otherwise(upper(character))

    return _map_characters(surrogate, apply_case)


def _build_hex_address_kind(
    name: str, prefix_pattern: str, value_pattern: str
) -> EntityKind:
    """Build a hex address kind that preserves zeros, so compressed and expanded forms agree."""

    def render(mention: Column, surrogate: Column) -> Column:
        cased = when(mention == lower(mention), surrogate).otherwise(upper(surrogate))
        return _match_digit_format(mention, cased, _NONZERO_HEX)

    return EntityKind(
        name,
        prefix_pattern,
        rf"(?=[0:]{{0,34}}+[{_NONZERO_HEX}]){value_pattern}(?!:?{WORD_CHARACTER})",
        lambda address: lower(_extract_digits(address, _NONZERO_HEX)),
        lambda address, seed: _scramble(address, seed, ((".", "123456789abcdef"),)),
        render,
    )


# If two kinds match at the same position, the one listed first takes precedence.
STRUCTURED_KINDS = (
    EntityKind(
        "email",
        "",
        rf"(?<!{_MAILBOX}){_MAILBOX}++@{_LABEL}(?:\.{_LABEL}){{1,8}}",
        lower,
        _generate_email,
        _match_case,
    ),
    EntityKind(
        "secret",
        r"""(?i:api[_-]?key|password|secret|token)["']? {0,3}[=:] {0,3}["']?|AKIA|ghp_|sk-""",
        r"(?=[A-Za-z_+/-]*+\d|[A-Z]{16})[\w+/-]{8,}+",
        lambda secret: secret,
        _generate_secret,
        lambda _, surrogate: surrogate,
    ),
    EntityKind(
        "ip_address",
        "",
        rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
        lambda address: regexp_replace(address, r"\b0+(?=\d)", ""),
        _generate_ipv4_address,
        lambda _, surrogate: surrogate,
    ),
    _build_hex_address_kind(
        "ipv6_address",
        r"[23]\p{XDigit}{3}|(?i:fd\p{XDigit}{2}|fe80)",
        rf"(?:{_HEXTET}{{7}}|{_HEXTET}{{0,6}}:{_HEXTET}{{1,6}})",
    ),
    _build_hex_address_kind("mac_address", "", r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}"),
    EntityKind(
        "iban",
        "",
        r"[A-Z]{2}\d\d(?: ?[A-Z]{4})?(?: ?\d{4}){2,7}(?: ?\d{1,3})?"
        + f"(?!{WORD_CHARACTER})",
        lambda account: replace(account, lit(" ")),
        _generate_iban,
        lambda mention, account: _match_digit_format(mention, _extract_digits(account)),
    ),
    EntityKind(
        "card",
        "",
        r"\d{4}(?:\d{11,12}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})"
        + f"(?!{WORD_CHARACTER})",
        _extract_digits,
        _generate_card_number,
        _match_digit_format,
    ),
    EntityKind(
        "ssn",
        "",
        r"\d{3}-\d\d-\d{4}(?!-?\d)",
        _extract_digits,
        _generate_digits,
        _match_digit_format,
    ),
    EntityKind(
        "phone",
        r"(?:\+1[ .-]?)?",
        r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)",
        _extract_digits,
        _generate_digits,
        _match_digit_format,
    ),
    EntityKind(
        "phone",
        r"\+(?=(?:[ ().-]{0,2}\d){9})(?:\d{1,3}[ .-]|[17]|\d\d)",
        r"(?:\(\d{1,4}\) ?)?\d{1,12}+(?:[ -]\d{2,8}+(?!\.\d)){0,4}(?!\d)",
        _extract_digits,
        _generate_digits,
        _match_digit_format,
    ),
)
