"""PII entity types and their detection, normalisation, surrogate generation and formatting."""

from __future__ import annotations

import hmac
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import starmap
from operator import or_
from typing import NamedTuple
from unicodedata import normalize

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    left,
    length,
    lit,
    lower,
    lpad,
    nvl,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    size,
    split,
    str_to_map,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from fundsieve.llm.frames import let

# Common given names by script and gender. A surrogate comes from the same list as the original.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Amélie Anna Barbara Camille Carmen Claire Elizabeth Emily Emma "
    "Fatima Hannah Isabel Jane Jennifer Julia Laura Linda Lucía Maria María Marie Mary Monika "
    "Olivia Patricia Petra Priya Sarah Sofia Sophie Susan",
    (
        "Latin",
        "male",
    ): "Ahmed Antonio Bob Carlos Charles Daniel David François Hans Jacques James "
    "Javier John José Juan Jürgen Klaus Luis Michael Miguel Paul Peter Pierre Richard Robert "
    "Stefan Thomas William",
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Павел Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος",
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra"
GENDERED_TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Señora Sra",
    "male": "Mr Herr Monsieur Señor Sr",
}

# Consonants, vowels and gendered suffixes used to generate synthetic given names.
NAME_PHONEMES = {
    "Latin": ("b d f g k l m n p r s t v", "a e i o u"),
    "Cyrillic": ("б в г д к л м н п р с т", "а е и о у"),
    "Greek": ("γ δ θ κ λ μ ν π ρ σ τ", "α ε η ι ο"),
}
NAME_ENDINGS = {
    ("Latin", "female"): "a ia ina ella ette",
    ("Latin", "male"): "o us an ert ard",
    ("Cyrillic", "female"): "а ия ина",
    ("Cyrillic", "male"): "ий ей ан",
    ("Greek", "female"): "ία ίνα ούλα",
    ("Greek", "male"): "ος ης ιος",
}

# Lower-case words within a name, and words that are capitalised without being part of one.
NAME_PARTICLES = "al bin da de del den der di dos du la le van von"
FUNCTION_WORDS = (
    "After And As At Before But By For From He Her His If In Is It Its Of On Or Our She That The "
    "Their Then There These They This To Was We When While Who With You "
    "Das Der Die Ein Eine Sie Und Elle Et Il Les Une Las Los Una"
)
_ACCENTED = "àáâäçèéêëíîïñóôöùúûüёάέήίόύώ"

# Gendered suffixes of Russian and Greek family names, which surrogates preserve.
GENDERED_ENDINGS = "ова ева ина ская ов ев ин ский ος ου ης ας"

# Each replacement character is sampled from the first alphabet that contains the original.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëíîïóôöúùûü",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
_HEXADECIMAL = ("0123456789", "abcdef")

# API key prefixes of well-known services.
_API_KEY_PREFIX = "AKIA|ASIA|AIza|gh[pousr]_|xox[abp]-|sk[-_](?:live_|test_)?"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_COUNTRY_CODE_PATTERN = r"^\+(?:\d{1,3}(?=[ .(-])|[17]|\d\d)"
_GENDERED_SUFFIX_PATTERN = f"(?iu)(?<=..)(?:{'|'.join(GENDERED_ENDINGS.split())})$"
_ALL_GIVEN_NAMES = " ".join(GIVEN_NAMES.values()).split()
_TITLE = f"(?:{'|'.join(TITLES.split())})"
_CAPITALISED_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_NAME_PART_PREFIX = (
    rf" (?:\p{{Lu}}\. )*+(?:(?:{'|'.join(NAME_PARTICLES.split())}) ){{0,2}}"
    rf"(?!(?iu:{'|'.join(FUNCTION_WORDS.split())})(?!\p{{L}}))"
)
_NEXT_NAME_PART = _NAME_PART_PREFIX + _CAPITALISED_WORD
_IPV6_GROUP = r"\p{XDigit}{1,4}"

# Matches a title or known given name and all following name parts, or such a name in upper case.
PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{L}}++\.? )(?:(?:{_TITLE}\.?(?: {_TITLE}\.?(?= \p{{L}})){{0,2}}"
    rf"|(?=\p{{L}}++{_NEXT_NAME_PART})(?:{'|'.join(_ALL_GIVEN_NAMES)}))(?:(?! {_TITLE}[. ]){_NEXT_NAME_PART})++"
    rf"|(?=\p{{Lu}}{{3}})(?:{'|'.join(_ALL_GIVEN_NAMES).upper()})(?:{_NAME_PART_PREFIX}\p{{Lu}}{{2,}}+(?!\p{{L}}))++)"
)

# Matches a title and the first of several name parts, which is assumed to be a given name.
TITLED_GIVEN_NAME_PATTERN = rf"(?<!\p{{L}}){_TITLE}\.? (?!{_TITLE} )(?:\p{{Lu}}\. )?{_CAPITALISED_WORD}(?= \p{{L}})"

# Matches consecutive name parts. This is a person if the first is seen as a given name elsewhere.
POSSIBLE_PERSON_PATTERN = (
    rf"(?={_CAPITALISED_WORD}{_NEXT_NAME_PART})(?!(?:{'|'.join(FUNCTION_WORDS.split())}) )"
    rf"{_CAPITALISED_WORD}(?:{_NEXT_NAME_PART})++"
)


def _identity(value: Column, *_: Column) -> Column:
    return value


class EntityType(NamedTuple):
    """Detection pattern and surrogate functions for one type of PII.

    ``identify`` normalises a mention to its entity's canonical value, or to null for a false
    positive. ``invent(value, seed, extra)`` generates a surrogate value that is ``extra``
    characters longer, and ``write(surrogate, mention)`` formats it to match the mention.
    ``patience`` is the number of consecutive collisions before the surrogate is lengthened.
    """

    name: str
    pattern: str
    invent: Callable[[Column, Column, int], Column]
    identify: Callable[[Column], Column] = _identity
    write: Callable[[Column, Column], Column] = _identity
    patience: int = 64


def interleave(segments: Column, insertions: Column) -> Column:
    """Concatenate alternating elements of two string arrays into one string."""
    return array_join(
        zip_with(segments, insertions, lambda a, b: concat_ws("", a, b)), ""
    )


def strip_accents(text: Column) -> Column:
    """Replace accented letters in lower-case text with their unaccented forms."""
    return translate(text, _ACCENTED, _strip_accents_str(_ACCENTED))


def build_given_name_type(key: str) -> EntityType:
    """Build the entity type that maps given names through a keyed cyclic permutation of each list.

    Spellings that differ only in accents are treated as the same name.
    """
    map_entries = []
    for names in GIVEN_NAMES.values():
        spellings = {_strip_accents_str(name): name for name in names.lower().split()}
        cycle = sorted(
            spellings, key=lambda n: hmac.digest(key.encode(), n.encode(), "sha256")
        )
        map_entries += (
            f"{old}:{spellings[new]}" for old, new in zip(cycle, cycle[1:] + cycle[:1])
        )
    surrogates = str_to_map(lit(",".join(map_entries)))
    pattern = f"(?iu:{'|'.join(_ALL_GIVEN_NAMES)})"
    return EntityType(
        "given_name",
        pattern,
        lambda name, *_: surrogates[name],
        given_value,
        _match_name_case,
    )


def given_value(mention: Column) -> Column:
    """Normalise a given name by lower-casing it and stripping accents."""
    return strip_accents(lower(mention))


def build_unlisted_given_name_type(gender: Column) -> EntityType:
    """Build the entity type for given names that are detected only by a preceding title.

    Surrogates are sampled from the list for the name's script and ``gender``, or both genders if
    it is null. Once the listed names are exhausted, names are generated from syllables and a
    gendered suffix. Names in a script without lists have their letters randomised.
    """

    def generate_name(name: Column, seed: Column, extra: int) -> Column:
        def in_script(script: str) -> Column:
            return name.rlike(rf"^\p{{Is{script}}}")

        def gender_choices(lookup: dict[tuple[str, str], str]) -> Iterator[Column]:
            for (script, list_gender), entries in lookup.items():
                yield when(
                    in_script(script) & (nvl(gender, lit(list_gender)) == list_gender),
                    entries,
                )

        def phoneme_choices(group: int) -> Iterator[Column]:
            return (
                when(in_script(script), phonemes[group])
                for script, phonemes in NAME_PHONEMES.items()
            )

        def sample(pos: int, choices: Iterator[Column]) -> Column:
            pool = split(concat_ws(" ", *choices), " ")
            hash_value = xxhash64(seed, lit(pos))
            return let(
                pool,
                lambda entries: entries[pmod(hash_value, size(entries)).cast("int")],
            )

        synthetic_choices = [
            *(phoneme_choices(pos % 2) for pos in range(2 * extra + 3)),
            gender_choices(NAME_ENDINGS),
        ]
        parts = starmap(
            sample,
            enumerate(synthetic_choices if extra else [gender_choices(GIVEN_NAMES)]),
        )
        is_known_script = reduce(or_, map(in_script, NAME_PHONEMES))
        randomised = _randomise_chars(name, seed, extra // 2)
        return when(is_known_script, lower(concat(*parts))).otherwise(randomised)

    return EntityType(
        "given_name",
        _CAPITALISED_WORD,
        generate_name,
        given_value,
        _match_name_case,
        patience=2,
    )


def _strip_accents_str(text: str) -> str:
    return "".join(
        normalize("NFD", char)[0] if char in _ACCENTED else char for char in text
    )


def _split_chars(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _randomise_chars(
    text: Column, seed: Column, extra: int, alphabets: tuple[str, ...] = ALPHABETS
) -> Column:
    """Randomise only the letters and digits, preserving their script, case and character class."""
    cased_alphabets = lit([*alphabets, *map(str.upper, alphabets)])

    def randomise_char(character: Column, index: Column) -> Column:
        hash_value = xxhash64(seed, index)
        alphabet = get(
            F.filter(cased_alphabets, lambda letters: letters.contains(character)), 0
        )
        sampled = let(
            alphabet, lambda a: substring(a, pmod(hash_value, length(a)) + 1, lit(1))
        )
        return coalesce(
            sampled, _sample_nearby_letter(character, hash_value), character
        )

    padded = concat(repeat(left(text, lit(1)), extra), text)
    return array_join(transform(_split_chars(padded), randomise_char), "")


def _sample_nearby_letter(character: Column, hash_value: Column) -> Column:
    """Sample a same-case letter from the 16 nearby code points, as a fallback for other scripts."""
    hex_prefix = regexp_replace(F.hex(character), ".$", "")
    candidate = unhex(concat(hex_prefix, F.hex(pmod(hash_value, lit(16))))).cast(
        "string"
    )
    return when(
        concat(character, candidate).rlike(r"\p{Ll}{2}|\p{Lu}{2}|\p{Lo}{2}"), candidate
    )


def _remove_pattern(text: Column, pattern: str) -> Column:
    return regexp_replace(text, pattern, "")


def _strip_separators(mention: Column) -> Column:
    return _remove_pattern(mention, "[^0-9A-Z]")


def _match_format(surrogate: Column, mention: Column) -> Column:
    return interleave(split(mention, "[0-9A-Z]"), _split_chars(surrogate))


def _match_case(surrogate: Column, mention: Column) -> Column:
    return when(mention == upper(mention), upper(surrogate)).otherwise(surrogate)


def _match_name_case(surrogate: Column, mention: Column) -> Column:
    def match_char_case(new: Column, old: Column) -> Column:
        return when(old != lower(old), upper(new)).otherwise(new)

    letters = zip_with(_split_chars(surrogate), _split_chars(mention), match_char_case)
    return _match_case(array_join(letters, ""), mention)


def _generate_email(address: Column, seed: Column, extra: int) -> Column:
    tld_pattern = r"\.[^.]+$"
    body = _randomise_chars(_remove_pattern(address, tld_pattern), seed, extra)
    return concat(body, regexp_extract(address, tld_pattern, 0))


def _generate_secret(secret: Column, seed: Column, extra: int) -> Column:
    prefix_pattern = f"^(?:{_API_KEY_PREFIX})"
    body = _randomise_chars(_remove_pattern(secret, prefix_pattern), seed, extra)
    is_hexadecimal = secret.rlike(r"^\p{XDigit}+$")
    return when(
        is_hexadecimal, _randomise_chars(secret, seed, extra, _HEXADECIMAL)
    ).otherwise(concat(regexp_extract(secret, prefix_pattern, 0), body))


def _generate_ipv4(_: Column, seed: Column, extra: int) -> Column:
    octet_limits = (223, 254, 254, 254 * 10**extra)
    octets = (
        pmod(xxhash64(seed, lit(i)), lit(limit)) + 1
        for i, limit in enumerate(octet_limits)
    )
    return concat_ws(".", *octets)


def _generate_ipv6(address: Column, seed: Column, extra: int) -> Column:
    """Generate an IPv6 surrogate, preserving the first group since it indicates the address type.

    A compressed address is expanded to eight groups after repeated collisions.
    """
    suffix = lit(":1a1a" * 7) if extra else _remove_pattern(address, "^....")
    return concat(
        left(address, lit(4)), _randomise_chars(suffix, seed, 0, _HEXADECIMAL)
    )


def _append_luhn_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, pos: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(pos % 2 == 0, doubled).otherwise(digit).cast("int")

    weighted_digits = transform(reverse(_split_chars(digits)), weight_digit)
    total = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def _normalise_card(mention: Column) -> Column:
    """Return the digits of a card number, or null if they fail the Luhn check.

    16-digit numbers are always accepted, because a mistyped number can still identify a card.
    """
    digits = _strip_separators(mention)
    is_valid = _append_luhn_digit(_remove_pattern(digits, ".$")) == digits
    return when((length(digits) == 16) | is_valid, digits)


def _generate_card(digits: Column, seed: Column, extra: int) -> Column:
    account = _randomise_chars(_remove_pattern(digits, "^.|.$"), seed, extra)
    return let(concat(left(digits, lit(1)), account), _append_luhn_digit)


def _build_iban(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    remainder = aggregate(
        _split_chars(concat(account, country, lit("00"))), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _normalise_iban(mention: Column) -> Column:
    code = _strip_separators(mention)
    return when(
        _build_iban(left(code, lit(2)), _remove_pattern(code, "^....")) == code, code
    )


def _generate_iban(code: Column, seed: Column, extra: int) -> Column:
    account = _randomise_chars(_remove_pattern(code, "^...."), seed, extra)
    return let(account, lambda bban: _build_iban(left(code, lit(2)), bban))


def _normalise_phone(mention: Column) -> Column:
    return _strip_separators(_remove_pattern(mention, _COUNTRY_CODE_PATTERN))


def _format_phone(digits: Column, mention: Column) -> Column:
    national = _match_format(digits, _remove_pattern(mention, _COUNTRY_CODE_PATTERN))
    return concat(regexp_extract(mention, _COUNTRY_CODE_PATTERN, 0), national)


def _normalise_family_name(mention: Column) -> Column:
    return lower(_remove_pattern(mention, _GENDERED_SUFFIX_PATTERN))


def _format_family_name(stem: Column, mention: Column) -> Column:
    return concat(
        _match_name_case(stem, mention),
        regexp_extract(mention, _GENDERED_SUFFIX_PATTERN, 0),
    )


FAMILY_NAME = EntityType(
    "family_name",
    r"[\p{L}'’-]+",
    _randomise_chars,
    _normalise_family_name,
    _format_family_name,
    patience=4,
)

# Entity types detectable by format alone. If several patterns match, the first takes precedence.
STRUCTURED_ENTITY_TYPES = (
    EntityType(
        "email",
        r"[\p{L}\p{N}._%+-]{1,128}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,8}",
        _generate_email,
        lower,
        _match_case,
        patience=4,
    ),
    EntityType(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _generate_card,
        _normalise_card,
        _match_format,
    ),
    EntityType(
        "national_id",
        r"\d{3}-\d\d-\d{4}",
        _randomise_chars,
        _strip_separators,
        _match_format,
    ),
    EntityType(
        "ip_address", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)", _generate_ipv4
    ),
    EntityType(
        "ipv6_address",
        rf"(?=[a-fA-F]{{0,3}}\d)\p{{XDigit}}{{4}}(?:(?::{_IPV6_GROUP}){{7}}"
        rf"|(?::{_IPV6_GROUP}){{0,5}}:(?::{_IPV6_GROUP}){{1,6}})",
        _generate_ipv6,
        lower,
        _match_case,
        patience=4,
    ),
    EntityType(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14}"
        r"|0[1-9]\d{1,3}[ -]\d{3,4}[ -]\d{3,4}|0[1-9](?:[ .]\d\d){4}",
        _randomise_chars,
        _normalise_phone,
        _format_phone,
    ),
    EntityType(
        "secret",
        rf"(?:{_API_KEY_PREFIX})[\w-]{{16,}}+|(?=\d*+[a-fA-F])(?=[a-fA-F]*+\d)\p{{XDigit}}{{32,}}+",
        _generate_secret,
    ),
    EntityType(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d[A-Z\d]{0,2})?",
        _generate_iban,
        _normalise_iban,
        _match_format,
    ),
)
