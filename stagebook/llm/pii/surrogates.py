"""Generate a deterministic surrogate for each entity from a secret key, retrying on collisions."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.llm.pii.checksums import iban_remainder, luhn_remainder
from stagebook.llm.pii.detection import KEY_PREFIX
from stagebook.llm.pii.names import (
    GENDERED_SURNAME_ENDINGS,
    PARTICLES,
    PATRONYMIC_ENDINGS,
    SCRIPTS,
    STREET_ENDINGS,
    STREET_OPENINGS,
    STREET_PREFIXES,
    STREET_SUFFIXES,
    Script,
)
from stagebook.llm.rows import let, store
from stagebook.operators.joins import union_all

MAX_ATTEMPTS = 64

# After this many collisions, assume the entity's exact format is exhausted and allow longer values.
_STRICT_ATTEMPTS = 3
_ENTITY_KEY = ["kind", "value"]
_GENDERED_ENDINGS = " ".join(
    [GENDERED_SURNAME_ENDINGS, *PATRONYMIC_ENDINGS.values()]
).split()
_STREET_WORDS = (
    " ".join([*STREET_OPENINGS, *STREET_PREFIXES, *STREET_SUFFIXES, *PARTICLES])
    .lower()
    .split()
)

# Replacement alphabets by regex. The first matching pattern applies; unmatched characters are left unchanged.
_HEXADECIMAL = {r"\d": string.digits, "[a-f]": "abcdef", "[A-F]": "ABCDEF"}
_ALPHANUMERIC = {
    **_HEXADECIMAL,
    "[g-z]": string.ascii_lowercase[6:],
    "[G-Z]": string.ascii_uppercase[6:],
}
_PRONOUNCEABLE = {
    r"\d": string.digits,
    **{f"[{script.vowels}]": script.vowels for script in SCRIPTS},
    **{rf"\p{{Is{script.name}}}": script.consonants for script in SCRIPTS},
}


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a unique ``surrogate`` that matches no original value.

    On each attempt, every unassigned entity gets a candidate seeded by SHA-256 of the secret, entity and attempt.
    Candidates already in use are rejected, and ties for the same candidate go to the lowest entity key.
    The result depends only on the secret and the set of entities. Raises RuntimeError if a format is exhausted.
    """
    if not secret:
        raise ValueError("surrogates need a secret key")
    pending = store(entities.select(*_ENTITY_KEY).distinct())
    reserved_dfs = [pending.select(F.col("value").alias("surrogate"))]
    assigned_dfs = []
    # Pass the secret as an inline table, since a literal would leak into query plans and event logs.
    secret_col = entities.sparkSession.sql(
        "VALUES (:secret)", {"secret": secret}
    ).scalar()
    candidate = _generate_candidate(
        *map(F.col, (*_ENTITY_KEY, "seed", "attempt", "secret"))
    )
    for attempt in range(MAX_ATTEMPTS):
        keyed = pending.withColumns({"attempt": F.lit(attempt), "secret": secret_col})
        seeded = keyed.withColumn(
            "seed", _derive_seed(F.col("secret"), *_ENTITY_KEY, "attempt")
        )
        candidates = store(seeded.select(*_ENTITY_KEY, candidate.alias("surrogate")))
        collisions = union_all(reserved_dfs).join(
            candidates.select("surrogate").distinct(), "surrogate", "left_semi"
        )
        deduplicated = candidates.groupBy("surrogate").agg(
            F.min(F.struct(*_ENTITY_KEY)).alias("entity")
        )
        accepted = store(
            deduplicated.join(collisions, "surrogate", "left_anti").select(
                "entity.*", "surrogate"
            )
        )
        assigned_dfs.append(accepted)
        if accepted.count() == candidates.count():
            return union_all(assigned_dfs)
        reserved_dfs.append(accepted.select("surrogate"))
        pending = candidates.select(*_ENTITY_KEY).join(
            accepted, _ENTITY_KEY, "left_anti"
        )
    raise RuntimeError(
        f"{pending.count()} entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )


def _derive_seed(secret: Column, *parts: Column | str) -> Column:
    """Return a keyed hash of the parts. Hashing twice prevents length-extension attacks."""
    inner = F.sha2(F.concat_ws("\x1f", secret, *parts), 256)
    return F.sha2(F.concat(secret, inner), 256)


def _generate_candidate(
    kind: Column, value: Column, seed: Column, attempt: Column, secret: Column
) -> Column:
    extra_length = F.greatest(attempt - _STRICT_ATTEMPTS + 1, F.lit(0))
    candidate = (
        F.when(kind == "email", _generate_email(value, seed, extra_length, secret))
        .when(kind == "ipv4", _generate_ipv4(value, seed, extra_length))
        .when(kind == "ipv6", _generate_ipv6(value, seed, extra_length))
        .when(kind == "mac", _randomize_after_prefix(value, "(?:..:){3}", seed))
        .when(kind == "card", _generate_card_number(value, seed))
        .when(kind == "iban", _generate_iban(value, seed))
        .when(kind.isin("phone", "ssn"), _generate_number(value, seed))
        .when(kind == "street", _generate_street_address(value, seed, extra_length))
        .when(kind == "secret", _randomize_after_prefix(value, KEY_PREFIX, seed))
    )
    for script in SCRIPTS[:-1]:
        candidate = candidate.when(
            value.rlike(rf"^\p{{Is{script.name}}}"),
            _generate_name(script, kind, value, seed, attempt),
        )
    return candidate.otherwise(_generate_name(SCRIPTS[-1], kind, value, seed, attempt))


def _random_int(
    upper_bound: Column | int, seed: Column, *salts: Column | str
) -> Column:
    """Return a pseudorandom integer in ``[0, upper_bound)``, determined by the seed and salts."""
    return F.pmod(F.xxhash64(seed, *map(F.lit, salts)), F.lit(upper_bound)).cast("int")


def _random_choice(
    options: Sequence[str], seed: Column, *salts: Column | str
) -> Column:
    return F.get(
        F.split(F.lit(" ".join(options)), " "), _random_int(len(options), seed, *salts)
    )


def _randomize_chars(
    text: Column, seed: Column, alphabets: Mapping[str, str]
) -> Column:
    def randomize_char(character: Column, index: Column) -> Column:
        matching = (
            F.when(character.rlike(pattern), chars)
            for pattern, chars in alphabets.items()
        )
        options = F.coalesce(*matching, character)
        return let(
            options,
            lambda chars: F.substring(
                chars, _random_int(F.length(chars), seed, index) + 1, 1
            ),
        )

    return F.array_join(F.transform(F.split(text, ""), randomize_char), "")


def _randomize_after_prefix(text: Column, prefix: str, seed: Column) -> Column:
    """Randomize the text, preserving its format and any vendor or issuer prefix."""
    return F.overlay(
        _randomize_chars(text, seed, _ALPHANUMERIC),
        F.regexp_extract(text, f"^{prefix}", 0),
        1,
    )


def _generate_email(
    address: Column, seed: Column, extra_length: Column, secret: Column
) -> Column:
    """Generate an email with the same format and TLD. Domains are seeded separately so they map consistently."""
    user = F.substring_index(address, "@", 1)
    domain = F.substring_index(address, "@", -1)
    return F.concat(
        _randomize_chars(
            F.concat(user, F.repeat(F.lit("0"), extra_length)), seed, _PRONOUNCEABLE
        ),
        F.lit("@"),
        _randomize_chars(
            F.regexp_extract(domain, r"^.*\.", 0),
            _derive_seed(secret, domain),
            _PRONOUNCEABLE,
        ),
        F.substring_index(domain, ".", -1),
    )


def _generate_ipv4(address: Column, seed: Column, extra_length: Column) -> Column:
    """Generate octets below the multicast range, preserving their digit counts while ``extra_length`` is 0."""

    def generate_octet(original: Column, index: Column) -> Column:
        n_digits = F.when(extra_length == 0, F.length(original)).otherwise(0)
        minimum, n_choices = (
            F.get(F.lit(lookup), n_digits)
            for lookup in ([1, 1, 10, 100], [223, 9, 90, 124])
        )
        return (minimum + _random_int(n_choices, seed, index)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), generate_octet), ".")


def _generate_ipv6(address: Column, seed: Column, extra_length: Column) -> Column:
    template = F.when(extra_length == 0, address).otherwise(
        F.regexp_replace(address, r"\w+", "00a0")
    )
    return _randomize_chars(template, seed, _HEXADECIMAL)


def _generate_number(digits: Column, seed: Column) -> Column:
    """Generate a number of the same length whose first digit is valid for both area codes and SSNs."""
    return F.overlay(
        _randomize_chars(digits, seed, _HEXADECIMAL),
        _random_choice("234578", seed, "lead"),
        1,
    )


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a card number with the same length and network prefix and a valid Luhn check digit."""

    def append_check_digit(digits: Column) -> Column:
        return F.format_string(
            "%s%d", digits, (10 - luhn_remainder(F.concat(digits, F.lit("0")))) % 10
        )

    body = F.overlay(
        _randomize_chars(F.left(number, F.length(number) - 1), seed, _HEXADECIMAL),
        F.substring(number, 1, 2),
        1,
    )
    return let(body, append_check_digit)


def _generate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and format and valid check digits."""
    country = F.substring(iban, 1, 2)

    def build_iban(bban: Column) -> Column:
        return F.format_string(
            "%s%02d%s",
            country,
            98 - iban_remainder(F.concat(country, F.lit("00"), bban)),
            bban,
        )

    return let(
        _randomize_chars(F.substr(iban, F.lit(5)), seed, _ALPHANUMERIC), build_iban
    )


def _generate_street_address(
    address: Column, seed: Column, extra_length: Column
) -> Column:
    """Randomize the house number and street name, preserving their format and the street type."""

    def randomize_word(word: Column, index: Column) -> Column:
        word_seed = F.concat(seed, index.cast("string"))
        number = _randomize_chars(
            F.concat(F.repeat(F.lit("0"), extra_length), word), word_seed, _HEXADECIMAL
        )
        stem = F.regexp_replace(word, f"(?<=.)(?:{'|'.join(STREET_ENDINGS)})$", "")
        return (
            F.when(word.isin(_STREET_WORDS), word)
            .when(
                word.rlike(r"^\d"),
                F.overlay(number, _random_choice("123456789", seed, "lead"), 1),
            )
            .otherwise(
                F.overlay(word, _randomize_chars(stem, word_seed, _PRONOUNCEABLE), 1)
            )
        )

    return F.array_join(F.transform(F.split(address, " "), randomize_word), " ")


def _generate_name(
    script: Script, kind: Column, name: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a name with the same script and gender.

    For given names, the first attempt picks a common name. Otherwise the name is built from random syllables,
    more of them as retries increase, plus a suffix for its kind. Surnames keep any gendered suffix.
    """

    def generate_syllable(number: Column) -> Column:
        vowel = _random_choice(script.vowels, seed, "vowel", number)
        return F.concat(
            vowel, _random_choice(script.consonants, seed, "consonant", number)
        )

    syllables = F.array_join(
        F.transform(
            F.sequence(F.lit(0), (attempt / 2).cast("int") + 1), generate_syllable
        ),
        "",
    )
    gendered_ending = F.regexp_substr(
        name, F.lit(f"(?<=..)(?:{'|'.join(_GENDERED_ENDINGS)})$")
    )
    ending = F.coalesce(
        F.when(kind == "surname", gendered_ending),
        *(
            F.when(
                kind == gender,
                _random_choice(script.endings[gender].split(), seed, "ending"),
            )
            for gender in script.names
        ),
        _random_choice(script.endings["surname"].split(), seed, "ending"),
    )
    common_names = (
        F.when(
            (kind == gender) & (attempt == 0),
            _random_choice(names.lower().split(), seed, "common"),
        )
        for gender, names in script.names.items()
    )
    return F.coalesce(
        *common_names,
        F.concat(_random_choice(script.consonants, seed, "initial"), syllables, ending),
    )
