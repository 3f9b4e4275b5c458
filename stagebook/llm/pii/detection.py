"""Detect PII mentions and normalize them to identify those that refer to the same entity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.llm.pii.checksums import iban_remainder, luhn_remainder
from stagebook.llm.pii.names import (
    INTRODUCTIONS,
    KEY_PREFIXES,
    PARTICLES,
    PATRONYMIC_ENDINGS,
    SCRIPTS,
    STREET_ENDINGS,
    STREET_OPENINGS,
    STREET_PREFIXES,
    STREET_SUFFIXES,
    TITLES,
)
from stagebook.llm.rows import row_key, store, sanitize_text
from stagebook.operators.joins import join_aggregate

NAME_KINDS = ("female", "male", "ungendered", "surname")
# The country code or trunk zero that precedes the subscriber's digits in a phone number.
PHONE_PREFIX = r"^(?:\+[17]|\+\d{2,3}(?=\D)|\+\d\d|0)?"
KEY_PREFIX = f"(?:{'|'.join(KEY_PREFIXES)})"

# Scripts written without spaces can directly adjoin a number or address, so only these count as word characters.
_WORD_CHAR = r"[0-9\p{IsLatin}\p{IsCyrillic}\p{IsGreek}]"
_BEGINS = f"(?<![a-z])(?<!{_WORD_CHAR})"
_ENDS = f"(?!{_WORD_CHAR})"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,30}+"
_NAME = rf"(?:Ma?c|[OD]['’])?{_CAPITALISED}(?:-{_CAPITALISED})?"
_NAME_WORD = r"\p{Lu}[\p{Lu}\p{Ll}]{1,33}+"
_PARTICLE = f"(?:(?:{'|'.join(PARTICLES)}) )?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_NUMBER_PATTERNS = {
    "ipv4": rf"(?:{_OCTET}\.){{3}}{_OCTET}",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-])\d{4}"
    r"|\+[2-9]\d{0,2}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,11}|0[1-9](?:[ .]\d\d){4}",
}
_FORMAT_PATTERNS = {
    "email": rf"{_WORD_CHAR}[{_WORD_CHAR}._%+-]{{0,63}}+@(?:[{_WORD_CHAR}-]{{1,63}}+\.){{1,8}}[{_WORD_CHAR}&&\p{{L}}]{{2,24}}",
    **{
        kind: rf"(?<!\d\.)(?:{pattern})(?!\.\d)"
        for kind, pattern in _NUMBER_PATTERNS.items()
    },
    "ipv6": rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?=\p{{XDigit}}{{0,3}}\d)(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}}",
    "mac": r"(?<!\b\p{XDigit}{2}:)(?:\p{XDigit}{2}:){5}\p{XDigit}{2}(?!:\p{XDigit})",
    "iban": r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: (?=[A-Z]{0,3}\d)[A-Z\d]{4}){1,6}(?: \d{1,3})?)",
    "street": rf"[1-9]\d{{0,4}}(?:(?: {_NAME}){{1,2}} (?:{'|'.join(STREET_SUFFIXES)})"
    rf"|,? (?:{'|'.join(STREET_PREFIXES)}) {_PARTICLE}{_NAME}(?: {_NAME})?)",
}
_SECRET = r"(?=[A-Za-z_-]{0,64}+\d)[\w-]{16,}+"
_SECRET_ASSIGNMENT = (
    r"""(?<=(?i:token|secret|key|password)["']? ?[=:] ?["']?|Bearer )"""
)
_KNOWN_SECRET = rf"(?=[\w-]{{16}})(?:(?={KEY_PREFIX}[\w-]{{0,32}}[A-Za-z\d]{{16}})|{_SECRET_ASSIGNMENT}){_SECRET}"
# Every format above has one of these characters in its first word, so a lookahead skips ordinary words cheaply.
_TRIGGER_CHARS = "0-9@:"
_TRIGGERED_FORMATS = rf"(?=[^\s{_TRIGGER_CHARS}]{{0,64}}+[{_TRIGGER_CHARS}])(?:{'|'.join([*_FORMAT_PATTERNS.values(), _KNOWN_SECRET])})"
_STREET_FIRST = (
    rf"(?=\p{{Lu}})(?:{_CAPITALISED}(?<={'|'.join(STREET_ENDINGS)})"
    rf"|(?:{'|'.join(STREET_OPENINGS)}) {_PARTICLE}{_NAME}(?: {_NAME})?,?) [1-9]\d{{0,2}}[a-f]?(?![.,:-]\d)"
)
_FORMATTED_PII = f"(?:{_TRIGGERED_FORMATS}|{_STREET_FIRST})"


def _regex_alternation(*word_lists: str) -> str:
    return "(?:" + "|".join(" ".join(word_lists).split()) + ")"


_GIVEN_NAME_PATTERNS = {
    gender: _regex_alternation(*(script.names[gender] for script in SCRIPTS))
    for gender in ("female", "male")
}
_ANY_GIVEN_NAME = f"(?:{_CAPITALISED}-)?(?:{_GIVEN_NAME_PATTERNS['female']}|{_GIVEN_NAME_PATTERNS['male']})(?:-{_CAPITALISED})?"
_TITLE = rf"{_regex_alternation(*TITLES.values())}\.? "
_BEFORE_PATRONYMIC = rf"{_NAME} (?={_CAPITALISED}(?<={_regex_alternation(*PATRONYMIC_ENDINGS.values())}) \p{{Lu}})"
_SURNAMES = rf"(?:\p{{Lu}}\. ){{0,2}}{_PARTICLE}{_NAME}(?: (?!{_TITLE}){_NAME})?"
_PERSON = (
    rf"{_BEGINS}(?=[^a-z ])(?:(?=[\p{{L}}-]{{1,24}}+\.? {_PARTICLE}\p{{Lu}})"
    rf"(?:(?:{_TITLE}){{1,3}}(?:{_NAME} )?|(?:{_ANY_GIVEN_NAME} ){{1,2}}|{_BEFORE_PATRONYMIC}){_SURNAMES}"
    rf"|(?<=\p{{L}} )(?<=(?iu:{'|'.join(INTRODUCTIONS)}) ){_NAME}(?: {_SURNAMES})?){_ENDS}"
)
_GENDER_MARKER_PATTERNS = {
    gender: rf"^{_regex_alternation(TITLES[gender])}\.? |{_regex_alternation(PATRONYMIC_ENDINGS[gender])} "
    for gender in _GIVEN_NAME_PATTERNS
}


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return each ``mention`` with its ``doc_id``, ``kind`` and the normalized ``value`` that identifies the entity.

    Card numbers and IBANs must have valid check digits. A person is detected as a capitalised name with a title, a
    common given name, a patronymic or an introduction. Each word of the name is a separate entity, and is also
    matched where it appears alone in the same text.
    """
    return keyed_mentions(docs).select(
        F.col("key.id").alias("doc_id"), "mention", "kind", "value"
    )


def may_have_mentions(text: Column) -> Column:
    """Check whether the text has a candidate mention. Regexes starting with a plain character class are much faster."""
    return (
        text.rlike(f"[{_TRIGGER_CHARS}]")
        & text.rlike(f"{_BEGINS}{_FORMATTED_PII}{_ENDS}")
    ) | _contains_person_name(text)


def match_pattern(text: Column) -> Column:
    """Build the candidate mention regex: all PII formats, plus any capitalised word if the text names a person."""
    name_pattern = F.when(_contains_person_name(text), f"|{_NAME_WORD}")
    return F.concat_ws(
        "", F.lit(f"{_BEGINS}(?:{_FORMATTED_PII}"), name_pattern, F.lit(f"){_ENDS}")
    )


def keyed_mentions(docs: DataFrame) -> DataFrame:
    """Like ``find_mentions``, but keyed by row ``key`` and ``place``, the index among the ``match_pattern`` matches.

    Candidate words are joined to their text's names, so the cost per name doesn't grow with the names in a text.
    """
    text, mention = F.col("text"), F.col("mention")
    texts = docs.select(row_key().alias("key"), sanitize_text().alias("text")).where(
        may_have_mentions(text)
    )
    all_matches = F.regexp_extract_all(text, match_pattern(text), 0)
    extracted = store(
        texts.select(
            "key",
            _extract_name_parts(text).alias("names"),
            all_matches.alias("matches"),
        )
    )

    matches = extracted.select("key", F.posexplode("matches").alias("place", "mention"))
    has_format = mention.rlike(f"[{_TRIGGER_CHARS}]")
    formatted_mentions = (
        matches.where(has_format)
        .withColumn("kind", _classify_format(mention))
        .where(F.isnotnull("kind"))
    )
    name_mentions = join_aggregate(
        matches.where(~has_format), _expand_name_variants(extracted), ["key", "mention"]
    )
    return formatted_mentions.withColumn(
        "value", _normalize_mention(mention, F.col("kind"))
    ).unionByName(name_mentions)


def _contains_person_name(text: Column) -> Column:
    return text.rlike(rf"[A-ZÀ-ÞĀ-ӿ](?<=(?={_PERSON}).)")


def _extract_name_parts(text: Column) -> Column:
    """Extract the parts of each full name in the text as structs of ``part`` and ``kind``."""

    def parse_name(full_name: Column) -> Column:
        parts = F.regexp_extract_all(
            F.regexp_replace(full_name, f"^(?:{_TITLE})+", ""), F.lit(_NAME), 0
        )

        def classify_part(part: Column, index: Column) -> Column:
            gender_by_name = [
                F.when(part.rlike(f"(?:^|-){names}(?:-|$)"), gender)
                for gender, names in _GIVEN_NAME_PATTERNS.items()
            ]
            gender_by_marker = (
                F.when(full_name.rlike(pattern), gender)
                for gender, pattern in _GENDER_MARKER_PATTERNS.items()
            )
            is_first = index == 0
            is_last = index == F.size(parts) - 1
            kind = (
                F.when(
                    is_first & ~is_last,
                    F.coalesce(*gender_by_name, *gender_by_marker, F.lit("ungendered")),
                )
                .when(is_last & ~is_first, "surname")
                .otherwise(F.coalesce(*gender_by_name, F.lit("surname")))
            )
            return F.struct(part.alias("part"), kind.alias("kind"))

        return F.transform(parts, classify_part)

    full_names = F.array_distinct(F.regexp_extract_all(text, F.lit(_PERSON), 0))
    return F.when(
        _contains_person_name(text), F.flatten(F.transform(full_names, parse_name))
    )


def _expand_name_variants(extracted: DataFrame) -> DataFrame:
    """Map each name word, as written and in uppercase, to the entity it first refers to in its row."""
    parts = extracted.select("key", F.posexplode("names").alias("order", "name"))
    words = parts.withColumn(
        "word", F.explode(F.regexp_extract_all("name.part", F.lit(_NAME_WORD), 0))
    )
    variants = words.withColumn("mention", F.explode(F.array("word", F.upper("word"))))
    first_entity = F.min(
        F.struct("order", "name.kind", F.lower("word").alias("value"))
    ).alias("first")
    return (
        variants.groupBy("key", "mention")
        .agg(first_entity)
        .select("key", "mention", "first.kind", "first.value")
    )


def _classify_format(mention: Column) -> Column:
    """Return the PII kind of a formatted match, or null if its checksum is invalid."""
    checksum_valid = {
        "card": luhn_remainder(_extract_digits(mention)) == 0,
        "iban": iban_remainder(F.replace(mention, F.lit(" "))) == 1,
    }
    kind = F.when(mention.rlike(f"^{_SECRET}$"), "secret").when(
        mention.rlike(f"^{_STREET_FIRST}$"), "street"
    )
    for name, pattern in reversed(_FORMAT_PATTERNS.items()):
        kind = F.when(
            mention.rlike(f"^(?:{pattern})$"),
            F.when(checksum_valid.get(name, F.lit(True)), name),
        ).otherwise(kind)
    return kind


def _normalize_mention(mention: Column, kind: Column) -> Column:
    return (
        F.when(
            kind == "phone",
            _extract_digits(F.regexp_replace(mention, PHONE_PREFIX, "")),
        )
        .when(kind.isin("card", "ssn"), _extract_digits(mention))
        .when(kind == "iban", F.replace(mention, F.lit(" ")))
        .when(kind == "secret", mention)
        .otherwise(F.lower(mention))
    )


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")
