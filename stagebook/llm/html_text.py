"""Column expressions for extracting the host and visible text of a web page."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^\s:/?#]*[^\s:/?#.])"
# Elements that browsers render on separate lines.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|head|header|hr|"
    "li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul"
)
_BLOCK_TAG_PATTERN = rf"(?i:{_BLOCK_TAGS})(?![\w-])"
# Matches comments, non-rendered elements and all non-block tags.
_INVISIBLE_MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|template)\b.*?(?:</\1\s*>|\z)"
    rf"|/?+(?!{_BLOCK_TAG_PATTERN})[A-Z!][^<>]*+>)"
)
_LINE_END_OR_TAG_PATTERN = r"[\n<](?:(?<=\n)|/?[A-Za-z][^<>]*+>)"
# The most common entities come first because Spark map lookups are linear scans.
_CODE_POINTS = {"amp": 38, "lt": 60, "gt": 62, "quot": 34, "apos": 39} | name2codepoint


def host_of(url: Column) -> Column:
    """Extract the lowercase host without userinfo, port or trailing dot. Return null if the URL has no host."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def visible_text(html: Column) -> Column:
    """Strip tags, scripts, styles and comments and decode HTML entities, producing one line per block element.

    Lines are trimmed and empty lines are dropped. Malformed markup never raises an error, and null stays null.
    """
    blocks = F.split(
        F.regexp_replace(html, _INVISIBLE_MARKUP_PATTERN, ""), _LINE_END_OR_TAG_PATTERN
    )
    return F.array_join(
        F.transform(F.array_remove(F.transform(blocks, trimmed), ""), _unescape_html),
        "\n",
    )


def trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _unescape_html(line: Column) -> Column:
    fragments = F.transform(
        F.split(line, "&"),
        lambda fragment, i: F.when(i > 0, _decode_leading_entity(fragment)).otherwise(
            fragment
        ),
    )
    return F.when(line.contains("&"), F.array_join(fragments, "")).otherwise(line)


def _decode_leading_entity(fragment: Column) -> Column:
    """Decode the entity at the start of a fragment split on ``&``, or restore the ``&`` if there is no valid entity."""
    entity = F.substring_index(fragment, ";", 1)
    named_entities = F.map_from_arrays(
        F.split(F.lit(" ".join(_CODE_POINTS)), " "),
        F.split(F.lit(" ".join(map(str, _CODE_POINTS.values()))), " ").cast(
            "array<int>"
        ),
    )
    code_point = (
        F.when(~entity.startswith("#"), F.try_element_at(named_entities, entity))
        .when(entity.rlike(r"^#[0-9]{1,7}\z"), F.substring(entity, 2, 7).cast("int"))
        .when(
            entity.rlike(r"^#[xX]\p{XDigit}{1,6}\z"),
            F.conv(F.substring(entity, 3, 6), 16, 10).cast("int"),
        )
    )
    is_valid = fragment.contains(";") & (
        code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    )
    character = F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    return F.when(
        is_valid, F.concat(character, F.substr(fragment, F.length(entity) + 2))
    ).otherwise(F.concat(F.lit("&"), fragment))
