"""Page title normalization, page ids and wiki link extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions.text import lower_case

# Group 1 captures a link after its opening brackets. The second alternative consumes the rest of the body after an
# unclosed "[[", which would otherwise be rescanned from every later "[[".
_LINK_PATTERN = r"(?s)\[\[(?:(.+?\]\])|.*)"

_HASH_MULTIPLIER = 31


def page_key(title: Column) -> Column:
    """Normalize a title or link target to a page key by lowercasing it and removing spaces."""
    return F.replace(lower_case(title), F.lit(" "))


def requested_page_key(page_name: Column) -> Column:
    """Normalize a page name from the page-view logs to a page key, treating underscores as spaces."""
    return page_key(F.replace(page_name, F.lit("_"), F.lit(" ")))


def title_id(key: Column) -> Column:
    """Hash a page key to a signed 32-bit id, matching Java's ``String.hashCode``."""
    code_units = F.regexp_extract_all(
        F.hex(F.encode(key, "UTF-16BE")), F.lit("[0-9A-F]{4}"), 0
    )
    return F.aggregate(
        code_units,
        F.lit(0).cast("bigint"),
        lambda acc, code_unit: (
            acc * _HASH_MULTIPLIER + F.conv(code_unit, 16, 10).cast("bigint")
        )
        % 2**32,
        lambda unsigned: (unsigned + 2**31) % 2**32 - 2**31,
    )


def raw_links(body: Column) -> Column:
    """Extract non-overlapping links in order, each from just after ``[[`` up to and including the next ``]]``."""
    return F.array_remove(F.regexp_extract_all(body, F.lit(_LINK_PATTERN), 1), "")


def link_target(link: Column) -> Column:
    """Remove ``[[`` and ``]]`` from a link, preserving labels, section anchors and padding."""
    return F.replace(F.replace(link, F.lit("[[")), F.lit("]]"))
