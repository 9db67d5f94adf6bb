"""What can be read off a page's markup and address, with built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, elements that are code or furniture, and at last any tag or character reference.
# An element that is never closed ends with the page, so that no match is tried twice.
BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)"
    r"|</?[a-z!][^<>]*+>|&#?\w{1,10};"
)
LANGUAGE_TAG_PATTERN = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
DECLARATION_PATTERNS = (
    rf"(?i)<html\b[^<>]*?[\s:]lang{LANGUAGE_TAG_PATTERN}",
    rf"(?i)<meta\b(?=[^<>]*?(?:content-language|og:locale))[^<>]*?\scontent{LANGUAGE_TAG_PATTERN}",
)
HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*?)\.?(?:[/?#:\s]|$)"
)
# The last label, with the one before it where a country sells names below that, as in co.uk.
SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gob|gov|net|org)\.[a-z]{2}|[^.]*)$"


def extract_visible_text(html: Column) -> Column:
    return F.regexp_replace(html, BOILERPLATE_PATTERN, " ")


def extract_declared_language(html: Column) -> Column:
    """The primary language tag that the markup declares, in lower case, or null."""
    found = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in DECLARATION_PATTERNS
    )
    return F.lower(F.coalesce(*found))


def extract_domain_parts(url: Column) -> dict[str, Column]:
    """The `suffix`, registered `domain` and `host` of an address; empty if it has none."""
    host = F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), HOST_PATTERN, 1)
    return {
        "suffix": F.regexp_extract(host, rf"(?:^|\.)({SUFFIX_PATTERN})", 1),
        "domain": F.regexp_extract(host, rf"(?:^|\.)((?:[^.]+\.)?{SUFFIX_PATTERN})", 1),
        "host": host,
    }
