"""What a web page's markup and address say, as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose content is code or site furniture, and often in another language than the page.
_BOILERPLATE_TAGS = "script|style|noscript|template|nav|footer|aside"
# Labels under which countries register domains, as in co.uk or com.mx.
_SECOND_LEVEL_DOMAINS = "ac|co|com|edu|gob|gov|net|org"


def extract_visible_text(html: Column) -> Column:
    """A page's running text, without tags, comments, entities and furniture. Unclosed code ends with the page."""
    hidden = rf"(?is)<!--.*?(?:-->|\z)|<({_BOILERPLATE_TAGS})\b.*?(?:</\1\s*>|\z)|<[^<>]*+>|&#?\w++;"
    return F.regexp_replace(html, hidden, " ")


def extract_declared_language(html: Column) -> Column:
    """The primary language code of the root element or of a content-language header; null if none."""
    places = (
        r"<html\b[^<>]*?[\s:]lang",
        r"<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent",
    )
    codes = (
        F.regexp_extract(
            html, rf"""(?i){place}\s*=\s*["']?\s*([a-z]{{2,3}})(?![a-z])""", 1
        )
        for place in places
    )
    return F.lower(F.coalesce(*(F.nullif(code, F.lit("")) for code in codes)))


def extract_host(url: Column) -> Column:
    """The lower-case host of an address, with or without a scheme; empty if there is none."""
    host = F.regexp_extract(
        F.lower(F.trim(url)),
        r"^(?:[a-z][a-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?([^/?#:\s]*)",
        1,
    )
    return F.coalesce(F.rtrim(host, F.lit(".")), F.lit(""))


def extract_tld(host: Column) -> Column:
    """The last label of a host or domain."""
    return F.substring_index(host, ".", -1)


def extract_domain(host: Column) -> Column:
    """The registered domain of a host."""
    nested = host.rlike(rf"\.(?:{_SECOND_LEVEL_DOMAINS})\.[a-z]{{2}}$")
    return F.when(nested, F.substring_index(host, ".", -3)).otherwise(
        F.substring_index(host, ".", -2)
    )
