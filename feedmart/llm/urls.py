"""Column expressions for parsing URLs and extracting canonical and redirect links from HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# HTML comments and scripts are matched only to skip the tags inside them.
_LINK_AND_META_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?\s*canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]+)"""


def extract_host(url: Column) -> Column:
    """Extract the text between the first `://` and the next `/`, `?` or `#`, lowercasing A-Z. Empty if absent."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query and fragment. Empty if the URL has no `://`."""
    return _extract_url_part(url, 2)


def address_of(url: Column) -> Column:
    """Normalise a URL by removing its scheme, userinfo, port, trailing host dot and fragment.

    Returns null if the URL has no host.
    """
    host = F.regexp_replace(extract_host(url), r"(?s)^.*@|\.?(:[0-9]*)?\z", "")
    path = F.when(extract_path(url) == "", "/").otherwise(extract_path(url))
    return F.when(
        host != "", F.concat(F.lit("://"), host, path, _extract_url_part(url, 3))
    )


def extract_alias_references(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""
    tags = F.regexp_extract_all(html, F.lit(_LINK_AND_META_TAG_PATTERN), 1)
    targets = F.transform(
        tags,
        lambda tag: F.concat(
            F.regexp_extract(tag, _CANONICAL_LINK_PATTERN, 1),
            F.regexp_extract(tag, _META_REFRESH_PATTERN, 1),
        ),
    )
    return F.transform(
        F.array_remove(targets, ""),
        lambda target: F.replace(target, F.lit("&amp;"), F.lit("&")),
    )


def resolve_url(base_url: Column, reference: Column) -> Column:
    """Resolve `reference` against `base_url`, omitting the scheme. Null for `mailto:` and similar URIs."""
    origin = F.concat(F.lit("://"), extract_host(base_url))
    path, query_and_fragment = (
        F.regexp_extract(reference, r"(?s)^([^?#]*)(.*)", group_index)
        for group_index in (1, 2)
    )
    base_dir = F.regexp_extract(extract_path(base_url), r"(?s)^(.*)/", 1)
    full_path = (
        F.when(path == "", extract_path(base_url))
        .when(path.startswith("/"), path)
        .otherwise(F.concat(base_dir, F.lit("/"), path))
    )
    return (
        F.when(
            reference.rlike(r"^([A-Za-z][\w+.-]*:)?//"),
            F.regexp_replace(reference, r"^[^/]*//", "://"),
        )
        .when(reference.rlike(r"^[A-Za-z][\w+.-]*:"), None)
        .otherwise(
            F.concat(origin, _remove_dot_segments(full_path), query_and_fragment)
        )
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
