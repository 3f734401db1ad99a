"""Per-file rules of publishing: exclusions, object keys, extensions, content types, ETags.

All rules are column expressions, so they run inside whole-stage code generation on the
executors; the only Python work is building the literal lookup maps once on the driver.
"""

from __future__ import annotations

import mimetypes

from pyspark.sql import Column
from pyspark.sql import functions as F

# Directories whose files are never published, at any depth.
EXCLUDED_DIRS = (".git", "__pycache__")
# File names that are never published.
EXCLUDED_NAMES = (".DS_Store", "Thumbs.db")

# Types served for the site's own file kinds, whatever a platform's MIME registry says.
CONTENT_TYPES = {
    ".css": "text/css; charset=utf-8",
    ".html": "text/html; charset=utf-8",
    ".js": "text/javascript; charset=utf-8",
    ".json": "application/json; charset=utf-8",
    ".png": "image/png",
    ".svg": "image/svg+xml",
    ".ico": "image/x-icon",
}
FALLBACK_CONTENT_TYPE = "application/octet-stream"

# Extensions of the files rewritten on every build; they get the short cache policy.
GENERATED_EXTENSIONS = (".html", ".json")
HTML_CACHE_CONTROL = "public, max-age=300"
ASSET_CACHE_CONTROL = "public, max-age=3600"

# Last suffix of a file name, where the leading dots of the name do not count.
_SUFFIX_PATTERN = r"(?:^|/)\.*[^/.][^/]*(\.[^/.]*)$"


def file_name(path: Column) -> Column:
    """Last ``/``-separated part of a path."""
    return F.element_at(F.split(path, "/"), -1)


def directories(path: Column) -> Column:
    """All directory names of a path, outermost first (empty for a top-level file)."""
    parts = F.split(path, "/")
    return F.slice(parts, 1, F.size(parts) - 1)


def exclusion_reason(path: Column) -> Column:
    """Why publishing leaves a file out, or NULL when it is published.

    ``vcs_or_cache_dir`` when a directory of the path is one of :data:`EXCLUDED_DIRS`,
    ``excluded_name`` when the file name is one of :data:`EXCLUDED_NAMES`. Names compare exactly.
    """
    in_dir = F.arrays_overlap(directories(path), F.array(*[F.lit(d) for d in EXCLUDED_DIRS]))
    return F.when(in_dir, F.lit("vcs_or_cache_dir")).when(
        file_name(path).isin(*EXCLUDED_NAMES), F.lit("excluded_name")
    )


def clean_prefix(prefix: str | None) -> str:
    """A key prefix without its outer slashes ('' for no prefix)."""
    return (prefix or "").strip("/")


def object_key(path: Column, prefix: str | None) -> Column:
    """``<prefix>/<path>``, or the path alone for an empty prefix."""
    p = clean_prefix(prefix)
    return F.concat(F.lit(p + "/"), path) if p else path


def raw_suffix(path: Column) -> Column:
    """Last suffix of the file name as written (``''`` when it has none)."""
    return F.regexp_extract(path, _SUFFIX_PATTERN, 1)


def extension(path: Column) -> Column:
    """Lower-cased last suffix of the file name: ``a.tar.gz`` → ``.gz``, ``.json`` → ``''``."""
    return F.lower(raw_suffix(path))


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _map_literal(mapping: dict[str, str]) -> Column:
    """A map literal written as one SQL expression, so building it is a single call however
    large the registry is."""
    pairs = ", ".join(f"{_sql_string(k)}, {_sql_string(mapping[k])}" for k in sorted(mapping))
    return F.expr(f"map({pairs})")


def _registry() -> tuple[dict[str, str], dict[str, str], dict[str, str]]:
    """The Python MIME registry of this process: types, suffix aliases and encodings."""
    if not mimetypes.inited:
        mimetypes.init()
    return dict(mimetypes.types_map), dict(mimetypes.suffix_map), dict(mimetypes.encodings_map)


def guessed_type(path: Column) -> Column:
    """MIME type guessed from the file name by the registry's rules, or NULL.

    The rules: an alias suffix such as ``.tgz`` stands for ``.tar.gz``; a compression suffix
    (``.gz``, matched case-sensitively) is stripped before the lookup; the remaining suffix is
    looked up lower-cased. The registry is read once on the driver and shipped as a map literal.
    """
    types, aliases, encodings = _registry()
    name = file_name(path)
    suffix = raw_suffix(name)
    alias = F.try_element_at(_map_literal(aliases), F.lower(suffix))
    # Name with an alias suffix replaced by what it stands for (e.g. x.tgz → x.tar.gz).
    expanded = F.when(alias.isNotNull(), F.concat(_without_suffix(name, suffix), alias)).otherwise(
        name
    )
    last = raw_suffix(expanded)
    is_encoding = last.isin(*sorted(encodings))
    type_suffix = F.when(is_encoding, raw_suffix(_without_suffix(expanded, last))).otherwise(last)
    return F.try_element_at(_map_literal(types), F.lower(type_suffix))


def _without_suffix(name: Column, suffix: Column) -> Column:
    return F.substring(name, F.lit(1), F.char_length(name) - F.char_length(suffix))


def content_type(path: Column) -> Column:
    """Content type to serve a file with: fixed site types, then a guess, then octet-stream."""
    return F.coalesce(
        F.try_element_at(_map_literal(CONTENT_TYPES), extension(path)),
        guessed_type(path),
        F.lit(FALLBACK_CONTENT_TYPE),
    )


def cache_control(
    path: Column,
    html_policy: str = HTML_CACHE_CONTROL,
    asset_policy: str = ASSET_CACHE_CONTROL,
) -> Column:
    """Short cache policy for generated pages and data, a longer one for assets."""
    return F.when(extension(path).isin(*GENERATED_EXTENSIONS), F.lit(html_policy)).otherwise(
        F.lit(asset_policy)
    )


def clean_etag(etag: Column) -> Column:
    """An ETag without its surrounding double quotes; multipart suffixes are kept."""
    return F.regexp_replace(etag, r'^"+|"+$', "")
