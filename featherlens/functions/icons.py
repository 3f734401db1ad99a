"""Icon encoding: stored favicon bytes as the ``data:`` URI that pages embed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 1x1 transparent PNG, used when a feed has no usable icon. Callers may pass their own.
DEFAULT_ICON = (
    "data:image/png;base64,"
    "iVBORw0KGgoAAAANSUhEUgAAAAEAAAABCAQAAAC1HAwCAAAAC0lEQVR42mNkYAAAAAYAAjCB0C8AAAAASUVORK5CYII="
)


def text_or_none(col: Column) -> Column:
    """A value as display text, with NULL written as ``None`` the way Python prints it."""
    return F.coalesce(col.cast("string"), F.lit("None"))


def icon_data_uri(content: Column, mime_type: Column, default_icon: str = DEFAULT_ICON) -> Column:
    """``data:<mime>;base64,<content>`` for non-empty content, else ``default_icon``.

    The MIME type is used exactly as stored (NULL prints as ``None``). Spark's ``base64`` breaks
    long output into 76-character lines, so the line breaks are removed to give one unbroken
    string that decodes back to the original bytes.
    """
    encoded = F.regexp_replace(F.base64(content), r"[\r\n]", "")
    uri = F.concat(F.lit("data:"), text_or_none(mime_type), F.lit(";base64,"), encoded)
    return F.when(F.octet_length(content) > 0, uri).otherwise(F.lit(default_icon))
