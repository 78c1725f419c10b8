"""Paper ids, chunk keys, file names and correlation ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paperloom.functions.times import utc_stamp

FILE_SUFFIX = ".pdf"

# Splits long names across nested folders so that no path segment exceeds file system length limits.
_CONTINUATION_MARKER = "@/@"


def short_paper_id(entry_id: Column | str) -> Column:
    """Extract the paper id from a feed entry's URL: the part after the last '/abs/'."""
    return F.substring_index(entry_id, "/abs/", -1)


def paper_id_from_path(path: Column | str) -> Column:
    """Return the last path segment with every '.pdf' removed. An id that contains a slash loses its prefix."""
    return F.substring_index(F.replace(path, F.lit(FILE_SUFFIX)), "/", -1)


def chunk_key(paper_id: Column | str, chunk_id: Column | str) -> Column:
    """Build a chunk's ``id``, the primary key of the search index."""
    return F.concat_ws("_", paper_id, chunk_id)


def document_path(folder: str, name: Column | str) -> Column:
    """Build a document's storage path: ``<folder>/<name>.pdf``.

    Names are untrusted input. Characters that could allow path traversal, hide the file from Spark or be invalid on a
    file system are escaped as '~' plus the byte in hex. Ordinary paper ids, including their slashes, are unchanged.
    """
    escaped = F.replace(F.url_encode(name), F.lit("*"), F.lit("%2A"))
    escaped = F.regexp_replace(F.regexp_replace(escaped, r"^\.", "%2E"), "^_", "%5F")
    escaped = F.regexp_replace(escaped, "(?<=[a-z0-9])%2F(?=[A-Za-z0-9])", "/")
    escaped = F.regexp_replace(
        F.translate(escaped, "%", "~"), "([^/]{200}|^$)", f"$1{_CONTINUATION_MARKER}"
    )
    return F.concat(F.lit(f"{folder}/"), escaped, F.lit(FILE_SUFFIX))


def document_name(folder: str, path: Column | str) -> Column:
    """Invert ``document_path``. A name that cannot be decoded is returned as it appears in the path."""
    relative_path = F.regexp_replace(
        F.substr(path, F.lit(len(folder) + 2)), rf"\{FILE_SUFFIX}\z", ""
    )
    escaped = F.translate(
        F.replace(relative_path, F.lit(_CONTINUATION_MARKER)), "~", "%"
    )
    return F.coalesce(F.try_url_decode(escaped), relative_path)


def correlation_id(
    prefix: str, timestamp: Column | str, row_key: Column | str
) -> Column:
    """Build ``<prefix>-<yyyyMMdd-HHmmss>-<six digits>``. The digits hash the row key, so they are stable on retry."""
    suffix = F.pmod(F.xxhash64(F.lit(prefix), row_key), F.lit(900_000)) + 100_000
    return F.concat_ws("-", F.lit(prefix), utc_stamp(timestamp), suffix.cast("string"))
