"""The drop zone: one folder per account, statement files directly inside it.

Only files exactly one level below the root whose name ends in .csv (any letter case) are
statements; anything deeper (an archive/ folder) or with another extension is ignored. The
folder name is the account, case kept; unknown folders are listed too.
"""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_GLOB = "*.[cC][sS][vV]"


def statement_path_pattern(root: str = "dropzone") -> str:
    return "^" + re.escape(root.rstrip("/")) + r"/([^/]+)/([^/]+\.[cC][sS][vV])$"


def dropzone_scan(files: DataFrame, root: str = "dropzone") -> DataFrame:
    """Statement files the drop zone offers: path, account (its folder), arrived_at, and the
    remaining columns of `files`. Files are not de-duplicated by content."""
    pattern = statement_path_pattern(root)
    listed = files.where(F.col("path").rlike(pattern))
    return listed.withColumn("account", F.regexp_extract("path", pattern, 1))


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, which may be a URI, and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^file:/*", "/", path).rstrip("/"))


def decoded_path(path: F.Column) -> F.Column:
    """A path as the file system has it. Spark gives paths percent-encoded, but with plus signs as they are."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def file_name(path_col) -> F.Column:
    return F.regexp_extract(path_col, r"([^/]+)$", 1)


# Reference SQL (DuckDB dialect) over a `statement_file` table: the files a drop zone offers.
DROPZONE_SCAN_SQL = r"""
SELECT path,
       regexp_extract(path, '^dropzone/([^/]+)/([^/]+\.[cC][sS][vV])$', 1) AS account,
       arrived_at
FROM statement_file
WHERE regexp_matches(path, '^dropzone/([^/]+)/([^/]+\.[cC][sS][vV])$')
"""
