"""Where inputs live: templated day folders and object-store URIs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Daily log folders below a landing folder.
DAY_FOLDERS = "log_data/*/*/*/"
_DAY_IN_PATH = r"/(\d{4})/(\d{2})/(\d{2})/[^/]*$"

# Object-store schemes served by Hadoop's S3A connector.
_S3_ALIASES = ("s3://", "s3n://")


def render_template(template: str, run_date: dt.date) -> str:
    """Fill ``{year}``, ``{month}`` and ``{day}`` (two digits) from a run date."""
    return template.format(year=f"{run_date.year:04d}", month=f"{run_date.month:02d}",
                           day=f"{run_date.day:02d}", date=run_date.isoformat())


def day_of_file(path: str = "_metadata.file_path") -> Column:
    """The date that a file's ``{year}/{month}/{day}`` folder names."""
    return F.to_date(F.concat_ws("-", *[F.regexp_extract(path, _DAY_IN_PATH, i) for i in (1, 2, 3)]))


def object_uri(bucket: str, key: str, scheme: str = "s3a") -> str:
    """A URI for ``key`` in ``bucket``; ``file`` with an empty bucket gives a local URI."""
    key = key.lstrip("/")
    if scheme == "file" and not bucket:
        return f"file:///{key}"
    return f"{scheme}://{bucket}/{key}"


def normalise_uri(uri: str) -> str:
    """Rewrite ``s3://`` and ``s3n://`` to ``s3a://``, the scheme Hadoop reads."""
    for alias in _S3_ALIASES:
        if uri.startswith(alias):
            return "s3a://" + uri[len(alias):]
    return uri
