"""Stable 64-bit vertex ids for strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_vertex_id(text: Column) -> Column:
    """First 8 bytes of MD5 over the UTF-8 bytes, read as a little-endian signed long.

    The hex digest is re-ordered byte by byte (last of the 8 bytes first) and
    read as a signed base-16 number, so the whole id stays a JVM expression.
    """
    digest = F.md5(text.cast("binary"))
    little_endian = F.concat(*[F.substring(digest, 2 * i + 1, 2) for i in range(7, -1, -1)])
    return F.conv(little_endian, 16, -10).cast("bigint")
