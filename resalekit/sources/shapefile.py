"""Station centres from zipped shapefile archives.

Each archive holds a polygon ``.shp`` and a ``.dbf`` attribute table. Files
are read with Spark's ``binaryFile`` source (columns ``path`` and
``content``) and parsed one archive per row in ``mapInPandas``, so archives
are spread over tasks. Deleted attribute records and null shapes are
skipped, the remaining ones are paired by position, and each polygon's
bounding-box centre (national grid) is converted to degrees in Spark.
"""

from __future__ import annotations

import io
import struct
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.operators.grid import svy21_to_wgs84

NAME_FIELDS = ("STN_NAM_DE", "STN_NAM")
NULL_SHAPE, POLYGON = 0, 5


class ShapefileMismatch(ValueError):
    """Raised when an archive's shapes and records do not pair up or a shape is not a polygon."""


def dbf_records(data: bytes) -> list[dict]:
    """Non-deleted records of a dBASE table as dicts of trimmed text."""
    n, header_len, record_len = struct.unpack("<IHH", data[4:12])
    fields, pos = [], 32
    while data[pos] != 0x0D:
        name = data[pos:pos + 11].split(b"\x00", 1)[0].decode("ascii")
        fields.append((name, data[pos + 16]))
        pos += 32
    out = []
    for i in range(n):
        rec = data[header_len + i * record_len: header_len + (i + 1) * record_len]
        if rec[:1] == b"*":
            continue
        values, off = {}, 1
        for name, length in fields:
            values[name] = rec[off:off + length].decode("latin-1").strip()
            off += length
        out.append(values)
    return out


def polygon_centres(data: bytes) -> list[tuple[float, float]]:
    """Bounding-box centres (x, y) of the polygon records, skipping null shapes."""
    out, pos = [], 100
    while pos + 8 <= len(data):
        _, words = struct.unpack(">ii", data[pos:pos + 8])
        content = data[pos + 8: pos + 8 + 2 * words]
        shape = struct.unpack("<i", content[:4])[0]
        if shape == POLYGON:
            xmin, ymin, xmax, ymax = struct.unpack("<4d", content[4:36])
            out.append(((xmin + xmax) / 2, (ymin + ymax) / 2))
        elif shape != NULL_SHAPE:
            raise ShapefileMismatch(f"unexpected shape type {shape}")
        pos += 8 + 2 * words
    return out


def parse_archive(path: str, content: bytes) -> list[tuple[str, str, float, float]]:
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = z.namelist()
        shp = next(n for n in names if n.lower().endswith(".shp"))
        dbf = next(n for n in names if n.lower().endswith(".dbf"))
        centres, records = polygon_centres(z.read(shp)), dbf_records(z.read(dbf))
    if len(centres) != len(records):
        raise ShapefileMismatch(f"{path}: {len(centres)} shapes but {len(records)} records")
    out = []
    for (x, y), rec in zip(centres, records):
        name = next((rec[f] for f in NAME_FIELDS if rec.get(f)), None)
        out.append((path, name, x, y))
    return out


def station_archive_centres(archives: DataFrame) -> DataFrame:
    """``archive, name, lat, lng`` of every station polygon in the archives."""

    def run(batches):
        for pdf in batches:
            rows = [r for p, c in zip(pdf["path"], pdf["content"]) for r in parse_archive(p, bytes(c))]
            yield pd.DataFrame(rows, columns=["archive", "name", "easting", "northing"])

    centres = archives.select("path", "content").mapInPandas(run, "archive string, name string, easting double, northing double")
    lat, lng = svy21_to_wgs84(F.col("northing"), F.col("easting"))
    return centres.select("archive", "name", lat.alias("lat"), lng.alias("lng"))


def read_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Zipped archives matching ``pattern`` as rows of ``path`` and ``content``."""
    return spark.read.format("binaryFile").load(pattern)
