"""Polygon shapefiles read as Spark rows, one row per record.

The main (``.shp``) and attribute (``.dbf``) files of every shapefile are read
with the ``binaryFile`` source, joined on their common path stem, and decoded
in an Arrow batch per task.  The decoding below is a few lines of fixed-layout
binary parsing (ESRI shapefile and dBase III layouts); rings keep their stored
order and orientation, and the name attribute keeps its raw bytes.
"""

from __future__ import annotations

import struct

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muniflow.sources.delimited import relative_path

RINGS_TYPE = pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))
OUTPUT_SCHEMA = "source_file string, record_no long, bezeich binary, rings array<array<struct<x:double,y:double>>>"


def parse_shp(data: bytes) -> list[list[list[tuple[float, float]]] | None]:
    """Rings of every record of a polygon main file; null shapes give None."""
    out = []
    pos = 100
    while pos + 8 <= len(data):
        _, words = struct.unpack(">ii", data[pos:pos + 8])
        content = data[pos + 8:pos + 8 + 2 * words]
        pos += 8 + 2 * words
        shape_type = struct.unpack("<i", content[:4])[0]
        if shape_type == 0:
            out.append(None)
            continue
        if shape_type not in (5, 15, 25):
            raise ValueError(f"shape type {shape_type} is not a polygon")
        n_parts, n_points = struct.unpack("<ii", content[36:44])
        parts = list(struct.unpack(f"<{n_parts}i", content[44:44 + 4 * n_parts]))
        at = 44 + 4 * n_parts
        coords = struct.unpack(f"<{2 * n_points}d", content[at:at + 16 * n_points])
        bounds = parts + [n_points]
        out.append([[(coords[2 * i], coords[2 * i + 1]) for i in range(bounds[k], bounds[k + 1])]
                    for k in range(n_parts)])
    return out


def parse_dbf_field(data: bytes, field: str) -> list[bytes]:
    """Raw bytes of one character field for every record, trailing padding blanks removed."""
    n_records, header_len, record_len = struct.unpack("<IHH", data[4:12])
    offset = 1
    at = 32
    start = width = None
    while data[at] != 0x0D:
        name = data[at:at + 11].split(b"\x00", 1)[0].decode("ascii")
        length = data[at + 16]
        if name.upper() == field.upper():
            start, width = offset, length
        offset += length
        at += 32
    if start is None:
        raise ValueError(f"attribute {field} not found")
    values = []
    for i in range(n_records):
        rec = data[header_len + i * record_len: header_len + (i + 1) * record_len]
        values.append(rec[start:start + width].rstrip(b" "))
    return values


def _decode_batches(field: str):
    def run(batches):
        for batch in batches:
            files, recs, names, rings = [], [], [], []
            cols = batch.to_pydict()
            for path, shp, dbf in zip(cols["source_file"], cols["shp"], cols["dbf"]):
                shapes = parse_shp(shp)
                attrs = parse_dbf_field(dbf, field)
                for i, shape in enumerate(shapes):
                    files.append(path)
                    recs.append(i)
                    names.append(attrs[i] if i < len(attrs) else None)
                    rings.append(None if shape is None else
                                 [[{"x": x, "y": y} for x, y in ring] for ring in shape])
            yield pa.RecordBatch.from_arrays(
                [pa.array(files, pa.string()), pa.array(recs, pa.int64()), pa.array(names, pa.binary()),
                 pa.array(rings, RINGS_TYPE)],
                names=["source_file", "record_no", "bezeich", "rings"])
    return run


def scan_shapefiles(spark: SparkSession, root: str, name_field: str = "BEZEICH") -> DataFrame:
    """``source_file, record_no, bezeich, rings`` for every record of every shapefile below ``root``."""
    def files(pattern: str) -> DataFrame:
        return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                .option("pathGlobFilter", pattern).load(root))
    stem = F.regexp_replace("path", r"\.[^./]+$", "")
    shp = files("*.[sS][hH][pP]").select(stem.alias("stem"), "path", F.col("content").alias("shp"))
    dbf = files("*.[dD][bB][fF]").select(stem.alias("stem"), F.col("content").alias("dbf"))
    pairs = shp.join(dbf, "stem").select(relative_path(F.col("path"), root).alias("source_file"), "shp", "dbf")
    return pairs.mapInArrow(_decode_batches(name_field), OUTPUT_SCHEMA)
