"""Geometries and numbers as text that reads back to the same doubles.

Spark's own text of a double can have an exponent or more digits than needed.  Arrow
writes the shortest digits for whole columns at once, so numbers and the texts of
nested lists are made in Arrow batches.
"""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from muniflow.functions.geometry import LINE_TYPE, POINT_TYPE, POLYGON, RING

# The texts of single numbers take many times the memory of the numbers, so few are held at once.
VERTICES_AT_ONCE = 250_000


def decimal_texts(values: pa.Array) -> pa.Array:
    """Shortest positional decimal texts: no exponent, no trailing ``.0``."""
    texts = pc.cast(values, pa.string())
    odd = pc.or_(pc.match_substring(texts, "e"), pc.equal(values, 0.0))
    if pc.any(odd).as_py():
        written = [format(Decimal(repr(v)), "f").removesuffix(".0") if v else "0" for v in values.filter(odd).to_pylist() if v is not None]
        texts = pc.replace_with_mask(texts, pc.fill_null(odd, False), pa.array(written, pa.string()))
    return texts


def _nested_texts(values: pa.Array) -> pa.Array:
    """``x y`` for vertices, and the texts of a list's members in brackets."""
    if pa.types.is_struct(values.type):
        return pc.binary_join_element_wise(*(decimal_texts(pc.struct_field(values, c)) for c in ("x", "y")), " ")
    lengths = pc.fill_null(pc.list_value_length(values), 0)
    offsets = pa.concat_arrays([pa.array([0], pa.int32()), pc.cumulative_sum(lengths).cast(pa.int32())])
    members = pa.ListArray.from_arrays(offsets, _nested_texts(values.flatten()))
    joined = pc.binary_join_element_wise("(", pc.binary_join(members, ","), ")", "")
    return pc.if_else(pc.is_valid(values), joined, pa.scalar(None, pa.string()))


@F.arrow_udf(T.StringType())
def shortest_decimal(values: pa.Array) -> pa.Array:
    """Shortest positional decimal text that reads back to the same double."""
    return decimal_texts(values)


def _vertices_in(values: pa.Array) -> int:
    while not pa.types.is_struct(values.type):
        values = values.flatten()
    return len(values)


def _texts_in_parts(values: pa.Array, vertices: int = VERTICES_AT_ONCE) -> pa.Array:
    """:func:`_nested_texts` of ``values``, made for rows with about ``vertices`` vertices at a time."""
    if len(values) < 2 or _vertices_in(values) <= vertices:
        return _nested_texts(values)
    half = len(values) // 2
    return pa.concat_arrays([_texts_in_parts(values[:half], vertices), _texts_in_parts(values[half:], vertices)])


@F.arrow_udf(T.StringType())
def _texts(values: pa.Array) -> pa.Array:
    return _texts_in_parts(values)


def _ewkt(geom: Column, kind: str, members: Column) -> Column:
    return F.when(geom.isNotNull(), F.concat(
        F.lit("SRID="), geom["srid"].cast("string"), F.lit(f";{kind}"), F.when(F.size(members) == 0, F.lit(" EMPTY")).otherwise(_texts(members))))


def ewkt_multipolygon(geom: Column) -> Column:
    """Extended well-known text ``SRID=n;MULTIPOLYGON(((x y,...),(...)),...)``."""
    return _ewkt(geom, "MULTIPOLYGON", geom["polygons"])


def ewkt_line(geom: Column) -> Column:
    """``SRID=n;LINESTRING(x y,...)``; a line of one point names it twice, because databases refuse shorter ones."""
    points = geom["points"]
    return _ewkt(geom, "LINESTRING", F.when(F.size(points) == 1, F.concat(points, points)).otherwise(points))


def ewkt_point(geom: Column) -> Column:
    """``SRID=n;POINT(x y)``."""
    return _ewkt(geom, "POINT", F.array(F.struct(geom["x"].alias("x"), geom["y"].alias("y"))))


def _vertices(text: Column) -> Column:
    return F.transform(F.filter(F.split(text, ","), lambda v: v != ""), lambda v: F.struct(
        F.substring_index(v, " ", 1).cast("double").alias("x"), F.substring_index(v, " ", -1).cast("double").alias("y")))


def parse_ewkt(text: Column, kind: T.StructType) -> Column:
    """The geometry that ``ewkt_multipolygon``, ``ewkt_line`` or ``ewkt_point`` wrote, as a struct of type ``kind``."""
    body = F.regexp_extract(text, r"(?s)^SRID=\d+;[A-Z]+ ?\(*(.*?)\)*$", 1)
    empty = text.endswith(" EMPTY")
    if kind == POINT_TYPE:
        shape = [F.substring_index(body, " ", 1).cast("double").alias("x"), F.substring_index(body, " ", -1).cast("double").alias("y")]
    elif kind == LINE_TYPE:
        shape = [F.when(empty, F.array().cast(RING)).otherwise(_vertices(body)).alias("points")]
    else:
        polygons = F.transform(F.split(body, r"\)\),\(\("), lambda p: F.transform(F.split(p, r"\),\("), _vertices))
        shape = [F.when(empty, F.array().cast(T.ArrayType(POLYGON))).otherwise(polygons).alias("polygons")]
    return F.when(text.isNotNull(), F.struct(F.regexp_extract(text, r"^SRID=(\d+);", 1).cast("int").alias("srid"), *shape)).cast(kind)
