"""Address reload and the reports built on it.

The reload turns delivered address files into four tables that change together:
localities, streets (with a line through their address points), address points,
and the list of rejected files.  Files are validated first; a file with any
violation contributes nothing.  Streets are the distinct (street name, district)
pairs of the rows that survive the district and locality joins.  By default an
address attaches to every street of its name in any district (``scope='name'``),
which multiplies addresses of names found in several districts;
``scope='district'`` attaches it only to the street of its own district.

Scale notes: districts are broadcast only after a row-count check; the street
join spreads hot street names over salt buckets; ids come from
:func:`muniflow.operators.ids.assign_ids`, never from a single-task window.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muniflow.functions import geometry as G
from muniflow.functions.text import is_strict_int, parse_decimal_comma, strict_int
from muniflow.operators.ids import assign_ids, running_total
from muniflow.operators.joins import broadcast_if_small, shuffled, skew_safe_join
from muniflow.operators.spatial import cell_index, meet_polygons, nearest_labels, points_in_polygons
from muniflow.plans.districts import district_table
from muniflow.session import materialize
from muniflow.sources.schemas import ADDRESS_FIELDS, FIELD_WIDTHS
from muniflow.sources.tables import read_table

ZONE_PREFIX = 33_000_000.0
# Streets of one name are dealt over tasks when their lines hold more points than this
# and more than one of so many equal shares of the table.
POINTS_PER_TASK = 2_000_000
LINE_TASKS = 200


class AddressReload:
    """The tables of one address reload, each built on first use.

    Building is lazy because several steps (ids, the skew check of the street
    join) run Spark actions; a caller that needs only the streets never pays
    for the multiplied address table.  ``violations`` are those of
    :func:`address_violations` where a caller has stored them already.
    """

    def __init__(self, lines: DataFrame, districts: DataFrame, scope: str = "name", violations: DataFrame | None = None):
        if scope not in ("name", "district"):
            raise ValueError(f"scope must be 'name' or 'district', not {scope!r}")
        self.lines, self.districts, self.scope = lines, districts, scope
        if violations is not None:
            self.violations = violations

    @cached_property
    def violations(self) -> DataFrame:
        return materialize(address_violations(self.lines, self.districts))

    @cached_property
    def rejected_files(self) -> DataFrame:
        return self.violations.select("source_file").distinct()

    @cached_property
    def accepted(self) -> DataFrame:
        return accepted_lines(self.lines, self.violations)

    @cached_property
    def localities(self) -> DataFrame:
        return _localities(self.accepted)

    @cached_property
    def joined(self) -> DataFrame:
        return _joined(self.accepted, self.districts)

    @cached_property
    def _streets_only(self) -> DataFrame:
        return _streets(self.joined)

    @cached_property
    def _parts(self):
        build = _by_name if self.scope == "name" else _by_district
        return build(_located_rows(self.accepted, self.districts), self._streets_only)

    @property
    def addresses(self) -> DataFrame:
        return self._parts.addresses()

    @property
    def streets(self) -> DataFrame:
        return self._parts.streets()

    def measured_streets(self, **values: Column) -> DataFrame:
        """``id, name, district_id`` of every street and ``values`` of its ``line``, each computed once for streets that share it."""
        return self._parts.measured(**values)


def _district_names(districts: DataFrame) -> DataFrame:
    return districts.select(F.col("id").alias("district_id"), F.col("name").alias("pot"))


def address_violations(lines: DataFrame, districts: DataFrame) -> DataFrame:
    """Every violation that makes an address file unloadable.

    ``width``: a field longer than declared once trailing blanks are removed.
    ``house_number``: a row that would reach the address table (locality and
    street set, district name known) whose house number is not an integer.
    """
    checks = F.array(*[
        F.struct(F.lit(name).alias("field"), F.lit(width).alias("width"), F.col(name).alias("value"))
        for name, width in FIELD_WIDTHS
    ])
    too_long = F.filter(checks, lambda c: F.length(F.rtrim(c["value"])) > c["width"])
    # Nearly all rows are short enough with their blanks, which is quicker to tell.
    suspect = reduce(Column.__or__, [F.coalesce(F.length(name) > width, F.lit(False)) for name, width in FIELD_WIDTHS])
    width = lines.filter(suspect).select("source_file", "line_no", F.explode(too_long).alias("v")).select(
        "source_file", "line_no", F.col("v.field").alias("field"), F.lit("width").alias("rule"),
        F.col("v.value").alias("value"))
    names = broadcast_if_small(districts.select(F.col("name").alias("pot")).distinct())
    surviving = lines.filter(F.col("onm").isNotNull() & F.col("stn").isNotNull() & F.col("hnr").isNotNull())
    bad_number = surviving.filter(~is_strict_int(F.col("hnr"))).join(names, "pot", "left_semi").select(
        "source_file", "line_no", F.lit("hnr").alias("field"), F.lit("house_number").alias("rule"),
        F.col("hnr").alias("value"))
    return width.unionByName(bad_number).distinct()


def accepted_lines(lines: DataFrame, violations: DataFrame) -> DataFrame:
    """Rows of files without any violation."""
    files = materialize(violations.select("source_file").distinct())
    return lines.join(broadcast_if_small(files), "source_file", "left_anti")


def _localities(accepted: DataFrame) -> DataFrame:
    names = accepted.select(F.col("onm").alias("name")).distinct()
    return assign_ids(names, [F.col("name").asc_nulls_last()]).select("id", "name")


def _joined(accepted: DataFrame, districts: DataFrame) -> DataFrame:
    """Rows with a locality, once per district whose name equals ``pot`` exactly."""
    return accepted.filter(F.col("onm").isNotNull()).join(
        broadcast_if_small(_district_names(districts)), "pot")


def _streets(joined: DataFrame) -> DataFrame:
    pairs = joined.select(F.col("stn").alias("name"), "district_id").distinct()
    return assign_ids(pairs, [F.col("name").asc_nulls_last(), F.col("district_id").asc()]) \
        .select("id", "name", "district_id")


def _located_rows(accepted: DataFrame, districts: DataFrame) -> DataFrame:
    """Rows with a locality, a street name and the ``district_ids`` of their district name, projected to the address columns.

    :func:`_each_district` repeats them once per district, as :func:`_joined` does.
    """
    named = _district_names(districts).groupBy("pot").agg(F.sort_array(F.collect_list("district_id")).alias("district_ids"))
    x, y = parse_decimal_comma(F.col("eee")) - F.lit(ZONE_PREFIX), parse_decimal_comma(F.col("nnn"))
    return accepted.filter(F.col("onm").isNotNull() & F.col("stn").isNotNull()).join(broadcast_if_small(named), "pot").select(
        "stn", "district_ids", strict_int(F.col("hnr")).alias("house_number"), F.col("adz").alias("suffix"), G.make_point(x, y).alias("geom"))


def _each_district(rows: DataFrame) -> DataFrame:
    return rows.withColumn("district_id", F.explode("district_ids")).drop("district_ids")


def _point_order() -> list[Column]:
    """Order of a street's addresses: house number (nulls last), suffix (nulls first), x, y."""
    return [F.col("house_number").asc_nulls_last(), F.col("suffix").asc_nulls_first(),
            F.col("geom.x").asc_nulls_last(), F.col("geom.y").asc_nulls_last()]


def _line_of(points: Column) -> Column:
    """Line struct from ``array<struct<rank, x, y>>`` sorted by rank.

    ``sort_array`` is used rather than ``array_sort``: both order structs field
    by field, and ``sort_array`` does it several times faster.
    """
    return F.struct(F.lit(G.SRID).cast("int").alias("srid"),
                    F.transform(F.sort_array(points), lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")))
                    .alias("points"))


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, place, run``: the sorted points of the located addresses that share a house number and suffix."""
    place = F.struct(F.col("house_number").isNull().alias("hn_null"), F.col("house_number").alias("hn"),
                     F.col("suffix").isNotNull().alias("sx_set"), F.col("suffix").alias("sx"))
    return rows.filter(F.col("geom").isNotNull()).groupBy(*keys, place.alias("place")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("geom.x").alias("x"), F.col("geom.y").alias("y")))).alias("run"))


def _line_through(runs: Column) -> Column:
    """Line through an array of ``place, run``, in the order of :func:`_point_order`.

    Only the short runs are sorted, so a street with very many points needs little more memory than its line.
    """
    points = F.flatten(F.transform(F.sort_array(runs), lambda r: r["run"]))
    return F.struct(F.lit(G.SRID).cast("int").alias("srid"), points.alias("points"))


def _lines(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, line``: the line through the located addresses of each group."""
    return _runs(rows, keys).groupBy(*keys).agg(_line_through(F.collect_list(F.struct("place", "run"))).alias("line"))


def _with_lines(streets: DataFrame, runs: DataFrame, keys: list[str]) -> DataFrame:
    """``id, name, district_id, line`` of ``streets`` with the line through the ``runs`` of equal ``keys``.

    Runs and streets meet in one grouping, so that a long line, once built, is neither sorted nor sent.
    """
    both = runs.select(*keys, F.struct("place", "run").alias("piece")).unionByName(
        streets.select(*keys, F.struct("id", "name", "district_id").alias("street")), allowMissingColumns=True)
    # Points compress so well that Spark would put very many of them in one task if it chose the number of tasks.
    tasks = int(streets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = both.repartition(tasks, *keys)
    pieces = F.collect_list("piece")
    met = both.groupBy(*keys).agg(F.when(F.size(pieces) > 0, _line_through(pieces)).alias("line"), F.collect_list("street").alias("streets"))
    return met.select("line", F.explode("streets").alias("street")).select("street.*", "line")


def _collect_line(rank: str) -> Column:
    return F.collect_list(F.when(F.col("geom").isNotNull(), F.struct(
        F.col(rank).alias("r"), F.col("geom.x").alias("x"), F.col("geom.y").alias("y"))))


class _Parts:
    """Address rows and street lines of one matching scope, each built on first use."""

    def __init__(self, addresses, streets, measured):
        self._a, self._s, self.measured = addresses, streets, measured
        self._cache = {}

    def addresses(self) -> DataFrame:
        if "a" not in self._cache:
            self._cache["a"] = self._a()
        return self._cache["a"]

    def streets(self) -> DataFrame:
        if "s" not in self._cache:
            self._cache["s"] = self._s()
        return self._cache["s"]


def _by_name(rows: DataFrame, streets: DataFrame) -> _Parts:
    """Addresses and street lines when an address attaches to every street of its name.

    All streets of one name receive the same address rows in the same order, so
    the rows are numbered once by name (a distributed sort of the joined rows,
    not of the multiplied table); each street's first id is the running total
    of the rows of the streets before it, and its shift leads from a row's number
    to its id there; the multiplied rows are then produced by one skew-safe join
    to the streets of their name, and each name's line is built once and shared by
    its streets.
    """
    state = {}
    rows = _each_district(rows)

    def ranked() -> DataFrame:
        if "ranked" not in state:
            state["ranked"] = assign_ids(rows, [F.col("stn").asc(), *_point_order()], id_col="g", start=0)
        return state["ranked"]

    def addresses() -> DataFrame:
        r = ranked()
        per_name = r.groupBy("stn").agg(F.min("g").alias("g0"), F.count(F.lit(1)).alias("n"))
        weighted = streets.join(per_name.withColumnRenamed("stn", "name"), "name", "left") \
            .withColumn("n", F.coalesce("n", F.lit(0)))
        offsets = running_total(weighted.select("id", "name", "g0", "n"), [F.col("id").asc()], "n")
        targets = offsets.filter(F.col("g0").isNotNull()).select(
            F.col("id").alias("street_id"), F.col("name").alias("stn"), (F.col("offset") - F.col("g0") + 1).alias("shift"))
        attached = skew_safe_join(r.select("stn", "g", "house_number", "suffix", "geom"), targets,
                                  ["stn"], salt_seed=[F.col("g")])
        return attached.select((F.col("g") + F.col("shift")).cast("long").alias("id"), "street_id",
                               "house_number", "suffix", "geom")

    def lined() -> DataFrame:
        # Streets of a name share its line.  Names whose streets hold many points in all are dealt over
        # tasks that build the line again; their number follows the whole table, so few points are repeated.
        sizes = materialize(rows.groupBy(F.col("stn").alias("name")).agg(F.count(F.lit(1)).alias("_n")).join(
            streets.groupBy("name").agg(F.count(F.lit(1)).alias("_streets")), "name").select(
            "name", "_streets", (F.col("_n") * F.col("_streets")).alias("_points")))
        share = max(POINTS_PER_TASK, (sizes.agg(F.sum("_points")).first()[0] or 0) // LINE_TASKS)
        spread = broadcast_if_small(sizes.filter(F.col("_points") > share).select(
            "name", F.least("_streets", F.ceil(F.col("_points") / share)).alias("_parts")))
        parts = F.coalesce("_parts", F.lit(1).cast("long"))
        owners = streets.join(spread, "name", "left").withColumn("_part", F.pmod("id", parts))
        runs = _runs(rows, ["stn"]).withColumnRenamed("stn", "name").join(spread, "name", "left").withColumn(
            "_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        return _with_lines(owners, runs, ["name", "_part"])

    def measured(**values: Column) -> DataFrame:
        lines = _lines(rows, ["stn"]).select(F.col("stn").alias("name"), *(v.alias(k) for k, v in values.items()))
        return streets.join(shuffled(lines), "name", "left")

    return _Parts(addresses, lined, measured)


def _by_district(rows: DataFrame, streets: DataFrame) -> _Parts:
    """Addresses and lines when an address attaches only to the street of its own district.

    Streets are numbered by (name, district), so sorting the rows by (name,
    district, house number, suffix, x, y) numbers the addresses directly.
    """
    def addresses() -> DataFrame:
        numbered = assign_ids(_each_district(rows), [F.col("stn").asc(), F.col("district_id").asc(), *_point_order()])
        keys = streets.filter(F.col("name").isNotNull()).select(
            F.col("id").alias("street_id"), F.col("name").alias("stn"), "district_id")
        return skew_safe_join(numbered, keys, ["stn", "district_id"], salt_seed=[F.col("id")]).select(
            "id", "street_id", "house_number", "suffix", "geom")

    def lined() -> DataFrame:
        # Districts that share a name share their points, which are sorted once for all of them.
        runs = _each_district(_runs(rows, ["stn", "district_ids"])).withColumnRenamed("stn", "name")
        return _with_lines(streets, runs, ["name", "district_id"])

    def measured(**values: Column) -> DataFrame:
        return lined().select("id", "name", "district_id", *(v.alias(k) for k, v in values.items()))

    return _Parts(addresses, lined, measured)


def street_lines(streets: DataFrame, addresses: DataFrame) -> DataFrame:
    """Attach to each street the line through its located addresses in id order.

    Address ids already follow house number (nulls last), suffix (nulls first),
    x and y within a street, so sorting the collected points by id gives the
    line's vertex order after the shuffle.  Streets without a located address
    get a null line.
    """
    lines = addresses.groupBy("street_id").agg(_collect_line("id").alias("pts")).filter(F.size("pts") > 0).select(
        F.col("street_id").alias("id"), _line_of(F.col("pts")).alias("line"))
    return streets.join(lines, "id", "left").select("id", "name", "district_id", "line")


def address_reload(lines: DataFrame, districts: DataFrame, scope: str = "name", violations: DataFrame | None = None) -> AddressReload:
    """All tables of one address reload, built lazily; nothing is written here."""
    return AddressReload(lines, districts, scope, violations)


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, base_dir, "address_lines")
    districts = district_table(read_table(spark, base_dir, "district_records"))
    return lines, districts


# ---------------------------------------------------------------- jobs

def validate_address_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every violation that makes an address file unloadable; such files are quarantined."""
    lines, districts = _inputs(spark, base_dir)
    return address_violations(lines, districts)


def distinct_localities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locality table: distinct locality names of accepted files, null included, ids by name."""
    lines, districts = _inputs(spark, base_dir)
    return _localities(accepted_lines(lines, address_violations(lines, districts)))


def import_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Address table of the reload with street matching by name only."""
    lines, districts = _inputs(spark, base_dir)
    return address_reload(lines, districts, "name").addresses


def import_addresses_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Address table of the reload that matches streets within the row's district."""
    lines, districts = _inputs(spark, base_dir)
    return address_reload(lines, districts, "district").addresses


def import_streets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Street table of the name-matching reload, with lines through the address points."""
    lines, districts = _inputs(spark, base_dir)
    return address_reload(lines, districts, "name").streets


def import_streets_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Street table of the reload that matches streets within the row's district.

    Each street's line runs only through the points of its own district.
    """
    lines, districts = _inputs(spark, base_dir)
    return address_reload(lines, districts, "district").streets


def _line_mark(line: Column) -> Column:
    """A 128-bit fingerprint and the length of a street line, so that lines are compared without moving their points."""
    points = line["points"]
    return F.when(points.isNotNull(), F.struct(F.xxhash64(points), F.xxhash64(F.lit(1), points), F.size(points)))


def _marked_ids_between(old: DataFrame, new: DataFrame) -> DataFrame:
    generation = lambda streets, name: streets.select("name", "district_id", F.struct("id", "mark").alias(name))
    both = generation(old, "old").unionByName(generation(new, "new"), allowMissingColumns=True).groupBy("name", "district_id").agg(
        F.max("old").alias("old"), F.max("new").alias("new"))
    return both.select("name", "district_id", F.col("old.id").alias("old_id"), F.col("new.id").alias("new_id"), F.when(
        F.col("old").isNotNull() & F.col("new").isNotNull(), ~F.col("old.mark").eqNullSafe(F.col("new.mark"))).alias("line_changed"))


def street_ids_between(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids of the same streets in two reloads (``id, name, district_id, line``), and whether their lines differ.

    Streets are the same when name and district are equal, null included.
    """
    marked = lambda streets: streets.select("id", "name", "district_id", _line_mark(F.col("line")).alias("mark"))
    return _marked_ids_between(marked(old), marked(new))


def street_id_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Street ids before and after the newest address delivery, since every reload numbers streets anew."""
    lines, districts = _inputs(spark, base_dir)
    before = lines.join(F.broadcast(lines.agg(F.max("received_at").alias("_newest"))), F.col("received_at") < F.col("_newest")).drop("_newest")
    marked = lambda rows: address_reload(rows, districts).measured_streets(mark=_line_mark(F.col("line")))
    return _marked_ids_between(marked(before), marked(lines))


def dropped_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of accepted files that never reach the address table, with the first reason."""
    lines, districts = _inputs(spark, base_dir)
    accepted = accepted_lines(lines, address_violations(lines, districts)) \
        .dropDuplicates(["source_file", "line_no"])
    names = broadcast_if_small(districts.select(F.col("name").alias("pot"), F.lit(True).alias("_known")).distinct())
    flagged = accepted.join(names, "pot", "left")
    reason = (F.when(F.col("onm").isNull(), F.lit("no_locality"))
              .when(F.col("_known").isNull(), F.lit("unknown_district"))
              .when(F.col("stn").isNull(), F.lit("no_street_name")))
    return flagged.select("source_file", "line_no", reason.alias("reason"), "onm", "pot", "stn") \
        .filter(F.col("reason").isNotNull())


def addresses_per_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses, located points and used streets per district (district-scope matching)."""
    lines, districts = _inputs(spark, base_dir)
    reload = address_reload(lines, districts, "district")
    per_street = reload.addresses.groupBy("street_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("geom").alias("located"))
    per_district = reload.streets.join(per_street, reload.streets.id == per_street.street_id).groupBy(
        "district_id").agg(F.sum("n").alias("addresses"), F.sum("located").alias("with_point"),
                           F.count(F.lit(1)).alias("streets"))
    return districts.select(F.col("id").alias("district_id"), "name").join(per_district, "district_id", "left") \
        .select("district_id", "name",
                F.coalesce("addresses", F.lit(0)).cast("long").alias("addresses"),
                F.coalesce("with_point", F.lit(0)).cast("long").alias("with_point"),
                F.coalesce("streets", F.lit(0)).cast("long").alias("streets"))


def street_names_in_several_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Street names with streets in two or more districts and how much name matching multiplies them.

    Counted from the joined rows instead of the multiplied address table: a name
    in k districts yields k address rows per joined row when matching by name,
    and one when matching by district.
    """
    lines, districts = _inputs(spark, base_dir)
    joined = _joined(accepted_lines(lines, address_violations(lines, districts)), districts)
    per_name = joined.filter(F.col("stn").isNotNull()).groupBy(F.col("stn").alias("name")).agg(
        F.array_sort(F.collect_set("district_id")).alias("district_ids"),
        F.count(F.lit(1)).alias("rows_by_district"))
    return per_name.filter(F.size("district_ids") >= 2).select(
        "name", "district_ids",
        (F.col("rows_by_district") * F.size("district_ids")).cast("long").alias("rows_by_name"),
        F.col("rows_by_district").cast("long"))


def street_line_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertex count and planar length of every street line."""
    lines, districts = _inputs(spark, base_dir)
    points = F.col("line.points")
    return address_reload(lines, districts, "name").measured_streets(
        points=F.size(points).cast("int"), length=G.line_length(points)).filter(F.col("points").isNotNull()).select("id", "points", "length")


def with_points(lines: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of every row beside its point, which is null unless both coordinates are given."""
    x = parse_decimal_comma(F.col("eee")) - F.lit(ZONE_PREFIX)
    y = parse_decimal_comma(F.col("nnn"))
    both = x.isNotNull() & y.isNotNull()
    return lines.select(*columns, F.when(both, x).alias("x"), F.when(both, y).alias("y"))


def coordinates(lines: DataFrame, *columns: str) -> DataFrame:
    """Point of every line beside ``columns``."""
    return with_points(lines.dropDuplicates(["source_file", "line_no"]), "source_file", "line_no", *columns)


def address_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point of every address line: comma-decimal easting without the zone prefix, and northing."""
    return coordinates(read_table(spark, base_dir, "address_lines"))


def duplicate_address_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of lines whose 20 fields are equal (null equals null), to spot double deliveries."""
    lines = read_table(spark, base_dir, "address_lines").dropDuplicates(["source_file", "line_no"])
    groups = lines.groupBy(*ADDRESS_FIELDS).agg(
        F.min(F.struct("source_file", "line_no")).alias("first"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("source_file").alias("files"))
    return groups.filter(F.col("lines") >= 2).select(
        F.col("first.source_file").alias("first_source_file"), F.col("first.line_no").alias("first_line_no"),
        "oi", F.col("lines").cast("long"), F.col("files").cast("long"))


VERSION_ORDER = ("delivered_at", "received_at", "source_file", "line_no")


def address_delivery_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive versions of each address object that differ, with the changed fields.

    Versions are numbered once in (object, delivery order) with the distributed
    id operator; a version's predecessor is then the row numbered one lower,
    found by an equi-join on that unique number.  An object with very many
    versions is thus spread over many tasks instead of one window partition.
    """
    lines = read_table(spark, base_dir, "address_lines").filter(F.col("oi").isNotNull()) \
        .dropDuplicates(["source_file", "line_no"]).select("source_file", "line_no", *[
            c for c in ("delivered_at", "received_at") if c not in ADDRESS_FIELDS], *ADDRESS_FIELDS)
    numbered = assign_ids(lines, [F.col("oi").asc(), *[F.col(c).asc() for c in VERSION_ORDER]], id_col="_v")
    prev = numbered.select(
        (F.col("_v") + 1).alias("_v"),
        F.col("source_file").alias("from_file"), F.col("line_no").alias("from_line"),
        *[F.col(c).alias(f"_prev_{c}") for c in ADDRESS_FIELDS])
    pairs = numbered.join(prev, "_v").filter(F.col("oi") == F.col("_prev_oi"))
    changed = F.filter(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in ADDRESS_FIELDS
    ]), lambda v: v.isNotNull())
    return pairs.select(
        "oi", "from_file", "from_line", F.col("source_file").alias("to_file"), F.col("line_no").alias("to_line"),
        changed.alias("changed_fields")).filter(F.size("changed_fields") > 0)


def _day_fraction(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 86_400_000_000.0


def late_address_files(spark: SparkSession, base_dir: str, max_lag_days: float = 7.0) -> DataFrame:
    """Files that arrived more than a week after their extract, or after a newer extract."""
    lines = read_table(spark, base_dir, "address_lines")
    files = lines.groupBy("source_file").agg(
        F.min("delivered_at").alias("delivered_at"), F.min("received_at").alias("received_at"),
        F.countDistinct("line_no").alias("lines"))
    # Earliest arrival among files with a strictly newer extract: one row per
    # distinct extract time, so this window runs over the delivery calendar only.
    per_extract = files.groupBy("delivered_at").agg(F.min("received_at").alias("first_arrival"))
    newer = Window.orderBy(F.col("delivered_at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    earliest_newer = per_extract.select(
        "delivered_at", F.min("first_arrival").over(newer).alias("earliest_newer_arrival"))
    out = files.join(earliest_newer, "delivered_at").select(
        "source_file", "delivered_at", "received_at",
        _day_fraction(F.col("delivered_at"), F.col("received_at")).alias("lag_days"),
        F.coalesce(F.col("earliest_newer_arrival") < F.col("received_at"), F.lit(False)).alias("superseded"),
        F.col("lines").cast("long"))
    return out.filter((F.col("lag_days") > max_lag_days) | F.col("superseded"))


LATEST_COLUMNS = ("oi", "source_file", "line_no", "delivered_at", "hnr", "adz", "eee", "nnn",
                  "stn", "plz", "onm", "pot")


def latest_versions(lines: DataFrame) -> DataFrame:
    """Newest version per non-null ``oi`` by (delivered_at, received_at, source_file, line_no).

    A grouped ``max`` over a struct whose first fields are the ordering keys: it
    aggregates partially on every partition, so an object with very many
    versions never gathers them in one task.
    """
    payload = [c for c in LATEST_COLUMNS if c != "oi" and c not in VERSION_ORDER]
    best = F.max(F.struct(*[F.col(c) for c in VERSION_ORDER], *[F.col(c) for c in payload])).alias("best")
    return lines.filter(F.col("oi").isNotNull()).groupBy("oi").agg(best).select(
        "oi", *[F.col(f"best.{c}").alias(c) for c in LATEST_COLUMNS if c != "oi"])


def latest_address_per_object(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version of every address object across all deliveries."""
    return latest_versions(read_table(spark, base_dir, "address_lines"))


def normal_street_name(c: Column) -> Column:
    """Lower case, outer blanks removed, inner blank runs single, ``str.`` spelled out."""
    s = F.regexp_replace(F.regexp_replace(F.lower(c), r"^\s+|\s+$", ""), r"\s+", " ")
    return F.regexp_replace(s, r"str\.(?=\s|$)", "straße")


def street_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Street spellings that differ only by case, blanks or the abbreviation ``str.``."""
    lines = read_table(spark, base_dir, "address_lines").filter(F.col("stn").isNotNull())
    per_spelling = lines.groupBy("stn").agg(F.count(F.lit(1)).alias("n"))
    return per_spelling.groupBy(normal_street_name(F.col("stn")).alias("normal_name")).agg(
        F.array_sort(F.collect_list("stn")).alias("spellings"), F.sum("n").cast("long").alias("lines")
    ).filter(F.size("spellings") >= 2)


def approx_streets_per_locality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct street names per locality.

    Counted from the distinct (locality, street) pairs, which a partial
    aggregation builds on every partition; the pairs are far fewer than the
    lines, and the count is exact, which the estimate's error bound allows.
    """
    lines = read_table(spark, base_dir, "address_lines")
    pairs = lines.filter(F.col("onm").isNotNull() & F.col("stn").isNotNull()).select("onm", "stn").distinct()
    streets = pairs.groupBy("onm").agg(F.count(F.lit(1)).cast("long").alias("streets"))
    localities = lines.filter(F.col("onm").isNotNull()).select("onm").distinct()
    return localities.join(streets, "onm", "left").select(
        "onm", F.coalesce("streets", F.lit(0)).cast("long").alias("streets"))


def approx_distinct_objects_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct address objects per delivery month (0.5 % standard error)."""
    lines = read_table(spark, base_dir, "address_lines")
    return lines.groupBy(F.trunc(F.to_date("delivered_at"), "month").alias("month")).agg(
        F.approx_count_distinct("oi", rsd=0.005).cast("long").alias("objects"),
        F.count(F.lit(1)).cast("long").alias("lines"))


def approx_top_street_names(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent street names; counts are partial aggregates, the top-k a bounded sort."""
    lines = read_table(spark, base_dir, "address_lines").filter(F.col("stn").isNotNull())
    counts = lines.groupBy("stn").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("stn").asc()).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col("stn").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "stn", F.col("rows").cast("long"))


def approx_house_number_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th percentile house number per locality (rank error below 0.01 %)."""
    lines, districts = _inputs(spark, base_dir)
    accepted = accepted_lines(lines, address_violations(lines, districts))
    numbers = accepted.filter(F.col("onm").isNotNull()).select("onm", strict_int(F.col("hnr")).alias("h")) \
        .filter(F.col("h").isNotNull())
    q = numbers.groupBy("onm").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("h", [0.5, 0.9], 10000).alias("q"))
    return q.select("onm", "n", F.col("q")[0].cast("int").alias("median"), F.col("q")[1].cast("int").alias("p90"))


def sample_addresses_for_review(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                                seed: int = 20250101) -> DataFrame:
    """Independent Bernoulli sample of distinct lines, repeatable for a seed on any partitioning."""
    lines = read_table(spark, base_dir, "address_lines").dropDuplicates(["source_file", "line_no"])
    u = F.pmod(F.xxhash64(F.lit(seed), "source_file", "line_no"), F.lit(1 << 40)) / float(1 << 40)
    return lines.filter(u < fraction).select("source_file", "line_no", "oi", "onm", "stn", "hnr", "adz")


def _accepted_points(lines: DataFrame, districts: DataFrame) -> DataFrame:
    """Located lines of accepted files with their district name, kept for several uses."""
    accepted = accepted_lines(lines, materialize(address_violations(lines, districts)))
    return materialize(coordinates(accepted, "pot").filter(F.col("x").isNotNull()))


def address_district_by_location(spark: SparkSession, base_dir: str, cell_size: float = 2000.0) -> DataFrame:
    """District polygon containing each located address line, compared with the district named in the file."""

    lines, districts = _inputs(spark, base_dir)
    pts = _accepted_points(lines, districts)
    hits = points_in_polygons(pts.select("source_file", "line_no", "x", "y"), districts.select("id", "geom"),
                              cell_size).groupBy("source_file", "line_no").agg(F.min("id").alias("district_id"))
    names = broadcast_if_small(districts.select(F.col("id").alias("district_id"), F.col("name").alias("_dname")))
    out = pts.join(hits, ["source_file", "line_no"], "left").join(names, "district_id", "left")
    return out.select("source_file", "line_no", "district_id",
                      F.when(F.col("district_id").isNotNull(), F.col("_dname") == F.col("pot")).alias("name_agrees"))


def outside_district(addresses: DataFrame, streets: DataFrame, districts: DataFrame) -> DataFrame:
    """Addresses with a point that the polygon of their street's district does not contain.

    Addresses without a point and districts without a shape are left out.
    """
    shaped = districts.filter(F.col("geom").isNotNull()).select(F.col("id").alias("district_id"), "geom")
    owners = streets.select(F.col("id").alias("street_id"), "district_id").join(shaped.select("district_id"), "district_id", "left_semi")
    points = addresses.filter(F.col("geom").isNotNull()).join(owners, "street_id").select(
        "id", "street_id", "district_id", F.col("geom.x").alias("x"), F.col("geom.y").alias("y"))
    met = meet_polygons(points, cell_index(shaped, poly_id="district_id"), own=["district_id"], how="left")
    return met.filter(~F.coalesce("inside", F.lit(False))).select(*points.columns)


def address_outside_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """District-matched addresses whose point lies outside their district's polygon."""
    lines, districts = _inputs(spark, base_dir)
    reload = address_reload(lines, districts, "district")
    return outside_district(reload.addresses, reload.streets, districts)


def suggest_district_for_unlocated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest located address's district for lines whose district name is unknown."""

    lines, districts = _inputs(spark, base_dir)
    reload = address_reload(lines, districts, "district")
    streets = reload.streets.select(F.col("id").alias("street_id"), F.col("district_id").alias("label"))
    training = reload.addresses.filter(F.col("geom").isNotNull()).join(streets, "street_id").select(
        F.col("geom.x").alias("x"), F.col("geom.y").alias("y"), "label")
    accepted = accepted_lines(lines, reload.violations).dropDuplicates(["source_file", "line_no"])
    names = broadcast_if_small(districts.select(F.col("name").alias("pot")).distinct())
    unknown = accepted.filter(F.col("onm").isNotNull()).join(names, "pot", "left_anti")
    targets = with_points(unknown, "source_file", "line_no").filter(F.col("x").isNotNull())
    found = nearest_labels(targets, training, ["source_file", "line_no"])
    return found.select("source_file", "line_no", F.col("label").alias("district_id"), "distance")
