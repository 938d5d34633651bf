"""Category import: a two-level taxonomy, its initial responsibilities and the
directory groups it needs.

Category files list main categories, each followed by its subcategories.  The
import matches every subcategory against the stored table (first the stored
subcategory under a main of the same type and name, then the stored main
alone), updates what it finds, inserts the rest with ids above the current
maximum, revives touched rows and marks every other row deleted.  Matching
ignores case and outer spaces of stored names and compares literally.

The import is defined row by row, but its outcome only depends, for each
(main type, main name, subcategory name) identity, on its first and last
occurrence in file order: the first decides between update and insert and
fixes the id, the last fixes the values.  The job is therefore a handful of
grouped aggregations and equi-joins; new ids come from
:func:`muniflow.operators.ids.assign_ids` in file order.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muniflow.functions.text import clean_text, decode_latin1, group_key, key_with_context, strip_ascii, xml_unescape
from muniflow.operators.ids import assign_ids, max_id
from muniflow.session import materialize
from muniflow.sources.tables import read_table

DEFAULT_REGION = "4401100"
DEFAULT_DETAIL = "keine"
ORDER = ("source_file", "line_no")


# ------------------------------------------------------------ file rows

LINE_BLOCK = 10_000


def normalize_rows(rows: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """Stripped values, the row kind and, for subcategories, the nearest main above.

    The main above is found per file in line order, in blocks of ``block``
    lines: a running ``last(..., ignorenulls)`` inside each block, and for rows
    with no main earlier in their block the last main of the earlier blocks,
    carried over a table with one row per (file, block).  Order in other files
    never matters, and no window holds more than one block of a long file.
    """
    clean = rows.select(
        "source_file", "line_no",
        strip_ascii(F.col("name")).alias("name"),
        strip_ascii(F.col("type")).alias("type"),
        "responsible", "request",
        clean_text(F.col("detail"), DEFAULT_DETAIL).alias("detail"),
    ).withColumn("kind", F.when(F.coalesce(F.col("type"), F.lit("")) != "", F.lit("main")).otherwise(F.lit("sub")))
    main_struct = F.when(F.col("kind") == "main", F.struct(
        F.col("line_no").alias("line_no"), F.col("name").alias("name"), F.col("type").alias("type"),
        F.col("detail").alias("detail")))
    clean = clean.withColumn("_block", F.floor(F.col("line_no") / block)).withColumn("_m", main_struct)
    above = Window.partitionBy("source_file", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    in_block = clean.withColumn("_near", F.last("_m", ignorenulls=True).over(above))
    last_per_block = clean.filter(F.col("_m").isNotNull()).groupBy("source_file", "_block").agg(
        F.max_by("_m", "line_no").alias("_last"))
    # Every block needs the last main of the blocks before it, also a block
    # without a main of its own: the greatest earlier block that has one.
    blocks = clean.select("source_file", "_block").distinct()
    marks = last_per_block.select("source_file", F.col("_block").alias("_mb"), "_last")
    w_mark = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    spine = blocks.join(marks, (blocks.source_file == marks.source_file) & (blocks._block == marks._mb), "left") \
        .select(blocks.source_file, blocks._block, "_last")
    spine = spine.select("source_file", "_block", F.last("_last", ignorenulls=True).over(w_mark).alias("_carry"))
    with_main = in_block.join(spine, ["source_file", "_block"], "left").withColumn(
        "_main", F.coalesce(F.col("_near"), F.col("_carry")))
    is_sub = F.col("kind") == "sub"
    return with_main.select(
        "source_file", "line_no", "kind", "name", "type", "detail", "responsible", "request",
        F.when(is_sub, F.col("_main.line_no")).alias("main_line_no"),
        F.when(is_sub, F.col("_main.name")).alias("main_name"),
        F.when(is_sub, F.col("_main.type")).alias("main_type"),
        F.when(is_sub, F.col("_main.detail")).alias("main_detail"),
    )


def _pieces(text: Column) -> Column:
    """Split a list on ``|`` plus one optional space, dropping trailing empty pieces."""
    trimmed = F.regexp_replace(text, r"(\| ?)+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\| ?"))


def explode_entries(subs: DataFrame) -> DataFrame:
    """Ordered (name, context) entries of each subcategory's request or responsible list."""
    use_request = F.col("request").isNotNull() & (F.col("request") != "")
    listed = subs.select(
        "source_file", "line_no",
        F.when(use_request, F.lit("request")).otherwise(F.lit("responsible")).alias("source"),
        F.when(use_request, F.col("request")).otherwise(strip_ascii(F.col("responsible"))).alias("list"),
    ).filter(F.col("list").isNotNull())
    exploded = listed.select("source_file", "line_no", "source", F.posexplode(_pieces(F.col("list"))).alias("pos", "piece"))
    piece = F.col("piece")
    has_ctx = piece.contains(";")
    return exploded.select(
        "source_file", "line_no", (F.col("pos") + 1).cast("int").alias("entry_no"), "source",
        strip_ascii(F.when(has_ctx, F.substring_index(piece, ";", 1)).otherwise(piece)).alias("name"),
        F.when(has_ctx, F.regexp_extract(piece, r"(?s)^[^;]*; ?(.*)$", 1)).alias("context"),
    )


def org_unit_names(responses: DataFrame) -> DataFrame:
    """Name of the first ``BEZEICHNUNG`` in the latest answer per (region, request type)."""
    latest = responses.groupBy("region_id", "request_id").agg(
        F.max(F.struct("fetched_at", "body")).alias("r"))
    text = decode_latin1(F.col("r.body"))
    full = r"(?s)<BEZEICHNUNG(?:\s[^>]*)?>(.*?)</BEZEICHNUNG>"
    empty = r"<BEZEICHNUNG(?:\s[^>]*)?/>"
    first_full = F.regexp_instr(text, F.lit(full))
    first_empty = F.regexp_instr(text, F.lit(empty))
    name = (F.when((first_full > 0) & ((first_empty == 0) | (first_full < first_empty)),
                   xml_unescape(F.regexp_extract(text, full, 1)))
            .when(first_empty > 0, F.lit("")))
    return latest.select(F.col("region_id").cast("string"), F.col("request_id").cast("string"), name.alias("name"))


def resolved_entries(entries: DataFrame, units: DataFrame, region: str) -> DataFrame:
    """All entries with their final ``name``, ``key`` and ``group_ref``.

    Request entries take the org unit's name for (region, request id); an
    unknown request leaves ``unit_name``, ``key`` and ``group_ref`` null.
    """
    region_units = units.filter(F.col("region_id") == region).select(
        F.col("request_id"), F.col("name").alias("unit_name"))
    req = entries.filter(F.col("source") == "request").withColumn("request_id", F.col("name")) \
        .join(region_units, "request_id", "left")
    resp = entries.filter(F.col("source") == "responsible").withColumn(
        "request_id", F.lit(None).cast("string")).withColumn("unit_name", F.lit(None).cast("string"))
    both = req.unionByName(resp)
    final_name = F.when(F.col("source") == "request", strip_ascii(F.col("unit_name"))).otherwise(F.col("name"))
    key = group_key(final_name)
    return both.select(
        "source_file", "line_no", "entry_no", "source", "request_id", "unit_name", "context",
        final_name.alias("name"), key.alias("key"), key_with_context(key, F.col("context")).alias("group_ref"))


class CategoryInputs(NamedTuple):
    rows: DataFrame
    entries: DataFrame


def prepare_inputs(rows: DataFrame, org_responses: DataFrame, region: str) -> CategoryInputs:
    normalized = normalize_rows(rows)
    subs = normalized.filter(F.col("kind") == "sub")
    entries = resolved_entries(explode_entries(subs), org_unit_names(org_responses), region)
    return CategoryInputs(normalized, entries)


def key_collisions(entries: DataFrame) -> DataFrame:
    """(file, key) pairs that two different names produce; unresolved and empty keys are skipped."""
    usable = entries.filter(F.col("key").isNotNull() & (F.col("key") != ""))
    return usable.groupBy("source_file", "key").agg(F.array_sort(F.collect_set("name")).alias("names")) \
        .filter(F.size("names") >= 2)


def refusals(inputs: CategoryInputs) -> DataFrame:
    """Every row that would break the import, with the rule it breaks and the value at fault.

    ``detail`` is the context, the request id, or the key with all names that lead to
    it; other rules have an empty one.
    """
    rows, entries = inputs
    sub = F.col("kind") == "sub"
    broken = lambda rule, detail="": F.struct(F.lit(rule).alias("rule"), F.lit(detail).alias("detail"))
    listed = lambda frame, *rules: frame.select("source_file", "line_no", F.explode(F.filter(F.array(*rules), lambda r: r.isNotNull())).alias("r")).select(
        "source_file", "line_no", "r.rule", "r.detail")
    row_rules = listed(
        rows, F.when(F.col("name").isNull(), broken("no_name")),
        F.when(sub & F.col("main_line_no").isNull(), broken("no_main")),
        F.when(sub & F.col("responsible").isNull() & (F.coalesce("request", F.lit("")) == ""), broken("no_responsible")))
    entry_rules = listed(
        entries, F.when(F.col("context").contains(";"), broken("bad_context", F.col("context"))),
        F.when((F.col("source") == "request") & F.col("unit_name").isNull(), broken("unknown_request", F.coalesce("request_id", F.lit("")))),
        F.when(F.col("key") == "", broken("empty_key")))
    clashes = entries.join(key_collisions(entries), ["source_file", "key"]).select(
        "source_file", "line_no", F.lit("key_collision").alias("rule"), F.concat("key", F.lit(": "), F.array_join("names", ", ")).alias("detail"))
    return row_rules.unionByName(entry_rules).unionByName(clashes).distinct()


def validate_rows(inputs: CategoryInputs) -> DataFrame:
    """Every row that would break the import, once per rule it breaks."""
    return refusals(inputs).select("source_file", "line_no", "rule").distinct()


# ------------------------------------------------------------ stored table

def category_pairs_of(store: DataFrame) -> DataFrame:
    """Every stored row whose parent exists, with the parent's columns; deleted rows included."""
    c = store.alias("c")
    p = store.select(F.col("id").alias("parent_id"), F.col("type").alias("parent_type"),
                     F.col("name").alias("parent_name"), F.col("deleted").alias("parent_deleted"))
    return c.select("id", "name", "deleted", "parent_id").join(p, "parent_id").select(
        "id", "name", "deleted", "parent_id", "parent_type", "parent_name", "parent_deleted")


def _sub_index(store: DataFrame) -> DataFrame:
    """Lowest stored subcategory id (and its parent) per (type, main name, name) match key."""
    pairs = category_pairs_of(store)
    return pairs.groupBy(
        F.lower("parent_type").alias("kt"), F.lower(F.trim("parent_name")).alias("kn"),
        F.lower(F.trim("name")).alias("ks"),
    ).agg(F.min(F.struct(F.col("id").alias("id"), F.col("parent_id").alias("parent_id"))).alias("m")).select(
        "kt", "kn", "ks", F.col("m.id").alias("stored_sub_id"), F.col("m.parent_id").alias("stored_sub_parent"))


def _main_index(store: DataFrame) -> DataFrame:
    """Lowest stored parentless id per (type, name) match key."""
    return store.filter(F.col("parent_id").isNull()).groupBy(
        F.lower("type").alias("kt"), F.lower(F.trim("name")).alias("kn")).agg(F.min("id").alias("stored_main_id"))


def _match_keys(subs: DataFrame) -> DataFrame:
    return subs.withColumn("kt", F.lower("main_type")).withColumn("kn", F.lower("main_name")) \
        .withColumn("ks", F.lower("name"))


class CategoryRun(NamedTuple):
    categories: DataFrame
    links: DataFrame
    groups: DataFrame
    targets: DataFrame
    violations: DataFrame


def category_import(rows: DataFrame, store: DataFrame, links: DataFrame, org_responses: DataFrame,
                    region: str = DEFAULT_REGION) -> CategoryRun:
    """All outputs of one category import, lazily; nothing is written here."""
    prepared = prepare_inputs(rows, org_responses, region)
    # Cleaned rows and entries feed the checks, the matching, the links and the
    # report; keep them once instead of recomputing the window per use.
    inputs = CategoryInputs(materialize(prepared.rows), materialize(prepared.entries))
    violations = validate_rows(inputs)
    rejected = violations.select("source_file").distinct()
    acc_rows = inputs.rows.join(rejected, "source_file", "left_anti")
    acc_entries = inputs.entries.join(rejected, "source_file", "left_anti")
    subs = _match_keys(acc_rows.filter(F.col("kind") == "sub"))
    ordinal = F.struct("source_file", "line_no")

    groups = subs.groupBy("kt", "kn", "ks").agg(
        F.min(ordinal).alias("first"),
        F.max_by(F.struct("source_file", "line_no"), ordinal).alias("last"),
        F.min_by(F.col("main_type"), ordinal).alias("first_main_type"))
    groups = materialize(groups.join(_sub_index(store), ["kt", "kn", "ks"], "left")
                         .join(_main_index(store), ["kt", "kn"], "left"))
    needs_sub = F.col("stored_sub_id").isNull()
    needs_main = needs_sub & F.col("stored_main_id").isNull()

    main_events = groups.filter(needs_main).groupBy("kt", "kn").agg(F.min("first").alias("at")) \
        .select("kt", "kn", F.col("at.source_file").alias("source_file"), F.col("at.line_no").alias("line_no"),
                F.lit(0).alias("step"))
    sub_events = groups.filter(needs_sub).select(
        "kt", "kn", "ks", F.col("first.source_file").alias("source_file"),
        F.col("first.line_no").alias("line_no"), F.lit(1).alias("step"))
    events = main_events.withColumn("ks", F.lit(None).cast("string")).unionByName(sub_events)
    new_ids = assign_ids(events, [F.col("source_file").asc(), F.col("line_no").asc(), F.col("step").asc()],
                         id_col="new_id", start=max_id(store) + 1)
    new_main = new_ids.filter(F.col("step") == 0).select("kt", "kn", F.col("new_id").alias("new_main_id"))
    new_sub = new_ids.filter(F.col("step") == 1).select("kt", "kn", "ks", F.col("new_id").alias("new_sub_id"))

    targets = materialize(groups.join(new_main, ["kt", "kn"], "left").join(new_sub, ["kt", "kn", "ks"], "left").select(
        "kt", "kn", "ks", "first", "last", "first_main_type",
        F.coalesce("stored_sub_id", "new_sub_id").alias("sub_id"),
        F.coalesce("stored_sub_parent", "stored_main_id", "new_main_id").alias("main_id"),
        needs_sub.alias("sub_inserted"), needs_main.alias("main_inserted")))

    touched_rows = subs.join(targets.select("kt", "kn", "ks", "sub_id", "main_id"), ["kt", "kn", "ks"])
    touches = touched_rows.select(F.col("sub_id").alias("id"), ordinal.alias("o"), "name", "detail").unionByName(
        touched_rows.select(F.col("main_id").alias("id"), ordinal.alias("o"),
                            F.col("main_name").alias("name"), F.col("main_detail").alias("detail")))
    final_values = touches.groupBy("id").agg(F.max_by(F.struct("name", "detail"), "o").alias("v")).select(
        "id", F.col("v.name").alias("new_name"), F.col("v.detail").alias("new_detail"))

    touched = F.col("_touched").isNotNull()
    stored_after = store.join(final_values.withColumn("_touched", F.lit(True)), "id", "left").select(
        "id", "parent_id", "type",
        F.when(touched, F.col("new_name")).otherwise(F.col("name")).alias("name"),
        F.when(touched, F.col("new_detail")).otherwise(F.col("detail")).alias("detail"),
        (~touched).alias("deleted"))
    inserted_mains = targets.filter("main_inserted").groupBy("main_id").agg(
        F.min_by("first_main_type", "first").alias("t")).select(
        F.col("main_id").alias("id"), F.lit(None).cast("long").alias("parent_id"), F.lower("t").alias("type"))
    inserted_subs = targets.filter("sub_inserted").select(
        F.col("sub_id").alias("id"), F.col("main_id").alias("parent_id"), F.lit(None).cast("string").alias("type"))
    inserted = inserted_mains.unionByName(inserted_subs).join(final_values, "id").select(
        "id", "parent_id", "type", F.col("new_name").alias("name"), F.col("new_detail").alias("detail"),
        F.lit(False).alias("deleted"))
    categories = stored_after.unionByName(inserted)

    last_rows = targets.select("sub_id", F.col("last.source_file").alias("source_file"),
                               F.col("last.line_no").alias("line_no"))
    new_links = last_rows.join(acc_entries, ["source_file", "line_no"]).select(
        F.col("sub_id").alias("category_id"), "group_ref")
    kept_links = links.join(targets.select(F.col("sub_id").alias("category_id")), "category_id", "left_anti")
    all_links = kept_links.select("category_id", "group_ref").unionByName(new_links)

    groups_report = acc_entries.select("key", "name").distinct()
    return CategoryRun(categories=categories, links=all_links, groups=groups_report, targets=targets,
                       violations=violations)


# ------------------------------------------------------------ jobs

def _read(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in
            ("category_rows", "category_store", "category_links", "org_unit_responses")}


def _run(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> CategoryRun:
    t = _read(spark, base_dir)
    return category_import(t["category_rows"], t["category_store"], t["category_links"],
                           t["org_unit_responses"], region)


def normalize_category_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned category rows with the nearest main category above each subcategory."""
    rows = normalize_rows(read_table(spark, base_dir, "category_rows"))
    return rows.select("source_file", "line_no", "kind", "name", "type", "detail", "main_line_no",
                       "main_name", "main_type")


def explode_responsibles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered (name, context) entries of every subcategory."""
    rows = normalize_rows(read_table(spark, base_dir, "category_rows"))
    return explode_entries(rows.filter(F.col("kind") == "sub"))


def group_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directory key and stored reference text of every responsible entry."""
    e = explode_responsibles(spark, base_dir).filter(F.col("source") == "responsible")
    key = group_key(F.col("name"))
    return e.select("source_file", "line_no", "entry_no", "name", key.alias("key"),
                    key_with_context(key, F.col("context")).alias("group_ref"))


def scan_org_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Org unit responsible per (region, request type) from the saved answers."""
    return org_unit_names(read_table(spark, base_dir, "org_unit_responses"))


def resolve_request_ids(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Request entries with the responsible org unit's name, key and reference text."""
    t = _read(spark, base_dir)
    inputs = prepare_inputs(t["category_rows"], t["org_unit_responses"], region)
    return inputs.entries.filter(F.col("source") == "request").select(
        "source_file", "line_no", "entry_no", "request_id", "unit_name", "context", "key", "group_ref")


def check_key_collisions(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Group keys that two differently written names produce within one file."""
    t = _read(spark, base_dir)
    return key_collisions(prepare_inputs(t["category_rows"], t["org_unit_responses"], region).entries)


def validate_category_files(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Rows that would break the category import; their files are rejected whole."""
    t = _read(spark, base_dir)
    return validate_rows(prepare_inputs(t["category_rows"], t["org_unit_responses"], region))


def category_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored subcategories with their parents."""
    return category_pairs_of(read_table(spark, base_dir, "category_store"))


def match_subcategories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored subcategory or main category each input subcategory would update, before any change."""
    t = _read(spark, base_dir)
    store = t["category_store"]
    subs = _match_keys(normalize_rows(t["category_rows"]).filter(
        (F.col("kind") == "sub") & F.col("main_line_no").isNotNull()))
    m = subs.join(_sub_index(store), ["kt", "kn", "ks"], "left").join(_main_index(store), ["kt", "kn"], "left")
    return m.select("source_file", "line_no", F.col("stored_sub_id").alias("sub_id"),
                    F.when(F.col("stored_sub_id").isNotNull(), F.col("stored_sub_parent"))
                    .otherwise(F.col("stored_main_id")).alias("main_id"))


def import_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category table after synchronising with the category files."""
    return _run(spark, base_dir).categories


def import_category_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Initial responsibilities after the category import."""
    return _run(spark, base_dir).links


def required_groups_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directory groups the imported categories need, sorted by key."""
    return _run(spark, base_dir).groups.orderBy("key", "name")


def category_soft_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deletion flag of every stored row after the import: false only for touched rows."""
    t = _read(spark, base_dir)
    run = category_import(t["category_rows"], t["category_store"], t["category_links"], t["org_unit_responses"])
    return t["category_store"].select("id").join(run.categories.select("id", "deleted"), "id")


def category_sync_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the import did to each category: inserted, revived, updated, deleted or still deleted."""
    t = _read(spark, base_dir)
    before = t["category_store"].select("id", F.col("deleted").alias("was"), F.col("name").alias("old_name"),
                                        F.lit(True).alias("_before"))
    run = category_import(t["category_rows"], t["category_store"], t["category_links"], t["org_unit_responses"])
    after = run.categories.select("id", F.col("deleted").alias("now"), F.col("name").alias("new_name"))
    both = before.join(after, "id", "full")
    new = F.col("_before").isNull()
    was = F.coalesce(F.col("was"), F.lit(False))
    now = F.coalesce(F.col("now"), F.lit(False))
    action = (F.when(new, F.lit("inserted"))
              .when(was & ~now, F.lit("revived"))
              .when(~was & ~now, F.lit("updated"))
              .when(~was & now, F.lit("deleted"))
              .otherwise(F.lit("still_deleted")))
    return both.select("id", action.alias("action"),
                       F.when(new, F.lit(False)).otherwise(~F.col("old_name").eqNullSafe(F.col("new_name")))
                       .alias("name_changed"),
                       "old_name", "new_name")


def category_tree_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live taxonomy as flat paths with each subcategory's responsible groups."""
    run = _run(spark, base_dir)
    cats = run.categories
    parents = cats.select(F.col("id").alias("parent_id"), F.col("type").alias("ptype"),
                          F.col("name").alias("main_name"), F.col("deleted").alias("pdel"))
    live = cats.filter(~F.col("deleted")).join(parents, "parent_id").filter(~F.col("pdel"))
    groups = run.links.groupBy("category_id").agg(F.array_sort(F.collect_set("group_ref")).alias("groups"))
    return live.join(groups, live.id == groups.category_id, "left").select(
        "id", F.col("ptype").alias("type"), "main_name", "name", "detail",
        F.coalesce("groups", F.array().cast("array<string>")).alias("groups"))


def reimport_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category table after importing the same files twice; equal to one import."""
    t = _read(spark, base_dir)
    first = category_import(t["category_rows"], t["category_store"], t["category_links"], t["org_unit_responses"])
    store1 = materialize(first.categories)
    links1 = materialize(first.links)
    second = category_import(t["category_rows"], store1, links1, t["org_unit_responses"])
    return second.categories


def responsible_group_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live and deleted categories, links and contexts per responsible group key."""
    t = _read(spark, base_dir)
    links = t["category_links"].select(
        "category_id",
        F.substring_index("group_ref", ";", 1).alias("group_key"),
        F.when(F.col("group_ref").contains(";"),
               F.regexp_extract("group_ref", r"(?s)^[^;]*;(.*)$", 1)).alias("context"))
    flags = t["category_store"].select(F.col("id").alias("category_id"), F.col("deleted"))
    j = links.join(flags.withColumn("_exists", F.lit(True)), "category_id", "left")
    return j.groupBy("group_key").agg(
        F.countDistinct(F.when(F.col("_exists") & ~F.coalesce(F.col("deleted"), F.lit(False)), F.col("category_id")))
        .cast("long").alias("live_categories"),
        F.countDistinct(F.when(F.col("_exists") & F.coalesce(F.col("deleted"), F.lit(False)), F.col("category_id")))
        .cast("long").alias("deleted_categories"),
        F.count(F.lit(1)).cast("long").alias("links"),
        F.countDistinct("context").cast("long").alias("contexts"))


def category_file_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subcategories that a tenant's newer file adds or drops compared with its previous file."""
    table = read_table(spark, base_dir, "category_rows")
    rows = normalize_rows(table).filter((F.col("kind") == "sub") & F.col("main_line_no").isNotNull())
    tenant = F.regexp_extract("source_file", r"^(.*)/[^/]*$", 1)
    rows = _match_keys(rows).withColumn("tenant", tenant)
    idents = rows.groupBy("tenant", "source_file", "kt", "kn", "ks").agg(
        F.min_by(F.struct("main_type", "main_name", "name"), "line_no").alias("s"))
    files = table.select(tenant.alias("tenant"), "source_file").distinct()
    w = Window.partitionBy("tenant").orderBy("source_file")
    pairs = files.select("tenant", F.col("source_file").alias("new_file"),
                         F.lag("source_file").over(w).alias("old_file")).filter(F.col("old_file").isNotNull())

    def side(file_col: str, other_col: str, change: str) -> DataFrame:
        mine = pairs.join(idents.withColumnRenamed("source_file", file_col), ["tenant", file_col])
        other = idents.select(F.col("source_file").alias(other_col), F.col("kt").alias("okt"),
                              F.col("kn").alias("okn"), F.col("ks").alias("oks"))
        joined = mine.alias("m").join(
            other.alias("o"),
            (F.col(f"m.{other_col}") == F.col(f"o.{other_col}")) & F.col("m.kt").eqNullSafe(F.col("o.okt"))
            & F.col("m.kn").eqNullSafe(F.col("o.okn")) & F.col("m.ks").eqNullSafe(F.col("o.oks")),
            "left_anti")
        return joined.select("tenant", "old_file", "new_file", F.lit(change).alias("change"),
                             F.col("s.main_type").alias("main_type"), F.col("s.main_name").alias("main_name"),
                             F.col("s.name").alias("name"))

    return side("new_file", "old_file", "added").unionByName(side("old_file", "new_file", "removed"))


# Sums of the same shares in another order may differ by this much.
ROUNDING = 1e-9


def _name_tokens(name: Column) -> Column:
    """Distinct lower-case words of letters and digits."""
    return F.array_distinct(F.filter(F.split(F.lower(name), r"[^\p{L}\p{N}]+"), lambda t: t != ""))


def _leading_shares(shares: DataFrame, n: int) -> DataFrame:
    """Per word its ``n`` greatest shares (``leading``) and the greatest one after them (``rest``, 0 if there is none)."""
    order = Window.partitionBy("word").orderBy(F.col("share").desc(), F.col("group_key").asc())
    first = shares.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= n + 1)
    return first.groupBy("word").agg(
        F.collect_list(F.when(F.col("_place") <= n, F.struct("group_key", "share"))).alias("leading"),
        F.coalesce(F.max(F.when(F.col("_place") > n, F.col("share"))), F.lit(0.0)).alias("rest"))


def _contenders(words: DataFrame, leading: DataFrame, k: int) -> DataFrame:
    """Groups that may be among the ``k`` best of each ``_set`` of words, and whether no others can be (``_settled``).

    A group outside the leading shares of a word gets at most the word's ``rest`` from it.
    """
    of_set = Window.partitionBy("_set")
    near = words.join(leading, "word").select(
        "_set", "leading", "rest", F.sum("rest").over(of_set).alias("_rests"), F.count(F.lit(1)).over(of_set).alias("_known"))
    seen = near.select("_set", "_rests", "_known", "rest", F.explode("leading").alias("g")).groupBy(
        "_set", "_rests", "_known", F.col("g.group_key").alias("group_key")).agg(
        F.sum("g.share").alias("_least"), (F.sum("g.share") + F.col("_rests") - F.sum("rest")).alias("_most"))
    placed = seen.withColumn("_place", F.row_number().over(of_set.orderBy(F.col("_least").desc())))
    bar = F.coalesce(F.max(F.when(F.col("_place") == k, F.col("_least"))).over(of_set), F.lit(0.0)) - ROUNDING
    return placed.withColumn("_bar", bar).filter(F.col("_most") >= F.col("_bar")).select(
        "_set", "group_key", ((F.col("_known") == 1) | (F.col("_rests") == 0) | (F.col("_rests") < F.col("_bar"))).alias("_settled"))


def suggest_groups(labelled: DataFrame, targets: DataFrame, k: int = 3, leading: int = 16) -> DataFrame:
    """Rank responsible groups for unlabelled names by the groups of names sharing their words.

    ``labelled`` has ``name, group_key`` pairs, ``targets`` has ``category_id,
    name``.  For every word, the share of its labelled pairs that go to a group
    estimates how much the word points to that group; a target's score for a
    group is the sum of those shares over its words.  The ``k`` best groups per
    target are returned (a top-k report).

    A frequent word points to very many groups, so names are not joined with all of
    them: the ``leading`` groups of each word bound what any other group can score.
    Names for which that does not settle the best ``k`` are tried again with longer lists.
    """
    words = labelled.select(F.explode(_name_tokens(F.col("name"))).alias("word"), "group_key")
    per_word = words.groupBy("word").agg(F.count(F.lit(1)).alias("n_word"))
    per_pair = words.groupBy("word", "group_key").agg(F.count(F.lit(1)).alias("n_pair"))
    shares = materialize(per_pair.join(per_word, "word").select(
        "word", "group_key", (F.col("n_pair") / F.col("n_word")).alias("share")))
    wanted = targets.select("category_id", "name", _name_tokens(F.col("name")).alias("_words")).filter(F.size("_words") > 0) \
        .groupBy("category_id", "name", "_words").agg(F.count(F.lit(1)).alias("_copies"))
    sets = materialize(wanted.select("_words").distinct().withColumn("_set", F.monotonically_increasing_id()))
    unsettled = materialize(sets.select("_set", F.posexplode("_words").alias("_at", "word")).join(
        shares.select("word").distinct(), "word"))
    scores = []
    while not scores or not unsettled.isEmpty():
        found = materialize(_contenders(unsettled, _leading_shares(shares, max(leading, k)), k))
        pairs = found.filter("_settled").join(unsettled, "_set").alias("p").join(shares.alias("s"), (
            F.col("p.word") == F.col("s.word")) & F.col("p.group_key").eqNullSafe(F.col("s.group_key")))
        # Shares are added in the order of the words, so equal names get equal scores.
        scores.append(pairs.groupBy("_set", "p.group_key").agg(F.sort_array(F.collect_list(F.struct("_at", "share"))).alias("_shares")).select(
            "_set", "group_key", F.aggregate("_shares", F.lit(0.0), lambda total, s: total + s["share"]).alias("_score"), F.size("_shares").alias("_n")))
        unsettled = materialize(unsettled.join(found.filter(~F.col("_settled")).select("_set").distinct(), "_set"))
        leading *= 8
    scored = wanted.join(sets, "_words").join(reduce(DataFrame.unionByName, scores), "_set").select(
        "category_id", "name", "group_key", (F.col("_score") * F.col("_copies")).alias("score"), (F.col("_n") * F.col("_copies")).alias("words"))
    best = Window.partitionBy("category_id").orderBy(F.col("score").desc(), F.col("group_key").asc())
    return scored.withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k).select(
        "category_id", "name", "group_key", "score", F.col("words").cast("int"), "rank")


def suggest_responsible_groups(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Up to ``k`` proposed groups for every live stored subcategory without initial responsibilities.

    Learned from stored subcategories with links and from the responsible
    entries of the category files.
    """
    t = _read(spark, base_dir)
    store, links = t["category_store"], t["category_links"]
    subs = store.filter(F.col("parent_id").isNotNull())
    link_keys = links.select("category_id", F.substring_index("group_ref", ";", 1).alias("group_key"))
    from_store = subs.join(link_keys, subs.id == link_keys.category_id).select("name", "group_key")
    rows = normalize_rows(t["category_rows"]).filter(F.col("kind") == "sub")
    entries = explode_entries(rows).filter((F.col("source") == "responsible") & (F.col("name") != ""))
    from_files = entries.join(rows.select("source_file", "line_no", F.col("name").alias("sub_name")),
                              ["source_file", "line_no"]).select(
        F.col("sub_name").alias("name"), group_key(F.col("name")).alias("group_key"))
    labelled = from_store.unionByName(from_files).filter(F.col("name").isNotNull())
    targets = subs.filter(~F.coalesce(F.col("deleted"), F.lit(False))).join(
        links.select(F.col("category_id").alias("id")), "id", "left_anti").select(
        F.col("id").alias("category_id"), "name")
    return suggest_groups(labelled, targets, k)
