"""Category import: matching, inserts with new ids, soft deletion, links, groups and reruns."""

from pyspark.sql import functions as F

from muniflow.plans import categories as C
from muniflow.session import materialize

ROWS = "source_file string, line_no long, name string, type string, responsible string, request string, detail string"
STORE = "id long, parent_id long, type string, name string, detail string, deleted boolean"
ORG = "region_id string, request_id string, fetched_at timestamp_ntz, body binary"


def _golden(spark):
    f = "kategorien/t1/a.csv"
    rows = spark.createDataFrame([
        (f, 2, "MÜLL", "Problem", None, None, None),
        (f, 3, "Sperrmüll", None, "Amt für Umwelt, Abfall; nord| Bauhof", None, "betreff"),
        (f, 4, "Bauschutt", None, "Bauhof", None, None),
        (f, 5, "Straße", "Problem", None, None, None),
        (f, 6, "Schlagloch", None, "Tiefbau / Straßen", None, None),
        (f, 7, "Spielplatz", "Idee", None, None, None),
    ], ROWS)
    store = spark.createDataFrame([
        (1, None, "problem", "Müll", "keine", False), (2, 1, None, "Sperrmüll", "keine", False),
        (3, 1, None, "Altglas", "keine", False), (4, None, "idee", "Spielplatz", "keine", False),
    ], STORE)
    links = spark.createDataFrame([(2, "alt"), (3, "glasdienst")], "category_id long, group_ref string")
    org = spark.createDataFrame([], ORG)
    return rows, store, links, org


def test_golden_case_and_rerun(spark):
    rows, store, links, org = _golden(spark)
    run = C.category_import(rows, store, links, org)
    cats = sorted(tuple(r) for r in run.categories.collect())
    assert cats == [
        (1, None, "problem", "MÜLL", "keine", False),
        (2, 1, None, "Sperrmüll", "betreff", False),
        (3, 1, None, "Altglas", "keine", True),
        (4, None, "idee", "Spielplatz", "keine", True),
        (5, 1, None, "Bauschutt", "keine", False),
        (6, None, "problem", "Straße", "keine", False),
        (7, 6, None, "Schlagloch", "keine", False),
    ]
    got_links = sorted(tuple(r) for r in run.links.collect())
    assert got_links == [(2, "amt_fuer_umwelt_abfall;nord"), (2, "bauhof"), (3, "glasdienst"),
                         (5, "bauhof"), (7, "tiefbau_strassen")]
    assert [r.key for r in run.groups.orderBy("key").collect()] == [
        "amt_fuer_umwelt_abfall", "bauhof", "tiefbau_strassen"]
    again = C.category_import(rows, run.categories, run.links, org)
    assert sorted(tuple(r) for r in again.categories.collect()) == cats
    assert sorted(tuple(r) for r in again.links.collect()) == got_links


def test_reports_on_the_golden_case(spark, tmp_folder):
    rows, store, links, org = _golden(spark)
    store = store.withColumn("deleted", F.col("id").isin(2, 3))
    for name, table in (("category_rows", rows), ("category_store", store), ("category_links", links), ("org_unit_responses", org)):
        table.write.parquet(f"{tmp_folder}/{name}.parquet")
    read = lambda report: sorted(map(tuple, report(spark, tmp_folder).collect()))
    assert read(C.category_sync_actions) == [
        (1, "updated", True, "Müll", "MÜLL"), (2, "revived", False, "Sperrmüll", "Sperrmüll"),
        (3, "still_deleted", False, "Altglas", "Altglas"), (4, "deleted", False, "Spielplatz", "Spielplatz"),
        (5, "inserted", False, None, "Bauschutt"), (6, "inserted", False, None, "Straße"), (7, "inserted", False, None, "Schlagloch")]
    assert read(C.category_tree_export) == [
        (2, "problem", "MÜLL", "Sperrmüll", "betreff", ["amt_fuer_umwelt_abfall;nord", "bauhof"]),
        (5, "problem", "MÜLL", "Bauschutt", "keine", ["bauhof"]), (7, "problem", "Straße", "Schlagloch", "keine", ["tiefbau_strassen"])]
    assert [r[1:] for r in read(C.match_subcategories)] == [(3, 2, 1), (4, None, 1), (6, None, None)]


def test_rejections(spark):
    f, g, h = "k/bad1.csv", "k/bad2.csv", "k/good.csv"
    rows = spark.createDataFrame([
        (f, 2, "Sub first", None, "Amt", None, None),
        (f, 3, None, "Problem", None, None, None),
        (g, 2, "Main", "Idee", None, None, None),
        (g, 3, "Ctx", None, "A;x;y", None, None),
        (g, 4, "Empty", None, ";x|B", None, None),
        (g, 5, "Gap", None, "A||B", None, None),
        (g, 6, "Clash", None, "Amt A|Amt/A", None, None),
        (g, 7, "None", None, None, None, None),
        (g, 8, "Req", None, None, "42;ctx", None),
        (h, 2, "Main", "Idee", None, None, None),
        (h, 3, "Fine", None, "Amt A| ", None, None),
    ], ROWS)
    org = spark.createDataFrame([], ORG)
    got = sorted(tuple(r) for r in C.validate_rows(C.prepare_inputs(rows, org, "1")).collect())
    assert got == sorted([
        (f, 2, "no_main"), (f, 3, "no_name"),
        (g, 3, "bad_context"), (g, 4, "empty_key"), (g, 5, "empty_key"),
        (g, 6, "key_collision"), (g, 7, "no_responsible"), (g, 8, "unknown_request"),
    ])


def test_entries_split_like_the_file_format(spark):
    f = "k/a.csv"
    rows = spark.createDataFrame([
        (f, 2, "M", "T", None, None, None),
        (f, 3, "s1", None, " Bauhof| Amt;  ost|x; |", None, None),
        (f, 4, "s2", None, "ignored", "7;ctx|8", None),
        (f, 5, "s3", None, "\t", None, None),
    ], ROWS)
    subs = C.normalize_rows(rows).filter(F.col("kind") == "sub")
    got = [tuple(r) for r in C.explode_entries(subs).orderBy("line_no", "entry_no").collect()]
    assert got == [
        (f, 3, 1, "responsible", "Bauhof", None), (f, 3, 2, "responsible", "Amt", " ost"),
        (f, 3, 3, "responsible", "x", ""),
        (f, 4, 1, "request", "7", "ctx"), (f, 4, 2, "request", "8", None),
    ]


def test_main_above_is_found_across_line_blocks(spark):
    f = "k/long.csv"
    rows = spark.createDataFrame(
        [(f, 2, "M1", "Problem", None, None, None)]
        + [(f, i, f"s{i}", None, "Amt", None, None) for i in range(3, 12)]
        + [(f, 12, "M2", "Idee", None, None, None), (f, 13, "t", None, "Amt", None, None),
           ("k/other.csv", 2, "orphan", None, "Amt", None, None)], ROWS)
    small = {(r.source_file, r.line_no): (r.main_line_no, r.main_name) for r in C.normalize_rows(rows, block=2).collect()}
    large = {(r.source_file, r.line_no): (r.main_line_no, r.main_name) for r in C.normalize_rows(rows).collect()}
    assert small == large
    assert small[(f, 11)] == (2, "M1") and small[(f, 13)] == (12, "M2") and small[("k/other.csv", 2)] == (None, None)
    assert small[(f, 2)] == (None, None)


def test_suggested_groups_match_brute_force(spark):
    import re
    from collections import Counter, defaultdict

    labelled = [("Hundekot am Park", "bauhof"), ("Hundekot Schule", "ordnungsamt"), ("Glasbruch Park", "bauhof"),
                ("Laterne defekt", "stadtwerke"), ("Laterne dunkel", "stadtwerke"), ("Park Bank", "gruenamt")]
    targets = [(1, "Hundekot im Park"), (2, "Laterne flackert"), (3, "Ganz anders"), (4, "Bank kaputt")]
    got = sorted((r.category_id, r.group_key, round(r.score, 9), r.rank) for r in C.suggest_groups(
        spark.createDataFrame(labelled, "name string, group_key string"),
        spark.createDataFrame(targets, "category_id long, name string"), k=2).collect())

    def words(s):
        return {w for w in re.split(r"[^\w]+", s.lower()) if len(w) >= 3}

    per_word, per_pair = Counter(), Counter()
    for name, g in labelled:
        for w in words(name):
            per_word[w] += 1
            per_pair[(w, g)] += 1
    want = []
    for cid, name in targets:
        score = defaultdict(float)
        for w in words(name):
            for (pw, g), n in per_pair.items():
                if pw == w:
                    score[g] += n / per_word[w]
        ranked = sorted(score.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
        want += [(cid, g, round(s, 9), i + 1) for i, (g, s) in enumerate(ranked)]
    assert got == sorted(want)


def test_suggested_groups_do_not_pair_names_with_all_groups_of_a_frequent_word(spark, monkeypatch):
    labelled = [(f"Schaden Ort{i % 40}", f"amt{i:03d}") for i in range(400)] + [("Schaden Ort1", "bauhof")] * 50 + [("Ort2 Ort3", None)]
    targets = [(i, f"Schaden Ort{i % 40}") for i in range(80)] + [(80, "Schaden"), (81, "Ort2 Ort3"), (82, "Ort5 unbekannt")]
    frames = (spark.createDataFrame(labelled, "name string, group_key string"), spark.createDataFrame(targets, "category_id long, name string"))
    sizes = []
    monkeypatch.setattr(C, "materialize", lambda df: sizes.append(df.count()) or materialize(df))
    few = sorted(map(tuple, C.suggest_groups(*frames, leading=3).collect()), key=str)
    assert max(sizes) < 80 * 401 / 10
    assert few == sorted(map(tuple, C.suggest_groups(*frames, leading=1000).collect()), key=str)
    assert len(few) == 82 * 3 + 3
