"""Languages of made-up pages, with and without helpful text."""

import random

from muniflow.llm.language import page_languages, train

WORDS = {"xa": ["lorum", "kanto", "mirel", "dosa"], "xb": ["zwek", "prisch", "glott", "unkt"], "xc": ["éa", "ouel", "rué", "çile"]}
PAGES = "page_id long, url string, html string, host string"


def text(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_evidence_is_combined(spark):
    rng = random.Random(0)
    docs = [(i, text(rng, lang, 50), lang) for i, lang in enumerate(["xa", "xb", "xc"] * 20)] + [(90, None, "xa"), (91, "", None)]
    model = train(spark.createDataFrame(docs, "doc_id long, text string, lang string"))
    assert model[0] == ["xa", "xb", "xc"]
    rows, truth = [], {}
    for i in range(300):
        lang = ("xa", "xb", "xc")[i % 3]
        words = text(rng, lang, 40) if i % 10 else ""
        said = lang if i % 7 else "xa"
        rows.append((i, f"https://{lang}.example.org/{i}", f'<html lang="{said}"><script>{text(rng, "xb", 90)}</script><p>{words}</p>', "x"))
        truth[i] = lang
    rows += [(400, None, None, None), (401, "", "", "x"), (None, "https://XB.example.org:80/a", "<p>", "x"), rows[0], (402, "no address", "<html lang=xc>", "x")]
    got = page_languages(spark.createDataFrame(rows, PAGES), *model).collect()
    assert len(got) == len(rows)
    assert all(r.lang == truth[r.page_id] for r in got if r.page_id in truth)
    assert [(r.lang, r.host) for r in got if r.page_id is None] == [("xb", "xb.example.org")]
    assert all(0 < r.probability <= 1 for r in got)


def test_rare_languages_are_learned(spark):
    rng = random.Random(1)
    docs = [(i, text(rng, "xa", 50), "xa") for i in range(400)] + [(500, text(rng, "xb", 50), "xb"), (None, text(rng, "xc", 50), "xc")]
    model = train(spark.createDataFrame(docs, "doc_id long, text string, lang string"), sample=20)
    assert model[0] == ["xa", "xb", "xc"]
    pages = [(i, None, f"<p>{text(rng, lang, 40)}</p>", None) for i, lang in enumerate(["xa", "xb", "xc"] * 10)]
    got = page_languages(spark.createDataFrame(pages, PAGES), *model).collect()
    assert all(r.lang == ("xa", "xb", "xc")[r.page_id % 3] for r in got)


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    pages = spark.createDataFrame([(1, "http://a.b/", "<p>a", "x")], PAGES)
    assert page_languages(pages, *train(none)).first().lang is None
    some = spark.createDataFrame([(1, "some text", "xa")], "doc_id long, text string, lang string")
    assert page_languages(spark.createDataFrame([], PAGES), *train(some)).count() == 0
