"""Language identification: accuracy on rows it was not fitted on, and each kind of evidence. Sentences are made up for the tests."""

import random

from pyspark.sql import functions as F

from strideline.llm.language import declared_language, fit_language_model, host_of, identify_languages, visible_text

WORDS = {
    "en": "the of and with that this from they would there about which other after people through house water".split(),
    "de": "der die und nicht eine sich auch werden haben zwischen straße über müssen durch gegen wasser haus".split(),
    "fr": "le les des une pour dans avec être qui cette nous vous où mais leurs aujourd'hui maison eau".split(),
}


def corpus(spark, rows, seed):
    rng = random.Random(seed)
    data = [(i, " ".join(rng.choices(WORDS[lang], k=rng.randint(5, 60))), lang) for i, lang in enumerate(rng.choices(list(WORDS), k=rows))]
    return spark.createDataFrame(data, "doc_id long, text string, lang string")


def test_held_out_accuracy_and_junk(spark):
    model = fit_language_model(corpus(spark, 400, 1))
    test = corpus(spark, 300, 2)
    found = identify_languages(test, model, ["doc_id", "lang"]).collect()
    assert sum(r.language == r.lang for r in found) >= 0.98 * 300 and all(r.accepted for r in found)
    rng = random.Random(3)
    junk = spark.createDataFrame([(i, "".join(rng.choices("qxzjkvw0#%~|", k=400))) for i in range(20)], "doc_id long, text string")
    assert not any(r.accepted for r in identify_languages(junk, model, ["doc_id"]).collect())


def test_rare_languages_are_known(spark):
    greek = "το νερό και το σπίτι είναι κοντά στη θάλασσα όπου οι άνθρωποι περνούν το καλοκαίρι με τους φίλους τους"
    rare = spark.createDataFrame([(10_000 + i, f"{greek} {i}", "el") for i in range(3)], "doc_id long, text string, lang string")
    docs = corpus(spark, 3000, 1).union(rare)
    model = fit_language_model(docs, sample_rows=100)
    assert model.languages == ("de", "el", "en", "fr")
    found = identify_languages(docs, model, ["doc_id", "lang"]).where("lang = 'el'").collect()
    assert [(r.language, r.accepted) for r in found] == [("el", True)] * 3


def test_other_evidence_decides_short_texts(spark):
    model = fit_language_model(corpus(spark, 400, 1))
    german = [("w.site.com", None, " ".join(WORDS["de"]))] * 30
    rows = [*german, ("w.site.com", None, "x"), ("other.org", "fr-CA", None), ("firma.de", None, ""), ("firma.de", "fr", " ".join(WORDS["en"]))]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, host string, declared string, text string")
    found = {r.doc_id: r for r in identify_languages(docs, model, ["doc_id"], host_col="host", declared_col="declared").collect()}
    assert [found[i].language for i in range(30, 34)] == ["de", "fr", "de", "en"]
    assert all(r.accepted for r in found.values())


def test_page_parts(spark):
    html = '<!DOCTYPE html><html class="a" lang="fr-CA"><style>p{}</style><p>Bon&nbsp;jour<!-- x --><script>var t="</p>";</script></html>'
    page = spark.createDataFrame([(html, "https://u@WWW.Site.fr:80/a?b"), (None, None)], "html string, url string")
    rows = page.select(declared_language(F.col("html")), F.trim(visible_text(F.col("html"))), host_of(F.col("url"))).collect()
    assert [rows[0][0], rows[0][1].split(), rows[0][2]] == ["fr", ["Bon", "jour"], "www.site.fr"]
    assert tuple(rows[1]) == (None, None, None)


def test_declared_language_after_long_attributes(spark):
    page = spark.createDataFrame([(f'<html class="{"wide " * 2000}" lang="fr">',), ('<html class="a"><p lang="fr">',)], "html string")
    assert [r[0] for r in page.select(declared_language(F.col("html"))).collect()] == ["fr", None]


def test_odd_rows_and_no_labels(spark, odd_docs, no_docs):
    model = fit_language_model(corpus(spark, 100, 1))
    found = identify_languages(odd_docs, model, ["doc_id", "row"], host_col="source")
    assert found.columns == ["doc_id", "row", "language", "probability", "accepted"] and found.count() == odd_docs.count()
    assert identify_languages(no_docs, model, ["doc_id"], host_col="source").count() == 0
    blank = fit_language_model(no_docs, label_col="source")
    assert {r.language for r in identify_languages(odd_docs, blank, ["doc_id"]).collect()} == {"und"}
