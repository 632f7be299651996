import os

import numpy as np
from corpus import ODD_TEXTS, documents, prose
from tollgate.llm import jobs, language


def test_languages_are_told_apart_and_odd_texts_have_a_defined_result(spark):
    rows = [(prose(lang, 5 + i, i), lang, "a") for lang in ("en", "es", "de") for i in range(60)]
    model = language.train(documents(spark, rows))
    fresh = documents(spark, [(prose(lang, 12, 1000 + i), lang, "a") for lang in ("en", "es", "de") for i in range(30)])
    found = language.identify(fresh, model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.97 * len(found)
    assert all(0 <= r["score"] <= 1 for r in found)

    odd = language.identify(documents(spark, ODD_TEXTS).withColumnRenamed("source", "score"), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in odd] == [True, True, True, False, True, False, False, False, False, False]
    assert [r["score"] for r in odd][:3] == [0, 0, 0]


def test_signs_without_letters_have_no_language(spark):
    model = language.train(documents(spark, [(prose(lang, 9, i), lang, "a") for lang in ("en", "es") for i in range(9)]))
    found = language.identify(documents(spark, ["½ ²", "①", "Ⅷ 12", "½ a"]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in found] == [True, True, True, False]


def brute_force_scores(spectra, labels, landmarks, fresh, ridge=1e-3):
    """Kernel ridge regression on the exact kernel between texts and landmarks, text by text."""
    kernel = lambda a, b: len(set(a) & set(b)) / (len(a) * len(b)) ** 0.5
    among = np.array([[kernel(a, b) for b in landmarks] for a in landmarks])
    values, vectors = np.linalg.eigh(among)
    root = vectors @ np.diag(values**-0.5) @ vectors.T
    features = lambda texts: np.hstack([np.array([[kernel(t, m) for m in landmarks] for t in texts]) @ root, np.ones((len(texts), 1))])
    target = np.array([[1.0 if label == name else -1.0 for name in sorted(set(labels))] for label in labels])
    x = features(spectra)
    free = np.eye(x.shape[1])
    free[-1, -1] = 0
    return features(fresh) @ np.linalg.solve(x.T @ x + ridge * len(labels) * free, x.T @ target)


def test_scores_agree_with_the_kernel_computed_pair_by_pair():
    spectrum = language.Spectrum()
    spectra, labels = zip(*((spectrum.of(language.letters(prose(lang, 8, i))), lang) for i in range(8) for lang in ("en", "es", "de")), strict=True)
    fresh = [spectrum.of(language.letters(prose(lang, 6, 50))) for lang in ("en", "es", "de")]
    found = language.fit(list(spectra), list(labels), landmarks=9).scores(fresh)
    assert np.allclose(found, brute_force_scores(spectra, labels, spectra[:9], fresh), atol=1e-3)


def test_without_labels_every_text_is_unknown(spark):
    docs = documents(spark, ["some words"])
    assert language.train(docs) is None
    assert [tuple(r) for r in language.identify(docs, None, keep=["doc_id"]).collect()] == [(0, "und", 0.0)]
    assert language.identify(docs.limit(0), None).count() == 0


def test_held_out_documents_are_recognised(spark, sf01):
    found = jobs.language_of_documents(spark, sf01)
    labels = spark.read.parquet(os.path.join(sf01, "documents.parquet")).where("lang is not null").select("doc_id", "lang")
    rows = found.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 100
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
