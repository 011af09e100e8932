"""License scans, source divergence and whitening against plain versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import documents
from tillroll.llm import divergence, licenses, whitening
from tillroll.llm.eigen import eigenvectors
from tillroll.llm.license_texts import TEXTS

ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def stored(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


# ---- licenses


def plain_text(template):
    """A template's wording with its optional regions and made-up replacements."""
    return re.sub(r"<<.*?>>", "", re.sub(r'<<var;match="(?:\.\{.*?|([^|"]*).*?)">>', lambda m: m[1] or "Jane Doe", template, flags=re.S))


@pytest.mark.parametrize("label", TEXTS)
def test_a_license_matches_its_own_template(label):
    text = licenses.split_words(f"Copyright 2020 Jane Doe. {plain_text(TEXTS[label])} And more.".encode())
    assert licenses.Automaton(TEXTS[label]).places(text, list(range(len(text)))) == {4: len(text) - 2}


def test_regions_are_optional_or_replaceable_and_all_else_is_exact():
    template = '<<var;match=".*">> keep <<beginOptional>>all <<beginOptional>>of<<endOptional>> the<<endOptional>> files <<var;match=".{1,8}">> in <<var;match="one place|order">> <<beginOptional>>please<<endOptional>>'
    automaton = licenses.Automaton(template)
    find = lambda text: automaton.places(text.encode().split(), list(range(len(text.split()))))
    assert automaton.first_words == [b"keep"]
    assert find("a keep all of the files safe in order b") == {1: 9}
    assert find("keep all the files safe in one place") == {0: 8}
    assert find("keep files so safe in order keep files safe in order") == {0: 6, 6: 11}
    for text in ("keep of the files safe in order", "keep files in order", "keep files too safely in order", "keep files safe in one", "keep", ""):
        assert find(text) == {}
    assert find("keep files keep files a in order") == {2: 7}


@pytest.mark.parametrize("template", ["", "<<beginOptional>>a<<endOptional>>", "a <<beginOptional>> b", "a <<other>> b", 'a <<var;match="[0-9]+">> b'])
def test_templates_that_cannot_be_matched_are_refused(template):
    with pytest.raises((ValueError, IndexError)):
        licenses.Automaton(template)


def test_notices_are_counted_in_whole_texts(spark, texts, tmp_path):
    odd = ["Under the MIT License", "under the mit license, under the-MIT license; CC BY-NC 4.0", "apache license version 2", "é cc\nby_nc", "the mit license", plain_text(TEXTS["isc"]), "w " * 20_000 + "CC-BY-NC"]
    given = [*texts, *odd, None, ""]
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    got = {r.doc_id: r for r in licenses.license_labels(spark, stored(documents(spark, given), tmp_path, "documents")).collect()}
    assert len(got) == len(given)
    for i, text in enumerate(given):
        w = ALPHANUMERIC.findall(lower(text))
        hits = [(a, label) for label, p in phrases.items() for a in range(len(w)) if w[a : a + len(p.split())] == p.split()]
        at, labels = [a for a, _ in hits], sorted({label for _, label in hits})
        assert got[i][1:6] == (len(w), len(hits), min(at, default=None), max(at, default=None), ",".join(labels))
        assert set(labels) <= set(got[i].labels.split(",")) | {""} and 0 <= got[i].score <= 1
    isc = got[len(texts) + 5]
    assert (isc.labels, isc.n_base, isc.score) == ("isc", 0, 1.0)


# ---- divergence


def plain_divergence(rows, least, top):
    in_documents, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        words = LETTERS.findall(lower(text))
        groups.add((lang, source))
        in_documents[lang].update(set(words))
        counts[lang, source].update(words)
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in in_documents[lang].items() if n >= least]

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 5) // (total + 5 * len(kept)) for t in kept}

        sources = sorted(s for la, s in groups if la == lang)
        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            apart = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((q[t] - p[s][t], t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t])[:top]
            for part, listed in (("pair", apart), ("term", terms)):
                out += [(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(listed, 1)]
    return sorted(out)


@pytest.mark.parametrize("per_block", [100_000, 40])
def test_divergence_equals_the_plain_sums(spark, tmp_path, monkeypatch, per_block):
    monkeypatch.setattr(divergence, "COUNTS_PER_BLOCK", per_block)
    rng = np.random.default_rng(5)
    vocabulary = [f"{a}{b}" for a in ("Go", "é", "漢", "run") for b in ("", "a", "ba", "ca", "da", "eb")]
    rows = []
    for i in range(400):
        lang, source = ["en", "fr", None][i % 3], f"s{rng.integers(4)}"
        n = rng.integers(1, 30)
        rows.append((lang, source, ("9 " if i % 2 else "_").join(vocabulary[j] for j in rng.zipf(1.6, n) % (12 + i % 12))))
    rows += [("en", "empty", None), ("en", None, ""), ("xx", "a", "rare"), ("xx", "b", None), ("alone", "a", "go " * 50), *[("en", "copies", "go ba")] * 90]
    df = spark.createDataFrame([(*r, 1, "mine") for r in rows], "lang string, source string, text string, n int, term string")
    got = divergence.divergence_report(spark, stored(df, tmp_path, "documents"))
    assert sorted(map(tuple, got.collect())) == plain_divergence(rows, divergence.LEAST_DOCUMENTS, divergence.TOP_TERMS)


def test_divergence_of_no_documents(spark):
    pairs, terms = divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string"))
    assert pairs.count() == terms.count() == 0


# ---- whitening


@pytest.mark.parametrize("values", [
    np.arange(1, 40) / 7,
    np.r_[np.full(8, 3.0), 1 + 1e-9 * np.arange(9), np.zeros(5)],
    10.0 ** -np.arange(12),
    np.zeros(3),
])
def test_eigenvectors_are_exact_to_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    assert np.all(np.diff(found) <= 0)
    assert np.abs(found - np.linalg.eigvalsh(matrix)[::-1]).max() < 1e-14 * max(1, values.max())
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-15
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * max(1, values.max())


def test_whitening_equals_a_plain_version(spark, tmp_path):
    rng = np.random.default_rng(2)
    mixed = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).astype(np.float32)
    given = [*mixed.tolist(), *[mixed[0].tolist()] * 200, None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] * 6, [1.0] * 5 + [float("inf")]]
    df = spark.createDataFrame([(i, v, i, "x") for i, v in enumerate(given)], "vec_id long, embedding array<float>, n long, component string")
    got = whitening.whitened_embeddings(spark, stored(df, tmp_path, "embeddings")).toPandas()
    x = np.floor(64 * np.array(given[:500], float)).astype(int) + 1_000_000
    sample = np.unique(x, axis=0)
    n, near = len(sample), sample - 1_000_000
    covariance = np.cov(near.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    want = (x - 1_000_000 - near.mean(0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    table = got.pivot(index="vec_id", columns="component", values="whitened")
    assert list(table.index) == list(range(500)) and list(table.columns) == [1, 2, 3, 4, 5, 6]
    found = table.to_numpy()
    assert np.abs(found * np.sign((found * want).sum(0)) - want).max() < 1e-9
    deviation = ((n * x.astype(object) - sample.sum(0)) ** 2).sum(1)
    assert got[got.component == 1].set_index("vec_id").deviation.sort_index().tolist() == deviation.tolist()
    assert np.allclose(got.groupby("component").explained.first(), values[::-1] / values.sum())
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9


@pytest.mark.parametrize("given, components", [([], None), ([None, []], None), ([[1.0, 2.0]] * 3, 0), ([[0.0, 1.0], [5.0, 1.0]], 1), ([[3e12, 1.0], [-3e12, 2.0], [1.0, 9.0]], 1)])
def test_vectors_without_variance_or_of_any_size(spark, given, components):
    df = spark.createDataFrame(list(enumerate(given)), "vec_id long, embedding array<double>")
    fitted = whitening.fit_whitening(df)
    if components is None:
        assert fitted is None
    else:
        assert len(fitted[0].variances) == components and fitted[1] < 1e-9
        assert fitted[0].apply(df).where(F.size("whitened") != components).count() == 0
