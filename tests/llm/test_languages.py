"""Languages of made-up texts: held-out accuracy, mixed texts, scripts, and odd rows."""

from __future__ import annotations

import itertools

import numpy as np

from tipoff.llm.languages import best_labels, fit_languages, label_languages, viterbi

SYLLABLES = {"aa": "ka ri to mu ne so", "bb": "sch ung lich ver ge ein", "cc": "да не ро сти мы ла"}


def made_up_text(lang: str, words: int, seed: int) -> str:
    choose, parts = np.random.default_rng(seed), SYLLABLES[lang].split()
    return " ".join("".join(choose.choice(parts, choose.integers(2, 5))) for _ in range(words))


def test_best_path():
    rng = np.random.default_rng(3)
    scores, first = rng.normal(size=(60, 3)) * 4, np.array([0, 6, 6, 7, 13, 20, 60])
    for penalty in (0.5, 3.0, 10.0):
        labels = viterbi(scores, first, penalty)
        assert (best_labels(scores, first, penalty) == labels).all()
        value = lambda path, part: part[np.arange(len(path)), path].sum() - penalty * (np.diff(path) != 0).sum()
        for a, b in zip(first[:-1], first[1:]):
            if 0 < b - a < 8:
                best = max(value(np.array(p), scores[a:b]) for p in itertools.product(range(3), repeat=b - a))
                assert np.isclose(value(labels[a:b], scores[a:b]), best)


def test_learns_and_labels(spark):
    known = [(i, made_up_text(lang, 60, i), lang) for i, lang in enumerate(list(SYLLABLES) * 12)] + [(90, None, "aa"), (91, "ka", None), (92, "", "bb")]
    model = fit_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    assert model.languages == list(SYLLABLES)
    new = [(i, made_up_text(lang, 3, 1000 + i), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    got = {r.doc_id: r for r in label_languages(spark.createDataFrame(new, "doc_id long, text string, lang string"), model).collect()}
    assert all(got[i].lang == lang and got[i].score == 1.0 for i, _, lang in new)

    parts = [made_up_text("aa", 30, 1), made_up_text("bb", 20, 2), made_up_text("cc", 10, 3)]
    texts = [None, "", "12 – 34 €!", ", ".join(parts), "ka", "ka", "中文", made_up_text("bb", 100_000, 7)]
    rows = spark.createDataFrame([(i if i != 5 else None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    got = {r.doc_id: r for r in label_languages(rows, model).collect()}
    assert all((got[i].lang, got[i].score, got[i].spans) == ("und", 0.0, []) for i in (0, 1, 2))
    starts = np.cumsum([0] + [len(x) + 2 for x in parts]).tolist()
    assert [tuple(x) for x in got[3].spans] == [(lang, s, s + len(x)) for lang, s, x in zip(SYLLABLES, starts, parts)]
    sizes = [len(x) for x in parts]
    assert got[3].lang == list(SYLLABLES)[int(np.argmax(sizes))] and got[3].score == max(sizes) / sum(sizes)
    assert got[4].lang == got[None].lang == "aa" and got[6].lang in SYLLABLES
    assert got[7].lang == "bb" and len(got[7].spans) == 1


def test_nothing_learned(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = fit_languages(empty)
    assert label_languages(empty, model).collect() == []
    row = label_languages(spark.createDataFrame([(1, "word")], "doc_id long, text string"), model).first()
    assert tuple(row) == (1, "und", 0.0, [])
