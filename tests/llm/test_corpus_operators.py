"""Each corpus operator against a brute-force version, on small made-up texts with odd rows, and on rows that must not break it."""

from __future__ import annotations

import os
import random
import re
import struct
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tipoff.llm import labels, logistic, mixture, nbsvm, personal_data, phrase_index, quality_rules, repeated_passages, similar_sets, token_files, toxicity, url_rules
from tipoff.llm.queries import tokenized, tokenizer_json

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts() -> list[str | None]:
    """Made-up words, with copies, edited copies, shared passages, repeats, blanks and odd white space."""
    random.seed(3)
    word = lambda: "".join(random.choice("abcdeéßñ") for _ in range(random.randint(2, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    out: list[str | None] = [None, "", " \n\t ", "one two", "one two", "One TWO", "a b c d e", "x" * 5000]
    base = text(300).split(" ")
    for edits in (0, 0, 1, 2, 5, 9, 20, 60) * 3:
        copy = base.copy()
        for _ in range(edits):
            copy[random.randrange(300)] = word()
        out.append(" ".join(copy))
    passage = text(70)
    out += [f"{text(40)}\n{passage}\r\n{text(random.randint(0, 60))}" for _ in range(14)]
    out += [text(n) for n in (3, 49, 50, 51, 90, 3000)] + ["la la la " * 200, "é\u00a0 b\u2003 c  d\u3000\n\n e.f, don't <|endoftext|> 12,345!"]
    return out


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, x, ("en", "de", None)[i % 3], ("a", "b", "c", None)[i % 4], len(x or "")) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_similar_documents(docs, texts):
    sets = []
    for x in texts:
        words = WORD.findall((x or "").translate(LOWER))
        sets.append({tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_documents(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_sets_within_the_bound_share_a_slot():
    random_ = np.random.default_rng(1)
    for size in [*range(1, 40), 100, 333, 1000]:
        for _ in range(10):
            one = random_.integers(0, 1 << 63, size, dtype=np.uint64)
            grown = int(random_.integers(0, size // 4 + 1))
            other = np.concatenate([one, random_.integers(0, 1 << 63, grown, dtype=np.uint64)])
            both, first = np.concatenate([np.sort(one), np.sort(other)]), np.array([0, size, size + len(other)])
            slots, rows = similar_sets.published_slots(both, first, 80)
            assert set(slots[rows == 0].tolist()) & set(slots[rows == 1].tolist())


def test_repeated_passages(docs, texts):
    owner, kept = {}, {}
    for i, x in enumerate(texts):
        words, gone = WORD.findall(x or ""), set()
        for k in range(len(words) - 49):
            if owner.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        kept[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert {r.doc_id: tuple(r)[1:] for r in repeated_passages.without_repeats(docs).collect()} == kept
    assert sum(n > 0 for _, n, _ in kept.values()) > 20


def test_every_shift_is_on_the_cover():
    cover, period = repeated_passages.COVER, repeated_passages.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_phrases_and_near_matches(spark, docs, texts, tmp_path):
    long = texts[40].split()
    items = spark.createDataFrame(
        [(1, " ".join(long[5:20])), (2, "ONE, two!"), (2, "one two"), (3, None), (4, " - "), (5, "never seen words"), (None, "a b c d e")], "item_id long, text string"
    )
    windows = {}
    for r in items.collect():
        words = TERM.findall((r.text or "").translate(LOWER))
        for k in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[k : k + 10]), set()).add(r.item_id)
    want = {}
    for i, x in enumerate(texts):
        words, hit, named = TERM.findall((x or "").translate(LOWER)), set(), set()
        for window, ids in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    named |= {str(z) for z in ids if z is not None}
        want[i] = (len(words), len(hit), sorted(named))
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in phrase_index.contamination(docs, items).collect()} == want
    phrase_index.build_index(spark.createDataFrame([(1, "red green big blue"), (2, "red"), (3, "green blue")], "doc_id long, text string"), f"{tmp_path}/index")
    index = spark.read.schema(phrase_index.INDEX_SCHEMA).parquet(f"{tmp_path}/index")
    near = spark.createDataFrame([(9, "red green blue")], "item_id long, text string")
    assert phrase_index.find_phrases(index, near).isEmpty()
    assert phrase_index.find_phrases(index, near, slack=1).count() == 1


def test_pieces_are_encoded_end_to_end():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_files.PieceEncoder(f.read())
    tokenizer, given = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, strings, **options):
            given.extend(strings)
            return tokenizer.encode_batch_fast(strings, **options)

    encoder.tokenizer = Counting()
    texts = [" ".join(f"w{i}é, x{i}." for i in range(5000)), "", "a\u2003b \u00a0.c", "<|endoftext|> 1.\n\n 2"]
    ids, counts = encoder.encode(pa.array(texts))
    assert len(given) < 500  # for more than 10,000 different pieces
    wanted = [tokenizer.encode(x, add_special_tokens=False).ids + [0] for x in texts]
    assert counts.tolist() == [len(x) for x in wanted] and ids.tolist() == sum(wanted, [])


def test_token_files(docs, texts):
    from tokenizers import Tokenizer

    tokenizer, start, want = Tokenizer.from_str(tokenizer_json()), 0, {}
    for i, x in enumerate(texts):
        ids = [*tokenizer.encode(x or "", add_special_tokens=False).ids, 0]
        want[i] = (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in tokenized(docs, tokenizer_json()).collect()} == want


def test_grammar_gives_back_any_range():
    ids = np.random.default_rng(2).choice([5, 5, 5, 9, 70, 50256], 20_000).astype(np.uint16)
    symbols, rules, lengths = token_files.compress(ids, 50257)
    assert len(symbols) < len(ids) / 3
    assert (token_files.expand(symbols, rules, 50257) == ids).all()
    for a, b in ((0, 1), (777, 12_345), (19_999, 20_000), (5, 5)):
        assert (token_files.document_ids(symbols, rules, lengths, 50257, a, b) == ids[a:b]).all()


def test_mixture(docs, texts):
    rows, taken = mixture.mixture(docs)
    words = {r.doc_id: r.n for r in taken.groupBy("doc_id").agg(F.sum("words").alias("n")).collect()}
    by_source = {}
    for r in rows.collect():
        assert r.size == len(WORD.findall(texts[r.doc_id] or "")) and words.get(r.doc_id, 0) <= 2 * r.size
        of = by_source.setdefault(r.source, [r.source_size, r.target, 0])
        of[2] += words.get(r.doc_id, 0)
    total = sum(x for x, _, _ in by_source.values())
    assert sum(t for _, t, _ in by_source.values()) == pytest.approx(1.5 * total)
    for size, target, got in by_source.values():
        assert target <= 2 * size + 1e-6 and abs(got - target) <= 4
    assert mixture.shared_targets([100, 100, 100, 0], [5, 2, 1, 5], 450, 2) == pytest.approx([200, 500 / 3, 250 / 3, 0])
    assert sorted(mixture.permuted(np.arange(1000), 1000, 7)) == list(range(1000))


def test_quality_measures(docs, texts):
    for r in quality_rules.judged_documents(docs).collect():
        x = texts[r.doc.doc_id] or ""
        words, covered = WORD.findall(x), set()
        times = Counter(zip(words, words[1:], words[2:]))
        for k, window in enumerate(zip(words, words[1:], words[2:])):
            covered |= {k, k + 1, k + 2} if times[window] > 1 else set()
        lines = [line for line in x.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", x)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words)) and not (r.base_failed and r.kept)


def test_personal_data(spark):
    # Made-up addresses, numbers and credentials.
    odd = ["a@b.cc_d@e.ff", "1.2.3.4.5.6.7.8", "x 4111 1111 1111 1111 y", "41111111-11111111", "+1 (555) 123-4567 .", "é😀 a@b.c 300.1.1.1 1.1.1.001"]
    odd += ["@@ a@b a@b.c. z@y.x@w.v", "+12345678 +123456789", "1" * 50, "a@b.c" * 3, "", None, "4111 1111  1111 1111", "5 4111111111111111"]
    odd += ["the password=5f2b9c01d7aa43e6 is made up"] * 3 + ["thirteen13letters and others"] * 3
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    plain |= {"card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind: str, value: str) -> bool:
        digits = [int(c) for c in value if c.isdigit()]
        doubled = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return {"email": True, "phone": 9 <= len(digits) <= 15, "card": 12 <= len(digits) <= 19 and doubled % 10 == 0}.get(kind, kind == "ip" and all(int(p) < 256 for p in value.split(".")))

    df = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    for r in personal_data.find_personal_data(df).collect():
        text = odd[r.doc_id] or ""
        want = sorted((m.start(), i, k, m.end()) for i, (k, p) in enumerate(plain.items(), 1) for m in re.finditer(p, text) if valid(k, m[0]))
        assert [tuple(x) for x in r.base] == want, text
        assert [text[x.start : x.end] for x in r.added] == (["5f2b9c01d7aa43e6"] if "password" in text else [])


def test_url_rules(spark):
    rules = [url_rules.Rule("org", "/", "allow"), url_rules.Rule("a.org", "/x/", "block"), url_rules.Rule("a.org", "/x/y", "allow")]
    cases = {"http://A.org/x/1?q": ("a.org", "/x/1", "a.org/x/", "block"), "s://b.a.org/x/yy/z": ("b.a.org", "/x/yy/z", "a.org/x/y", "allow")}
    cases |= {"http://ba.org/x/": ("ba.org", "/x/", "org/", "allow"), "http://a.org": ("a.org", "", None, "allow"), "a.org/x/": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "host") for i, u in enumerate(cases)], "page_id long, url string, host string")
    assert [tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).orderBy("page_id").collect()] == list(cases.values())


def test_maximal_segments():
    random_ = np.random.default_rng(4)
    for _ in range(200):
        scores = random_.integers(-3, 4, 12).astype(float)
        spans, values = toxicity.passages(scores, np.array([0, 5, 5, 12]))
        for a, b, row in ((0, 5, 0), (5, 12, 2)):
            best = max([0.0, *(scores[i:j].sum() for i in range(a, b) for j in range(i + 1, b + 1))])
            own = values[spans[:, 0] == row]
            assert max([0.0, *own]) == best
            assert all(x[2] <= y[1] for x, y in pairwise(spans[spans[:, 0] == row].tolist()))
            covered = {a + k for _, i, j in spans[spans[:, 0] == row].tolist() for k in range(i, j)}
            assert {k for k in range(a, b) if scores[k] > 0} <= covered


@pytest.mark.parametrize("label", ["toxic", "quality"])
def test_held_out_accuracy(spark, sf001, label):
    docs, known = (spark.read.parquet(os.path.join(sf001, f"{x}.parquet")) for x in ("documents", "labels"))
    if label == "toxic":
        scored = toxicity.score_texts(docs, toxicity.fit_lexicon(docs, known))
    else:
        scored = nbsvm.score_quality(docs, nbsvm.fit_quality(docs, known))
    held = scored.join(known, "doc_id").where(labels.held_out()).select("score", label).collect()
    assert sum((r.score >= 0.5) == r[label] for r in held) >= 0.94 * len(held)


OPERATORS = {
    "similar": similar_sets.similar_documents,
    "repeats": repeated_passages.without_repeats,
    "contamination": lambda df: phrase_index.contamination(df, df.select(F.col("doc_id").alias("item_id"), "text")),
    "tokens": lambda df: tokenized(df, tokenizer_json()),
    "mixture": lambda df: mixture.mixture(df)[0],
    "quality rules": quality_rules.judged_documents,
    "personal data": personal_data.find_personal_data,
    "toxicity": lambda df: toxicity.score_texts(df, toxicity.fit_lexicon(df, df.select("doc_id", F.lit(1).alias("toxic")))),
    "quality": lambda df: nbsvm.score_quality(df, nbsvm.fit_quality(df, df.select("doc_id", F.lit(None).cast("int").alias("quality")))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_odd_rows(spark, name):
    """No row is lost or added, whatever is null, repeated or named like an operator's own columns."""
    schema = SCHEMA + ", row_id int, n int, words int, bucket int, kept int, node int, spans int"
    assert OPERATORS[name](spark.createDataFrame([], schema)).count() == 0
    row = (1, "some text with words", "en", None, None, 1, 1, 1, 1, 1, 1, 1)
    rows = [row, row, (None, *row[1:]), (None,) * 12, (2, None, *row[2:]), (3, "some other text", *row[2:])]
    assert OPERATORS[name](spark.createDataFrame(rows, schema)).count() == len(rows)


def test_pipeline(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, sf0001).cache()
        assert kept.columns == docs.columns and 0 < kept.count()
    assert corpus_pipeline.run(spark, sf0001).count() > 0


def test_benchmark_passages_go_by_row(spark, tmp_path):
    """A contaminated row goes, whatever its doc_id, and no clean row goes with it."""
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"x {passage}"), (1, passage), (1, "clean"), (None, "clean too"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for df in (docs, spark.read.parquet(f"{tmp_path}/documents.parquet")):
        kept = corpus_pipeline.free_of_benchmarks(spark, df, str(tmp_path))
        assert kept.columns == df.columns and {tuple(r) for r in kept.collect()} == set(rows[2:]) and kept.count() == 3


def test_one_row_of_each_group_stays(spark, tmp_path):
    """Also where copies share a doc_id or have none; a different text with a dropped row's doc_id stays."""
    copies = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (5, "the same text"), (4, "the same text"), (None, "no id"), (None, "no id")]
    single = [(1, "other words"), (5, "and others"), (7, None), (7, None), (None, " ")]
    spark.createDataFrame(copies + single, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.one_of_each_group(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    want = [*single, (1, "a b c d e f"), (4, "the same text"), (None, "no id")]
    assert Counter(tuple(r) for r in kept.collect()) == Counter(want)


def test_mixed_texts_are_passages_of_their_documents(spark):
    """Passages are cut from the text with its white space, and only where a block of the mixture ends."""
    random.seed(5)
    white = lambda: random.choice([" ", "\n", "\n\n", "\t ", "\u00a0 "])
    texts = ["\n" + "".join(f"é{i}x{k}{white()}" for k in range(random.randint(1, 900))) for i in range(60)]
    docs = spark.createDataFrame([(i, x, "en", "ab"[i % 2], len(x)) for i, x in enumerate(texts)], SCHEMA)
    got = mixture.mixed_documents(docs).collect()
    assert all(r.text in texts[r.doc_id] and r.n_chars == len(r.text) for r in got)
    cut = [r for r in got if r.text != texts[r.doc_id]]
    blocks = sum(len(WORD.findall(x)) for x in texts) / mixture.BLOCK_WORDS
    assert 0 < len(cut) <= 4 * blocks + 4
    assert sum(len(WORD.findall(r.text)) for r in got) == pytest.approx(1.5 * sum(len(WORD.findall(x)) for x in texts), abs=20)


def test_wrong_labels_do_not_move_the_boundary():
    random_ = np.random.default_rng(6)
    x = np.concatenate([random_.normal(-4, 1, 900), random_.normal(8, 3, 100)])
    label = (np.arange(1000) >= 900).astype(float)
    label[[3, 950, 960, 970, 980]] = 1 - label[[3, 950, 960, 970, 980]]  # made-up mistakes
    x[[950, 960, 970, 980]] = 20
    missed = lambda fit: int((logistic.probability(x[900:, None], fit(x[:, None], label, penalty=0.01)) < 0.5).sum())
    assert missed(logistic.fit_mislabelled) <= 3 < missed(logistic.fit_logistic)


def test_toxic_texts_are_found(spark, sf001):
    """Of the held-out toxic texts, not only of all texts."""
    docs, known = (spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", f"{x}.parquet")) for x in ("documents", "labels"))
    scored = toxicity.score_texts(docs.join(known, "doc_id", "left_semi"), toxicity.fit_lexicon(docs, known))
    held = scored.join(known, "doc_id").where(labels.held_out()).select("score", "toxic").collect()
    found, toxic = sum(r.score >= 0.5 for r in held if r.toxic), sum(r.toxic for r in held)
    wrong = sum(r.score >= 0.5 for r in held if not r.toxic)
    assert found >= 0.85 * toxic and wrong <= 3


def test_short_credentials(spark):
    """Whatever their length, between ordinary names and values and long words with digits."""
    # Made-up credentials.
    cases = {"password: hunter22": "hunter22", "His pin: 4821.": "4821", '{"pwd": "p@ss-w0rd!", "a": 1}': "p@ss-w0rd!", "?token=a1b2&user=me": "a1b2", "API_KEY = x9.y8, or": "x9.y8"}
    cases |= {"the password=5f2b9c01d7aa43e6 is made up": "5f2b9c01d7aa43e6", "the key: patience": None, "a monkey: 12 years": None, "thirteen13letters and others": None, "at 10:30": None}
    cases["secret: " + "a.b1" * 20_000] = "a.b1" * 20_000
    cases["my password: swordfish"] = "swordfish"
    rows = list(enumerate(cases))
    long = [next(x for x in rows if text in x[1]) for text in ("5f2b9c01d7aa43e6", "thirteen13letters")]
    for more in ([], rows * 30, long[:1] * 500 + long[1:] * 100):  # a few short ones among many long ones count as well
        found = personal_data.find_personal_data(spark.createDataFrame(rows + more, "doc_id long, text string")).collect()
        for r in found:
            text, want = list(cases.items())[r.doc_id]
            assert [text[x.start : x.end] for x in r.added] == [want] * (want is not None), text[:50]
