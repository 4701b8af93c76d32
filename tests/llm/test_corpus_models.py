"""Source divergence, vector codes and language identification. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from innkeep.llm.divergence import source_divergence
from innkeep.llm.languages import fit_languages, identify_languages, piece_numbers, vocabulary
from innkeep.llm.languages import language_report, scores_of
from innkeep.llm.vector_codes import nearest_entries, vector_codes

PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
DOCS = "doc_id bigint, text string, lang string, source string, term string, n int"


def divergences(rows: list[tuple]) -> set[tuple]:
    """The whole report by its definition, over (text, lang, source)."""
    found: dict = defaultdict(Counter)
    documents: dict = defaultdict(Counter)
    lower = {c: c + 32 for c in range(65, 91)}
    for text, lang, source in ((x or "" for x in r) for r in rows):
        words = [w.translate(lower) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        found[lang, source].update(words)
        documents[lang].update(set(words))
    out = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 10]

        def shares(counts: Counter) -> dict[str, int]:
            size = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // size for t in kept}

        groups = {s: c for (x, s), c in found.items() if x == lang}
        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        f = lambda a, b: (a - b)**2 // (a + b)
        for s in groups:
            pairs = sorted((-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s)
            own = sorted((-f(p[s][t], q[t]), t.encode()) for t in kept
                         if groups[s][t] and p[s][t] > q[t])[:10]
            out |= {(lang, s, part, i.decode(), -v, n) for part, ranked in (("pair", pairs), ("term", own))
                    for n, (v, i) in enumerate(ranked, 1)}
    return out


def test_divergence_equals_its_definition(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("Éa", "ba", "CA", "da", "日本") for b in ("x", "Yy", "é", "")]
    rows = [(" ".join(rng.choices(words, range(1, 21), k=rng.randint(0, 30))) + "!7",
             rng.choice(["en", "en", "fr", None]), rng.choice(["a", "a", "a", "b", "Z", "é", None]))
            for _ in range(300)]
    rows += [(None, "en", "a"), ("", "rare", "b"), ("once only", "rare", "c"), ("x " * 50_000, "en", "b")]
    rows += rows[:20]
    docs = spark.createDataFrame([(i, *r, "clash", 1) for i, r in enumerate(rows)], DOCS)
    got = [tuple(r) for r in source_divergence(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == divergences(rows)
    assert ("rare", "b", "pair", "c", 0, 1) in got
    assert source_divergence(docs.limit(0)).count() == 0


def test_nearest_entries_equal_a_full_search():
    rng = np.random.default_rng(1)
    for spread in (3, 40, 1000):
        book = rng.integers(-spread, spread, (60, 3))
        book[10:15] = book[5]  # equal entries: the lowest number wins
        x = np.concatenate([rng.integers(-spread, spread, (500, 3)), book])
        away = ((x[:, None] - book)**2).sum(2)
        for last in (np.zeros(len(x), int), rng.integers(0, 60, len(x)), away.argmin(1)):
            best, least = nearest_entries(x, last, book)
            assert (best == away.argmin(1)).all() and (least == away.min(1)).all()


@pytest.mark.parametrize("size", [5, 900])
def test_vector_codes_equal_plain_k_means(spark, size):
    rng = random.Random(size)
    rows = [(i, [rng.gauss(i % 7, 0.3) for _ in range(8)], rng.choice([1, 1, 2, None])) for i in range(size)]
    odd = [(-1, None, 1), (-2, [1.0] * 7 + [None], 1), (-3, [math.nan] * 8, 2), (-4, [-math.inf] * 8, 2)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    x = np.floor(np.array([r[1] for r in rows]) * 1024).astype(int)
    parts = np.split(x, 4, 1)
    books = [p[:256].copy() for p in parts]
    for step in range(5):
        away = [((p[:, None] - b)**2).sum(2) for p, b in zip(parts, books)]
        codes = np.stack([a.argmin(1) for a in away], 1)
        for p, b, c in zip(parts, books, codes.T) if step < 4 else ():
            for entry in set(c):
                b[entry] = p[c == entry].sum(0) // (c == entry).sum()
    error = sum(a.min(1) for a in away)
    of_label = {x: int(sum(e for e, r in zip(error, rows) if r[2] == x)) for x in (1, 2, None)}
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel()).encode()).hexdigest()
    want = {(i, "".join(f"{c:02x}" for c in codes[i]), int(error[i]), of_label[rows[i][2]], digest)
            for i in range(size)}
    assert {tuple(r) for r in vector_codes(frame).collect()} == want
    assert vector_codes(frame.where("vec_id < 0")).count() == 0


def sentences(seed: int, count: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "erd"], "日": ["日", "本", "語"]}
    return [(" ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(12)), lang)
            for lang in rng.choices(list(syllables), k=count)]


def test_languages_are_told_apart_and_odd_texts_are_defined(spark):
    rows = [(i, *r) for i, r in enumerate(sentences(1, 400))]
    docs = spark.createDataFrame(rows + [(None, "ka lo", "aa"), (900, None, "aa"), (901, "ka", None)],
                                 "doc_id bigint, text string, lang string")
    held = [r for r in language_report(docs, PIECES).join(docs, "doc_id").collect() if r.held_out]
    assert len(held) > 50 and sum(r.lang == r.lang_pred for r in held) >= 0.98 * len(held)
    model = fit_languages(docs, PIECES)
    odd = {1: None, 2: "", 3: "12 !? 345", 4: "ka" * 50_000, 5: "KALO mitu", 6: "☃"}
    frame = spark.createDataFrame([(*r, 0.5) for r in [*odd.items(), *odd.items()]],
                                  "id bigint, words string, score double")
    got = identify_languages(frame, model, PIECES, "id", "words").collect()
    assert len(got) == 12 and all(0 <= r.score <= 1 for r in got)
    assert {r.id: r.lang_pred for r in got} == {1: "und", 2: "und", 3: "und", 4: "aa", 5: "aa", 6: "und"}
    unknown = fit_languages(docs.limit(0), PIECES)
    assert {r.lang_pred for r in identify_languages(frame, unknown, PIECES, "id", "words").collect()} == {"und"}


def test_word_probability_sums_all_ways_to_cut_it(spark):
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(sentences(2, 60))],
                                 "doc_id bigint, text string, lang string")
    model, pieces = fit_languages(docs, PIECES), vocabulary(PIECES)
    number = {p: i for i, p in enumerate(pieces.pieces, 2)}
    assert piece_numbers(["schein"], pieces)[0, 1, 2] == number["sch"]
    for word in ("schein", "kalomitu", "日本"):
        marked = "▁" + word
        total = [1.0] + [0.0] * len(marked)  # by each beginning
        for end in range(1, len(marked) + 1):
            for start in range(max(0, end - 12), end):
                piece = marked[start:end]
                at = number.get(piece, 1 if len(piece) == 1 else 0)
                total[end] += total[start] * model.share[at, 1]
        got = scores_of(model, PIECES).texts([word.encode()])[0, 1]
        assert got == pytest.approx(math.log(total[-1]))
