"""Operators on texts against direct computations. All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from innkeep.llm import (
    bpe, fingerprints, near_duplicates, packing, personal_data, quality, repeats, shingles,
    token_counts,
)

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "one", "a  b\n\n c\t", "it's DON'T 12½", "日本語 😀😀 é́", "x" * 5000, "▁ <s> \r\n",
       "\x1c a\x1db", "<|endoftext|>tail", "ΟΔΟΣ", "one", "mail me@host.example.com +1 (555) 010-9999"]
SCHEMA = "doc_id bigint, text string, n_tokens string, spans string, key string"


def table(spark, texts, ids=None):
    """Documents with further columns whose names clash with those of results."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "x", None, "k") for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abehinorst", k=rng.randint(2, 9))) for _ in range(3000)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(20, 200))) for _ in range(60)]
    texts[5] += " " + passage
    texts[9] = passage + " " + texts[9] + "\n" + passage
    words = texts[20].split()
    texts += [" ".join(words[:i] + ["changed"] + words[i:]) for i in range(0, 20, 4)]
    return texts + texts[:3] + ODD


def test_encoding_round_trip(spark, prose):
    library = Tokenizer.from_file(WORD_BPE)
    rows = bpe.encode_documents(table(spark, prose), WORD_BPE).collect()
    assert len(rows) == len(prose)
    for row in rows:
        ids = library.encode(prose[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_long_word_is_encoded_in_windows():
    vocabulary = bpe.load(WORD_BPE)
    word = "".join(random.Random(3).choices("abehinorst", k=4000)).encode()
    whole = np.concatenate(list(vocabulary.stream(word, window=10_000)))
    parts = list(vocabulary.stream([word[:7], word[7:]], window=300))
    assert len(parts) > 5 and np.array_equal(np.concatenate(parts), whole)
    ids = np.frombuffer(vocabulary.encode("héllo 日本"), "<i4").tolist()
    assert "".join(vocabulary.text(ids)) == "héllo 日本 "


def test_token_counts_of_every_prefix(spark, prose):
    library = SentencePieceProcessor(model_file=PIECE_BPE)
    rows = token_counts.count_tokens(table(spark, prose), PIECE_BPE, 20, True).collect()
    for row in rows:
        text = prose[row.doc_id] or ""
        if len(text) > 600:
            assert row.n_tokens == len(library.encode(text))
            continue
        counts = [len(library.encode(text[:i])) for i in range(len(text) + 1)]
        assert row.prefix_tokens == counts and row.n_tokens == counts[-1]
        assert row.fit_chars == max(i for i, n in enumerate(counts) if n <= 20)


def test_packing_is_gapless_and_full(spark, prose):
    library = Tokenizer.from_file(WORD_BPE)
    rows = packing.pack_documents(table(spark, prose), WORD_BPE, contexts=(256, 128)).collect()
    ids, windows = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids.setdefault(r.doc_id, []))
        ids[r.doc_id] += np.frombuffer(r.ids, "<i4").tolist()
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length, r.context))
    assert ids == {i: library.encode(t or "", add_special_tokens=False).ids + [2]
                   for i, t in enumerate(prose)}
    for pieces in windows.values():
        end = 0
        for offset, length, context in sorted(pieces):
            assert offset == end
            end += length
        assert end == context <= 256 and end & (end - 1) == 0


def test_packed_corpus_holds_every_token(spark, prose):
    library = Tokenizer.from_file(WORD_BPE)
    ids = {}
    for r in corpus_pipeline.packed(spark, table(spark, prose), "").orderBy("start").collect():
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<i4").tolist())
    assert ids == {i: library.encode(t or "", add_special_tokens=False).ids + [2]
                   for i, t in enumerate(prose)}


@pytest.mark.parametrize("part_rows, sample", [(100_000, 0.0), (5, 0.0), (5, 1.0)])
def test_repeats_against_all_windows(spark, prose, monkeypatch, part_rows, sample):
    monkeypatch.setattr(repeats, "PART_ROWS", part_rows)
    monkeypatch.setattr(repeats, "SAMPLE", sample)
    prose = prose + [prose[5]] * 12
    found = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in enumerate(prose)}
    seen = Counter(tuple(w[i:i + 35]) for w in found.values() for i in range(len(w) - 34))
    for row in repeats.remove_repeats(table(spark, prose)).collect():
        words = found[row.doc_id]
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i:i + 35])] > 1
                for j in range(i, i + 35)}
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_repeats_when_batches_end_between_anchors(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PART_ROWS", 3)
    monkeypatch.setattr(repeats, "SAMPLE", 0.0)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        rng = random.Random(8)
        # In each group four texts share most of a window, and two of them all of it.
        texts = []
        for group in range(40):
            shared = [f"g{group}w{rng.randrange(10**6)}" for _ in range(34)]
            texts += [" ".join([*shared, f"end{i}"]) for i in (0, 1, 2, 0)]
            texts[-1] += " more"
        rows = repeats.remove_repeats(table(spark, texts)).collect()
    finally:
        spark.conf.set(setting, before)
    assert {r.doc_id: r.n_removed for r in rows} == {
        i: 35 * (i % 4 in (0, 3)) for i in range(len(texts))}


@pytest.mark.parametrize("block", [400, 2])
def test_similar_documents_against_all_pairs(spark, prose, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    sets = [set(shingles.shingle_set(t or "").tolist()) for t in prose]
    links, least = Counter(), list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and len(a & b) >= 0.8 * len(a | b):
                links.update((i, j))
                low, high = sorted((least[i], least[j]))
                least = [low if x == high else x for x in least]
    rows = near_duplicates.similar_documents(table(spark, prose)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == {
        i: (least[i], links[i]) for i in range(len(prose))}
    kept = near_duplicates.drop_near_duplicates(table(spark, prose))
    assert {r.doc_id for r in kept.collect()} == set(least)


PATTERNS = {  # the strict patterns as plain expressions
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0


def strict(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            if kind == "email" or kind == "phone" and 8 <= len(digits) <= 15 or (
                    kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)) or (
                    kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))):
                yield f"{kind}:{m.start()}:{m.end()}"


def test_personal_data_against_plain_patterns(spark):
    # Invented addresses and numbers.
    texts = ODD + ["a@b.com_x@y.com a@b", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.004", "1 " * 3000,
                   "4111 1111 1111 1111-4111", "+1 (2) 3-4.5 6 7 8) +12345678", "+1" * 500,
                   "日😀 x@y.z 4111111111111111", "a@b" + ".c" * 2000]
    texts += [f"card {4111111111111111 + 0 * i} call +1 (555) 555-01{i:02}, 12345{i}" for i in range(60)]
    texts.append("call +1 (555) 555-0101 4111111111111111 now")
    rows = {r.doc_id: r for r in personal_data.personal_data_report(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        base = list(strict(text or ""))
        assert rows[i].base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(rows[i].spans.split(",")) | {""}
    assert "phone:5:22" in rows[len(texts) - 1].spans  # the strict pattern takes both numbers as one
    clean = {r.doc_id: r.text for r in personal_data.redact(table(spark, texts)).collect()}
    assert clean[0] is None and clean[13] == "mail [EMAIL] [PHONE]"


def test_fingerprints_follow_edits(spark, prose):
    ids = [3 * i + 1 for i in range(len(prose))]
    rows = {r.doc_id: r for r in fingerprints.edit_report(table(spark, prose, ids)).collect()}
    assert len(rows) == len(prose)
    for i, (here, after) in enumerate(zip(prose, prose[1:] + prose[:1])):
        here, after, row = here or "", after or "", rows[ids[i]]
        half = len(here) // 2
        edited = here[:len(here) - half] + after[:half]
        assert row.n_chars == len(here)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == fingerprints.written(fingerprints.fingerprint(here))
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    a, b = prose[0], prose[1]
    whole, part = fingerprints.fingerprint(a + " " + b), fingerprints.fingerprint(a)
    assert fingerprints.containment(part, whole) == 1
    words = a.split()
    short = [fingerprints.containment(fingerprints.fingerprint(" ".join(words[i:i + 9])), whole)
             for i in range(len(words) - 9)]
    assert set(short) <= {1, None} and short.count(1) > short.count(None)
    merged = fingerprints.merge(part, fingerprints.fingerprint(b))
    assert fingerprints.likeness(merged, whole) > 0.9


def test_quality_is_learnt_from_form(spark, prose):
    good = [t for t in prose[:60]] * 3
    bad = [t.upper().replace(" ", "!! ") for t in good]
    texts = good + bad + [None, ""]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i < len(good))) for i in range(2 * len(good))],
                                   "doc_id bigint, quality int")
    rows = quality.quality_report(docs, labels).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    tested = [r for r in rows if r.held_out and r.doc_id < 2 * len(good)]
    assert np.mean([r.predicted == (r.doc_id < len(good)) for r in tested]) > 0.97
    none = quality.quality_report(docs, labels.limit(0)).collect()
    assert {round(r.score, 3) for r in none} == {0.5}
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() < 0.6 * len(texts)


def test_empty_tables_and_null_ids(spark):
    empty = table(spark, [])
    some = table(spark, ["one two three four five six", "x", None], [None, None, 4])
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    for run in (lambda d: bpe.encoding_digests(d, WORD_BPE), near_duplicates.similar_documents,
                lambda d: token_counts.token_budget(d, PIECE_BPE), repeats.repeat_report,
                lambda d: packing.packed_pieces(d, WORD_BPE).where("start = 0"),
                fingerprints.edit_report,
                personal_data.personal_data_report, near_duplicates.drop_near_duplicates,
                lambda d: quality.quality_report(d, labels)):
        assert run(empty).count() == 0
        assert run(some).where(F.col("doc_id").isNull()).count() == 2


def test_every_known_character_is_encoded_as_by_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.load(path)
    known = regex.findall(r"[^\p{Cn}\p{Co}\p{Cs}\x00]", "".join(map(chr, range(0x110000))))
    texts = [f"A{c}+ {c}1b" for c in known]
    assert len(texts) > 150_000
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(own.encode(text), "<i4").tolist() == want.ids, ascii(text)


def test_a_common_phrase_alone_removes_nothing(spark):
    rng = random.Random(3)
    phrase = "all of these texts share only eight words"
    rows = [(i, " ".join([*(f"w{rng.random()}" for _ in range(30)), phrase, *(f"w{rng.random()}" for _ in range(30))]))
            for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert repeats.repeat_report(docs).where("n_removed > 0 OR n_words != 68").count() == 0


def test_personal_data_is_counted_by_kind(spark):
    rng = random.Random(8)
    parts = {"email": "jo@example.test", "ip": "10.0.0.7", "card": "4111 1111 1111 1111", "phone": "+1 (555) 010-9999"}
    texts = [[rng.choice([*parts, "word"]) for _ in range(rng.randint(0, 6))] for _ in range(60)]
    docs = spark.createDataFrame([(i, " word ".join(parts.get(k, k) for k in t)) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in
           personal_data.personal_data_report(docs).collect()}
    assert got == {i: tuple(t.count(k) for k in parts) for i, t in enumerate(texts)}
