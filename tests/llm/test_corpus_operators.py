"""Operators that compare or arrange documents, against plain Python over small rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tessera.llm import near_duplicates, sequence_packing, source_mixing, text_fingerprints
from tessera.llm.elias_fano import EliasFano, encode


def test_near_duplicates_against_brute_force(spark, prose):
    rng, texts = random.Random(3), []
    for seed in range(25):
        base = prose(120, seed).split()
        for edits in (0, 0, 1, 2, 3, 6, 12):
            words = list(base)
            for k in rng.sample(range(120), edits):
                words[k] = f"new{rng.random()}"
            texts.append(" ".join(words))
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    classes = {r.doc_id: r.class_id for r in got.collect()}
    runs = [Counter(tuple(t.split()[k:k + 5]) for k in range(116)) for t in texts]
    for a in range(len(texts)):
        for b in range(a - a % 7, a):
            alike = (runs[a] & runs[b]).total() / (runs[a] | runs[b]).total()
            assert alike < 0.82 or classes[a] == classes[b], (a, b, alike)
    assert all(c // 7 == d // 7 for d, c in classes.items())


def test_edited_copies_that_fill_a_third_of_the_rows(spark, prose):
    rng, original = random.Random(4), prose(100, 1000).split()
    texts = [prose(100, k) for k in range(120)]
    for k in range(0, 120, 3):
        words = list(original)
        for at in rng.sample(range(5, 95), min(k // 3, 1 + k % 2)):
            words[at] = f"new{rng.random()}"
        texts[k] = " ".join(words)
    # the original stands among its copies, not first
    texts[0], texts[60] = texts[60], texts[0]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in got.collect()} == {k: k if k % 3 else 0 for k in range(120)}


def test_targets_are_capped_and_shared_again():
    assert source_mixing.source_targets([100, 100, 800], [5, 2, 1], 1000) == pytest.approx([300, 300, 400])


def test_mix_reaches_its_targets(spark, prose):
    rows = [(k, prose(5 + k % 40, k), "abc"[min(k % 5, 2)]) for k in range(1500)]
    sizes = source_mixing.stored_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken, target = defaultdict(int), {}
    for r in source_mixing.with_copies(sizes, source_mixing.plan_mix(sizes)).collect():
        assert 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 100 for s in target)


def test_best_fit_fills_sequences_without_gaps(spark):
    rng = random.Random(1)
    rows = [(k, rng.choice([1, 3, 700, 1024, 1025, 2048, rng.randint(1, 2048)])) for k in range(2000)]
    got = defaultdict(list)
    for r in sequence_packing.pack_pieces(spark.createDataFrame(rows, "doc_id long, length long"), ["doc_id"]).collect():
        got[r.sequence_id].append((r.offset, r.length))
    assert sum(map(len, got.values())) == 2000
    for pieces in got.values():
        pieces.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:])) and pieces[0][0] == 0 and sum(pieces[-1]) <= 2048
    gaps = []
    for n in sorted((n for _, n in rows), reverse=True):
        fitting = [g for g in gaps if g >= n]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else 2048) - n)
    assert len(got) == len(gaps)


def test_tokens_word_by_word_equal_those_of_whole_texts(prose):
    from tokenizers import Tokenizer

    path = sequence_packing.tokenizer_path()
    texts = [prose(30, 1), "It's a ~ tilde, an ÉTÉ and <|endoftext|>x", "", "1234 !?~~"]
    whole = Tokenizer.from_file(path)
    got = sequence_packing.WordTokenizer(path, most_words=5).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_packed_sequences_hold_the_tokens_of_all_documents(spark, prose):
    from tokenizers import Tokenizer

    texts = [prose(n, n) for n in (3, 40, 40, 900, 3000)]
    documents = spark.createDataFrame([(min(k, 3), t) for k, t in enumerate(texts)], "doc_id long, text string")
    sequences = defaultdict(list)
    for r in sorted(corpus_pipeline.pack_sequences(spark, documents, "").collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == len(sequences[r.sequence_id])
        sequences[r.sequence_id] += np.frombuffer(r.ids, "<u4").tolist()
    whole = Tokenizer.from_file(sequence_packing.tokenizer_path())
    expected = Counter(i for t in texts for i in [*whole.encode(t, add_special_tokens=False).ids, sequence_packing.END_TOKEN])
    assert Counter(i for ids in sequences.values() for i in ids) == expected
    assert all(len(ids) <= sequence_packing.CAPACITY for ids in sequences.values())


def test_sketches_recover_what_differs(prose):
    one, other = [prose(n, n) for n in (3, 50, 4000)], [prose(n, n + 1) for n in (3, 50, 4000)]
    a, b = text_fingerprints.paragraph_digests(one), text_fingerprints.paragraph_digests(other)
    for x, y, got in ((a, a, text_fingerprints.likeness(a, a, 3)), (a, b, text_fingerprints.likeness(a, b, 3))):
        for k in range(3):
            left, right = set(x[0][x[1] == k]), set(y[0][y[1] == k])
            assert got[k] == pytest.approx(1 - len(left ^ right) / (len(left) + len(right)))
    digests, pair, side = text_fingerprints.differing_digests(a, b, 3)
    for k in range(3):
        left, right = set(a[0][a[1] == k]), set(b[0][b[1] == k])
        assert set(digests[(pair == k) & (side == 1)]) == left - right
        assert set(digests[(pair == k) & (side == -1)]) == right - left


def test_neighbours_across_ranges(spark):
    texts = [f"text {k} " * (k % 4) for k in range(40)]
    got = {r.doc_id: r for r in text_fingerprints.compare_with_next(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 6).collect()}
    from hashlib import sha256

    for k, text in enumerate(texts):
        half = len(text) // 2
        assert got[k].edited_sha256 == sha256((text[:len(text) - half] + texts[(k + 1) % 40][:half]).encode()).hexdigest()


def test_elias_fano_finds_and_returns_values():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 48, 3000)).astype(np.uint64)
    coded = EliasFano(encode(values, 1 << 48, "v"), "v")
    assert (coded.find(values) == np.arange(len(values))).all() and (coded.find(values[:-1] + np.uint64(1)) == -1).all()
    assert (coded[np.arange(len(values))] == values.astype(np.int64)).all()
