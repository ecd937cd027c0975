"""Whitening, SimHash neighbours and phrase mining against plain versions over small rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tessera.llm import embedding_whitening, phrase_mining, simhash_neighbours
from tessera.llm.spectrum import leading_eigenpairs


def roots(n, pairs):
    """Smallest member of the component of each of n numbers."""
    parent = list(range(n))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return [root(k) for k in range(n)]


@pytest.mark.parametrize("values", [[5, 5, 5, 2, 1, 0], [3] * 6, [9, 8.9999999, 1, 1, 1e-3, 1e-6], [1e6, 0, 0, 0, 0, 0], [0] * 6, [7]])
def test_eigenpairs_of_equal_close_and_zero_values(values):
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenpairs(matrix, 4)
    positive = [v for v in values if v > 0][:4]
    assert found == pytest.approx(positive, abs=1e-12 * max(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(positive)), atol=1e-12)
    assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-12 * max(values))


def test_whitened_components_against_a_full_decomposition(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((300, 5)) * [5, 4, 3, 2, 1]).astype(np.float32).astype(float)
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0]), (902, [float("nan")] * 5), (903, [float("inf")] * 5), (904, [1.0])]
    rows = spark.createDataFrame([*((k, v.tolist()) for k, v in enumerate(vectors)), *odd], "vec_id long, embedding array<double>")
    whole = embedding_whitening.whole_vectors(rows)
    got = embedding_whitening.with_components(whole, embedding_whitening.fit_whitening(whole, 3), ["vec_id"]).orderBy("vec_id", "component").collect()
    assert len(got) == 900
    x = np.floor(64 * vectors).astype(int) + 1_000_000
    values, turn = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ turn[:, :-4:-1] / np.sqrt(values[:-4:-1])
    found = np.array([r.whitened for r in got]).reshape(-1, 3)
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-9)
    assert [r.explained for r in got[:3]] == pytest.approx(list(values[:-4:-1] / values.sum()))
    assert [r.deviation for r in got[::3]] == [int(((300 * v - x.sum(axis=0)) ** 2).sum()) for v in x]
    assert got[0].identity_error < 1e-9 and got[0].n == 300


def test_whitening_of_equal_vectors_and_none(spark):
    for rows in ([(1, [1.0, 2.0], 3)] * 5, [], [(1, None, 3)], [(1, [], 3)]):
        whole = embedding_whitening.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int"))
        assert embedding_whitening.with_components(whole, embedding_whitening.fit_whitening(whole), ["vec_id", "n"]).count() == 0


def test_links_join_all_fingerprints_within_three_bits(spark):
    rng, values = random.Random(7), {0}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            values.add(value)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
    values = sorted(values)
    place = {v - (v >> 63 << 64): k for k, v in enumerate(values)}
    links = simhash_neighbours.neighbour_links(spark.createDataFrame([(v,) for v in place], "_bits long")).collect()
    near = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 3]
    assert roots(len(values), [(place[r.a], place[r.b]) for r in links]) == roots(len(values), near)


def simhash(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components_of_texts(spark, prose, odd_documents, no_documents):
    texts = []
    for k in range(12):
        words = prose(700, k).split()
        for _ in range(4):
            texts.append(" ".join(words))
            words[random.Random(k).randrange(700)] = "Other"
    texts += [None, " \n", "one", "ONE", "one two"]
    rows = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, component_id int")
    got = simhash_neighbours.simhash_components(rows, rows.columns).orderBy("doc_id").collect()
    bits = [simhash(t) for t in texts]
    assert [r.fingerprint for r in got] == [f"{b:016x}" for b in bits]
    near = [(a, b) for a in range(len(bits)) for b in range(a) if (bits[a] ^ bits[b]).bit_count() <= 3]
    assert [r.component_id for r in got] == roots(len(bits), near)
    assert simhash_neighbours.simhash_components(odd_documents, odd_documents.columns).count() == 11
    assert simhash_neighbours.simhash_components(no_documents, ["doc_id"]).count() == 0


def plain_collocations(rows, least, most):
    """The same phrases by counting everything."""
    counts, sizes, found = defaultdict(Counter), Counter(), []
    lower = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[k:k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    for lang, known in counts.items():
        often = {p: a for p, a in known.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, a in often.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and a >= known[q[i:j]]}
        ranked = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * sizes[lang] // (known[p[:k]] * known[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), known[p[:k]], known[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(found)


def test_phrases_against_counting_everything(spark, odd_documents, no_documents):
    rng = random.Random(9)
    words = ["ka", "Lo", "mi", "ÉT", "x-y", "tu", "ren"]
    rows = []
    for k in range(60):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "!"]) for _ in range(80))
        rows.append((rng.choice(["a", "b", None]), text + "new york city hall " * (k % 3)))
    rows += [("a", None), ("c", ""), ("c", "ka lo")]
    documents = spark.createDataFrame(rows, "lang string, text string")
    got = phrase_mining.collocations(documents, least=12, phrases=50).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, 12, 50)
    assert phrase_mining.collocations(odd_documents).count() > 0
    assert phrase_mining.collocations(no_documents).count() == 0


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    # counts of a far larger collection, made up for this test
    n, a, left, right = 9 * 10**14, 10**12 + 7, 3 * 10**12 + 1, 2 * 10**12 + 9
    counts = spark.createDataFrame([("a", "", 0, n), ("a", "x", 1, left), ("a", "y", 1, right), ("a", "x y", 2, a)], "lang string, phrase string, words int, n long")
    monkeypatch.setattr(phrase_mining, "phrase_counts", lambda documents, least: counts)
    assert [r.score for r in phrase_mining.collocations(counts).collect()] == [1000 * a * n // (left * right)]
