"""Operators on single texts, against plain Python over small rows."""

import math
import textwrap
from collections import Counter, defaultdict

import pytest

from tessera.llm import language_id, language_model, license_rules, line_cleaning, toxicity, url_filter


def test_repeated_words_against_brute_force(spark, prose):
    texts = [prose(40, 1), "a b c d e " * 4, "a " * 30, prose(30, 2) + " " + prose(30, 2), "x y z", "p q r s t u p q r s t v"]
    got = line_cleaning.clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    for row, text in zip(got, texts):
        words, places = text.split(), defaultdict(list)
        for k in range(len(words) - 4):
            places[tuple(words[k:k + 5])].append(k)
        covered = {j for at in places.values() if len(at) > 1 for k in at for j in range(k, k + 5)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered)), text


def test_bad_lines_go_and_good_documents_stay(spark, prose):
    menu = "Home | News | Shop | About | Contact | Help"
    texts = [f"{menu}\n{prose(80, 1)}\nAll rights reserved.", "\n".join([menu + f" {k}" for k in range(8)]) + "\nA short line."]
    good, bad = line_cleaning.clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert good.kept and good.clean_text == prose(80, 1)
    assert not bad.kept


def test_licences_over_wrapped_and_single_lines(spark):
    wrapped = 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in\ncompliance with the License.'
    texts = [wrapped, "no stop here\nReleased under the MIT License.", "We licensed a song.", None]
    got = license_rules.with_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in got] == [["Apache-2.0"], ["MIT"], [], []]


def test_licence_notices_in_source_comments(spark):
    # notices with holders made up for this test
    gpl = """ * {} is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */"""
    bsd = """# Copyright (c) 2020, Jane Doe
# All rights reserved.
#
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#
# 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
# 2. Redistributions in binary form must reproduce the above copyright notice,
#    this list of conditions and the following disclaimer in the documentation
#    and/or other materials provided with the distribution.
"""
    third = """# 3. Neither the name of Jane Doe nor the names of its
#    contributors may be used to endorse or promote products derived from
#    this software without specific prior written permission.
"""
    mit = "\n".join(f"// {line}".rstrip() for line in ["Copyright (c) 2020 Jane Doe", "", *textwrap.wrap(license_rules.RULES[0][1][0], 70), "", *textwrap.wrap(license_rules.RULES[0][1][1], 70)])
    head = "/*\n * Copyright (c) 2020 Jane Doe\n"
    texts = [f"{head} *\n{gpl.format('This program')}", head + gpl.format("Example"), mit, bsd, bsd + third, "// Copyright 2020 Jane Doe\n// SPDX-License-Identifier: MIT\nint x"]
    got = license_rules.with_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    reserved = "LicenseRef-all-rights-reserved"
    assert [r.licenses for r in got] == [["GPL-3.0-or-later"], ["GPL-3.0-or-later"], ["MIT"], [reserved, "BSD-2-Clause"], [reserved, "BSD-3-Clause"], ["MIT"]]


@pytest.mark.parametrize("notice,expected", [
    *((f"// SPDX-License-Identifier: {name}\nint x", [name]) for name in ("BSD-3-Clause", "GPL-2.0-or-later", "AGPL-3.0-only")),
    ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
     "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.", ["LGPL-2.1-or-later"]),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License"
     " version 2 as\npublished by the Free Software Foundation.", ["GPL-2.0-only"]),
    ("This is free and unencumbered software released into the public domain.\n\nAnyone is free", ["Unlicense"]),
    ("    Apache License\n  Version 2.0, January 2004\n http://www.apache.org/licenses/\n\n TERMS", ["Apache-2.0"]),
    ("\n\n".join(license_rules.RULES[0][1]), ["MIT"]),
    ("\n\n".join([license_rules.RULES[0][1][0], "Some words of another text. " * 100, license_rules.RULES[0][1][1]]), []),
])
def test_licence_notices(spark, notice, expected):
    assert license_rules.with_licenses(spark.createDataFrame([(notice,)], "text string")).first().licenses == expected


def test_insults_are_learnt_and_clean_texts_left_alone(spark, prose):
    # "grobnik" and "zalfer" are insults made up for this test
    rows = [(prose(60, k) + (" grobnik " + prose(20, -k) + " zalfer " + prose(5, k) if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    labelled = spark.createDataFrame(rows[:300], "text string, toxic int")
    held = spark.createDataFrame(rows[300:], "text string, toxic int")
    got = toxicity.with_evidence(held, toxicity.train_toxicity(labelled), ["toxic"]).collect()
    assert all((r.score >= toxicity.THRESHOLD) == (r.toxic == 1) for r in got)


def test_languages_and_texts_of_none(spark):
    north, south = "der wind weht über das kalte land ", "la mer est calme et le ciel est bleu "
    train = spark.createDataFrame([(north * 3, "n"), (south * 3, "s")], "text string, lang string")
    model = language_id.train_languages(train)
    got = language_id.with_language(spark.createDataFrame([(1, "DAS LAND"), (2, "le ciel!"), (3, "12 + 4"), (4, None)], "id int, text string"), model, ["id"])
    assert [r.lang_pred for r in got.orderBy("id").collect()] == ["n", "s", "und", "und"]


def test_language_model_counts_and_sums_to_one(spark, prose):
    texts = [prose(50, k) for k in range(20)]
    model = language_model.train_language_model(spark.createDataFrame([(t,) for t in texts], "text string"), shards=3)
    counts = Counter(w for t in texts for w in [*t.split(), None])
    n, kinds = sum(counts.values()), len(counts)
    assert (model.tokens, model.kinds) == (n, kinds)
    words = [w for w in counts if w]
    first = texts[0].split()[0]
    rows = spark.createDataFrame([(first, w) for w in [*words, "unseen"]] + [(first, None)], "first string, word string")
    got = language_model.with_scores(rows.selectExpr("word", "concat_ws(' ', first, word) text"), model, ["word"]).collect()
    for r in got[:50]:
        expected = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (kinds + 1))) for w in [first, *([r.word] if r.word else []), None])
        assert r.base_score == pytest.approx(expected)
    from tessera.llm.word_hashes import text_buffers, word_hashes
    import numpy as np
    import pyarrow as pa

    hashes = word_hashes(*text_buffers(pa.array([" ".join([*words, "unseen"])])), language_model.WORDS)[0]
    context = word_hashes(*text_buffers(pa.array([first])), language_model.WORDS)[0][0]
    pairs = np.stack([np.full(len(hashes) + 1, context), np.append(hashes, language_model.END)], axis=1).ravel()
    total = (10 ** model.log10_probs(np.append(pairs, language_model.END))[1][1:-1:2]).sum()
    assert total == pytest.approx(1, abs=0.05)  # probabilities are stored in 8 bits


def test_language_model_tells_all_words_apart_and_keeps_digits(spark):
    # Made-up words: equal upper hash bits, the same blocks in another order, and two mirrored patterns.
    pattern = "a"
    for _ in range(11):
        pattern += pattern.translate({97: 98, 98: 97})
    mirrored = pattern.translate({97: 98, 98: 97})
    texts = ["kikqqb", "ojsexa ojsexa", "a" * 65536 + "b", f"{'b' + 'a' * 65536} x", pattern, f"{mirrored} {mirrored}", "x y z " * 300_000, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1)
    model = language_model.train_language_model(rows.where("id not in (1, 3)"), shards=2)
    counts = Counter(w for k, t in enumerate(texts) if k not in (1, 3) for w in [*t.split(), None])
    n, kinds = sum(counts.values()), len(counts)
    assert (model.tokens, model.kinds) == (n, kinds)
    for r in language_model.with_scores(rows, model, ["id"]).collect():
        words = [*texts[r.id].split(), None]
        assert (r.n_tokens, r.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        expected = math.fsum(math.log10((counts[w] + 0.5) / (n + 0.5 * (kinds + 1))) for w in words)
        assert r.base_score == pytest.approx(expected, rel=1e-12)


def test_url_rules_list_and_odd_urls(spark):
    urls = ["http://a.example.org/en/12", "http://EXAMPLE.org/es/x?q", "http://notexample.org/es/", "http://x.com/de/1", "http://x.net/p.html?a",
            "http://www.x.net/p/", "http://x.net/q", "no scheme", None, "http://x.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = url_filter.judge_urls(pages, spark.createDataFrame([("https://x.net/p",)], "url string")).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [
        ("example.org/en/1", "block"), ("example.org/es/", "block"), ("org/", "allow"), ("com/de/", "block"), (None, "block"),
        (None, "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow")]


def test_wrapped_prose_and_other_full_stops_stay(spark, prose):
    texts = [textwrap.fill(" ".join(prose(200, 3).replace(".", "").split()) + ".", 72), "\n".join(prose(20, k).replace(".", "") + "।" for k in range(5)),
             "\n".join(prose(20, k).replace(".", "") + "۔" for k in range(5))]
    got = line_cleaning.clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [(r.clean_text, r.kept) for r in got] == [(t, True) for t in texts]


def test_base_measures_against_plain_python(spark, prose):
    texts = ["a #b\n\x0ba #b\n a #b\n\n\n", "é <x> | & 5%$", prose(30, 1), None, "\t\n"]
    got = line_cleaning.clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    for row, text in zip(got, [t or "" for t in texts]):
        words = text.encode().split()
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert (row.word_chars, row.n_symbols, row.n_dup_lines) == (
            sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))


def test_marks_without_letters_are_no_language(spark):
    model = language_id.train_languages(spark.createDataFrame([("der wind weht", "n"), ("la mer", "s")], "text string, lang string"))
    got = language_id.with_language(spark.createDataFrame([("❤️ 5",)], "text string"), model, []).first()
    assert (got.lang_pred, got.score, got.rejected) == ("und", 0.0, True)


def test_copies_of_a_text_count_once_in_training(spark):
    rows = spark.range(5000).selectExpr("'la mer est calme' text", "'s' lang").union(spark.createDataFrame([("der wind", "n")], "text string, lang string"))
    assert language_id._sample(rows, 100).count() == 2


def test_a_missing_file_of_the_language_model_is_an_error(spark, prose, tmp_path):
    texts = spark.createDataFrame([(prose(50, 1),)], "text string")
    model = language_model.train_language_model(texts, str(tmp_path / "whole"), shards=2)
    model.folder = str(tmp_path / "elsewhere")
    with pytest.raises(Exception, match="elsewhere"):
        language_model.with_scores(texts, model, []).collect()


def test_language_training_judges_each_text_once(spark, monkeypatch):
    texts = spark.createDataFrame([("the cat sat on the mat", "en"), ("le chat est sur la table", "fr")], "text string, lang string")
    plans, to_pandas = [], type(texts).toPandas
    monkeypatch.setattr(type(texts), "toPandas", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or to_pandas(df))
    assert language_id.train_languages(texts).languages == ["en", "fr"]
    assert max(plan.count("ArrowEvalPython") for plan in plans) == 1


def test_only_candidates_are_looked_up_in_the_filter(spark):
    keys = spark.range(5).withColumnRenamed("id", "key")
    possible = url_filter.maybe_listed(spark.range(100).withColumnRenamed("id", "key"), *url_filter.bloom_filter(keys))
    found = possible.join(keys, "key")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(r.key for r in found.collect()) == [*range(5)]
