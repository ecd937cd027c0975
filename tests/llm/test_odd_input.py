"""Every operator gives its defined results on odd rows and on an empty table."""

import pytest

from tessera.llm import (
    language_id, language_model, license_rules, line_cleaning, near_duplicates, sequence_packing,
    source_mixing, text_fingerprints, toxicity, url_filter,
)

OPERATORS = {
    "cleaning": line_cleaning.clean_lines,
    "near duplicates": near_duplicates.near_duplicate_classes,
    "toxicity": lambda d: toxicity.with_evidence(d, toxicity.train_toxicity(toxicity.labelled_texts(d, d.selectExpr("doc_id", "int(doc_id % 2) toxic"))), d.columns),
    "mixing": lambda d: source_mixing.with_copies(source_mixing.stored_sizes(d), source_mixing.plan_mix(source_mixing.stored_sizes(d))),
    "language": lambda d: language_id.with_language(d, language_id.train_languages(d), d.columns),
    "licences": license_rules.with_licenses,
    "language model": lambda d: language_model.with_scores(d, language_model.train_language_model(d), d.columns),
    "fingerprints": text_fingerprints.compare_with_next,
    "urls": lambda d: url_filter.judge_urls(d.withColumnRenamed("text", "url"), d.limit(0).withColumnRenamed("text", "url")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row(odd_documents, no_documents, name):
    got = OPERATORS[name](odd_documents)
    assert sorted(r.doc_id for r in got.collect()) == [*range(10), 9] if "doc_id" in got.columns else got.count() == 11
    assert OPERATORS[name](no_documents).count() == 0


def test_packing_of_odd_rows(odd_documents, no_documents):
    path = sequence_packing.tokenizer_path()
    rows = sequence_packing.packed_documents(odd_documents, path).collect()
    assert {r.doc_id for r in rows} == set(range(10))
    assert [r.length for r in rows if r.doc_id in (0, 1, 2)] == [1, 1, 1]
    assert sequence_packing.packed_documents(no_documents, path).count() == 0


def test_filters_return_the_rows_as_they_were(odd_documents):
    for keep in (near_duplicates.drop_near_duplicates, source_mixing.mix_documents):
        got = keep(odd_documents)
        assert got.columns == odd_documents.columns
        assert {tuple(r) for r in got.collect()} <= {tuple(r) for r in odd_documents.collect()}
