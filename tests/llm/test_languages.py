import zlib

import pytest

from playtrail.llm.languages import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    run_identify_languages,
)
from tests.llm.corpora import (
    SYLLABLES,
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
    write_documents,
)
from tests.support import rows, values


def make_labelled_rows():
    """Return class-imbalanced labelled rows, with nearly half in one language."""
    languages = [*SYLLABLES, "es", "es", "es"] * 60
    return [
        (n, generate_text(n, 15 + n % 50, language), language)
        for n, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, make_labelled_rows()), sample_rows=180)


def test_identifies_held_out_texts_despite_incorrect_labels(spark, tmp_path):
    expected = {
        n: lang
        for n, _, lang in make_labelled_rows()
        if zlib.crc32(str(n).encode()) % 5 == 0
    }
    corpus = [
        (n, text, "zz" if n in expected else lang)
        for n, text, lang in make_labelled_rows()
    ]
    corpus_dir = write_documents(tmp_path, corpus + make_edge_case_rows())
    report = run_identify_languages(spark, corpus_dir).collect()
    assert len(report) == len(corpus + make_edge_case_rows())
    assert all(0 <= row.score <= 1 and row.lang_pred != "zz" for row in report)
    predicted = {row.doc_id: row.lang_pred for row in report if row.held_out}
    assert sum(predicted[n] == lang for n, lang in expected.items()) >= 0.97 * len(
        expected
    )
    assert {row.doc_id for row in report if row.lang_pred == "und"} == {
        900,
        901,
        902,
        903,
        None,
    }


def test_fits_one_classifier_per_language_pair_within_family(model):
    assert {
        family.name: (family.languages, family.duels.shape[1])
        for family in model.families
    } == {
        "germanic": (["da", "sv"], 1),
        "romance": (["es", "it", "pt"], 3),
        "xx": (["xx"], 0),
    }


def test_fits_one_classifier_per_unlisted_language(spark):
    def generate_language_text(seed, language_index):
        """Generate synthetic text in an alphabet unique to the given language."""
        char_map = {
            code: 0x4E00 + 256 * language_index + code for code in range(ord("a"), 256)
        }
        return generate_text(seed, 20).translate(char_map)

    corpus = [(n, generate_language_text(n, n % 30), f"q{n % 30}") for n in range(150)]
    model = fit_language_model(documents(spark, corpus))
    num_pairwise_classifiers = sum(family.duels.shape[1] for family in model.families)
    assert model.family_weights.shape[1] + num_pairwise_classifiers == 30
    assert all(
        model.classify(generate_language_text("unseen", n))[0] == f"q{n}"
        for n in range(30)
    )


def test_regional_variants_belong_to_base_language_family(spark):
    tags = ["pt-BR", "pt_PT", "ES", "zh-Hans", "zh-Hant"]
    model = fit_language_model(
        documents(spark, [(n, tag, tag) for n, tag in enumerate(tags)])
    )
    assert {family.name: family.languages for family in model.families} == {
        "romance": ["ES", "pt-BR", "pt_PT"],
        "zh": ["zh-Hans", "zh-Hant"],
    }


def test_classification_uses_full_text(model):
    assert (
        model.classify(
            f"{generate_text(1, 2000, 'da')} {generate_text(2, 20_000, 'pt')}"
        )[0]
        == "pt"
    )


def test_model_is_independent_of_row_order(spark, model):
    docs = documents(spark, make_labelled_rows()[::-1]).repartition(3)
    refitted_model = fit_language_model(with_conflicting_columns(docs), sample_rows=180)
    assert (refitted_model.family_weights == model.family_weights).all()


def test_filters_out_non_alphabetic_and_unknown_language_texts(spark, model):
    texts = [generate_text(0, 8, "sv"), None, "", "12 + 34", "你好世界这是一个测试"]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    assert rows(filter_by_language_score(docs, model)) == rows(
        docs.filter("doc_id = 0")
    )
    assert rows(identify_languages(docs, model), "doc_id", "score", "row")[1] == (
        1,
        0.0,
        "mine",
    )


def test_model_without_labels_predicts_undetermined_and_keeps_alphabetic_texts(
    spark, tmp_path
):
    docs = documents(spark, [(1, "words"), (2, "...")])
    model = fit_language_model(docs)
    assert values(identify_languages(docs, model), "lang_pred") == ["und", "und"]
    assert values(filter_by_language_score(docs, model), "doc_id") == [1]
    assert rows(run_identify_languages(spark, write_documents(tmp_path, []))) == []


def test_single_language_model_predicts_with_full_confidence(spark):
    model = fit_language_model(documents(spark, [(1, "words", "en")]))
    assert model.classify("a") == ("en", 1.0, "germanic")
