import pytest
from pyspark.sql import functions as F

from gridseer.llm import queries
from gridseer.llm.language_id import LanguageModel, LanguageSettings, fit_language_model
from gridseer.llm.tables import read_corpus_table
from gridseer.session import create_local_dataframe
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

# Syllables for generating text in synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": "sch ung keit ach ö ver ein lich".split(),
    "cc": "жи ва но ст ор ка ли".split(),
}


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string, lang string")
    )


def identify(spark, model, texts):
    predictions_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.identify(F.col("text"))
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, random_text(n, 200, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for n in range(20)
    ]
    edge_case_rows = [
        rows[0],
        (None, random_text(0, 9), "aa"),
        (1, None, "dd"),
        (2, "42", "dd"),
        (3, "x", None),
    ]
    return make_labelled_df(spark, rows + edge_case_rows)


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def test_identifies_unseen_text_regardless_of_length_and_case(spark, model):
    assert list(model.dictionaries) == list(SYLLABLES_BY_LANGUAGE)
    texts = [
        random_text("new", n, syllables).upper()
        for n in (12, 50_000)
        for syllables in SYLLABLES_BY_LANGUAGE.values()
    ]
    assert [prediction.lang for prediction in identify(spark, model, texts)] == [
        *SYLLABLES_BY_LANGUAGE
    ] * 2


def test_prediction_reflects_full_text_not_prefix(spark, model):
    assert (
        identify(
            spark,
            model,
            [
                f"{random_text(1, 2000)} {random_text(2, 20_000, SYLLABLES_BY_LANGUAGE['bb'])}"
            ],
        )[0].lang
        == "bb"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    assert identify(spark, model, [None, "", "12 + 3 … 🙂"]) == [("und", 0, "und")] * 3
    assert identify(spark, model, []) == []


def test_tie_resolves_to_first_language_and_is_rejected(spark):
    tied_model = LanguageModel(
        LanguageSettings(), dict.fromkeys(["aa", "bb"], random_text(1, 500).encode())
    )
    assert identify(spark, tied_model, [random_text(2, 50)]) == [("aa", 0, "und")]


def test_empty_model_predicts_undetermined(spark):
    assert identify(
        spark, fit_language_model(make_labelled_df(spark, [])), ["words"]
    ) == [("und", 0, "und")]


def test_training_sample_is_bounded_and_independent_of_partitioning(training):
    settings = LanguageSettings(max_examples=3, excerpt_chars=100)
    small_model = fit_language_model(training, settings)
    assert len(
        small_model.dictionaries["aa"]
    ) <= 3 * 101 and small_model == fit_language_model(
        training.repartition(5), settings
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(training, LanguageSettings(max_languages=2))


def test_held_out_accuracy_on_sample_data(spark, sample_folder):
    docs_df = read_corpus_table(spark, sample_folder, "documents")
    rows = (
        queries.document_languages(spark, sample_folder)
        .join(docs_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows) > 0
    assert all(0 <= row.score <= 1 for row in rows)
