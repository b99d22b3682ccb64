import random

from haulwatch.llm.language_id import LanguageModel
from tests.llm.corpus import documents, to_sorted_tuples

SYLLABLES = {"aa": "ka lo mi nu ta", "bb": "sch ber ung ei tz", "cc": "да не ко ли ст"}


def generate_language_text(language: str, seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def test_classifies_unseen_texts_and_rejects_low_confidence_predictions(spark):
    train_rows = [
        (n, generate_language_text(language, n, 80), None, language)
        for language in SYLLABLES
        for n in range(20)
    ]
    invalid_rows = [(1, None, None, "xx"), (2, "12 34", None, "xx"), (3, "unlabelled")]
    model = LanguageModel.fit(
        documents(spark, [*train_rows, train_rows[20], *invalid_rows])
    )
    assert list(model.dictionaries) == ["bb", "aa", "cc"]

    rows = [
        (
            1,
            generate_language_text("aa", 90, 20).upper().replace(" ", "!! "),
            None,
            "bb",
        ),
        (
            2,
            generate_language_text("aa", 91, 2000)
            + " "
            + generate_language_text("cc", 92, 50_000),
        ),
        *[(None, generate_language_text("bb", 93, 20))] * 2,
        (3, "q"),
        (4, None),
        (5, ""),
        (6, "12 + 3 ²"),
    ]
    predictions_df = model.predict(documents(spark, rows))
    assert to_sorted_tuples(
        predictions_df.select("doc_id", "closest", "language")
    ) == to_sorted_tuples(
        [(1, "aa", "aa"), (2, "cc", "cc"), *[(None, "bb", "bb")] * 2, (3, "bb", "und")]
        + [(doc_id, "und", "und") for doc_id in (4, 5, 6)]
    )
    scores = dict(predictions_df.select("doc_id", "score").collect())
    assert 0 == scores[4] < scores[3] < 0.5 < scores[1] <= 1


def test_model_fitted_on_empty_corpus_predicts_undetermined(spark):
    model = LanguageModel.fit(documents(spark, []))
    predictions_df = model.predict(documents(spark, [(1, "some words")]))
    assert to_sorted_tuples(predictions_df.select("closest", "score")) == [("und", 0.0)]
