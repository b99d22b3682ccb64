"""The insults and threats in this module are synthetic test data."""

import random

import pytest

from haulwatch.llm.toxicity import ClauseParser, ToxicityModel
from tests.llm.corpus import documents, frame, generate_text


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("an idiot", [1.0]),
        ("an utter idiot", [1.5]),
        ("you are an idiot", [3.0]),
        ("you are kind. an idiot left", [1.0]),
        ("you are not an idiot", [0.15]),
        ("not kind but an idiot", [1.0]),
        ("no van is late idiot", [1.0]),
        ("no, you are an idiot", [3.0]),
        ("they said you are an idiot", [0.45]),
        ("they said: you are an idiot", [0.45]),
        ("i said you are an idiot", [3.0]),
        ("i was told you are an idiot", [0.45]),
        ('the word "idiot" is rude, idiot', [1.15]),
        ('"hello." you are an idiot', [3.0]),
        ("the sign reads “go away. you are an idiot.” an idiot wrote it", [0.45, 1.0]),
        ('a 5" screen, you idiot\nor a 7" one', [3.0]),
        ("i will kill you", [3.75]),
        ("i will not kill you", [0.1875]),
        ("you kill the process", []),
        ("idiotic antiidiot", []),
        ("grumblefoot! grumbling", [0.5, 0.5]),
    ],
)
def test_term_weight_depends_on_clause_context(text, weights):
    parser = ClauseParser({"idiot": 1.0, "grumbl*": 0.5})
    assert parser.clause_weights(text) == pytest.approx(weights)


def test_falls_back_to_rule_based_scoring_without_labels(spark):
    toxic = [
        (1, "You’re an IDIOT!"),
        (None, f"{generate_text(1, 50_000)}. I will kill you, you idiot"),
    ]
    clean = [
        (2, "You are not an idiot."),
        (3, "He called you a moron."),
        (4,),
        (5, ""),
        (5, ""),
    ]
    docs = documents(spark, toxic + clean)
    model = ToxicityModel.fit(
        docs, frame(spark, [(1, None), (None, 1)], "doc_id long, toxic int")
    )
    assert model == ToxicityModel()
    scores = model.score(docs).collect()
    assert all(0 < row.score < 1 for row in scores)
    assert {row.doc_id for row in scores if row.score >= 0.5} == {1, None}
    filtered_docs = model.reject_toxic(docs)
    assert filtered_docs.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_docs.collect()) == [2, 3, 4, 5, 5]


def test_fit_learns_new_insults_without_overfitting_to_duplicates(spark):
    rng = random.Random(7)

    def make_text(seed: int, is_toxic: bool) -> str:
        insults = [f"snarg{rng.choice('aeiou')}{rng.choice('lmnrs')}" for _ in range(3)]
        return " ".join([generate_text(seed, 40), "trash", *insults * is_toxic])

    labels = {n: int(n % 5 == 0 or n >= 300) for n in range(340)}
    docs = documents(
        spark, [(n, make_text(min(n, 300), label)) for n, label in labels.items()]
    )
    train_labels = frame(
        spark,
        [row for row in labels.items() if row[0] >= 100],
        "doc_id long, toxic int",
    )
    model = ToxicityModel.fit(docs, train_labels)
    assert model.insults["snarg*"] > 0.9 > 0.5 > model.insults["trash"]
    assert "sna*" not in model.insults
    assert len(model.insults) <= len(ToxicityModel().insults) + 12
    held_out = model.score(docs.where("doc_id < 100")).collect()
    assert all((row.score >= 0.5) == labels[row.doc_id] for row in held_out)


@pytest.mark.parametrize(("n_words", "n_copies"), [(2500, 300), (40_000, 12)])
def test_fit_learns_rare_insult_despite_long_near_duplicates(spark, n_words, n_copies):
    long_text = generate_text(1, n_words)
    near_duplicates = [
        f"{long_text} {generate_text(100 + n, 2)}. you idiot" for n in range(n_copies)
    ]
    toxic = near_duplicates + [
        f"{generate_text(1000 + n, 20)}. you are a snargle" for n in range(6)
    ]
    texts = toxic + [
        f"{generate_text(1000 + n, 20)}. you are a friend" for n in range(30)
    ]
    labels = [(n, int(n < len(toxic))) for n in range(len(texts))]
    docs = documents(spark, enumerate(texts))
    model = ToxicityModel.fit(docs, frame(spark, labels, "doc_id long, toxic int"))
    assert "snargle" in model.insults
    unseen_docs = documents(
        spark, [(1, "You are a snargle."), (2, "You are a friend.")]
    )
    assert [row.doc_id for row in model.reject_toxic(unseen_docs).collect()] == [2]
