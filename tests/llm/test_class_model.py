import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from haulwatch.llm.class_model import ClassModel
from haulwatch.session import session_options
from tests.llm.corpus import documents, generate_text, tokenize

WORD_CLASSES = (
    ["the", "a", "one"],
    ["van", "bus", "tram", "cart"],
    ["stops", "turns", "waits"],
)


def generate_sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(word_class) for _ in range(count) for word_class in WORD_CLASSES
    )


def test_clusters_by_part_of_speech_and_penalises_reversed_word_order(spark):
    docs = documents(
        spark, [(seed, generate_sentences(seed, 10)) for seed in range(60)]
    )
    model = ClassModel.fit(docs, n_classes=4)
    words_by_class = {}
    for row in model.vocabulary.collect():
        words_by_class.setdefault(row.word_class, []).append(row.word.decode())
    assert sorted(map(sorted, words_by_class.values())) == sorted(
        map(sorted, [[""], *WORD_CLASSES])
    )

    unseen_text = generate_sentences(99, 20)
    reversed_text = " ".join(reversed(unseen_text.split()))
    forward_row, reversed_row = sorted(
        model.score(documents(spark, [(1, unseen_text), (2, reversed_text)])).collect()
    )
    assert (
        forward_row.score
        > forward_row.unigram_score
        == pytest.approx(reversed_row.unigram_score)
    )
    assert reversed_row.perplexity > 10 * forward_row.perplexity


def test_scores_match_reference_model_including_non_broadcast_words(spark):
    train_texts = [
        generate_sentences(seed, 8) + " " + generate_text(seed % 9, 5)
        for seed in range(30)
    ] + [None, ""]
    model = ClassModel.fit(
        documents(spark, enumerate(train_texts)),
        n_classes=5,
        clustered_words=6,
        copied_words=8,
    )
    word_counts = Counter(
        word for text in train_texts for word in [*tokenize(text), ""]
    )
    class_by_word = {
        row.word.decode(): row.word_class for row in model.vocabulary.collect()
    }

    def get_classes(words):
        unit_ids, _ = model.common.look_up(pa.array([word.encode() for word in words]))
        return np.array(list(map(class_by_word.get, words, model.classes[unit_ids])))

    class_totals = 0.1 * np.isin(range(5), model.classes)
    transition_counts = np.zeros((5, 5))
    np.add.at(
        class_totals,
        get_classes(word_counts),
        np.array(list(word_counts.values())) + 0.1,
    )
    for text in train_texts:
        class_ids = get_classes(["", *tokenize(text), ""])
        np.add.at(transition_counts, (class_ids[:-1], class_ids[1:]), 1)
    smoothed = transition_counts + 5 * class_totals / class_totals.sum()
    transitions = smoothed / smoothed.sum(axis=1, keepdims=True)

    texts = {
        1: train_texts[0].upper(),
        2: None,
        3: "",
        None: "É unseen",
        5: generate_sentences(1, 20_000),
    }
    scored_rows = model.score(
        documents(spark, [*texts.items(), (1, texts[1])])
    ).collect()
    assert len(scored_rows) == 6
    for row in scored_rows:
        tokens = [*tokenize(texts[row.doc_id]), ""]
        class_ids = get_classes(["", *tokens])
        token_counts = np.array([word_counts[token] for token in tokens])
        bigram_probs = (
            transitions[class_ids[:-1], class_ids[1:]]
            * (token_counts + 0.1)
            / class_totals[class_ids[1:]]
        )
        unigram_probs = (token_counts + 0.1) / (
            word_counts.total() + 0.1 * (len(word_counts) + 1)
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            np.count_nonzero(token_counts),
        )
        assert row.score == pytest.approx(np.log10(bigram_probs).sum())
        assert row.unigram_score == pytest.approx(np.log10(unigram_probs).sum())


def test_model_fitted_on_empty_corpus_returns_finite_score(spark):
    model = ClassModel.fit(documents(spark, []))
    (row,) = model.score(documents(spark, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known) == (3, 0)
    assert math.isfinite(row.score) and row.score <= 0


def test_words_excluded_from_exchange_clustering_are_classified_by_context(spark):
    # The four rare words share a suffix, and two of them fall outside the 13 broadcast words.
    rare_sentences = [
        "the sibling stops",
        "a building waits",
        "one van parking",
        "the bus leaving",
    ]
    texts = [generate_sentences(seed, 10) for seed in range(60)]
    texts += [
        f"{generate_sentences(n, 2)} {rare_sentences[n % 4]} {generate_sentences(-n, 2)}"
        for n in range(24)
    ]
    docs = documents(spark, enumerate(texts))
    scores = []
    for copied_words in (13, 100):
        model = ClassModel.fit(
            docs, n_classes=4, clustered_words=11, copied_words=copied_words
        )
        class_by_word = {
            row.word.decode(): row.word_class for row in model.vocabulary.collect()
        }
        assert (
            class_by_word["sibling"]
            == class_by_word["building"]
            == class_by_word["van"]
            != class_by_word["stops"]
        )
        assert (
            class_by_word["parking"]
            == class_by_word["leaving"]
            == class_by_word["stops"]
        )
        scores.append([row.score for row in sorted(model.score(docs).collect())])
    assert scores[0] == pytest.approx(scores[1])


def get_join_row_counts(plan) -> list[int]:
    """Return the output row count of each join in an executed plan."""
    row_counts = (
        [plan.metrics().apply("numOutputRows").value()]
        if "Join" in plan.nodeName()
        else []
    )
    children = map(plan.children().apply, range(plan.children().size()))
    return row_counts + [
        count for child in children for count in get_join_row_counts(child)
    ]


def test_fit_join_sizes_are_bounded_by_distinct_bigram_count(spark, monkeypatch):
    df_class = type(spark.range(0))
    join_row_counts = []
    original_collect = df_class.collect

    def collect_with_metrics(df):
        result = original_collect(df)
        join_row_counts.extend(
            get_join_row_counts(df._jdf.queryExecution().executedPlan())
        )
        return result

    monkeypatch.setattr(df_class, "collect", collect_with_metrics)
    texts = [
        f"{generate_text(i, 30)} {generate_text(j, 30)}"
        for i in range(8)
        for j in range(8)
    ]
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        docs = documents(spark, enumerate(texts))
        ClassModel.fit(docs, n_classes=4, clustered_words=6, copied_words=8)
    bigrams = {
        bigram for text in texts for bigram in pairwise(["", *tokenize(text), ""])
    }
    assert 0 < max(join_row_counts) <= len(bigrams)


@pytest.mark.parametrize("copied_words", [3, 14, 1000])
def test_counts_each_bigram_once_regardless_of_broadcast_vocabulary_size(
    spark, at_scale, copied_words
):
    oversized_word = "=" * 80
    texts = [
        f"{generate_text(n % 3, 4)} {generate_sentences(n, 9)} {oversized_word} {generate_text(n, 3)}"
        for n in range(24)
    ]
    texts += [
        texts[0],
        None,
        "",
        "alone",
        f"{oversized_word} {oversized_word} {oversized_word}",
    ]
    docs = documents(spark, [(None, text) for text in texts]).repartition(3)
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        model = ClassModel.fit(
            docs, n_classes=5, clustered_words=3, copied_words=copied_words
        )
    class_by_word = {
        row.word.decode(): row.word_class for row in model.vocabulary.collect()
    }
    transition_counts = np.zeros((5, 5))
    for text in texts:
        for left, right in pairwise(["", *tokenize(text), ""]):
            transition_counts[class_by_word[left], class_by_word[right]] += 1
    smoothed = transition_counts + 5 * model.class_totals / model.class_totals.sum()
    assert model.transitions == pytest.approx(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
