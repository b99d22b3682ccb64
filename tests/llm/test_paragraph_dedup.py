import random
import re

import pytest

from haulwatch.llm.minhash import tune_lsh_bands
from haulwatch.llm.paragraph_dedup import ParagraphDedup
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    is_similar,
    brute_force_components,
    generate_text,
    get_shingles,
    to_sorted_tuples,
)


def brute_force_deduplicate(
    texts: dict[int, str], min_paragraph_words: int
) -> dict[int, str]:
    """Deduplicate texts by pairwise paragraph comparison and exact matching of 50-word n-grams."""
    removed_offsets = {doc_id: set() for doc_id in texts}
    paragraphs, first_doc_by_ngram = {}, {}
    for doc_id, text in sorted(texts.items()):
        for line in re.finditer(r"\S.*\S", text):
            if len(line[0].split()) >= min_paragraph_words:
                paragraphs[doc_id, *line.span()] = get_shingles(line[0], 5)
        words = list(re.finditer(r"\S+", text))
        for ngram in (words[start : start + 50] for start in range(len(words) - 49)):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(word[0].lower() for word in ngram), doc_id
                )
                < doc_id
            ):
                removed_offsets[doc_id].update(range(ngram[0].start(), ngram[-1].end()))
    components = brute_force_components(
        paragraphs, lambda a, b: is_similar(paragraphs[a], paragraphs[b], 80)
    )
    for (doc_id, start, end), (first_doc_id, _, _) in components.items():
        if first_doc_id < doc_id:
            removed_offsets[doc_id].update(range(start, end))
    return {
        doc_id: "".join(
            char
            for offset, char in enumerate(text)
            if offset not in removed_offsets[doc_id]
        )
        for doc_id, text in texts.items()
    }


def test_lsh_bands_meet_target_recall():
    assert tune_lsh_bands(0.8, 0.99, 64) == (12, 5)
    with pytest.raises(ValueError):
        tune_lsh_bands(0.1, 0.999, 4)


@pytest.mark.parametrize("shortest", [20, 50])
def test_deduplication_matches_brute_force(spark, shortest):
    rng = random.Random(3)
    base_texts = [
        f"çà {generate_text(seed, rng.choice([20, 48, 49, 70, 150]))}"
        for seed in range(12)
    ]

    def make_passage(seed: int) -> str:
        text = apply_random_edits(
            rng.choice(base_texts), seed, rng.choice([0, 0, 1, 2, 6])
        )
        return rng.choice([text, generate_text(seed, 60)]) + rng.choice(
            ["\n", "\n\n", " "]
        )

    texts = {n: "".join(map(make_passage, range(n, n + 5))) for n in range(100, 400, 5)}
    dedup = ParagraphDedup(recall=0.9999, min_paragraph_words=shortest)
    result = dedup.deduplicate(documents(spark, texts.items())).collect()
    assert {row.doc_id: row.text for row in result} == brute_force_deduplicate(
        texts, shortest
    )
    for row in result:
        assert row.removed_bytes == len(texts[row.doc_id].encode()) - len(
            row.text.encode()
        )


def test_recall_near_similarity_threshold(spark):
    # One edit in the middle of 54 words leaves 45 of 55 shingles shared, and no matching 50-word n-gram.
    originals = [generate_text(seed, 54).split() for seed in range(300)]
    near_duplicates = [[*words[:27], "changed", *words[28:]] for words in originals]
    docs = documents(spark, enumerate(map(" ".join, originals + near_duplicates)))
    empty_docs = ParagraphDedup().deduplicate(docs).where("text = ''")
    assert empty_docs.where("doc_id < 300").count() == 0
    assert empty_docs.count() >= 0.98 * 300


def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 50)
    unique_text = generate_text(2, 60)
    long_text = generate_text(3, 50_000)
    rows = [
        (1, passage),
        (1, passage),
        (None, passage),
        (2, None),
        (3, ""),
        (4, f"{unique_text}\n{unique_text}"),
    ]
    docs = documents(spark, [*rows, (5, f"{long_text} {passage.upper()} end")])
    result = ParagraphDedup().deduplicate(docs).select("doc_id", "text", "has_repeats")
    unchanged = [(doc_id, text, doc_id == 1) for doc_id, text in rows]
    assert to_sorted_tuples(result) == to_sorted_tuples(
        [*unchanged, (5, f"{long_text}  end", True)]
    )


def test_deduplicates_short_paragraphs_and_edited_line_wrapped_passages(spark):
    def make_wrapped_text(seed: int, line_end: str, is_edited: bool) -> str:
        # Editing every 49th word leaves no matching 50-word n-gram.
        words = generate_text(seed, 144).split()
        if is_edited:
            words[48] = words[97] = "changed"
        return line_end.join(
            " ".join(words[start : start + 8]) for start in range(0, 144, 8)
        )

    exact_dup = generate_text(1, 20)
    near_dup = generate_text(2, 40)
    phrase = generate_text(3, 19)
    unique_text = generate_text(4, 30)
    originals = [
        exact_dup,
        f"{near_dup} one",
        make_wrapped_text(5, "\n", False),
        make_wrapped_text(6, "\n\n", False),
        phrase,
    ]
    expected_by_input = {
        f"{unique_text}\n{exact_dup}": f"{unique_text}\n",
        f"{near_dup} two": "",
        "a title\n\n"
        + make_wrapped_text(5, "\n", True)
        + "\n\nthe end": "a title\n\n\n\nthe end",
        make_wrapped_text(6, "\n\n", True): "",
        phrase: phrase,
    }
    result = ParagraphDedup().deduplicate(
        documents(spark, enumerate([*originals, *expected_by_input]))
    )
    assert [row.text for row in sorted(result.collect())] == [
        *originals,
        *expected_by_input.values(),
    ]
