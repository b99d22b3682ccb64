"""Toxicity scoring based on the abusive clauses in a text.

The grammar in `grammar` assigns a weight to each clause. The insult lexicon and the logistic
regression that maps clause weights to a probability are both learned from labelled documents.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_if,
    exp,
    explode,
    left,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from haulwatch.llm.documents import text_or_empty
from haulwatch.llm.grammar import (
    FUNCTION_WORDS,
    HARM,
    INSULT,
    OTHER,
    QUOTE,
    SEED_INSULTS,
    build_abuse_grammar,
)
from haulwatch.sources.workspace import interim_steps

# An entry ending in this wildcard is a stem, and matches longer words with that prefix.
STEM_WILDCARD = "*"
STEM_LENGTHS = range(3, 9)
MIN_WORDS_PER_STEM = 3
MAX_WORD_LENGTH = 40

# Prior weight of a seed insult, and the prior's pseudo-count in labelled documents.
SEED_STRENGTH, PRIOR_DOCUMENTS = 0.8, 1.0

# Minimum support (toxic documents covered) and precision for an entry to join the lexicon.
MIN_SUPPORT, MIN_PRECISION = 2, 0.6

# Untrained coefficients: the intercept, then the slopes for total abuse weight and abuse density.
DEFAULT_COEFFICIENTS = (-4.0, 2.5, 2.5)
L2_PENALTY = 0.05

TOKEN_PATTERN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[\"“”«»,:]")
CLAUSE_END_PATTERN = re.compile(r"[.!?;\n]| but ")

# A quotation may span several clauses within a line. Unmatched quotation marks are ignored.
QUOTATION_PATTERN = re.compile(r'"[^"\n]*"|“[^“”\n]*”|«[^«»\n]*»')


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon of insult words and stems, with logistic coefficients in `curve`."""

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS, SEED_STRENGTH)
    )
    curve: tuple[float, float, float] = DEFAULT_COEFFICIENTS

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> ToxicityModel:
        """Fit the model using `labels`, which has the columns `doc_id` and `toxic` (0 or 1).

        At most `max_examples` labelled documents are sampled by a hash of their ids. Null labels
        and ids are ignored, an id with conflicting labels is treated as toxic, and texts are
        deduplicated. Returns the default model if there are no labels.
        """
        with interim_steps(docs.sparkSession) as materialize:
            examples = materialize(
                _select_training_examples(docs, labels, max_examples)
            )
            model = cls(_learn_insult_weights(examples))
            matched = examples.select(
                "toxic", model._matched_clauses().alias("matched")
            )
            rows = matched.select("toxic", *_build_features(col("matched"))).collect()
        samples = np.array(sorted(rows), float).reshape(
            -1, 1 + len(DEFAULT_COEFFICIENTS)
        )
        return replace(
            model, curve=_fit_logistic_regression(samples[:, 1:], samples[:, 0])
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `score` (0 to 1), and underlying `n_clauses` and `weight`.

        Texts are never truncated. A null or empty text has no clauses and gets the lowest score.
        Rows are scored independently, and other columns are ignored.
        """
        matched = docs.select("doc_id", self._matched_clauses().alias("matched"))
        score = self._probability(col("matched")).alias("score")
        return matched.select("doc_id", score, "matched.n_clauses", "matched.weight")

    def reject_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below `threshold`, preserving all columns."""
        matched = docs.select(struct("*"), self._matched_clauses()).toDF(
            "document", "matched"
        )
        return matched.where(self._probability(col("matched")) < threshold).select(
            "document.*"
        )

    def _matched_clauses(self) -> Column:
        insults = dict(self.insults)

        @arrow_udf("weight double, n_clauses long, n_words long")
        def matched_clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            parser = ClauseParser(insults)
            for batch in batches:
                weights = [parser.clause_weights(text) for text in _decode_texts(batch)]
                columns = (
                    pa.array(map(sum, weights), pa.float64()),
                    pa.array(map(len, weights), pa.int64()),
                    pa.array((len(text.as_py().split()) for text in batch), pa.int64()),
                )
                yield pa.StructArray.from_arrays(
                    columns, ["weight", "n_clauses", "n_words"]
                )

        return matched_clauses(_normalise_text().cast("binary"))

    def _probability(self, matched: Column) -> Column:
        logit = sum(
            coef * feature
            for coef, feature in zip(self.curve, _build_features(matched))
        )
        return 1 / (1 + exp(-logit))


class Lexicon:
    """Single-pass Aho-Corasick matcher for words and stems in lower-case text."""

    def __init__(self, entries: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for entry_id, entry in enumerate(entries):
            pattern = entry.removesuffix(STEM_WILDCARD)
            payload = entry_id, len(pattern), entry.endswith(STEM_WILDCARD)
            self._automaton.add_word(
                pattern, [*self._automaton.get(pattern, []), payload]
            )
        self._automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start offset and the entry index of each match."""
        for end_index, payloads in self._automaton.iter(text):
            for entry_id, length, is_stem in payloads:
                start = end_index + 1 - length
                is_word_start = start == 0 or not text[start - 1].isalpha()
                if (
                    is_word_start
                    and is_stem == text[end_index + 1 : end_index + 2].isalpha()
                ):
                    yield start, entry_id


class ClauseParser:
    """Tags the tokens in each clause of a text and scores the clause with the abuse grammar."""

    def __init__(self, insults: Mapping[str, float]):
        self._strengths = list(insults.values())
        self._triggers = Lexicon([*insults, *FUNCTION_WORDS[HARM].split()])
        self._tags = {
            word: tag for tag, words in FUNCTION_WORDS.items() for word in words.split()
        }
        self._grammar = build_abuse_grammar()

    def clause_weights(self, text: str) -> list[float]:
        """Return the positive clause weights. Only clauses with an insult or harm verb qualify."""
        triggers = list(self._triggers.find(text))
        if not triggers:
            return []
        insults: dict[int, float] = {}
        for start, entry_id in triggers:
            if entry_id < len(self._strengths):
                insults[start] = max(insults.get(start, 0.0), self._strengths[entry_id])
        quote_offsets = [
            pos
            for m in QUOTATION_PATTERN.finditer(text)
            for pos in (m.start(), m.end() - 1)
        ]
        tags_by_offset = dict.fromkeys(quote_offsets, (QUOTE, 1.0))
        tags_by_offset |= {
            start: (INSULT, strength) for start, strength in insults.items()
        }

        def tag_tokens(start: int, end: int) -> Iterator[tuple[int, float]]:
            begins_in_quotation = bisect_left(quote_offsets, start) % 2
            if begins_in_quotation:
                yield QUOTE, 1.0
            for token in TOKEN_PATTERN.finditer(text, start, end):
                yield tags_by_offset.get(token.start()) or (
                    self._tags.get(token[0], OTHER),
                    1.0,
                )

        bounds = [0, *(m.end() for m in CLAUSE_END_PATTERN.finditer(text)), len(text)]
        clause_ids = sorted({bisect_right(bounds, start) for start, _ in triggers})
        weights = (
            self._grammar.weigh(tag_tokens(bounds[i - 1], bounds[i]))
            for i in clause_ids
        )
        return [weight for weight in weights if weight > 0]


def _normalise_text() -> Column:
    return F.replace(lower(text_or_empty()), lit("’"), lit("'"))


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (text.as_py().decode(errors="replace") for text in texts)


def _build_features(matched: Column) -> list[Column]:
    per_hundred_words = 100 * matched["weight"] / (matched["n_words"] + 100)
    return [lit(1.0), log1p(matched["weight"]), log1p(per_hundred_words)]


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return at most `max_examples` distinct lower-cased texts with their labels."""
    sample = (
        labels.where(col("doc_id").isNotNull() & col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    deduplicated = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return deduplicated.groupBy(_normalise_text().alias("text")).agg(
        F.max("toxic").alias("toxic")
    )


def _candidates(examples: DataFrame) -> list[str]:
    """Return candidate words and stems, ranked by toxic count minus clean count."""
    label_counts = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    words = array_distinct(regexp_extract_all("text", lit(r"\p{L}+"), 0))
    stems = (
        when(
            F.length("word") > length,
            concat(left("word", lit(length)), lit(STEM_WILDCARD)),
        )
        for length in STEM_LENGTHS
    )
    entries = array_compact(array("word", *stems))
    ranked = (
        examples.select("toxic", explode(words).alias("word"))
        .withColumn("clean", 1 - col("toxic"))
        .where(F.length("word") <= MAX_WORD_LENGTH)
        .groupBy("word")
        .agg(*label_counts)
        .select("toxic", "clean", explode(entries).alias("entry"))
        .groupBy("entry")
        .agg(*label_counts, count_if(col("toxic") > 0).alias("words"))
        .where(
            ~col("entry").endswith(STEM_WILDCARD) | (col("words") >= MIN_WORDS_PER_STEM)
        )
        .where(col("toxic") >= MIN_SUPPORT)
        .where(col("toxic") >= MIN_PRECISION * (col("toxic") + col("clean")))
        .orderBy(col("clean") - col("toxic"), -F.length("entry"), "entry")
    )
    return ranked.select("entry").toArrow()["entry"].to_pylist()


def _learn_insult_weights(examples: DataFrame) -> dict[str, float]:
    """Return the seed insults and a greedy set cover of the toxic examples, weighted by precision.

    An example's weight is halved each time it is covered. This avoids learning harmless words from
    a toxic text with many near-duplicates, since its insults already cover it.
    """
    entries = list(dict.fromkeys([*SEED_INSULTS, *_candidates(examples)]))

    def match_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(entries)
        for batch in batches:
            id_sets = (
                {i for _, i in lexicon.find(t)} for t in _decode_texts(batch["text"])
            )
            sorted_ids = pa.array(map(sorted, id_sets), pa.list_(pa.int32()))
            yield pa.record_batch({"toxic": batch["toxic"], "entries": sorted_ids})

    texts = examples.select("toxic", col("text").cast("binary"))
    matches = texts.mapInArrow(match_entries, "toxic int, entries array<int>").toArrow()
    id_lists = matches["entries"].combine_chunks()
    example_ids = id_lists.value_parent_indices().to_numpy()
    entry_ids = id_lists.flatten().to_numpy()

    def sum_by_entry(values: np.ndarray) -> np.ndarray:
        return np.bincount(entry_ids, values[example_ids], len(entries))

    example_weights = matches["toxic"].to_numpy().astype(float)
    n_toxic = sum_by_entry(example_weights)
    n_clean = sum_by_entry(1 - example_weights)
    is_selected = np.arange(len(entries)) < len(SEED_INSULTS)
    prior = SEED_STRENGTH * PRIOR_DOCUMENTS * is_selected
    precision = (n_toxic + prior) / (n_toxic + n_clean + PRIOR_DOCUMENTS)
    # Among entries matching exactly the same examples, only the first (most specific) is eligible.
    signatures = sum_by_entry(
        np.random.default_rng(0).integers(2**36, size=len(example_weights))
    )
    is_eligible = np.isin(
        np.arange(len(entries)), np.unique(signatures, return_index=True)[1]
    )
    is_eligible &= precision >= MIN_PRECISION
    np.multiply.at(example_weights, example_ids[is_selected[entry_ids]], 0.5)
    while True:
        support = np.where(is_eligible & ~is_selected, sum_by_entry(example_weights), 0)
        best = np.argmax(np.where(support >= MIN_SUPPORT, support - n_clean, 0))
        if support[best] < MIN_SUPPORT or support[best] <= n_clean[best]:
            break
        is_selected[best] = True
        example_weights[example_ids[entry_ids == best]] *= 0.5
    return {entries[i]: float(precision[i]) for i in np.flatnonzero(is_selected)}


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, float, float]:
    """Fit the coefficients with clipped Newton steps, L2-regularised towards the defaults."""
    coefs = np.array(DEFAULT_COEFFICIENTS)
    for _ in range(100):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (probs - labels) + L2_PENALTY * (
            coefs - DEFAULT_COEFFICIENTS
        )
        hessian = (features.T * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + L2_PENALTY * np.eye(len(coefs)), gradient)
        coefs -= step / max(1.0, np.abs(step).max())
    return tuple(coefs.tolist())
