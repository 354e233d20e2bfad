"""Toxicity scoring based on matched clauses rather than isolated words.

A lexicon assigns each word a class, and the grammar in ``transducers`` assigns a weight to each clause containing an
insult or a violent verb. Labelled data extends the lexicon with insulting words and stems in any language, and
calibrates the mapping from a text's total clause weight and length to a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from itertools import batched, compress

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    desc,
    explode,
    first,
    left,
    lit,
    when,
    xxhash64,
)

from orderloom.llm import transducers as grammar
from orderloom.llm.documents import text_bytes, text_key, with_struct_fields
from orderloom.llm.runtime import Steps, map_rows, row_udf, prepare_session

MAX_EXAMPLES = 30_000
MAX_CANDIDATES = 4000

# Common English words for each class. Training only extends the insult class.
ENGLISH_SEED_WORDS = {
    grammar.INSULT: "asshole bastard clown disgusting dumb fool idiot idiots imbecile jerk loser losers moron morons "
    "pathetic scum stupid trash worthless",
    grammar.VIOLENCE: "beat burn destroy hurt kill murder punch shoot stab strangle",
    grammar.INTENT: "going gonna i'll shall should we'll will",
    grammar.TARGET: "you you're your yourself yourselves",
    grammar.NEGATION: "ain't aren't don't isn't never nobody not wasn't won't wouldn't",
    grammar.REPORTING: "according alleged called claimed quoted reported said says shouted told wrote",
    grammar.QUOTE: '" « » “ ” „',
}

_WORD_PATTERN = r"[^\W\d_]+(?:['’][^\W\d_]+)*"
_WORD_RE = re.compile(_WORD_PATTERN)
_TOKEN_RE = re.compile(f'{_WORD_PATTERN}|["«»“”„]')
_CLAUSE_RE = re.compile(r"[^.!?;\n]+|\n")
_STEM_LENGTHS = range(3, 9)
_STEM_WILDCARD = "*"
_MAX_ENTRY_LENGTH = 40
# Log-likelihood gain, in nats, required to add a new term and to drop a seed term, respectively.
_ENTRY_PRICE, _SEED_CREDIT = 8.0, 3.0
_LABEL_NOISE = 0.007
_SCORE_SCHEMA = "struct<score: double, clauses: array<struct<start: long, end: long, kind: string, weight: double>>>"


def _english_lexicon() -> dict[str, tuple[str, float]]:
    return {
        word: (word_class, 1.0)
        for word_class, words in ENGLISH_SEED_WORDS.items()
        for word in words.split()
    }


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier based on a lexicon and a clause grammar.

    ``lexicon`` maps words and stems (ending in "*") to their class and weight. ``calibration`` holds the logistic
    regression coefficients for the features derived from total clause weight and word count.
    """

    lexicon: Mapping[str, tuple[str, float]] = field(default_factory=_english_lexicon)
    calibration: tuple[float, ...] = (2.0, 4.0, 0.0, -0.9)
    clause_grammar: grammar.Transducer = field(default_factory=grammar.clause_grammar)

    def score(self, text: bytes) -> tuple[float, list[tuple]]:
        clauses = self.clauses(text)
        return (
            float(
                _sigmoid(
                    _features(*_weight_and_word_count(text, clauses)) @ self.calibration
                )
            ),
            clauses,
        )

    def clauses(self, text: bytes) -> list[tuple[int, int, str, float]]:
        """Return the clauses matched by the grammar as (start, end, kind, weight)."""
        decoded = text.decode(errors="replace")
        if not self._may_match(decoded):
            return []
        matches, in_quotes = [], False
        for clause in _CLAUSE_RE.finditer(decoded):
            if self._may_match(clause[0]):
                tagged_tokens = [
                    self._classify(token)
                    for token in _TOKEN_RE.findall(clause[0].lower().replace("’", "'"))
                ]
                weights = self.clause_grammar.marked_weights(
                    [(grammar.QUOTE, 1.0)] * in_quotes + tagged_tokens
                )
                in_quotes ^= (
                    sum(word_class == grammar.QUOTE for word_class, _ in tagged_tokens)
                    % 2
                    == 1
                )
                if total := sum(weights.values()):
                    matches.append(
                        (
                            *clause.span(),
                            max(weights, key=weights.get).rstrip("!"),
                            total,
                        )
                    )
            in_quotes &= clause[0] != "\n"
        return matches

    def _classify(self, token: str) -> tuple[str, float]:
        return next(
            filter(None, map(self.lexicon.get, _entries(token))), (grammar.OTHER, 1.0)
        )

    def _may_match(self, text: str) -> bool:
        """Check for trigger terms, as a cheap prefilter that skips the grammar for most clauses."""
        return len(self._triggers) > 0 and any(
            self._triggers.iter(text.lower().replace("’", "'"))
        )

    @cached_property
    def _triggers(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term, (word_class, weight) in self.lexicon.items():
            if weight and word_class in (
                grammar.INSULT,
                grammar.VIOLENCE,
                grammar.QUOTE,
            ):
                automaton.add_word(term.rstrip(_STEM_WILDCARD), None)
        automaton.make_automaton()
        return automaton


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel | None = None,
    max_examples: int = MAX_EXAMPLES,
    max_candidates: int = MAX_CANDIDATES,
) -> ToxicityModel:
    """Extend and calibrate ``base_model`` (the English model by default) using ``labels`` (doc_id, toxic).

    Up to ``max_examples`` labelled documents are sampled by hash and deduplicated by text. Their ``max_candidates``
    most predictive words and stems are considered for the lexicon. Null ids and labels are ignored, and conflicting
    labels resolve to toxic. Returns ``base_model`` unchanged unless the sample contains both classes.
    """
    base_model = base_model or ToxicityModel()
    deduped_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic") > 0).alias("toxic"))
    )
    with Steps(docs.sparkSession) as steps:
        sampled_labels = broadcast(
            deduped_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
        )
        examples = steps.store(
            docs.select("doc_id", "text")
            .join(sampled_labels, "doc_id")
            .groupBy(text_key().alias("key"))
            .agg(first(text_bytes()).alias("text"), F.max("toxic").alias("toxic"))
        )
        class_counts = dict(examples.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return base_model

        def collect_features(
            func: Callable, return_type: str
        ) -> tuple[list, np.ndarray]:
            """Apply ``func`` to each example's text and collect the results and labels to the driver.

            Duplicate ids can produce more examples than labels, so the limit is applied again.
            """
            features_df = examples.select(
                "key", row_udf(func, return_type)("text").alias("value"), "toxic"
            )
            table = features_df.orderBy("key").limit(max_examples).toArrow()
            return table["value"].to_pylist(), table["toxic"].to_numpy()

        seed_terms = [
            term
            for term, (word_class, _) in base_model.lexicon.items()
            if word_class == grammar.INSULT
        ]
        candidates = _find_candidate_terms(
            examples, class_counts[True] / sum(class_counts.values()), max_candidates
        )
        terms = seed_terms + [
            term for term in candidates if term not in base_model.lexicon
        ]
        term_to_id = {term: term_id for term_id, term in enumerate(terms)}
        term_counts, is_toxic = collect_features(
            partial(_count_candidate_terms, term_to_id),
            "struct<n_words: long, entries: binary, counts: binary>",
        )
        is_selected = _select_insult_terms(
            term_to_id, len(seed_terms), term_counts, is_toxic, base_model.calibration
        )
        insults = {
            term: base_model.lexicon.get(term, (grammar.INSULT, 1.0))
            for term in compress(terms, is_selected)
        }
        non_insults = {
            term: class_and_weight
            for term, class_and_weight in base_model.lexicon.items()
            if term not in seed_terms
        }
        model = replace(base_model, lexicon=non_insults | insults)
        raw_features, is_toxic = collect_features(
            lambda text: _weight_and_word_count(text, model.clauses(text)),
            "array<double>",
        )
        return replace(
            model,
            calibration=_calibrate(
                _features(*np.array(raw_features).T), is_toxic, base_model.calibration
            ),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, between 0 and 1, and the matched ``clauses`` with character offsets. Only ``text`` is read.

    Null or empty text has no clauses and scores low, like any short text with no matches. Each row is scored
    independently on its full text, so identical texts get identical scores.
    """
    broadcast_model = prepare_session(docs.sparkSession).sparkContext.broadcast(model)
    return with_struct_fields(
        docs,
        row_udf(lambda text: broadcast_model.value.score(text), _SCORE_SCHEMA)(
            text_bytes()
        ),
    )


def _entries(word: str) -> list[str]:
    """Return the lexicon entries a word can match, most specific first."""
    return [
        word,
        *(
            word[:length] + _STEM_WILDCARD
            for length in reversed(_STEM_LENGTHS)
            if length <= len(word)
        ),
    ]


def _tokenize(text: bytes) -> list[str]:
    return _WORD_RE.findall(text.decode(errors="replace").lower().replace("’", "'"))


def _weight_and_word_count(text: bytes, clauses: list[tuple]) -> tuple[float, int]:
    return sum(clause[-1] for clause in clauses), len(text.split())


def _features(weight: np.ndarray | float, n_words: np.ndarray | int) -> np.ndarray:
    """Build the regression features from total clause weight and word count.

    Two transforms of the weight let the model fit the effect of the first clause separately from additional ones.
    """
    return np.array(
        [
            np.ones_like(weight),
            np.log(0.2 + weight),
            np.log(2 + weight**2),
            np.log(30 + n_words),
        ]
    ).T


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _find_candidate_terms(
    examples: DataFrame, base_rate: float, limit: int
) -> list[str]:
    """Return up to ``limit`` words and stems whose documents are toxic far more often than the base rate."""
    counts = map_rows(
        examples.select("text", "toxic"),
        _count_words,
        "word string, n_toxic long, n long",
    )
    sum_exprs = (F.sum("n_toxic").alias("n_toxic"), F.sum("n").alias("n"))
    stems = (
        when(F.length("word") >= n, concat(left("word", lit(n)), lit(_STEM_WILDCARD)))
        for n in _STEM_LENGTHS
    )
    terms = (
        counts.groupBy("word")
        .agg(*sum_exprs)
        .withColumn("entry", explode(array("word", *stems)))
        .dropna()
    )
    term_stats = (
        terms.groupBy("entry")
        .agg(*sum_exprs)
        .withColumn("share", col("n_toxic") / (col("n") + 2))
    )
    candidates = term_stats.filter(
        (col("n_toxic") >= 3) & (col("share") > base_rate + (1 - base_rate) / 3)
    )
    return [row.entry for row in candidates.orderBy(desc("share"), "entry").take(limit)]


def _count_words(examples: Iterator[tuple]) -> Iterator[tuple]:
    for batch in batched(examples, 1000):
        toxic_doc_freq, doc_freq = Counter(), Counter()
        for text, is_toxic in batch:
            words = set(_tokenize(text))
            doc_freq.update(words)
            toxic_doc_freq.update(words if is_toxic else ())
        yield from (
            (word, toxic_doc_freq[word], n)
            for word, n in doc_freq.items()
            if len(word) <= _MAX_ENTRY_LENGTH
        )


def _count_candidate_terms(
    numbers: Mapping[str, int], text: bytes
) -> tuple[int, bytes, bytes]:
    """Return a text's word count, plus the ids and frequencies of its candidate terms as packed int32 arrays."""
    counts: Counter[int] = Counter()
    for word, n in Counter(_tokenize(text)).items():
        for term in filter(numbers.__contains__, _entries(word)):
            counts[numbers[term]] += n
    return (
        len(text.split()),
        np.int32(list(counts)).tobytes(),
        np.int32(list(counts.values())).tobytes(),
    )


def _select_insult_terms(
    numbers: Mapping[str, int],
    n_seeds: int,
    term_counts: list[dict],
    is_toxic: np.ndarray,
    calibration: tuple[float, ...],
) -> np.ndarray:
    """Select terms by greedy stepwise selection and return a boolean mask over the term ids in ``numbers``.

    Each step adds or drops the term that most improves the penalized log-likelihood. The per-term penalty excludes
    words that merely co-occur with insults. It decreases with the term's standalone gain and, to break ties, with its
    length. The first ``n_seeds`` terms start out selected and are dropped only if the labels give evidence against them.
    """
    term_ids, counts = (
        np.frombuffer(b"".join(row[name] for row in term_counts), np.int32)
        for name in ("entries", "counts")
    )
    example_ids = np.repeat(
        np.arange(len(term_counts)),
        [len(row["entries"]) // term_ids.itemsize for row in term_counts],
    )
    n_words = np.array([row["n_words"] for row in term_counts])[example_ids]
    sign = np.where(is_toxic, 1, -1)[example_ids]
    overlap_pairs = [
        (numbers[term], numbers.get(stem))
        for term in numbers
        for stem in _entries(term.rstrip(_STEM_WILDCARD))
    ]
    child_ids, parent_ids = (
        np.array([pair for pair in overlap_pairs if None not in pair], int)
        .reshape(-1, 2)
        .T
    )

    def log_likelihood(weight: np.ndarray) -> np.ndarray:
        return np.log(
            _LABEL_NOISE + _sigmoid(sign * (_features(weight, n_words) @ calibration))
        )

    is_selected = np.arange(len(numbers)) < n_seeds
    penalty_reduction = (
        _log_likelihood_gain(
            term_ids, is_toxic[example_ids], is_toxic.mean(), len(numbers)
        )
        / 4
    )
    penalty = np.maximum(1, _ENTRY_PRICE - penalty_reduction) - np.array(
        [len(term) / 100 for term in numbers]
    )
    penalty[is_selected] = -_SEED_CREDIT
    while True:
        weight = np.bincount(example_ids, counts * is_selected[term_ids])[example_ids]
        delta = log_likelihood(
            weight + np.where(is_selected[term_ids], -counts, counts)
        ) - log_likelihood(weight)
        gains = np.bincount(term_ids, delta, len(numbers)) + np.where(
            is_selected, penalty, -penalty
        )
        # Skip terms that overlap a selected term to avoid double-counting a word.
        gains[child_ids[is_selected[parent_ids] & ~is_selected[child_ids]]] = gains[
            parent_ids[is_selected[child_ids] & ~is_selected[parent_ids]]
        ] = 0
        if not (gains > 1e-6).any():
            return is_selected
        is_selected[gains.argmax()] ^= True


def _log_likelihood_gain(
    term_ids: np.ndarray, is_toxic: np.ndarray, base_rate: float, n_terms: int
) -> np.ndarray:
    """Return each term's standalone log-likelihood gain over the base rate, in nats, on the texts containing it."""
    n = np.bincount(term_ids, minlength=n_terms)
    n_toxic = np.bincount(term_ids, is_toxic, n_terms)
    smoothed_rate = (n_toxic + base_rate) / (n + 2)
    return n_toxic * np.log(smoothed_rate / base_rate) + (n - n_toxic) * np.log(
        (1 - smoothed_rate) / (1 - base_rate)
    )


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, prior: tuple[float, ...]
) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularized towards ``prior`` so it stays finite on small or separable data."""
    coefficients = np.array(prior)
    for _ in range(100):
        predicted = _sigmoid(features @ coefficients)
        gradient = features.T @ (predicted - is_toxic) + coefficients - prior
        hessian = features.T * (predicted * (1 - predicted)) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(features @ step).max())
    return tuple(coefficients.tolist())
