"""Quality rules combined by weak supervision, using native Spark expressions.

Each rule votes that a document is good or bad, or abstains. Expectation maximisation estimates each
rule's accuracy from the agreement between rules, without any labels (Ratner et al., 2016). The
votes, weighted by those accuracies, give the probability that a document is good, so a single
negative vote does not reject a document that the other rules support.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.columns import (
    WORD_PATTERN,
    pack_input_row,
    evaluate_once,
    null_to_empty,
    unpack_input_row,
    words,
)
from snapmart.operators.sizing import materialize
from snapmart.operators.sparse import sparse_lookup

GOOD, BAD = 1, -1

# A rule maps the ``signals`` struct to GOOD, BAD, or null if it abstains.
Rule = Callable[[Column], Column]

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Must be a power of two, because n-gram hashes are built by repeatedly doubling their length.
REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with in is a it "
    "der die das und ist nicht mit zu von "
    "le la les de et un une que des "
    "el los las y en es del se"
).split()

RULES: Mapping[str, Rule] = {
    "symbols": lambda s: F.when(s.n_symbols > 0.1 * s.n_words, BAD),
    "few_letters": lambda s: F.when(s.n_letters < 0.8 * s.word_chars, BAD),
    "non_words": lambda s: F.when(s.n_letter_words < 0.8 * s.n_words, BAD),
    "shouting": lambda s: F.when(s.n_capitals > 0.5 * s.n_letters, BAD),
    "word_length": lambda s: F.when(
        ~s.word_chars.between(3 * s.n_words, 10 * s.n_words), BAD
    ),
    "repeated_lines": lambda s: F.when(s.n_dup_lines > 0.3 * s.n_lines, BAD),
    "repeated_passages": lambda s: F.when(s.n_repeat_words > 0.2 * s.n_words, BAD),
    "stutter": lambda s: F.when(s.n_stutters > 0.2 * s.n_words, BAD),
    # In prose, vocabulary grows at least as fast as the square root of text length (Heaps' law).
    "vocabulary": lambda s: F.when(s.n_distinct_words < 2.5 * F.sqrt(s.n_words), BAD),
    "stop_words": lambda s: F.when(s.n_stop_words > 0.1 * s.n_words, GOOD).when(
        (s.n_words >= 50) & (s.n_stop_words < 0.05 * s.n_words), BAD
    ),
    "plain_prose": lambda s: F.when(
        (s.n_letters > 0.9 * s.word_chars)
        & s.n_capitals.between(1, 0.2 * s.n_letters)
        & (s.n_stutters < 0.1 * s.n_words),
        GOOD,
    ),
}

# The driver collects one count per vote pattern, so this limits the result to 3 ** 12 rows.
_MAX_RULES = 12
_INITIAL_ACCURACY = 0.8
_ACCURACY_RANGE = (0.55, 0.99)
_MAX_STEPS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The estimated class prior for good documents and each rule's accuracy when it votes."""

    rules: Mapping[str, Rule]
    good_share: float
    accuracies: Mapping[str, float]

    def verdict(self, signals_col: Column) -> Column:
        """Return a struct of ``base_failed``, ``kept``, ``posterior`` and ``objections``."""

        def score_votes(s: Column, votes: Column) -> Column:
            weighted_votes = (
                votes[i] * _logit(a) for i, a in enumerate(self.accuracies.values())
            )
            log_odds = sum(weighted_votes, F.lit(_logit(self.good_share)))
            is_repetitive = 100 * s.n_repeat_words > MAX_REPEATED_PERCENT * s.n_words
            base_failed = (s.n_words < MIN_WORDS) | is_repetitive
            return F.struct(
                base_failed.alias("base_failed"),
                (~base_failed & (log_odds >= 0)).alias("kept"),
                (1 / (1 + F.exp(-log_odds))).alias("posterior"),
                F.filter(F.lit(list(self.rules)), lambda _, i: votes[i] == BAD).alias(
                    "objections"
                ),
            )

        return evaluate_once(
            signals_col,
            lambda s: evaluate_once(
                _apply_rules(s, self.rules), lambda v: score_votes(s, v)
            ),
        )


def score_documents(docs: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, the text ``signals`` and the model's ``verdict`` for each input row.

    The text is read once, and only vote pattern counts are shuffled. A document is kept if it
    passes the base length and repetition checks and its probability of being good is at least 0.5.
    Null or empty text has no words and fails the base checks. Duplicate rows are counted and scored
    separately, null ids are preserved, other columns are ignored, and empty input produces no rows.
    """
    return _score_rows(docs, F.col("doc_id"), rules=rules)


def keep_good_documents(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES
) -> DataFrame:
    """Return the rows that ``score_documents`` keeps, unchanged and without repartitioning."""
    # Include a hash of the text in the join key to distinguish rows with the same id.
    join_keys = {
        "doc_id": F.col("doc_id"),
        "text_key": F.xxhash64("text").alias("text_key"),
    }
    rejected = (
        _score_rows(docs, *join_keys.values(), rules=rules)
        .where("NOT kept")
        .select(*join_keys)
    )
    rows = pack_input_row(docs, *join_keys.values())
    rejected = materialize(rejected.distinct())
    return unpack_input_row(
        sparse_lookup(rows, rejected, list(join_keys), "left_anti", nulls_match=True)
    )


def fit_label_model(
    df: DataFrame, signals_col: Column, rules: Mapping[str, Rule]
) -> LabelModel:
    """Fit the label model with EM, using vote pattern counts aggregated in Spark over all rows."""
    if not 1 <= len(rules) <= _MAX_RULES:
        raise ValueError(f"The label model takes 1 to {_MAX_RULES} rules.")
    votes = evaluate_once(signals_col, lambda s: _apply_rules(s, rules))
    pattern_counts = sorted(
        df.select(votes.alias("votes")).groupBy("votes").count().collect()
    )

    estimate = [0.5, *[_INITIAL_ACCURACY] * len(rules)]
    for _ in range(_MAX_STEPS):
        previous = estimate
        estimate = _run_em_step(pattern_counts, estimate[0], estimate[1:])
        if math.dist(previous, estimate) < _TOLERANCE:
            break
    return LabelModel(rules, estimate[0], dict(zip(rules, estimate[1:])))


def signals(text: Column | str) -> Column:
    """Return a struct of the counts used by the rules, computed over the full text."""
    text = null_to_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(tokens: Column, concatenated: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(concatenated),
            "n_symbols": F.regexp_count(concatenated, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": F.size(lines),
            "n_letters": F.length(
                F.regexp_replace(concatenated, r"[^\p{L}\p{M}]+", "")
            ),
            "n_capitals": F.regexp_count(concatenated, F.lit(r"\p{Lu}")),
            "n_letter_words": F.regexp_count(text, F.lit(r"\p{L}\S*")),
            "n_distinct_words": F.size(F.array_distinct(tokens)),
            "n_stop_words": F.size(
                F.filter(tokens, lambda word: word.isin(STOP_WORDS))
            ),
            "n_stutters": F.size(
                F.filter(tokens, lambda word, i: word == F.get(tokens, i + 1))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return evaluate_once(
        words(text),
        lambda tokens: evaluate_once(
            F.array_join(tokens, ""),
            lambda concatenated: evaluate_once(
                lines,
                lambda nonblank_lines: compute_counts(
                    tokens, concatenated, nonblank_lines
                ),
            ),
        ),
    )


def _score_rows(docs: DataFrame, *keys: Column, rules: Mapping[str, Rule]) -> DataFrame:
    signals_df = materialize(docs.select(*keys, signals("text").alias("signals"))).frame
    model = fit_label_model(signals_df, F.col("signals"), rules)
    scored = signals_df.withColumn("verdict", model.verdict(F.col("signals")))
    return scored.select("*", "signals.*", "verdict.*").drop("signals", "verdict")


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by duplicate n-grams of length ``REPEAT_WINDOW``."""
    ngrams = tokens
    for power in range(REPEAT_WINDOW.bit_length() - 1):
        ngrams = _double_ngram_hashes(ngrams, 2**power)

    def count_covered(hashes: Column) -> Column:
        indexed = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        duplicate_starts = evaluate_once(
            F.sort_array(indexed), _duplicate_window_starts
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates, evaluate_once(duplicate_starts, _count_covered_words)
        ).otherwise(0)

    return F.when(
        F.size(tokens) > REPEAT_WINDOW, evaluate_once(ngrams, count_covered)
    ).otherwise(0)


def _double_ngram_hashes(ngrams: Column, length: int) -> Column:
    """Combine n-grams of ``length`` words into hashes of n-grams twice as long."""

    def hash_pairs(ngrams: Column) -> Column:
        count = F.size(ngrams) - length
        halves = F.slice(ngrams, 1, count), F.slice(ngrams, 1 + length, count)
        return F.zip_with(*halves, lambda first, second: F.xxhash64(first, second))

    return evaluate_once(ngrams, hash_pairs)


def _duplicate_window_starts(by_hash: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        return window["hash"].isin(
            F.get(by_hash, i - 1)["hash"], F.get(by_hash, i + 1)["hash"]
        )

    return F.sort_array(F.filter(by_hash, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once."""
    lengths = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)


def _apply_rules(signals_col: Column, rules: Mapping[str, Rule]) -> Column:
    return F.array(
        *(F.coalesce(rule(signals_col), F.lit(0)) for rule in rules.values())
    )


def _run_em_step(
    pattern_counts: Sequence[tuple[list[int], int]],
    prior: float,
    accuracies: Sequence[float],
) -> list[float]:
    """Run one expectation maximisation step, smoothing each estimate with a pseudo-count of 1."""
    weights = [_logit(accuracy) for accuracy in accuracies]
    n_good, n_docs = 0.5, 1
    n_correct = [_INITIAL_ACCURACY] * len(weights)
    n_votes = [1] * len(weights)
    for votes, count in pattern_counts:
        log_odds = _logit(prior) + sum(
            vote * weight for vote, weight in zip(votes, weights)
        )
        posterior = 1 / (1 + math.exp(-log_odds))
        n_good += count * posterior
        n_docs += count
        for rule_index, vote in enumerate(votes):
            if vote:
                n_correct[rule_index] += count * (
                    posterior if vote == GOOD else 1 - posterior
                )
                n_votes[rule_index] += count
    lower, upper = _ACCURACY_RANGE
    return [
        n_good / n_docs,
        *(
            min(max(correct / n, lower), upper)
            for correct, n in zip(n_correct, n_votes)
        ),
    ]


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
