"""Quality filtering by distribution divergence, using only built-in Spark functions.

Natural-language text has a stable distribution of character classes and of common words. Each
document's two histograms are compared with per-language profiles using the Jensen-Shannon
distance, which ranges from 0 to 1. The nearest profile is used, so a wrong or missing language
label does not penalize a document.

Profiles are fitted with partial aggregation before the shuffle. Evaluation is a single pass with
no shuffle.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import cast_id_to_long, text_or_empty
from tidemark.llm.expressions import indices, let, total

# Profiles are embedded in the query plan, so fitting more languages than this raises an error.
MAX_LANGUAGES = 512

# In Java regular expressions, whitespace is U+0009 to U+000D and U+0020.
_WORD_PATTERN = r"\S+"
_LETTERS_ONLY_PATTERN = r"\A[\p{L}\p{M}]*\z"

# Lowercase and caseless letters, whitespace, uppercase letters, digits, and sentence punctuation.
# All other characters fall into an implicit final class.
_CHAR_CLASSES = (
    r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    r"\s\p{Z}",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:!?'"()\p{Pd}\p{Pi}\p{Pf}¿¡。，、！？""",
)
_RATIO_STEPS = 1000
_WORD_WEIGHT = 2**16
_FULL_WEIGHT_WORDS = 1024
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class LanguageProfile:
    """A language's character class ratios and the relative frequency of each common word."""

    language: str
    class_shares: Sequence[float]
    word_shares: dict[str, float]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in
    repeated 5-grams. Histograms of short texts are noisy, so each distance check has its own
    minimum word count, and its threshold is relaxed by ``noise / sqrt(words)``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.15
    min_words_for_classes: int = 20
    max_word_distance: float = 0.2
    min_words_for_common: int = 80
    noise: float = 1.2


def fit_language_profiles(
    documents: DataFrame, common_words: int = 20, min_language_words: int = 2000
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` with at least ``min_language_words`` across its documents.

    The fit is robust to outliers. Each character class ratio is the median across documents. For
    word frequencies, a document's weight is capped at 1,024 words, and is zero if it has fewer
    than ``2 * sqrt(words)`` distinct words. Common words must contain only letters. Documents
    without a language are grouped under the empty string.
    """
    texts = documents.select(
        F.expr("coalesce(string(lang), '') AS lang"), text_or_empty()
    )
    has_enough_words = F.col("counts")[""] >= max(1, min_language_words) * _WORD_WEIGHT
    class_medians = _char_class_medians(texts)
    word_counts = _count_common_words(texts, common_words).filter(has_enough_words)
    rows = (
        class_medians.join(word_counts, "lang").orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values with enough words")
    return [
        LanguageProfile(
            language,
            [median / max(1, sum(medians)) for median in medians],
            {word: n / counts[""] for word, n in sorted(counts.items()) if word},
        )
        for language, medians, counts in rows
    ]


def evaluate_quality(
    documents: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``doc_id`` and the fields of :func:`quality_metrics` for every row.

    Null and empty texts have no words and fail. Null and duplicate ids pass through, and other
    columns are ignored.
    """
    return documents.select(
        cast_id_to_long(), F.inline(F.array(quality_metrics(profiles, rules)))
    )


def filter_by_quality(
    documents: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns."""
    return documents.filter(quality_metrics(profiles, rules)["kept"])


def quality_metrics(
    profiles: Sequence[LanguageProfile], rules: QualityRules = QualityRules()
) -> Column:
    """Return a struct of quality metrics for the ``text`` column, including the ``kept`` flag.

    Words are split on ASCII whitespace. ``n_symbols`` counts ``#*$%&|<>``, and ``n_dup_lines``
    counts non-blank lines that duplicate an earlier one. ``base_failed`` is true if the text is
    too short or too repetitive. Without profiles, the distances are null and their checks pass.
    """

    def apply_rules(metrics: Column) -> Column:
        n_words = metrics["n_words"]

        def exceeds_threshold(
            metric_name: str, max_distance: float, min_words: int
        ) -> Column:
            threshold = max_distance + rules.noise / F.sqrt(
                F.greatest(n_words, F.lit(1))
            )
            return (n_words >= min_words) & F.coalesce(
                metrics[metric_name] > threshold, F.lit(False)
            )

        is_repetitive = (
            100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        base_failed = (n_words < rules.min_words) | is_repetitive
        class_failed = exceeds_threshold(
            "class_distance", rules.max_class_distance, rules.min_words_for_classes
        )
        word_failed = exceeds_threshold(
            "word_distance", rules.max_word_distance, rules.min_words_for_common
        )
        passed = ~(base_failed | class_failed | word_failed)
        return metrics.withField("base_failed", base_failed).withField("kept", passed)

    def compute_metrics(text: Column, words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            _char_class_distance(text, profiles).alias("class_distance"),
            _word_distance(words, profiles).alias("word_distance"),
        )

    def compute_text_metrics(text: Column) -> Column:
        return let(_words(text), lambda words: compute_metrics(text, words))

    return let(let(text_or_empty(), compute_text_metrics), apply_rules)


def jensen_shannon(left: Column, right: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two arrays of probabilities."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return F.sqrt(F.greatest(total(terms, "double") / 2, F.lit(0.0)))


def _char_class_medians(texts: DataFrame) -> DataFrame:
    """Compute median class ratios per language, quantized to bound the exact median's memory."""
    quantized = F.transform(
        _char_class_ratios(F.col("text")), lambda ratio: F.round(ratio * _RATIO_STEPS)
    )
    medians = [F.median(F.col("steps")[i]) for i in range(len(_CHAR_CLASSES) + 1)]
    return (
        texts.filter("text != ''")
        .select("lang", quantized.alias("steps"))
        .groupBy("lang")
        .agg(F.array(*medians).alias("medians"))
    )


def _count_common_words(texts: DataFrame, top_k: int) -> DataFrame:
    """Return weighted ``counts`` of each language's top words, with the total under key ``''``."""
    weight = f"""IF(
        size(array_distinct(words)) < 2 * sqrt(size(words)),
        0,
        ceil({_WORD_WEIGHT * _FULL_WEIGHT_WORDS} / greatest(size(words), {_FULL_WEIGHT_WORDS}))
    ) AS weight"""
    weighted_count = "sum(weight * IF(word = '', size, 1))"
    rank_window = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    return (
        texts.select("lang", _words(F.col("text")).alias("words"))
        .selectExpr(
            "lang", weight, "size(words) AS size", "concat(array(''), words) AS words"
        )
        .selectExpr("lang", "weight", "size", "explode_outer(words) AS word")
        .groupBy("lang", "word")
        .agg(
            F.expr(
                f"IF(word RLIKE r'{_LETTERS_ONLY_PATTERN}', {weighted_count}, 0) AS n"
            )
        )
        .filter("n > 0")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_k + 1)
        .groupBy("lang")
        .agg(F.expr("map_from_entries(collect_list(struct(word, n))) AS counts"))
    )


def _char_class_distance(text: Column, profiles: Sequence[LanguageProfile]) -> Column:
    profile_ratios = _nested_literal(
        [list(profile.class_shares) for profile in profiles], "array<array<double>>"
    )
    return let(
        _char_class_ratios(text),
        lambda observed: F.array_min(
            F.transform(
                profile_ratios, lambda expected: jensen_shannon(observed, expected)
            )
        ),
    )


def _word_distance(words: Column, profiles: Sequence[LanguageProfile]) -> Column:
    """Return the distance to the nearest profile, with a bin per common word and an "other" bin."""
    vocabulary = sorted({word for profile in profiles for word in profile.word_shares})
    word_to_index = {word: i for i, word in enumerate(vocabulary)}
    histograms = _nested_literal(
        [
            {
                "slots": [word_to_index[word] for word in freqs],
                "shares": list(freqs.values()),
            }
            for freqs in (profile.word_shares for profile in profiles)
        ],
        "array<struct<slots: array<int>, shares: array<double>>>",
    )

    def append_other_bin(freqs: Column) -> Column:
        return F.concat(
            freqs, F.array(F.greatest(1 - total(freqs, "double"), F.lit(0.0)))
        )

    def distance(observed: Column, expected: Column) -> Column:
        selected = F.transform(expected["slots"], lambda i: observed[i])
        return jensen_shannon(
            let(selected, append_other_bin), append_other_bin(expected["shares"])
        )

    return let(
        F.transform(
            _count_vocabulary_words(words, vocabulary),
            lambda n: n / F.greatest(F.size(words), F.lit(1)),
        ),
        lambda observed: F.array_min(
            F.transform(histograms, lambda expected: distance(observed, expected))
        ),
    )


def _count_vocabulary_words(words: Column, vocabulary: list[str]) -> Column:
    """Count the occurrences of each word of a sorted vocabulary.

    Appending the vocabulary before sorting guarantees exactly one run per word.
    """

    def run_ends(sorted_words: Column) -> Column:
        positions = indices(F.size(sorted_words))
        return F.filter(
            positions, lambda i: ~sorted_words[i].eqNullSafe(F.get(sorted_words, i + 1))
        )

    def run_lengths(ends: Column) -> Column:
        return F.transform(
            ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1) + 1, F.lit(0))
        )

    matched_words = F.filter(words, lambda word: word.isin(vocabulary))
    sorted_words = F.sort_array(
        F.concat(matched_words, _nested_literal(vocabulary, "array<string>"))
    )
    return let(let(sorted_words, run_ends), run_lengths)


def _char_class_ratios(text: Column) -> Column:
    """Compute the fraction of characters in each class by stripping one class at a time.

    Spaces and lowercase ASCII letters are stripped first: they match in long runs and leave little
    text for the remaining patterns to scan.
    """

    def remaining_lengths(remaining: Column, classes: Sequence[str]) -> Column:
        if not classes:
            return F.array(F.length(remaining))
        stripped = F.regexp_replace(remaining, f"[{classes[0]}]+", "")
        tail_lengths = let(stripped, lambda s: remaining_lengths(s, classes[1:]))
        return F.array_prepend(tail_lengths, F.length(remaining))

    def to_ratios(sizes: Column) -> Column:
        n_chars, n_spaces, *lengths = (sizes[i] for i in range(len(_CHAR_CLASSES) + 3))
        counts = [before - after for before, after in zip(lengths, [*lengths[1:], 0])]
        counts[0] += n_chars - n_spaces - lengths[0]
        counts[1] += n_spaces
        return F.array(*(count / F.greatest(n_chars, F.lit(1)) for count in counts))

    n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    remaining = F.regexp_replace(text, f"[ {string.ascii_lowercase}]+", "")
    lengths = let(remaining, lambda s: remaining_lengths(s, _CHAR_CLASSES))
    return let(F.concat(F.array(F.length(text), n_spaces), lengths), to_ratios)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    If any n-grams share a hash, duplicates are found with two sorts. The first sorts packed keys
    (hash in the high bits, start index in the low bits) to find candidates. The second sorts those
    few candidates by their text to rule out hash collisions.
    """

    def hash_ngrams(bigram_hashes: Column) -> Column:
        combined = F.zip_with(
            bigram_hashes,
            _skip(bigram_hashes, _REPEAT_WINDOW - 2),
            lambda a, b: a.bitwiseXOR(b),
        )
        return F.slice(
            combined, 1, F.greatest(F.size(words) - _REPEAT_WINDOW + 1, F.lit(0))
        )

    def find_candidate_starts(sorted_keys: Column) -> Column:
        def pair_if_same_hash(key: Column, next_key: Column) -> Column:
            return F.when(
                F.shiftright(key.bitwiseXOR(next_key), 32) == 0, F.array(key, next_key)
            )

        candidate_keys = F.flatten(
            F.array_compact(
                F.zip_with(sorted_keys, _skip(sorted_keys, 1), pair_if_same_hash)
            )
        )
        return F.transform(
            F.array_distinct(candidate_keys), lambda key: key.bitwiseAND(2**31 - 1)
        )

    def ngram_at(start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_REPEAT_WINDOW))
        )
        return F.struct(ngram.alias("words"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW))

        return total(F.transform(starts, count_newly_covered))

    def count_from_hashes(hashes: Column) -> Column:
        keys = F.sort_array(
            F.transform(hashes, lambda ngram_hash, i: F.shiftleft(ngram_hash, 32) + i)
        )
        candidates = F.sort_array(
            F.transform(let(keys, find_candidate_starts), ngram_at)
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(let(candidates, find_duplicate_starts), count_covered_words)
        )

    bigram_hashes = F.zip_with(
        words, _skip(words, 1), lambda word, next_word: F.xxhash64(word, next_word)
    )
    return let(let(bigram_hashes, hash_ngrams), count_from_hashes)


def _skip(values: Column, count: int) -> Column:
    return F.slice(values, count + 1, F.size(values))


def _nested_literal(value: list, schema: str) -> Column:
    """Build a nested value that the optimizer constant-folds into a single literal."""
    return F.from_json(F.lit(json.dumps(value)), schema)
