"""Quality filters based on repetition counts and a text's distance from language profiles.

Each text has two histograms, one of character classes and one of a language's common words (with a
last bin for all other words). Menus, keyword lists, all-caps text and symbol noise move at least
one of them away from every language, as measured by the Jensen-Shannon distance. Words are matched
without normalization, so that ``THE`` and ``the###`` do not count as ``the``.

Everything is a Spark expression, so evaluating a corpus takes one scan and no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_prepend,
    array_remove,
    coalesce,
    col,
    desc,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    log2,
    map_from_entries,
    percentile,
    posexplode,
    regexp_count,
    regexp_replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from rosterline.llm.expressions import let, text_or_empty, words

# Character classes: lowercase, whitespace, uppercase, caseless letters and marks, digits, and
# sentence punctuation. One more class holds all other characters.
_CHAR_CLASSES = (
    r"\p{Ll}",
    r"\s",
    r"\p{Lu}",
    r"[\p{L}\p{M}]",
    r"\p{N}",
    "[.,;:?'\"()’“”«»¿、。，-]",
)

# Shares are quantized to this many steps so that their exact median can be computed from counts.
_SHARE_STEPS = 1000


@dataclass(frozen=True)
class LanguageProfile:
    """The character class and common word distributions of typical text in a language."""

    lang: str | None
    class_shares: Sequence[float]
    word_shares: dict[str, float]


@dataclass(frozen=True)
class QualityRules:
    """The thresholds that a document must meet."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.25
    # With fewer characters or words a histogram is unreliable, so its distance check is skipped.
    min_chars_for_distance: int = 200
    min_words_for_distance: int = 80


def fit_profiles(
    docs: DataFrame, common_words: int = 20, max_languages: int = 256
) -> list[LanguageProfile]:
    """Fit profiles for the ``max_languages`` most frequent ``lang`` values, counting null as one.

    Uses all non-empty texts. The corpus need not be clean: each class's share is the median across
    documents, and only purely alphabetic words qualify as common words.
    """
    texts = docs.select(col("lang").cast("string"), text_or_empty().alias("text"))
    texts = texts.filter("text != ''")
    lang_counts = (
        texts.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages)
    )
    languages = [row.lang for row in lang_counts.collect()]
    is_profiled = when(isnull("lang"), None in languages).otherwise(
        texts.lang.isin(languages)
    )
    texts = texts.filter(is_profiled)
    class_shares = _median_class_shares(texts)
    word_shares = _top_word_shares(texts, common_words)
    return [
        LanguageProfile(lang, class_shares[lang], word_shares[lang])
        for lang in languages
    ]


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each row's ``doc_id``, the metrics below, and the ``base_failed`` and ``kept`` flags.

    * ``n_words`` and ``word_chars``: the number of words and of code points in them.
    * ``n_symbols``: characters among ``#*$%&|<>``.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words in a trigram that occurs more than once in the text.
    * ``nearest_lang`` with its ``class_distance`` and ``word_distance``, from 0 to 1.

    Each text is compared with its nearest profile, so a missing or wrong language label has no
    effect. A distance is null, and passes, if the text is too short for it or there is no profile.
    Null and empty texts have zero for every count and fail the minimum word count.
    """
    text = text_or_empty()
    metrics = docs.select(
        "doc_id",
        inline(
            array(
                let(
                    words(text),
                    lambda tokens: _quality_metrics(text, tokens, profiles, rules),
                )
            )
        ),
    )
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    return metrics.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & coalesce(col("nearest.excess") <= 0, lit(True))).alias("kept"),
        col("nearest.lang").alias("nearest_lang"),
        "nearest.class_distance",
        "nearest.word_distance",
    )


def _median_class_shares(texts: DataFrame) -> dict[str | None, list[float]]:
    counts = texts.select(
        "lang",
        length("text").alias("chars"),
        posexplode(_char_class_counts(col("text"))),
    )
    step = F.round(col("col") / col("chars") * _SHARE_STEPS).alias("step")
    histogram = counts.groupBy("lang", "pos", step).count()
    medians = histogram.groupBy("lang", "pos").agg(
        percentile("step", 0.5, col("count"))
    )
    smoothed = defaultdict(list)
    for lang, _, median in sorted(medians.collect(), key=lambda row: row.pos):
        # Add-one smoothing: a class that most documents lack is rare, not impossible.
        smoothed[lang].append(median + 1)
    return {
        lang: [step / sum(steps) for step in steps] for lang, steps in smoothed.items()
    }


def _top_word_shares(
    texts: DataFrame, limit: int
) -> dict[str | None, dict[str, float]]:
    occurrences = texts.select("lang", explode(words(col("text"))).alias("word"))
    counts = occurrences.groupBy("lang", "word").count()
    # Aggregate the total under a null word, which always ranks first, to avoid a second count.
    candidates = when(col("word").rlike(r"\A[\p{L}\p{M}]+\z"), array(lit(None), "word"))
    with_total = counts.withColumn("word", explode_outer(candidates))
    with_total = with_total.groupBy("lang", "word").agg(F.sum("count").alias("uses"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("uses"), "word"))
    top_rows = (
        with_total.withColumn("rank", rank).filter(col("rank") <= limit + 1).collect()
    )
    totals = {row.lang: row.uses for row in top_rows if row.word is None}
    shares = defaultdict(dict)
    for row in sorted(top_rows, key=lambda row: row.rank):
        if row.word is not None:
            shares[row.lang][row.word] = row.uses / totals[row.lang]
    return shares


def _quality_metrics(
    text: Column,
    tokens: Column,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules,
) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    counts = {
        "n_words": size(tokens),
        "word_chars": length(array_join(tokens, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": _count_repeated_ngram_words(tokens),
    }
    return struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        _nearest_profile(text, tokens, profiles, rules).alias("nearest"),
    )


def _count_repeated_ngram_words(tokens: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent.

    Integers sort much faster than strings, so each trigram is first packed into a long (hash in the
    high bits, start position in the low bits). Only those that share a hash are sorted by text.
    """

    def encode_trigrams(hashes: Column) -> Column:
        def encode(first: Column, start: Column) -> Column:
            second, third = (shiftright(get(hashes, start + k), 16 * k) for k in (1, 2))
            return shiftleft(first.bitwiseXOR(second).bitwiseXOR(third), 32).bitwiseOR(
                start
            )

        return transform(F.slice(hashes, 1, size(hashes) - 2), encode)

    def decode_trigram(code: Column) -> Column:
        start = code.bitwiseAND(2**32 - 1).cast("int")
        text = array_join(F.slice(tokens, start + 1, 3), " ")
        return struct(text.alias("text"), start.alias("start"))

    codes = let(transform(tokens, lambda word: xxhash64(word)), encode_trigrams)
    candidates = _items_with_duplicate_key(codes, lambda code: shiftright(code, 32))
    repeats = _items_with_duplicate_key(
        transform(candidates, decode_trigram), lambda trigram: trigram.text
    )
    positions = transform(repeats.start, lambda start: sequence(start, start + 2))
    covered_count = size(array_distinct(flatten(positions)))
    return when(size(tokens) > 3, covered_count).otherwise(0)


def _items_with_duplicate_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` is duplicated. Sorting the items must order them by key."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        def index_if_duplicate(item: Column, index: Column) -> Column:
            return when(key(item) == key(get(sorted_items, index - 1)), index)

        dup_indices = array_except(
            transform(sorted_items, index_if_duplicate), array(lit(None))
        )
        pair_indices = flatten(
            transform(dup_indices, lambda index: array(index - 1, index))
        )
        return transform(
            array_distinct(pair_indices), lambda index: sorted_items[index]
        )

    return let(sort_array(items), find_adjacent_duplicates)


def _char_class_counts(text: Column) -> Column:
    """Count characters per class, stripping each class in turn so later patterns scan less text."""

    def count_classes(remaining: Column, classes: Sequence[str]) -> Column:
        if not classes:
            return array(length(remaining))
        return let(
            regexp_replace(remaining, f"{classes[0]}+", ""),
            lambda stripped: array_prepend(
                count_classes(stripped, classes[1:]),
                length(remaining) - length(stripped),
            ),
        )

    return count_classes(text, _CHAR_CLASSES)


def _word_counts(tokens: Column, vocabulary: Sequence[str]) -> Column:
    """Return a map from each vocabulary word found in ``tokens`` to its count."""

    def build_count_map(vocab_tokens: Column) -> Column:
        def make_entry(word: Column) -> Column:
            return struct(
                word, size(vocab_tokens) - size(array_remove(vocab_tokens, word))
            )

        return map_from_entries(transform(array_distinct(vocab_tokens), make_entry))

    return let(F.filter(tokens, lambda word: word.isin(vocabulary)), build_count_map)


def _nearest_profile(
    text: Column,
    tokens: Column,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules,
) -> Column:
    """Return the distances to the profile whose thresholds the text exceeds least, if at all."""
    if not profiles:
        fields = "excess: double, lang: string, class_distance: double, word_distance: double"
        return lit(None).cast(f"struct<{fields}>")
    vocabulary = sorted({word for profile in profiles for word in profile.word_shares})
    histograms = struct(
        length(text).alias("chars"),
        _char_class_counts(text).alias("classes"),
        _word_counts(tokens, vocabulary).alias("words"),
    )

    def compare(observed: Column, profile: Column) -> Column:
        common_counts = transform(
            profile.words, lambda word: coalesce(observed.words[word], lit(0))
        )
        bins = let(
            common_counts,
            lambda counts: array_append(counts, size(tokens) - _array_sum(counts, 0)),
        )
        class_jsd = _js_divergence(
            observed.classes, observed.chars, profile.class_shares
        )
        word_jsd = _js_divergence(bins, size(tokens), profile.word_shares)
        divergences = struct(
            when(
                observed.chars >= max(rules.min_chars_for_distance, 1), class_jsd
            ).alias("classes"),
            when(size(tokens) >= max(rules.min_words_for_distance, 1), word_jsd).alias(
                "words"
            ),
        )

        def apply_thresholds(jsd: Column) -> Column:
            class_limit = _divergence_threshold(
                rules.max_class_distance, profile.class_shares, observed.chars
            )
            word_limit = _divergence_threshold(
                rules.max_word_distance, profile.word_shares, size(tokens)
            )
            excess = greatest(
                jsd.classes - class_limit, jsd.words - word_limit, lit(0.0)
            )
            return struct(
                excess.alias("excess"),
                sqrt(jsd.words).alias("word_distance"),
                sqrt(jsd.classes).alias("class_distance"),
                profile.lang.alias("lang"),
            )

        return let(divergences, apply_thresholds)

    profile_array = array(*map(_profile_literal, profiles))
    return let(
        histograms,
        lambda observed: array_min(
            transform(profile_array, lambda p: compare(observed, p))
        ),
    )


def _profile_literal(profile: LanguageProfile) -> Column:
    shares = list(profile.word_shares.values())
    return struct(
        lit(profile.lang).cast("string").alias("lang"),
        lit(list(profile.class_shares)).alias("class_shares"),
        lit(list(profile.word_shares)).cast("array<string>").alias("words"),
        lit([*shares, max(1.0 - sum(shares), 0.0)]).alias("word_shares"),
    )


def _js_divergence(counts: Column, total: Column, shares: Column) -> Column:
    """Compute the Jensen-Shannon divergence in bits, which is the square of the distance."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(
        counts, shares, lambda n, q: kl_term(n / total, q) + kl_term(q, n / total)
    )
    return greatest(_array_sum(terms, 0.0) / 2, lit(0.0))


def _divergence_threshold(
    max_distance: float, bins: Column, sample_size: Column
) -> Column:
    """Return the maximum allowed divergence plus the expected bias from sampling noise."""
    return max_distance**2 + try_divide(size(bins) - 1, 8 * math.log(2) * sample_size)


def _array_sum(values: Column, zero: float) -> Column:
    return aggregate(values, lit(zero), lambda total, value: total + value)
