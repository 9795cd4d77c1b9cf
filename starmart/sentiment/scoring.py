"""Lexicon-based sentiment scoring with intensifiers and negation, computed in the JVM.

Each occurrence of a polar word is a hit, scored by its polarity. The score is multiplied by 1.3 if
the word directly follows an intensifier and by -0.5 if a negator directly precedes the word or its
intensifier, then clamped to [-1, 1]. A message's polarity is its mean hit score, or 0 with no hits.

Hit scores are fixed-point integers in ten-thousandths. This avoids floating-point accumulation
error, so messages exactly on a label threshold are labelled deterministically.
"""

import json
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    col,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    rint,
    sha2,
    struct,
    transform,
    try_divide,
    try_element_at,
    unhex,
    when,
)

from starmart.functions.measures import zero_if_null
from starmart.functions.nulls import not_null
from starmart.functions.text import tokenize_words
from starmart.operators.joins import join_lookup

MESSAGE_COLUMN = "review_comment_message"
SENTIMENT_LABELS = ("Positive", "Neutral", "Negative")
# A message is neutral if its absolute polarity is less than or equal to this threshold.
NEUTRAL_POLARITY_THRESHOLD = 0.1
SCORE_PLACES = 4
MAX_INLINE_WORDS = 2_000

_SCORE_SCALE = 10**SCORE_PLACES
_BASE_WEIGHT_TENTHS = 10
_INTENSIFIER_WEIGHT_TENTHS = 13
_NEGATOR_WEIGHT_TENTHS = -5


def sentiment_label(polarity: Column) -> Column:
    """Classify an unrounded polarity as Positive, Negative or Neutral."""
    positive, neutral, negative = SENTIMENT_LABELS
    return (
        when(polarity > NEUTRAL_POLARITY_THRESHOLD, positive)
        .when(polarity < -NEUTRAL_POLARITY_THRESHOLD, negative)
        .otherwise(neutral)
    )


class LexiconScorer:
    """Scores messages against a table of ``(word, word_class, polarity)``, one row per word.

    The word classes are ``polar``, ``intensifier`` and ``negator``; polarities are rounded to two
    decimal places. A lexicon of up to ``max_inline_words`` words is inlined as literals, which
    avoids a shuffle. A larger one is joined to the tokens of the distinct messages, with the same
    result. Duplicate words in the lexicon raise ``ValueError``.
    """

    def __init__(self, lexicon: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        polarity_hundredths = F.round(col("polarity") * 100).cast("int")
        self._lexicon = lexicon.select(
            "word",
            "word_class",
            when(col("word_class") == "polar", polarity_hundredths).alias("hundredths"),
        )
        entries = self._lexicon.take(max_inline_words + 1)
        self._entries = entries if len(entries) <= max_inline_words else None
        if self._entries is None:
            word_counts = dict(
                lexicon.groupBy("word").count().filter("count > 1").take(5)
            )
        else:
            word_counts = Counter(entry.word for entry in entries)
        if duplicates := [word for word, count in word_counts.items() if count > 1]:
            raise ValueError(
                f"The lexicon lists words more than once, such as {duplicates[:5]}"
            )

    def score(self, df: DataFrame, text_col: str = MESSAGE_COLUMN) -> DataFrame:
        """Add ``hit_count``, ``sentiment_label`` and ``sentiment_score`` to every row."""
        if self._entries is None:
            scored_df = join_lookup(
                df, _score_with_lexicon_join(df, text_col, self._lexicon), text_col
            )
        else:
            scored_df = df.withColumn(
                "_tally", _score_with_inline_lexicon(col(text_col), self._entries)
            )
        hit_count = zero_if_null("_tally.hits").cast("bigint")
        total = col("_tally.total")
        rounded_mean = zero_if_null(rint(try_divide(total, hit_count)).cast("bigint"))
        return scored_df.select(
            *df.columns,
            hit_count.alias("hit_count"),
            sentiment_label(try_divide(total, hit_count * _SCORE_SCALE)).alias(
                "sentiment_label"
            ),
            (rounded_mean / _SCORE_SCALE).alias("sentiment_score"),
        )


def _score_hit(
    polarity_hundredths: Column, prev_class: Column, prev2_class: Column
) -> Column:
    """Score a hit in ten-thousandths, given the word classes of the two preceding tokens."""
    is_intensified = prev_class == "intensifier"
    is_negated = when(is_intensified, prev2_class).otherwise(prev_class) == "negator"
    hit_score = (
        polarity_hundredths
        * when(is_intensified, _INTENSIFIER_WEIGHT_TENTHS).otherwise(
            _BASE_WEIGHT_TENTHS
        )
        * when(is_negated, _NEGATOR_WEIGHT_TENTHS).otherwise(_BASE_WEIGHT_TENTHS)
    )
    return greatest(least(hit_score, lit(_SCORE_SCALE)), lit(-_SCORE_SCALE))


def _score_with_inline_lexicon(text: Column, entries: list[Row]) -> Column:
    """Compute a message's ``(hits, total)`` struct with the lexicon inlined as map literals."""
    polarities = {
        entry.word: entry.hundredths
        for entry in entries
        if entry.hundredths is not None
    }
    modifiers = {
        entry.word: entry.word_class for entry in entries if entry.word_class != "polar"
    }
    polarity_map = _literal_map(polarities, "int")
    class_map = _literal_map(modifiers, "string")

    def score_tokens(tokens: Column) -> Column:
        def score_word(word: Column, pos: Column) -> Column:
            prev_classes = (
                try_element_at(class_map, get(tokens, pos - lag)) for lag in (1, 2)
            )
            hit_score = _score_hit(try_element_at(polarity_map, word), *prev_classes)
            return when(word.isin(list(polarities)), hit_score)

        return _evaluate_once(
            array_compact(transform(tokens, score_word)), _count_and_sum
        )

    return _evaluate_once(tokenize_words(text), score_tokens)


def _score_with_lexicon_join(
    df: DataFrame, text_col: str, lexicon: DataFrame
) -> DataFrame:
    """Compute ``(hits, total)`` for each distinct message with a hit by joining to the lexicon."""

    def build_trigrams(tokens: Column) -> Column:
        return transform(
            tokens,
            lambda word, pos: struct(
                word.alias("word"),
                get(tokens, pos - 1).alias("word_1"),
                get(tokens, pos - 2).alias("word_2"),
            ),
        )

    # Use a fixed-length hash as the join key to avoid repeating the full message on every token.
    messages = (
        df.select(text_col).distinct().withColumn("digest", unhex(sha2(text_col, 256)))
    )
    trigrams = messages.select(
        "digest", inline(_evaluate_once(tokenize_words(col(text_col)), build_trigrams))
    )
    hits = join_lookup(
        trigrams, lexicon.filter(not_null("hundredths")), "word", "inner"
    )
    for lag in (1, 2):
        word_classes = lexicon.select("word", "word_class").toDF(
            f"word_{lag}", f"class_{lag}"
        )
        hits = join_lookup(hits, word_classes, f"word_{lag}")
    hit_score = _score_hit(col("hundredths"), col("class_1"), col("class_2"))
    message_totals = hits.groupBy("digest").agg(
        struct(F.count("*").alias("hits"), F.sum(hit_score).alias("total")).alias(
            "_tally"
        )
    )
    return messages.join(message_totals, "digest").drop("digest")


def _count_and_sum(values: Column) -> Column:
    total = aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)
    return struct(array_size(values).alias("hits"), total.alias("total"))


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once even if a lambda references it repeatedly."""
    return transform(array(expr), func)[0]


def _literal_map(mapping: dict, value_type: str) -> Column:
    return from_json(lit(json.dumps(mapping)), f"map<string, {value_type}>")
