"""Tests for inline and join-based lexicon scoring. The test messages are synthetic."""

from decimal import Decimal

import pytest

from starmart import Marketplace
from starmart.sentiment.lexicon import load_builtin_lexicon
from starmart.sentiment.scoring import LexiconScorer
from starmart.sources.literal import create_literal_df
from tests.support import assert_rows_equal, get_executed_plan, sample_dir

WORD_POLARITIES = {
    "good": "0.60",
    "ótimo": "0.85",
    "fair": "0.10",
    "dull": "-0.10",
    "meh": "0.01",
    "so": "0",
}


@pytest.fixture
def lexicon(spark):
    entries = [
        (word, "polar", Decimal(polarity)) for word, polarity in WORD_POLARITIES.items()
    ]
    entries += [
        ("very", "intensifier", None),
        ("not", "negator", None),
        ("odd", "polar", None),
    ]
    return create_literal_df(
        spark, entries, "word string, word_class string, polarity decimal(3,2)"
    )


def create_messages_df(spark, texts):
    return create_literal_df(spark, [(text,) for text in texts], "text string")


@pytest.mark.parametrize("max_inline_words", [0, 100])
def test_scores_match_hand_computed_values(spark, lexicon, max_inline_words):
    expected = [
        (None, 0, "Neutral", 0.0),
        (" \t\n", 0, "Neutral", 0.0),
        ("odd goodness, not very", 0, "Neutral", 0.0),
        ("GOOD", 1, "Positive", 0.6),
        ("Not... very 100% good", 1, "Negative", -0.39),
        ("very not good", 1, "Negative", -0.3),
        ("not that good", 1, "Positive", 0.6),
        ("not very very good", 1, "Positive", 0.78),
        ("very ÓTIMO", 1, "Positive", 1.0),
        ("not very ótimo", 1, "Negative", -0.5525),
        ("fair fair fair", 3, "Neutral", 0.1),
        ("dull", 1, "Neutral", -0.1),
        ("not very meh so", 2, "Neutral", -0.0032),
        ("very " + "fair " * 1_000, 1_000, "Positive", 0.1),
        ("filler " * 5_000 + "good", 1, "Positive", 0.6),
    ]
    df = create_messages_df(spark, [case[0] for case in expected] * 2)
    assert_rows_equal(
        LexiconScorer(lexicon, max_inline_words).score(df, "text"), expected * 2
    )


def test_inline_scoring_avoids_shuffle_and_matches_join_scoring(spark):
    market = Marketplace.from_parquet(spark, sample_dir("sf0.01"))
    inline_df = market.scorer.score(market.reviews)
    joined_df = LexiconScorer(market.stored("sentiment_lexicon"), 10).score(
        market.reviews
    )
    assert "Exchange" not in get_executed_plan(inline_df)
    assert_rows_equal(joined_df, inline_df)


def test_builtin_lexicon_has_no_duplicate_words(spark):
    words = [row.word for row in load_builtin_lexicon(spark).collect()]
    assert len(words) == len(set(words))
    assert {"ótimas", "horríveis", "ruins", "excelentes"} <= set(words)


def test_builtin_lexicon_agrees_with_star_ratings(spark):
    reviews_df = Marketplace.from_parquet(spark, sample_dir("sf0.01")).reviews
    scored_df = LexiconScorer(load_builtin_lexicon(spark)).score(reviews_df)
    avg_ratings = dict(
        scored_df.groupBy("sentiment_label").avg("review_score").collect()
    )
    assert (
        avg_ratings["Negative"]
        < 2.5
        < avg_ratings["Neutral"]
        < 4.2
        < avg_ratings["Positive"]
    )


@pytest.mark.parametrize("max_inline_words", [0, 100])
def test_scorer_rejects_duplicate_lexicon_words(spark, lexicon, max_inline_words):
    duplicate_df = create_literal_df(
        spark, [("very", "polar", Decimal("0.30"))], lexicon.schema.toDDL()
    )
    with pytest.raises(ValueError, match="more than once.*very"):
        LexiconScorer(lexicon.union(duplicate_df), max_inline_words)
