"""Extract recurring topics from forecast override comments.

Comments are only a few words long, too short for conventional topic models, and can be in any
language. Topics are therefore extracted as key phrases, without a predefined vocabulary:

1. Split each comment into phrases by merging adjacent words that usually co-occur (collocations).
2. Treat a phrase as recurring if it appears in several comments.
3. Rank phrases by iterative voting. Each comment splits one vote among its phrases in proportion to
   their weights, and a phrase's new weight is its mean share. This down-weights greetings and sign-offs,
   which recur but only appear alongside a reason. The highest-weighted recurring phrase is the topic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    count,
    count_distinct,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    when,
)

from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.skew import lookup
from tillwatch.session import materialize

MIN_COMMENTS = 3

# A bigram is a collocation if it accounts for at least this fraction of the rarer word's occurrences.
COLLOCATION_THRESHOLD = 0.75

_VOTING_ROUNDS = 4
_MARKUP = r"</?[A-Za-z][^<>]*>"
_WORD = r"\p{L}[\p{L}\p{M}]*"


def with_topic(entries: DataFrame) -> DataFrame:
    """Return entries whose comment contains a letter, adding ``topic`` (null if no phrase recurs)."""
    text_entries = entries.filter(col("comment_text").rlike(_WORD)).withColumn(
        "wording", sha2("comment_text", 256)
    )
    words = regexp_extract_all(
        lower(regexp_replace("comment_text", _MARKUP, " ")), lit(_WORD), 0
    )
    distinct_comments = (
        text_entries.groupBy("wording", "comment_text")
        .agg(count("*").alias("comments"))
        .select("wording", "comments", words.alias("words"))
    )
    topics = _select_top_phrases(
        _extract_phrases(materialize(distinct_comments, "wordings"))
    )
    return lookup(text_entries, topics, ["wording"], "left").drop("wording")


def summarize_topics(entries: DataFrame) -> DataFrame:
    """Aggregate ``with_topic`` output by topic: comment and restaurant counts, date range and shortest comment."""
    return entries.groupBy("topic").agg(
        count("*").alias("comment_count"),
        count_distinct("restaurant").alias("restaurant_count"),
        F.min("forecast_date").alias("first_date"),
        F.max("forecast_date").alias("last_date"),
        F.max(struct(-length("comment_text"), "comment_text"))["comment_text"].alias(
            "example"
        ),
    )


def _extract_phrases(distinct_comments: DataFrame) -> DataFrame:
    """Return each comment's distinct phrases. Identical comments are split once and weighted by ``comments``."""
    previous_words = array_prepend("words", lit(None).cast("string")).alias("before")
    tokens = (
        distinct_comments.select(
            "wording",
            "comments",
            posexplode(arrays_zip("words", previous_words)).alias("place", "pair"),
        )
        .select(
            "wording",
            "comments",
            "place",
            col("pair.words").alias("word"),
            "pair.before",
        )
        .filter(all_not_null("word"))
    )
    phrase_start = when(col("sticks").isNull(), col("place"))
    phrase = array_join(sort_array(collect_list(struct("place", "word")))["word"], " ")
    return (
        lookup(tokens, _find_collocations(tokens), ["before", "word"], "left")
        .withColumn(
            "start",
            F.max(phrase_start).over(Window.partitionBy("wording").orderBy("place")),
        )
        .groupBy("wording", "comments", "start")
        .agg(phrase.alias("phrase"))
        .drop("start")
        .distinct()
    )


def _find_collocations(tokens: DataFrame) -> DataFrame:
    bigrams = tokens.groupBy("before", "word").agg(F.sum("comments").alias("together"))
    for word_col in ("before", "word"):
        word_counts = tokens.groupBy(col("word").alias(word_col)).agg(
            F.sum("comments").alias(f"{word_col}_uses")
        )
        bigrams = lookup(bigrams, word_counts, [word_col])
    bigram_count = col("together")
    is_collocation = (bigram_count >= MIN_COMMENTS) & (
        bigram_count >= COLLOCATION_THRESHOLD * least("before_uses", "word_uses")
    )
    return bigrams.filter(is_collocation).select(
        "before", "word", lit(True).alias("sticks")
    )


def _select_top_phrases(phrases: DataFrame) -> DataFrame:
    """Return the highest-weighted recurring phrase for each distinct comment after iterative voting."""
    phrases = materialize(phrases, "phrases")
    vote_share = col("weight") / F.sum("weight").over(Window.partitionBy("wording"))
    weighted_phrases = phrases.withColumn("weight", lit(1.0))
    for _ in range(_VOTING_ROUNDS):
        weights = (
            weighted_phrases.withColumn("votes", col("comments") * vote_share)
            .groupBy("phrase")
            .agg(
                F.sum("comments").alias("uses"),
                (F.sum("votes") / F.sum("comments")).alias("weight"),
            )
        )
        weighted_phrases = lookup(phrases, weights, ["phrase"])
    top_phrase = F.max(struct(F.round("weight", 9), "uses", "phrase"))["phrase"]
    return (
        weighted_phrases.filter(col("uses") >= MIN_COMMENTS)
        .groupBy("wording")
        .agg(top_phrase.alias("topic"))
    )
