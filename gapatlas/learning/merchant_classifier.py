"""Predict merchants from outlet names, using rule-matched names as training data.

Names are tokenized into words, plus the prefix and suffix of each long word. Each token votes for its
most frequent merchant, weighted by that merchant's share of its occurrences. A misspelled brand usually
retains its prefix or suffix. The model is a table, so its vocabulary can grow with the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, md5, unhex

from gapatlas.learning.holdout import is_held_out
from gapatlas.operators.joins import salted_lookup

_AFFIX_CHARS = 5

_TOKENS = rf"""array_distinct(concat(
    regexp_extract_all(match_text, r'[\p{{L}}\p{{N}}.]+', 0),
    regexp_extract_all(match_text, r'(?<!\p{{L}})\p{{L}}{{{_AFFIX_CHARS}}}', 0),
    regexp_extract_all(match_text, r'\p{{L}}{{{_AFFIX_CHARS}}}(?!\p{{L}})', 0)))"""

# The top merchant's share of a token is raised to this power to sharply downweight ambiguous tokens.
_VOTE_EXPONENT = 6


def build_labelled_texts(staged: DataFrame, pools: DataFrame) -> DataFrame:
    """Return each distinct ``match_text``, with a ``label`` if its records resolve to exactly one merchant."""
    return (
        salted_lookup(
            staged.select("row_id", "match_text").distinct(),
            pools,
            "row_id",
            spread_by="match_text",
        )
        .groupBy("match_text")
        .agg(
            expr("min(array_min(merchants)) AS first"),
            expr("max(array_max(merchants)) AS last"),
        )
        .selectExpr("match_text", "if(first = last, first, NULL) AS label")
        .withColumn("held_out", isnotnull("label") & is_held_out("match_text"))
    )


def fit_token_votes(texts: DataFrame) -> DataFrame:
    """Fit the model, returning the ``merchant`` and ``vote`` weight for each ``token`` in the training texts.

    The empty token is added to every text and acts as the prior: a weak vote for the most frequent merchant.
    """
    return (
        texts.filter("label IS NOT NULL AND NOT held_out")
        .selectExpr("label", f"explode(array_append({_TOKENS}, '')) AS token")
        .groupBy("token", "label")
        .agg(expr("count(*) AS texts"))
        .groupBy("token")
        .agg(
            expr("max(struct(texts, label)).label AS merchant"),
            expr(f"pow(max(texts) / (sum(texts) + 0.5D), {_VOTE_EXPONENT}) AS vote"),
        )
        # Cast to decimal so vote totals do not depend on summation order.
        .withColumn("vote", expr("CAST(vote AS decimal(8,7))"))
    )


def predict_merchants(texts: DataFrame, votes: DataFrame) -> DataFrame:
    """Add ``predicted_merchant`` and ``confidence`` to distinct texts. Both are null if the model is empty.

    Confidence is the top merchant's share of the votes, smoothed by one extra vote for "no match".
    """
    texts_with_id = texts.withColumn("text_id", unhex(md5("match_text")))
    tokens = texts_with_id.selectExpr("text_id", f"explode({_TOKENS}) AS token")
    prior = (
        votes.filter("token = ''").select(name).scalar().alias(name)
        for name in ("merchant", "vote")
    )
    predictions = (
        salted_lookup(tokens, votes, "token", spread_by="text_id", how="inner")
        .drop("token")
        .unionByName(texts_with_id.select("text_id", *prior))
        .groupBy("text_id", "merchant")
        .agg(expr("sum(vote) AS votes"))
        .groupBy("text_id")
        .agg(
            expr("max(struct(votes, merchant)).merchant AS predicted_merchant"),
            expr("double(max(votes)) / (double(sum(votes)) + 1) AS confidence"),
        )
    )
    return texts_with_id.join(predictions, "text_id", "left").drop("text_id")


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the holdout size and accuracy."""
    return predictions.filter("held_out").selectExpr(
        "count(*) AS held_out_rows",
        "avg(int(predicted_merchant <=> label)) AS accuracy",
    )
