"""Score clients as bot or human using logistic regression trained on the security team's labels."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, expr, lit, when

from logwright.models.behaviour import INDICATORS, aggregate_behaviour
from logwright.workspace import materialize

log = logging.getLogger(__name__)

# Rates are smoothed for clients with few requests. Squared terms let a linear model distinguish
# clients that make only one kind of request from those that make it often.
_INDICATOR_RATES = [f"{indicator} / (request_count + 1)" for indicator in INDICATORS]
FEATURES = (
    "ln(request_count)",
    *_INDICATOR_RATES,
    *(f"pow({rate}, 2)" for rate in _INDICATOR_RATES),
)


@dataclass(frozen=True)
class BotScores:
    """Bot scores for all clients, with evaluation metrics on the held-out test set."""

    scores: DataFrame
    test_bots: int
    test_humans: int
    test_auc: float | None


def resolve_labels(labels: DataFrame, test_from: datetime) -> DataFrame:
    """Return one ``label`` and ``split`` per labelled IP address.

    An address is a bot if any review says so, and is held out if reviewed at or after ``test_from``.
    """
    has_recent_review = bool_or(col("reviewed_at") >= lit(test_from))
    return (
        labels.filter("is_bot IS NOT NULL")
        .groupBy("ip")
        .agg(
            bool_or("is_bot").alias("label"),
            when(has_recent_review, "test").otherwise("train").alias("split"),
        )
    )


def score_bots(
    requests: DataFrame, labels: DataFrame, test_from: datetime
) -> BotScores:
    """Train on IPs last reviewed before ``test_from``, score all, and evaluate on the test set."""
    counts_with_labels = aggregate_behaviour(requests, ["ip"]).join(
        resolve_labels(labels, test_from), "ip", "left"
    )
    clients = materialize(counts_with_labels.fillna({"split": "unlabelled"}))
    count_rows = clients.groupBy("split", "label").count().collect()
    class_counts = {(split, label): count for split, label, count in count_rows}
    train_bots, train_humans, test_bots, test_humans = (
        class_counts.get((split, label), 0)
        for split in ("train", "test")
        for label in (True, False)
    )

    if train_bots and train_humans:
        score = _fit_bot_probability(clients.filter("split = 'train'"))
    else:
        log.warning(
            "bot scores are constant: %d bots and %d humans to learn from",
            train_bots,
            train_humans,
        )
        score = lit((train_bots + 1) / (train_bots + train_humans + 2))
    scores = clients.select("ip", "label", "split", score.alias("bot_score"))

    auc = None
    if test_bots and test_humans:
        test_df = scores.filter("split = 'test'").selectExpr(
            "DOUBLE(label) AS label", "bot_score"
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="bot_score").evaluate(
            test_df
        )
    log.info(
        "bot scores: ROC AUC %s on %d unseen bots and %d humans",
        auc,
        test_bots,
        test_humans,
    )
    return BotScores(scores, test_bots, test_humans, auc)


def _fit_bot_probability(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return the bot probability as a native column expression."""
    vector = array_to_vector(expr(f"array({', '.join(FEATURES)})"))
    examples = train_df.select(col("label").cast("double"), vector.alias("features"))
    model = LogisticRegression(regParam=0.05, maxIter=50, tol=1e-5).fit(examples)
    terms = (
        f"{float(w)!r}D * ({x})" for w, x in zip(model.coefficients.toArray(), FEATURES)
    )
    return expr(f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))")
