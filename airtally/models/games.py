"""Predict a broadcast's game from its title and streamer.

The model is a table of association rules from a feature (a title word or a streamer) to a game, so
training and inference use joins and scale to any number of games and words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.operators.joins import broadcast_if_small, join_dimension
from airtally.operators.keys import max_row_per_key
from airtally.operators.sliced import with_group_aggregate
from airtally.plans.observations import get_valid_observations
from airtally.scratch import checkpoint

# A feature's confidences sum to less than 1, so it has fewer than 1 / MIN_CONFIDENCE rules.
MIN_CONFIDENCE = 0.05

# Pseudocount added to every rule's denominator, so rare features do not get full confidence.
_PRIOR_MISSES = 2

_EXAMPLE_COLUMNS = ["stream_id", "streamer_user_id", "streamer_title", "game_id"]


def _feature_tokens() -> Column:
    """Explode the title's words and the streamer id, space-prefixed to avoid colliding with a word."""
    words = F.regexp_extract_all(
        F.lower("streamer_title"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    streamer = F.array(F.concat(F.lit(" "), "streamer_user_id"))
    return F.explode(F.array_union(words, streamer)).alias("clue")


def compute_game_priors(training: DataFrame) -> DataFrame:
    """Return each game's prior probability, as its `share` of the training examples."""
    total = training.count() + _PRIOR_MISSES
    return training.groupBy("game_id").agg((F.count("*") / total).alias("share"))


def learn_rules(training: DataFrame, priors: DataFrame) -> DataFrame:
    """For each feature, return weighted rules for the games whose confidence exceeds their prior.

    Summing weights combines rules as independent evidence. A weight reflects only the gain over the
    game's prior, so common words do not accumulate a bias towards the most played game.
    """
    pairs = (
        training.select("game_id", _feature_tokens()).groupBy("clue", "game_id").count()
    )
    pairs = with_group_aggregate(
        pairs, "clue", F.sum, F.col("count"), "uses", spread_by="game_id"
    )
    confidence = F.col("count") / (F.col("uses") + _PRIOR_MISSES)
    # Integer weights make the score independent of summation order.
    weight = (1e6 * (F.log1p(-F.col("share")) - F.log1p(-confidence))).cast("long")
    return (
        pairs.filter(confidence >= MIN_CONFIDENCE)
        .join(priors, "game_id")
        .filter(weight > 0)
        .groupBy("clue")
        .agg(F.collect_list(F.struct("game_id", weight.alias("weight"))).alias("rules"))
    )


def apply_rules(
    examples: DataFrame, rules: DataFrame, default_game_id: str | None
) -> DataFrame:
    """Add the highest-scoring game as `predicted_game_id`, or `default_game_id` if no rule applies."""
    keyed_examples = examples.withColumn(
        "question", F.struct("streamer_user_id", "streamer_title")
    )
    scores = (
        join_dimension(
            checkpoint(keyed_examples.select("question", _feature_tokens()).distinct()),
            rules,
            "clue",
        )
        .select("question", F.inline("rules").alias("best_game", "weight"))
        .groupBy("question", "best_game")
        .agg(F.sum("weight").alias("score"))
    )
    scored_examples = join_dimension(
        keyed_examples, max_row_per_key(scores, ["question"], ["score"]), "question"
    )
    prediction = F.coalesce("best_game", F.lit(default_game_id)).alias(
        "predicted_game_id"
    )
    return scored_examples.select(*examples.columns, prediction)


def infer_games(history: DataFrame) -> DataFrame:
    """Predict the game for unlabelled examples and for a held-out evaluation set.

    An example is a distinct combination of broadcast, streamer, title and game. Broadcasts whose id
    ends in 0 are held out of training.
    """
    examples = checkpoint(
        get_valid_observations(history).select(_EXAMPLE_COLUMNS).distinct()
    )
    is_training = (F.col("game_id") != "") & ~F.col("stream_id").endswith("0")
    training = examples.filter(is_training)
    priors = broadcast_if_small(compute_game_priors(training))
    most_common = priors.orderBy(F.desc("share"), "game_id").first()
    default_game_id = most_common.game_id if most_common else None
    return apply_rules(
        examples.filter(~is_training), learn_rules(training, priors), default_game_id
    )
