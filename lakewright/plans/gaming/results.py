"""Knockout tournament standings from match results that may be late, duplicated or corrected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions import is_true
from lakewright.functions.text import decode
from lakewright.operators.dedup import get_latest_per_key
from lakewright.sources.datasets import Dataset

MATCH_RESULTS = Dataset(
    "match_results",
    {
        "result_id": "bigint",
        "tournament_id": "bigint",
        "round_no": "int",
        "match_no": "int",
        "stage": "string",
        "player_a": "bigint",
        "player_b": "bigint",
        "winner_id": "bigint",
        "reported_at": "timestamp",
    },
)

# Number of players entering each named stage. All other stage labels end with their player count.
STAGE_PLAYER_COUNTS = {"final": "2", "semi-final": "4", "quarter-final": "8"}


def get_latest_match_results(results: DataFrame) -> DataFrame:
    """Return the latest result per match, breaking ties by highest ID. A winner who is neither player becomes null."""
    latest = get_latest_per_key(
        results, ["tournament_id", "round_no", "match_no"], ["reported_at", "result_id"]
    )
    return latest.withColumn(
        "winner_id", F.expr("IF(winner_id IN (player_a, player_b), winner_id, NULL)")
    )


def compute_standings(matches: DataFrame) -> DataFrame:
    """Compute matches won (excluding byes), last stage reached and outcome per tournament and player.

    ``standing`` is ``champion``, ``eliminated`` or ``in play``. Players eliminated at the same stage share a
    ``final_rank``: 2, 3, 5, 9 and so on. ``disputed`` flags a player who advanced from a match now recorded as a loss.
    The grouping key includes the player, so a large tournament is spread across many tasks without causing skew.
    """
    side_a = F.struct(
        F.col("player_a").alias("player_id"), F.col("player_b").alias("opponent_id")
    )
    side_b = F.struct(
        F.col("player_b").alias("player_id"), F.col("player_a").alias("opponent_id")
    )
    player_matches = matches.select("*", F.inline(F.array(side_a, side_b))).filter(
        F.isnotnull("player_id")
    )
    is_winner = F.col("winner_id") == F.col("player_id")
    match_order = F.struct("round_no", "match_no")
    player_summaries = player_matches.groupBy("tournament_id", "player_id").agg(
        F.count_if(is_winner & F.isnotnull("opponent_id")).alias("matches_won"),
        F.max(
            F.struct(
                match_order.alias("place"),
                "stage",
                is_winner.alias("won"),
                "opponent_id",
            )
        ).alias("last"),
        F.min(F.when(~is_winner, match_order)).alias("first_loss"),
    )
    is_champion = F.col("last.won") & (F.col("last.stage") == "final")
    is_eliminated = ~F.col("last.won")
    return player_summaries.select(
        "tournament_id",
        "player_id",
        "matches_won",
        F.col("last.stage").alias("last_stage"),
        F.when(is_champion, "champion")
        .when(is_eliminated, "eliminated")
        .otherwise("in play")
        .alias("standing"),
        F.when(is_eliminated, F.col("last.opponent_id")).alias("lost_to"),
        F.when(is_champion, 1)
        .when(is_eliminated, F.floor(_stage_player_count(F.col("last.stage")) / 2) + 1)
        .alias("final_rank"),
        is_true(F.col("first_loss") < F.col("last.place")).alias("disputed"),
    )


def _stage_player_count(stage: Column) -> Column:
    return F.substring_index(decode(stage, STAGE_PLAYER_COUNTS), " ", -1).try_cast(
        "bigint"
    )
