"""Weekly knockout tournaments, decided by the scores in the event stream.

Every player active in a week takes part. Monday is the qualifier: players are ranked by that day's score and split
into brackets of 64 in rank order. One stage is played on each of the six following days. The player with the higher
score on that day wins the match, with ties going to the better seed. A player without an opponent gets a bye.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.numbers import finite_or_null, zero_if_null
from lakewright.operators.joins import lookup_join
from lakewright.operators.numbering import add_row_numbers
from lakewright.plans.gaming.events import clean_player_events

NUM_STAGES = 6
BRACKET_SIZE = 2**NUM_STAGES

_BRACKET_KEY = ("week_start", "bracket_no")


def compute_final_standings(events: DataFrame) -> DataFrame:
    """Compute bracket, seed, matches won, elimination stage and opponent, and final rank per week and player.

    Players eliminated at the same stage share a rank: 1 for the champion, then 2, 3, 5, 9, 17 and 33.
    """
    # Partition by bracket once so that all stages run without another shuffle.
    players = _assign_seeds(_compute_daily_scores(events)).repartition(*_BRACKET_KEY)
    players = players.withColumns(
        {
            "matches_won": F.lit(0),
            "lost_at_stage": F.lit(None).cast("int"),
            "lost_to": F.lit(None).cast("bigint"),
        }
    )
    for stage in range(1, NUM_STAGES + 1):
        players = _play_stage(players, stage)
    final_rank = F.expr(
        f"coalesce(shiftleft(1, {NUM_STAGES} - lost_at_stage), 0) + 1"
    ).alias("final_rank")
    return players.select(
        *_BRACKET_KEY,
        "user_id",
        "seed",
        "matches_won",
        "lost_at_stage",
        "lost_to",
        final_rank,
    )


def seeding_order(num_stages: int = NUM_STAGES) -> list[int]:
    """Return seeds in bracket slot order so that the top seeds meet last, e.g. 1, 4, 2, 3 for four players."""
    order = [1]
    for _ in range(num_stages):
        order = [
            seed
            for top_seed in order
            for seed in (top_seed, 2 * len(order) + 1 - top_seed)
        ]
    return order


def _compute_daily_scores(events: DataFrame) -> DataFrame:
    """Compute Monday-to-Sunday scores per week and player as exact decimal sums over deduplicated events."""
    points = finite_or_null("value").try_cast("decimal(18,2)")
    daily_scores = (
        zero_if_null(F.sum(F.when(F.weekday("event_date") == day, points)))
        for day in range(NUM_STAGES + 1)
    )
    player_weeks = (
        clean_player_events(events)
        .distinct()
        .groupBy(F.trunc("event_date", "week").alias("week_start"), "user_id")
    )
    return player_weeks.agg(F.array(*daily_scores).alias("scores"))


def _assign_seeds(scores: DataFrame) -> DataFrame:
    ranked = add_row_numbers(
        scores, "position", "week_start", F.desc(_score_for_day(0)), "user_id"
    )
    week_offsets = ranked.groupBy("week_start").agg(
        F.min("position").alias("first_position")
    )
    index_in_week = F.col("position") - F.col("first_position")
    seeded = lookup_join(ranked, week_offsets, ["week_start"], "inner").withColumns(
        {
            "bracket_no": F.floor(index_in_week / BRACKET_SIZE) + 1,
            "seed": (F.pmod(index_in_week, F.lit(BRACKET_SIZE)) + 1).cast("int"),
        }
    )
    return seeded.withColumn(
        "slot", F.array_position(F.lit(seeding_order()), F.col("seed")) - 1
    )


def _play_stage(players: DataFrame, stage: int) -> DataFrame:
    """Record the wins and eliminations for one stage. Each match window contains at most two active players."""
    match_window = Window.partitionBy(*_BRACKET_KEY, F.shiftright("slot", stage))
    is_active = F.isnull("lost_at_stage")
    ranking_key = F.when(
        is_active, F.struct(_score_for_day(stage), F.negative("seed"), "user_id")
    )
    with_winner = players.withColumns(
        {
            "winner": F.max(ranking_key).over(match_window)["user_id"],
            "contenders": F.count(ranking_key).over(match_window),
        }
    )
    is_winner = F.col("winner") == F.col("user_id")
    return with_winner.withColumns(
        {
            "matches_won": F.col("matches_won")
            + (is_winner & (F.col("contenders") == 2)).cast("int"),
            "lost_at_stage": F.when(is_active & ~is_winner, stage).otherwise(
                F.col("lost_at_stage")
            ),
            "lost_to": F.when(is_active & ~is_winner, F.col("winner")).otherwise(
                F.col("lost_to")
            ),
        }
    )


def _score_for_day(day: int) -> Column:
    return F.get("scores", day)
