"""Plate appearances, season statistics and player identities from the stored tables.

The pitch table keeps what files say, repeated pitch numbers included. Here the
rows of one pitch become one first (``single_pitches``); everything else is
aggregated from these.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAME = ["home_team_code", "visiting_team_code", "game_date", "daily_game_number"]
APPEARANCE = [*GAME, "inning", "top_or_bottom", "pa_of_inning"]
PITCH_VALUES = ["inning", "top_or_bottom", "pa_of_inning", "runs_scored", "pitch_call", "k_or_bb", "play_result",
                "auto_pitch_type", "rel_speed", "spin_rate", "induced_vert_break", "horz_break"]
HIT_BASES = {"Single": 1, "Double": 2, "Triple": 3, "HomeRun": 4}
NO_AT_BAT = ("Walk", "HitByPitch", "Sacrifice")
SWINGS = ("StrikeSwinging", "InPlay", "FoulBall", "FoulBallFieldable", "FoulBallNotFieldable")


def side_at_bat(top: str, bottom: str) -> Column:
    """One of two columns by half inning; null where the half is not known."""
    half = F.col("top_or_bottom")
    return F.when(half == "Top", F.col(top)).when(half == "Bottom", F.col(bottom))


def single_pitches(pitches: DataFrame, games: DataFrame, players: DataFrame, further: tuple[str, ...] = ()) -> DataFrame:
    """One row per pitch of a game, with player names and the game's key.

    Rows equal in game and pitch number are one pitch with the largest value of
    each column. Rows without a pitch number are pitches of their own. ``further``
    names columns to keep beside the usual ones.
    """
    values = [*PITCH_VALUES, *further]

    def names(role):
        return players.select(F.col("player_id").alias(f"{role}_id"), F.col("player_name").alias(f"{role}_name"))

    named = pitches.select(
        "game_id", "pitch_number", "batter_id", "pitcher_id", *values,
        F.when(F.col("pitch_number").isNull(), F.struct("source_key", "source_line")).alias("unnumbered"))
    named = named.join(names("batter"), "batter_id", "left").join(names("pitcher"), "pitcher_id", "left")
    single = named.groupBy("game_id", "pitch_number", "unnumbered").agg(
        *[F.max(c).alias(c) for c in (*values, "batter_name", "pitcher_name")])
    keys = games.select("game_id", "home_team_code", "visiting_team_code", F.col("date").alias("game_date"), "daily_game_number")
    return single.drop("unnumbered").join(keys, "game_id")


def plate_appearances(single: DataFrame) -> DataFrame:
    """One row per batter's turn: its last pitch gives the players and the outcome, null if it was not finished."""
    outcome = F.when(F.col("pitch_call") == "HitByPitch", F.col("pitch_call")).when(
        F.col("k_or_bb").isin("Strikeout", "Walk"), F.col("k_or_bb")).when(
        F.col("play_result") != "Undefined", F.col("play_result"))
    known = single.dropna(subset=["pitch_number", "inning", "top_or_bottom", "pa_of_inning"])
    turns = known.withColumn("outcome", outcome).groupBy(*APPEARANCE).agg(
        F.max_by(F.struct("batter_name", "pitcher_name", "outcome"), "pitch_number").alias("last"),
        F.count(F.lit(1)).alias("pitches"), F.sum(F.coalesce("runs_scored", F.lit(0))).cast("bigint").alias("runs_scored"))
    return turns.select(
        *APPEARANCE, side_at_bat("visiting_team_code", "home_team_code").alias("batting_team_code"),
        side_at_bat("home_team_code", "visiting_team_code").alias("pitching_team_code"),
        "last.batter_name", "last.pitcher_name", "pitches", "runs_scored", "last.outcome")


def link_player_records(players: DataFrame, sightings: DataFrame) -> DataFrame:
    """Each player row with the most seen spelling of the person's name.

    Names are one person's if they differ only in case, white space or in how
    accented letters are stored. Teams do not matter: a traded player keeps the name.
    """
    import unicodedata

    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(lambda n: unicodedata.normalize(
            "NFC", " ".join(unicodedata.normalize("NFC", n).casefold().split())), na_action="ignore")

    seen = sightings.groupBy(F.col("player_name").alias("_name"), F.col("team_code").alias("_team")).agg(
        F.count(F.lit(1)).alias("sightings"))
    rows = players.join(seen, (F.col("player_name") == F.col("_name")) & F.col("team_code").eqNullSafe(F.col("_team")), "left")
    rows = rows.select("player_id", "player_name", "team_code", F.coalesce("sightings", F.lit(0)).cast("bigint").alias("sightings"),
                       plain("player_name").alias("person"))
    spellings = rows.groupBy("person", "player_name").agg(F.sum("sightings").alias("n"), F.count(F.lit(1)).alias("rows"))
    persons = spellings.groupBy("person").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "player_name")).alias("best"), F.sum("rows").alias("records"))
    return rows.join(persons, "person").select(
        "player_id", "player_name", "team_code", F.col("best.player_name").alias("person_name"), "records", "sightings")


def with_person(df: DataFrame, name: str, records: DataFrame) -> DataFrame:
    """``df`` with a column of stored names replaced by the persons' names."""
    persons = records.select(F.col("player_name").alias(name), "person_name").distinct()
    return df.join(persons, name).drop(name).withColumnRenamed("person_name", name)


def season_batting_stats(appearances: DataFrame, records: DataFrame) -> DataFrame:
    """Batting line of each player by season and team, from finished appearances."""
    outcome = F.col("outcome")

    def count(test: Column, name: str) -> Column:
        return F.count_if(test).alias(name)

    bases = F.lit(0)
    for hit, n in HIT_BASES.items():
        bases = bases + F.when(outcome == hit, n).otherwise(0)
    done = with_person(appearances.dropna(subset=["batter_name", "outcome"]), "batter_name", records)
    stats = done.groupBy(F.year("game_date").alias("season"), "batting_team_code", "batter_name").agg(
        F.count(F.lit(1)).alias("plate_appearances"), count(~outcome.isin(*NO_AT_BAT), "at_bats"),
        count(outcome.isin(*HIT_BASES), "hits"), count(outcome == "Double", "doubles"), count(outcome == "Triple", "triples"),
        count(outcome == "HomeRun", "home_runs"), count(outcome == "Walk", "walks"), count(outcome == "Strikeout", "strikeouts"),
        F.sum(bases).alias("bases"))
    return stats.withColumns({"batting_average": F.try_divide("hits", "at_bats"),
                              "slugging": F.try_divide("bases", "at_bats")}).drop("bases")


def pitcher_arsenal(single: DataFrame, records: DataFrame) -> DataFrame:
    """What each pitcher throws by season and team: share, speed, spin, movement and missed swings of each pitch type."""
    thrown = with_person(single.where("pitcher_name is not null"), "pitcher_name", records).select(
        "*", F.year("game_date").alias("season"), side_at_bat("home_team_code", "visiting_team_code").alias("pitching_team_code"))
    pitcher = ["season", "pitching_team_code", "pitcher_name"]
    call = F.col("pitch_call")
    types = thrown.groupBy(*pitcher, F.col("auto_pitch_type").alias("pitch_type")).agg(
        F.count(F.lit(1)).alias("pitches"), F.avg("rel_speed").alias("avg_rel_speed"), F.max("rel_speed").alias("max_rel_speed"),
        F.avg("spin_rate").alias("avg_spin_rate"), F.avg("induced_vert_break").alias("avg_induced_vert_break"),
        F.avg("horz_break").alias("avg_horz_break"),
        F.try_divide(F.count_if(call == "StrikeSwinging"), F.count_if(call.isin(*SWINGS))).alias("whiff_rate"))
    usage = F.col("pitches") / F.sum("pitches").over(Window.partitionBy(*pitcher))
    return types.select(*pitcher, "pitch_type", "pitches", usage.alias("usage"), "avg_rel_speed", "max_rel_speed",
                        "avg_spin_rate", "avg_induced_vert_break", "avg_horz_break", "whiff_rate")


def untracked_games(scores: DataFrame, tracked: DataFrame, teams: DataFrame) -> DataFrame:
    """Finished scoreboard games beyond those with tracking data, by date and team names.

    ``scores`` are flattened feed games, all fetches; ``tracked`` are the games
    with pitches. Single fetches may lack a date or name, so each is the last one known.
    """
    values = ["date", "home_team_name", "visiting_team_name"]

    def last(c):
        return F.max(F.when(F.col(c).isNotNull(), F.struct("last_updated", "fetch_id", "position", c)))[c].alias(c)

    played = scores.groupBy("game_id").agg(F.bool_or(F.col("game_status") == "Final").alias("final"), *[last(c) for c in values])
    played = played.where("final").groupBy(*values).agg(F.count(F.lit(1)).alias("played_games"))

    def names(side):
        return teams.select(F.col("team_code").alias(f"{side}_team_code"), F.col("team_name").alias(f"{side}_team_name"))

    known = tracked.join(names("home"), "home_team_code").join(names("visiting"), "visiting_team_code").groupBy(*values).agg(
        F.count(F.lit(1)).alias("tracked_games"))
    return played.join(known, values, "left").fillna(0, ["tracked_games"]).withColumn(
        "missing_games", F.col("played_games") - F.col("tracked_games")).where("missing_games > 0")


def pitcher_workload(single: DataFrame, records: DataFrame) -> DataFrame:
    """Each pitcher's games with pitches, rest before, pitches of the last seven days and change of fastball speed.

    Rest and speed are compared with games of a lower date and game number, speed within the calendar year.
    """
    thrown = with_person(single.where("pitcher_name is not null"), "pitcher_name", records)
    fastball = F.when(F.col("auto_pitch_type") == "Four-Seam", F.col("rel_speed"))
    games = thrown.groupBy("pitcher_name", *GAME).agg(
        F.count(F.lit(1)).alias("pitches"), F.sum(fastball).alias("speeds"), F.count(fastball).alias("fastballs"))
    day = F.datediff("game_date", F.lit("1970-01-01").cast("date")).cast("bigint")
    # Days and game numbers (one digit) as one number, so that two games of equal rank do not precede each other.
    earlier = Window.orderBy(day * 10 + F.col("daily_game_number")).rangeBetween(Window.unboundedPreceding, -1)
    before = earlier.partitionBy("pitcher_name")
    this_year = earlier.partitionBy("pitcher_name", F.year("game_date"))
    week = Window.partitionBy("pitcher_name").orderBy(day).rangeBetween(-6, 0)
    speed = F.try_divide("speeds", "fastballs")
    return games.select(
        "pitcher_name", *GAME, "pitches", F.datediff("game_date", F.max("game_date").over(before)).alias("days_rest"),
        F.sum("pitches").over(week).alias("pitches_7_days"), speed.alias("fastball_speed"),
        (speed - F.try_divide(F.sum("speeds").over(this_year), F.sum("fastballs").over(this_year))).alias("speed_change"))


def pitch_run_values(single: DataFrame) -> DataFrame:
    """What each pitch was worth in runs, given outs and count; positive values favour the batter.

    ``single`` must also hold ``outs``, ``balls`` and ``strikes``, the situation
    before the pitch. A situation is worth the runs that on average still fell
    in the half-inning. A pitch is worth its own runs and what it changed in that.
    Pitches whose number, half-inning or situation is not known are left out.
    """
    situation = ["outs", "balls", "strikes"]
    half = Window.partitionBy(*GAME, "inning", "top_or_bottom").orderBy("pitch_number")
    runs = F.coalesce("runs_scored", F.lit(0)).cast("bigint")
    known = single.dropna(subset=["pitch_number", "inning", "top_or_bottom", *situation]).select(
        *GAME, "inning", "top_or_bottom", "pitch_number", *situation, runs.alias("runs"))
    to_come = known.withColumn("to_come", F.sum("runs").over(half.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    worth = to_come.groupBy(*situation).agg((F.sum("to_come") / F.count(F.lit(1))).alias("expected_runs"))
    after = F.coalesce(F.lead("expected_runs").over(half), F.lit(0.0))
    return known.join(worth, situation).withColumn("run_value", F.col("runs") + after - F.col("expected_runs")).select(
        *GAME, "pitch_number", *situation, "expected_runs", "run_value")


def shift_results(single: DataFrame, records: DataFrame) -> DataFrame:
    """Hits among each batter's balls in play that a fielder could reach, by side and defensive shift.

    ``single`` must also hold ``batter_side``, ``detected_shift`` and ``positioned`` (a fielder's position is known).
    """
    in_play = single.where((F.col("pitch_call") == "InPlay") & F.col("positioned") & ~F.col("play_result").isin("Undefined", "HomeRun")
                           & F.col("batter_name").isNotNull())
    hit = F.col("play_result").isin([h for h in HIT_BASES if h != "HomeRun"])
    return with_person(in_play, "batter_name", records).groupBy("batter_name", "batter_side", "detected_shift").agg(
        F.count(F.lit(1)).alias("balls_in_play"), F.count_if(hit).alias("hits")).withColumn(
        "hit_rate", F.col("hits") / F.col("balls_in_play"))


def season_standings(scores: DataFrame, teams: DataFrame) -> DataFrame:
    """Wins, losses, runs and games behind of each team by season, from flattened feed games (all fetches).

    A game counts with its last final score; date and names are the last known ones.
    """
    order = F.struct("last_updated", "fetch_id", "position")
    final = (F.col("game_status") == "Final") & F.col("home_team_score").isNotNull() & F.col("visiting_team_score").isNotNull()
    known = ["date", "home_team_name", "visiting_team_name"]
    games = scores.groupBy("game_id").agg(
        F.max_by(F.struct("home_team_score", "visiting_team_score"), F.when(final, order)).alias("score"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in known]).dropna(subset=["score", *known])

    def side(own, other):
        return F.struct(F.col(f"{own}_team_name").alias("team_name"), F.col(f"score.{own}_team_score").alias("own"),
                        F.col(f"score.{other}_team_score").alias("other"))

    lines = games.select(F.year("date").alias("season"), F.inline(F.array(side("home", "visiting"), side("visiting", "home"))))
    table = lines.groupBy("season", "team_name").agg(
        F.count_if(F.col("own") > F.col("other")).alias("wins"), F.count_if(F.col("own") < F.col("other")).alias("losses"),
        F.count_if(F.col("own") == F.col("other")).alias("ties"), F.sum("own").alias("runs_for"), F.sum("other").alias("runs_against"))
    leagues = teams.where("team_name is not null").groupBy("team_name").agg(F.min_by(F.lower("league"), "team_code").alias("league"))
    ahead = F.col("wins") - F.col("losses")
    best = F.max(ahead).over(Window.partitionBy("season", "league"))
    return table.join(leagues, "team_name", "left").select(
        "season", "team_name", "league", "wins", "losses", "ties", F.try_divide("wins", F.col("wins") + F.col("losses")).alias("win_pct"),
        ((best - ahead) / 2).alias("games_behind"), "runs_for", "runs_against")
