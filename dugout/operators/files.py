"""Delivered tracking files: arrival order, name parsing, summaries, siblings.

A *delivery* is one landed object record; the same key delivered twice is two
deliveries. ``arrival_seq`` numbers deliveries from 1 by (sent_at,
message_id, record_index) and is the order in which the load applies them.

File names look like ``YYYYMMDD-<Ballpark>-<n>[_unverified][_playerpositioning_FHC].csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.sequence import dense_sequence
from dugout.operators import projection as P

PITCH_DATA = "pitch data"
POSITIONING = "player positioning"

SUMMARY_COLUMNS = ["file_key", "file_type", "home_team_code", "away_team_code", "game_date", "date_ok", "line_count"]
RESOLVED_COLUMNS = ["arrival_seq", "key", "file_type", "verified", "ballpark_name", "home_team_code", "visiting_team_code",
                    "game_date", "daily_game_number", "reason"]
CLASSIFIED_COLUMNS = ["arrival_seq", "key", "file_name", "parsed", "ballpark", "daily_game_number",
                      "verified", "file_type", "name_date"]


def number_deliveries(records: DataFrame, start: int = 1) -> DataFrame:
    """Records with a key, numbered by arrival."""
    with_key = records.where(F.col("key").isNotNull())
    return dense_sequence(with_key, ["sent_at", "message_id", "record_index"], "arrival_seq", start)


def parse_file_name(name) -> dict:
    """Columns parsed from a file name; all null when the name does not parse."""
    parts = F.split(name, "-", -1)
    p0, p1, p2 = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    name_date = F.try_to_date(p0, "yyyyMMdd")
    parsed = ((F.size(parts) == 3) & p0.rlike(r"^[0-9]{8}$") & name_date.isNotNull()
              & p2.rlike(r"^[0-9]"))
    parsed = F.coalesce(parsed, F.lit(False))

    def when_parsed(c):
        return F.when(parsed, c)

    return {
        "parsed": parsed,
        "ballpark": when_parsed(p1),
        "daily_game_number": when_parsed(F.substring(p2, 1, 1).cast("int")),
        "verified": when_parsed(~F.substring(p2, 3, F.length(p2)).startswith("unverified")),
        "file_type": when_parsed(F.when(p2.endswith("playerpositioning_FHC.csv"), F.lit(POSITIONING))
                                 .otherwise(F.lit(PITCH_DATA))),
        "name_date": when_parsed(name_date),
    }


def classify_files(deliveries: DataFrame) -> DataFrame:
    """Parse each numbered delivery's file name (keeps extra input columns)."""
    cols = parse_file_name(F.col("file_name"))
    return deliveries.select(*deliveries.columns, *[c.alias(n) for n, c in cols.items()])


def summarize_files(pitch_rows: DataFrame, positioning_rows: DataFrame) -> DataFrame:
    """Per file: first-line team codes, first usable date, line count and whether a pitch line can be stored.

    One aggregation per table, partial on the map side; a file's lines never
    need to meet in one task.
    """
    d = F.col("date")
    usable = d.isNotNull() & (d != F.lit("")) & (F.lower(d) != F.lit("nan"))

    # Behind a generator the long expression stays out of the aggregations, whose tasks would each prepare it again.
    pitch_rows = P.spread(pitch_rows).withColumn("_cell", P.has_bad_cell(P.pitch_column_map(pitch_rows.columns))).select(
        "file_key", "line_no", "date", "home_team", "away_team", F.explode(F.array("_cell")).alias("_bad"))

    def summarize(rows: DataFrame, file_type: str, with_teams: bool) -> DataFrame:
        first_teams = F.min(F.struct(
            F.col("line_no"),
            F.substring("home_team", 1, 3).alias("h") if with_teams else F.lit(None).cast("string").alias("h"),
            F.substring("away_team", 1, 3).alias("a") if with_teams else F.lit(None).cast("string").alias("a"),
        ))
        first_date = F.min(F.when(usable, F.struct(F.col("line_no"), F.col("date").alias("d"))))
        cols = ["file_key", "line_no", "date"] + (["home_team", "away_team", "_bad"] if with_teams else [])
        agg = rows.select(*cols).groupBy("file_key").agg(
            first_teams.alias("ft"), first_date.alias("fd"), F.count(F.lit(1)).alias("line_count"),
            (F.bool_or(~F.col("_bad")) if with_teams else F.lit(None).cast("boolean")).alias("storable"))
        return agg.select(
            "file_key",
            F.lit(file_type).alias("file_type"),
            F.col("ft.h").alias("home_team_code"),
            F.col("ft.a").alias("away_team_code"),
            F.try_to_date(F.trim(F.col("fd.d")), "yyyy-MM-dd").alias("game_date"),
            F.col("fd").isNotNull().alias("date_ok"),
            F.col("line_count").cast("bigint").alias("line_count"),
            "storable",
        )

    both = summarize(pitch_rows, PITCH_DATA, True).unionByName(summarize(positioning_rows, POSITIONING, False))
    # A key with lines of both kinds is a pitch file.
    return both.groupBy("file_key").agg(F.min_by(
        F.struct(*both.columns[1:]), F.col("file_type") != PITCH_DATA).alias("s")).select("file_key", "s.*")


def _folder(date_col) -> F.Column:
    return F.date_format(date_col, "yyyy/MM/dd/'CSV'/")


def match_pitch_file(classified: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """For each positioning delivery, the highest-priority sibling key delivered at all.

    ``landed`` holds the keys (``key``) of the landing area, by default those of ``classified``.

    Candidates in order: same-day folder verified name, same-day unverified,
    next-day verified, next-day unverified. The day is the name's first eight
    characters.
    """
    pos = classified.where(F.col("parsed") & (F.col("file_type") == POSITIONING))
    fname = F.col("file_name")
    d = F.try_to_date(F.substring(fname, 1, 8), "yyyyMMdd")
    v_name = F.concat(F.substring_index(fname, "_", 1), F.lit(".csv"))
    u_name = F.concat(F.substring_index(fname, "_", 2), F.lit(".csv"))
    cands = F.array(
        F.concat(_folder(d), v_name), F.concat(_folder(d), u_name),
        F.concat(_folder(F.date_add(d, 1)), v_name), F.concat(_folder(F.date_add(d, 1)), u_name))
    exploded = pos.select("arrival_seq", "key", F.posexplode(cands).alias("p", "candidate"))
    known = (classified if landed is None else landed).select(F.col("key").alias("candidate")).distinct()
    hits = exploded.join(known, "candidate", "left_semi").groupBy("arrival_seq").agg(
        F.min(F.struct((F.col("p") + 1).alias("priority"), "candidate")).alias("m"))
    return pos.select("arrival_seq", "key").join(hits, "arrival_seq", "left").select(
        "arrival_seq", "key",
        F.col("m.candidate").alias("matched_key"),
        F.col("m.priority").cast("int").alias("priority"))


def resolve_games(classified: DataFrame, summaries: DataFrame, matches: DataFrame,
                  teams: DataFrame, ballparks: DataFrame) -> DataFrame:
    """Each parsed delivery's game key, ballpark and teams, or why it cannot load.

    Checks in order: ``no_rows``, ``no_sibling``, ``no_date``,
    ``unknown_ballpark``, ``unknown_team``. ``teams`` needs ``team_code`` and
    ``ballparks`` needs ``ballpark_name`` (the seeded league). ``storable`` tells
    whether a pitch file has a line that can be stored.
    """
    parsed = classified.where(F.col("parsed"))
    own = summaries.select(F.col("file_key").alias("key"), F.col("home_team_code").alias("own_home"),
                           F.col("away_team_code").alias("own_away"), F.col("game_date").alias("own_date"),
                           F.col("line_count").alias("own_lines"), "storable")
    sib = summaries.select(F.col("file_key").alias("matched_key"), F.col("home_team_code").alias("sib_home"),
                           F.col("away_team_code").alias("sib_away"), F.col("line_count").alias("sib_lines"))
    df = (parsed.join(own, "key", "left")
          .join(matches.select("arrival_seq", "matched_key"), "arrival_seq", "left")
          .join(sib, "matched_key", "left"))
    is_pos = F.col("file_type") == POSITIONING
    home = F.when(is_pos, F.col("sib_home")).otherwise(F.col("own_home"))
    away = F.when(is_pos, F.col("sib_away")).otherwise(F.col("own_away"))
    known_parks = ballparks.select(F.col("ballpark_name").alias("ballpark"), F.lit(True).alias("park_ok")).distinct()
    codes = teams.select("team_code").distinct()
    df = (df.withColumn("home_team_code", home).withColumn("visiting_team_code", away)
          .join(known_parks, "ballpark", "left")
          .join(codes.select(F.col("team_code").alias("home_team_code"), F.lit(True).alias("home_ok")),
                "home_team_code", "left")
          .join(codes.select(F.col("team_code").alias("visiting_team_code"), F.lit(True).alias("away_ok")),
                "visiting_team_code", "left"))
    reason = (F.when(F.col("own_lines").isNull(), F.lit("no_rows"))
              .when(is_pos & (F.col("matched_key").isNull() | F.col("sib_lines").isNull()), F.lit("no_sibling"))
              .when(F.col("own_date").isNull(), F.lit("no_date"))
              .when(F.col("park_ok").isNull(), F.lit("unknown_ballpark"))
              .when(F.col("home_ok").isNull() | F.col("away_ok").isNull(), F.lit("unknown_team")))
    return df.select(
        "arrival_seq", "key", "file_type", "verified",
        F.col("ballpark").alias("ballpark_name"),
        "home_team_code", "visiting_team_code",
        F.col("own_date").alias("game_date"),
        "daily_game_number",
        reason.alias("reason"),
        F.coalesce("storable", F.lit(False)).alias("storable"),
    )
