"""Filtered, sorted, paged lookups over the platform tables.

Every filter is optional and supplied filters are ANDed. "Contains" filters
are case-sensitive ``LIKE '%value%'`` in which ``%`` and ``_`` keep their
wildcard meaning (backslashes are taken literally). Ascending sorts put nulls
last and descending sorts put them first; a unique id breaks ties, so pages
never overlap. A page is planned as a distributed top-k (``offset + limit``
rows per partition, then one merge), never a full sort of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.sequence import dense_sequence

MAX_LIMIT = 1000
DEFAULT_LIMIT = 20


def like_pattern(value: str) -> str:
    return value.replace("\\", "\\\\")


def contains(col: Column, value: str) -> Column:
    return col.like("%" + like_pattern(value) + "%")


def check_text(name: str, value, max_len: int) -> None:
    if value is not None and len(value) > max_len:
        raise ValueError(f"{name} is longer than {max_len} characters")


def check_paging(page, limit, limit_required: bool = True) -> tuple[int, int | None]:
    page = 1 if page is None else int(page)
    if page < 1:
        raise ValueError("page must be at least 1")
    if limit is None:
        return page, (DEFAULT_LIMIT if limit_required else None)
    limit = int(limit)
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIMIT}")
    return page, limit


def sort_key(col: str, ascending: bool) -> Column:
    return F.col(col).asc_nulls_last() if ascending else F.col(col).desc_nulls_first()


def direction(value, default: str) -> bool:
    """True for ascending."""
    text = (value or default).upper()
    if text not in ("ASC", "DESC"):
        raise ValueError("sort order must be ASC or DESC")
    return text == "ASC"


def paginate(df: DataFrame, order: list[Column], page: int, limit: int | None) -> DataFrame:
    """The requested page with ``position``, the 1-based rank in the full order."""
    if limit is None:
        return _rank_all(df, order)
    skip = (page - 1) * limit
    top = df.orderBy(*order).offset(skip).limit(limit) if skip else df.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return top.withColumn("position", (F.row_number().over(w) + F.lit(skip)).cast("bigint"))


def comes_after(columns: list[tuple[str, bool]], row) -> Column:
    """Rows behind ``row`` in the order of ``(column, ascending)``, with nulls placed as :func:`sort_key` does."""
    after, same = F.lit(False), F.lit(True)
    for name, ascending in columns:
        c, value = F.col(name), row[name]
        if value is None:
            behind = F.lit(False) if ascending else c.isNotNull()
        else:
            behind = (c > F.lit(value)) | c.isNull() if ascending else c < F.lit(value)
        after = after | (same & behind)
        same = same & c.eqNullSafe(F.lit(value))
    return F.coalesce(after, F.lit(False))


def _rank_all(df: DataFrame, order: list[Column]) -> DataFrame:
    """Position of every row in the full order.

    Range partitioning sorts the rows in parallel; per-partition counts give
    each partition its offset (see :func:`dense_sequence`).
    """
    return dense_sequence(df, order, "position")


def count_pages(filtered: DataFrame, limit: int | None) -> DataFrame:
    """Total rows before paging and the page count (1 page without a limit)."""
    total = F.count(F.lit(1)).cast("bigint")
    agg = filtered.agg(total.alias("total"))
    pages = (F.when(F.col("total") == 0, F.lit(0).cast("bigint")) if limit is None else
             ((F.col("total") + F.lit(limit - 1)) / F.lit(limit)).cast("bigint"))
    if limit is None:
        pages = F.when(F.col("total") > 0, F.lit(1).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    return agg.select("total", pages.alias("pages"))


# --- pitches ------------------------------------------------------------------------

PITCH_EQUALITY = ("game_id", "pitcher_id", "batter_id", "catcher_id", "inning", "top_or_bottom", "outs",
                  "strikes", "balls", "auto_pitch_type", "play_result", "date", "pitch_call")
PITCH_TIE_BREAK = ("game_id", "source_key", "source_line")


def filter_pitches(pitch: DataFrame, date_range_start=None, date_range_end=None, **filters) -> DataFrame:
    unknown = set(filters) - set(PITCH_EQUALITY)
    if unknown:
        raise ValueError(f"unknown pitch filters: {sorted(unknown)}")
    if filters.get("inning") is not None and int(filters["inning"]) < 1:
        raise ValueError("inning must be at least 1")
    for name, hi in (("outs", 3), ("strikes", 3), ("balls", 4)):
        if filters.get(name) is not None and not 0 <= int(filters[name]) <= hi:
            raise ValueError(f"{name} must be between 0 and {hi}")
    cond = F.lit(True)
    for name, value in filters.items():
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    if date_range_start is not None and date_range_end is not None:
        cond = cond & F.col("date").between(F.lit(date_range_start).cast("date"), F.lit(date_range_end).cast("date"))
    return pitch.where(cond)


def find_pitches(pitch: DataFrame, page=None, limit=None, sort_order=None, after=None, **filters) -> DataFrame:
    """Pitches sorted by date ascending, then time (default descending).

    ``after`` is the last row of the page before, in place of ``page``: however
    far back a page is, only its own rows are then sorted out.
    """
    if after is not None and page is not None:
        raise ValueError("give either page or after")
    page, limit = check_paging(page, limit)
    columns = [("date", True), ("time", direction(sort_order, "DESC")), *((c, True) for c in PITCH_TIE_BREAK)]
    order = [sort_key(*c) for c in columns]
    found = filter_pitches(pitch, **filters)
    if after is None:
        return paginate(found, order, page, limit)
    return paginate(found.where(comes_after(columns, after)), order, 1, limit).withColumn("position", F.col("position") + F.lit(after["position"]))


# --- games --------------------------------------------------------------------------

def game_view(games: DataFrame, teams: DataFrame, ballparks: DataFrame) -> DataFrame:
    home = teams.select(F.col("team_code").alias("home_team_code"), F.col("team_name").alias("home_team_name"))
    away = teams.select(F.col("team_code").alias("visiting_team_code"),
                        F.col("team_name").alias("visiting_team_name"))
    parks = ballparks.select("ballpark_name")
    return (games.join(home, "home_team_code").join(away, "visiting_team_code").join(parks, "ballpark_name")
            .select("game_id", "home_team_name", "visiting_team_name", "ballpark_name", "date"))


def filter_games(view: DataFrame, home_team_name=None, visiting_team_name=None, ballpark_name=None,
                 date=None) -> DataFrame:
    for name, value in (("home_team_name", home_team_name), ("visiting_team_name", visiting_team_name),
                        ("ballpark_name", ballpark_name)):
        check_text(name, value, 100)
    check_text("date", date, 50)
    cond = F.lit(True)
    if home_team_name is not None:
        cond = cond & (F.col("home_team_name") == home_team_name)
    if visiting_team_name is not None:
        cond = cond & (F.col("visiting_team_name") == visiting_team_name)
    if ballpark_name is not None:
        cond = cond & contains(F.col("ballpark_name"), ballpark_name)
    if date is not None:
        cond = cond & contains(F.date_format("date", "yyyy-MM-dd"), date)
    return view.where(cond)


def find_games(games: DataFrame, teams: DataFrame, ballparks: DataFrame, page=None, limit=None,
               sort_order=None, **filters) -> DataFrame:
    page, limit = check_paging(page, limit)
    asc = direction(sort_order, "DESC")
    filtered = filter_games(game_view(games, teams, ballparks), **filters)
    out = paginate(filtered, [sort_key("date", asc), F.col("game_id").asc()], page, limit)
    return out.select("position", "game_id", "home_team_name", "visiting_team_name", "ballpark_name", "date")


# --- players ------------------------------------------------------------------------

def player_view(players: DataFrame, teams: DataFrame) -> DataFrame:
    t = teams.select("team_code", "team_id", "team_name")
    return players.join(t, "team_code", "left")


def filter_players(view: DataFrame, player_id=None, team_id=None, player_pitching_handedness=None,
                   player_batting_handedness=None, team_name=None, player_name=None) -> DataFrame:
    cond = F.lit(True)
    for name, value in (("player_id", player_id), ("team_id", team_id),
                        ("player_pitching_handedness", player_pitching_handedness),
                        ("player_batting_handedness", player_batting_handedness)):
        if value is not None:
            cond = cond & (F.col(name) == F.lit(str(value)))
    if team_name is not None:
        cond = cond & contains(F.col("team_name"), team_name)
    if player_name is not None:
        cond = cond & contains(F.col("player_name"), player_name)
    return view.where(cond)


def find_players(players: DataFrame, teams: DataFrame, page=None, limit=None, sort_order=None,
                 **filters) -> DataFrame:
    page, limit = check_paging(page, limit)
    asc = direction(sort_order, "ASC")
    filtered = filter_players(player_view(players, teams), **filters)
    out = paginate(filtered, [sort_key("player_name", asc), F.col("player_id").asc()], page, limit)
    return out.select("position", "player_id", "player_name", "player_pitching_handedness",
                      "player_batting_handedness", "team_name")


# --- teams --------------------------------------------------------------------------

def team_view(teams: DataFrame, ballparks: DataFrame) -> DataFrame:
    parks = ballparks.select(F.col("ballpark_name").alias("home_ballpark_name"), "ballpark_id", "city", "state")
    joined = teams.join(parks, "home_ballpark_name")
    return joined.select("team_id", "team_name", "league", "home_ballpark_name", F.struct(
        "ballpark_id", F.col("home_ballpark_name").alias("ballpark_name"), "city", "state",
        F.lit(None).cast("string").alias("dimensions")).alias("ballpark"))


def filter_teams(view: DataFrame, home_ballpark_name=None, team_name=None, league=None) -> DataFrame:
    check_text("home_ballpark_name", home_ballpark_name, 100)
    check_text("team_name", team_name, 100)
    cond = F.lit(True)
    if home_ballpark_name is not None:
        cond = cond & F.col("home_ballpark_name").like(like_pattern(home_ballpark_name))
    if team_name is not None:
        cond = cond & contains(F.col("team_name"), team_name)
    if league is not None:
        cond = cond & contains(F.lower(F.col("league")), league)
    return view.where(cond)


def find_teams(teams: DataFrame, ballparks: DataFrame, page=None, limit=None, sort_order=None,
               **filters) -> DataFrame:
    page, limit = check_paging(page, limit, limit_required=False)
    asc = direction(sort_order, "DESC")
    filtered = filter_teams(team_view(teams, ballparks), **filters)
    out = paginate(filtered, [sort_key("team_name", asc), F.col("team_id").asc()], page, limit)
    return out.select("position", "team_id", "team_name", "league", "ballpark")


# --- ballparks ----------------------------------------------------------------------

def ballpark_view(ballparks: DataFrame) -> DataFrame:
    return ballparks.select("ballpark_id", "ballpark_name", F.lit(None).cast("string").alias("dimensions"),
                            "city", "state")


def filter_ballparks(view: DataFrame, ballpark_name=None, city=None, state=None) -> DataFrame:
    check_text("ballpark_name", ballpark_name, 100)
    check_text("city", city, 100)
    check_text("state", state, 2)
    cond = F.lit(True)
    for name, value in (("ballpark_name", ballpark_name), ("city", city), ("state", state)):
        if value is not None:
            cond = cond & contains(F.col(name), value)
    return view.where(cond)


def find_ballparks(ballparks: DataFrame, page=None, limit=None, sort_order=None, **filters) -> DataFrame:
    page, limit = check_paging(page, limit, limit_required=False)
    asc = direction(sort_order, "ASC")
    filtered = filter_ballparks(ballpark_view(ballparks), **filters)
    out = paginate(filtered, [sort_key("ballpark_name", asc), F.col("ballpark_id").asc()], page, limit)
    return out.select("position", "ballpark_id", "ballpark_name", "dimensions", "city", "state")


# --- JSON export --------------------------------------------------------------------

def export_json(df: DataFrame, keep=("position",)) -> DataFrame:
    """One JSON object per row: nulls kept, NaN and infinities as null, dates as text."""
    cols = []
    for field in df.schema.fields:
        if field.name in keep:
            continue
        c = F.col(field.name)
        if field.dataType.typeName() in ("double", "float"):
            c = F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)
        elif field.dataType.typeName() == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.alias(field.name))
    return df.select(*keep, F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("json"))
