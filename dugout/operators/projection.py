"""Typed projections of tracking lines and detection of unstorable lines.

Raw lines carry every CSV cell as text under the header's snake-case name.
The pitch projection keeps the 144 stored header columns (vendor player ids
and the six identifying columns are not stored); the positioning projection
keeps 27. Integer, double and date columns convert with the rules of
:mod:`dugout.functions.cells`; other text is kept as written, except missing
cells, which become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions import cells

LINE_KEY = ["file_key", "line_no"]

# Raw pitch-line columns that are not stored as pitch columns: the vendor's own
# player ids, the game's team codes and the player names (stored as our ids).
PITCH_NOT_STORED = ("pitcher_id", "batter_id", "catcher_id", "home_team", "away_team",
                    "pitcher", "batter", "catcher", "catcher_team")

# Raw name -> stored pitch column name, where they differ.
PITCH_RENAMES = {"pitch_no": "pitch_number", "batter_team": "batter_team_code",
                 "pitcher_team": "pitcher_team_code", "top_bottom": "top_or_bottom"}

# Stored pitch columns by type; every other stored column is a double measurement.
PITCH_INT_COLUMNS = ("balls", "inning", "outs", "outs_on_play", "pa_of_inning", "pitch_number",
                     "pitch_of_pa", "runs_scored", "strikes")
PITCH_DATE_COLUMNS = ("date",)
PITCH_TEXT_COLUMNS = (
    "auto_hit_type", "auto_pitch_type", "batter_side", "batter_team_code",
    "catcher_throw_catch_confidence", "catcher_throw_location_confidence",
    "catcher_throw_release_confidence", "catcher_throws", "hit_landing_confidence",
    "hit_launch_confidence", "k_or_bb", "local_date_time", "notes", "pitch_call",
    "pitch_location_confidence", "pitch_movement_confidence", "pitch_release_confidence",
    "pitcher_set", "pitcher_team_code", "pitcher_throws", "play_result", "tagged_hit_type",
    "tagged_pitch_type", "tilt", "time", "top_or_bottom",
)

# Measurements of pitch files, stored as doubles.
PITCH_MEASUREMENTS = tuple("""
    angle ax0 ay0 az0 base_position_x base_position_y base_position_z bearing catch_position_x catch_position_y catch_position_z
    contact_position_x contact_position_y contact_position_z direction distance effective_velo exchange_time exit_speed extension
    hang_time hit_spin_axis hit_spin_rate
    hit_trajectory_xc0 hit_trajectory_xc1 hit_trajectory_xc2 hit_trajectory_xc3 hit_trajectory_xc4 hit_trajectory_xc5
    hit_trajectory_xc6 hit_trajectory_xc7 hit_trajectory_xc8
    hit_trajectory_yc0 hit_trajectory_yc1 hit_trajectory_yc2 hit_trajectory_yc3 hit_trajectory_yc4 hit_trajectory_yc5
    hit_trajectory_yc6 hit_trajectory_yc7 hit_trajectory_yc8
    hit_trajectory_zc0 hit_trajectory_zc1 hit_trajectory_zc2 hit_trajectory_zc3 hit_trajectory_zc4 hit_trajectory_zc5
    hit_trajectory_zc6 hit_trajectory_zc7 hit_trajectory_zc8
    horz_appr_angle horz_break horz_rel_angle induced_vert_break last_tracked_distance max_height measured_duration pfxx pfxz
    pitch_last_measured_x pitch_last_measured_y pitch_last_measured_z
    pitch_trajectory_xc0 pitch_trajectory_xc1 pitch_trajectory_xc2 pitch_trajectory_yc0 pitch_trajectory_yc1 pitch_trajectory_yc2
    pitch_trajectory_zc0 pitch_trajectory_zc1 pitch_trajectory_zc2
    plate_loc_height plate_loc_side pop_time position_at_110_x position_at_110_y position_at_110_z rel_height rel_side rel_speed
    speed_drop spin_axis spin_rate throw_position_x throw_position_y throw_position_z throw_speed
    throw_trajectory_xc0 throw_trajectory_xc1 throw_trajectory_xc2 throw_trajectory_yc0 throw_trajectory_yc1 throw_trajectory_yc2
    throw_trajectory_zc0 throw_trajectory_zc1 throw_trajectory_zc2
    time_to_base vert_appr_angle vert_break vert_rel_angle vx0 vy0 vz0 x0 y0 z0 zone_speed zone_time""".split())

FIELDERS = ("first_b", "second_b", "third_b", "ss", "lf", "cf", "rf")
FIELDER_ROLES = {"first_b": "1B", "second_b": "2B", "third_b": "3B", "ss": "SS", "lf": "LF",
                 "cf": "CF", "rf": "RF"}
POSITION_COLUMNS = tuple(f"{p}_position_at_release_{axis}" for p in sorted(FIELDERS) for axis in ("x", "z"))
SHARED_COLUMNS = ("date", "time", "pitch_call", "play_result")

# Cells of the two kinds of delivered files, under their column names in the line tables.
_RAW_NAMES = {stored: raw for raw, stored in PITCH_RENAMES.items()}
PITCH_LINE_COLUMNS = (*(_RAW_NAMES.get(c, c) for c in (*PITCH_INT_COLUMNS, *PITCH_DATE_COLUMNS, *PITCH_TEXT_COLUMNS)),
                      *PITCH_NOT_STORED, *PITCH_MEASUREMENTS)
POSITIONING_LINE_COLUMNS = ("pitch_no", "date", "time", "pitcher_team", "pitch_call", "play_result", "detected_shift",
                            *(f"{p}_name" for p in FIELDERS), *POSITION_COLUMNS)


def pitch_column_map(raw_columns) -> list[tuple[str, str, str]]:
    """(raw name, stored name, type) for each stored pitch column, in raw order."""
    out = []
    for raw in raw_columns:
        if raw in LINE_KEY or raw in PITCH_NOT_STORED:
            continue
        name = PITCH_RENAMES.get(raw, raw)
        if name in PITCH_INT_COLUMNS:
            kind = "int"
        elif name in PITCH_DATE_COLUMNS:
            kind = "date"
        elif name in PITCH_TEXT_COLUMNS:
            kind = "string"
        else:
            kind = "double"
        out.append((raw, name, kind))
    return out


def positioning_column_map() -> list[tuple[str, str, str]]:
    """(raw name, output name, type) for the positioning projection."""
    out = [("pitch_no", "pitch_number", "int"), ("date", "date", "date"),
           ("detected_shift", "detected_shift", "string"), ("pitch_call", "pitch_call", "string"),
           ("play_result", "play_result", "string"), ("time", "time", "string")]
    out += [(c, c, "double") for c in POSITION_COLUMNS]
    out.append(("pitcher_team", "fielding_team_code", "string"))
    out += [(f"{p}_name", f"{p}_name", "string") for p in FIELDERS]
    return out


def convert_sql(raw: str, name: str, kind: str, undefined_as_null: str) -> str:
    """SQL text of one stored column; in the named one the exact text ``Undefined`` also means missing."""
    return f"{cells.sql_convert(raw, kind, also_undefined=name == undefined_as_null)} AS {cells.q(name)}"


# In pitch files a play result of ``Undefined`` is a value: the pitch ended no play.
PITCH_UNDEFINED_AS_NULL = "pitcher_set"
POSITIONING_UNDEFINED_AS_NULL = "play_result"


def project_pitches(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed pitch columns per line (``pitcher_set`` also drops ``Undefined``)."""
    mapping = pitch_column_map(rows.columns)
    return rows.selectExpr(*[cells.q(c) for c in (*LINE_KEY, *keep)],
                           *[convert_sql(raw, name, kind, PITCH_UNDEFINED_AS_NULL) for raw, name, kind in mapping])


def project_positioning(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed positioning columns per line (``play_result`` also drops ``Undefined``)."""
    return rows.selectExpr(*[cells.q(c) for c in (*LINE_KEY, *keep)],
                           *[convert_sql(raw, name, kind, POSITIONING_UNDEFINED_AS_NULL)
                             for raw, name, kind in positioning_column_map()])


def bad_columns_sql(mapping) -> str:
    """SQL text: sorted names of typed columns whose present cell does not convert."""
    flags = [f"CASE WHEN {cells.sql_bad(raw, kind)} THEN '{name}' END"
             for raw, name, kind in mapping if kind != "string"]
    return f"array_sort(array_compact(array({', '.join(flags)})))"


def bad_columns(mapping) -> F.Column:
    return F.expr(bad_columns_sql(mapping))


def spread(lines: DataFrame) -> DataFrame:
    """The lines dealt anew over the tasks.

    Converting the cells of a line takes much longer than reading them, and a
    single task can read all lines of a large file.
    """
    return lines.repartition(*LINE_KEY)


def has_bad_cell(mapping) -> F.Column:
    """True when any typed cell of the line does not convert."""
    flags = [cells.sql_bad(raw, kind) for raw, _, kind in mapping if kind != "string"]
    return F.expr("(" + " OR ".join(flags) + ")")


def split_rejects(pitch_rows: DataFrame, positioning_rows: DataFrame) -> DataFrame:
    """Lines with at least one present typed cell that does not convert."""
    def side(rows, mapping):
        typed = [raw for raw, _, kind in mapping if kind != "string"]
        return (rows.select(*LINE_KEY, *typed)
                .selectExpr(*LINE_KEY, f"{bad_columns_sql(mapping)} AS bad_columns")
                .where(F.size("bad_columns") > 0))
    return side(pitch_rows, pitch_column_map(pitch_rows.columns)).unionByName(
        side(positioning_rows, positioning_column_map()))
