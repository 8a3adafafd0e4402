"""The pitch table: inserts of a game's first pitch file, updates by later files.

* A game's first admitted pitch-data file inserts its storable lines, with
  duplicate pitch numbers kept and positioning columns null.
* A later pitch-data file overwrites the pitch columns (nulls included) of
  every row with the same (game, pitch_number); it never adds or removes rows.
* A positioning file does the same for the positioning columns. ``date``,
  ``time``, ``pitch_call`` and ``play_result`` exist in both kinds of file; for
  them the file applied last wins, whatever its kind.

Within one batch of files, the last applicable line per (game, pitch_number)
is found with one aggregation (``max_by`` over the apply order), then joined
to the rows, so any number of update files costs two joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions import cells
from dugout.functions.cells import q
from dugout.functions.ids import stable_id_sql
from dugout.operators import projection as P

PITCH_PLAYER_ROLES = (("pitcher_id", "pitcher", "pitcher_team"), ("batter_id", "batter", "batter_team"),
                      ("catcher_id", "catcher", "catcher_team"))
# Ids by which pitches are looked up; files carry Bloom filters of them.
LOOKUP_IDS = ("game_id", "pitcher_id", "batter_id", "catcher_id")
FIELDER_ID_COLUMNS = tuple(f"{p}_player_id" for p in P.FIELDERS)
ROW_KEY = ["game_id", "pitch_number"]
APPLY_ORDER = ["effect_seq", "released", "arrival_seq", "line_no"]


def player_id_of(name: str, team: str) -> F.Column:
    """Id of the named player on that team (the player table derives the same id)."""
    return F.expr(player_id_sql(name, team))


def pitch_columns(raw_columns) -> list[str]:
    """Stored pitch columns (from a pitch file), including the three player ids."""
    return [name for _, name, _ in P.pitch_column_map(raw_columns)] + [c for c, _, _ in PITCH_PLAYER_ROLES]


def positioning_only_columns() -> list[str]:
    return ["detected_shift", *P.POSITION_COLUMNS, *FIELDER_ID_COLUMNS]


def table_columns(raw_columns) -> list[str]:
    return ["game_id", *pitch_columns(raw_columns), *positioning_only_columns()]


def player_id_sql(name: str, team: str) -> str:
    """SQL text of the player id of a named (name, team) pair; null without a name."""
    return f"(CASE WHEN NOT {cells.sql_missing(name)} THEN {stable_id_sql('player', name, team)} END)"


def project_pitch_lines(lines: DataFrame, keep: tuple[str, ...], raw_columns) -> DataFrame:
    """Pitch lines as stored pitch values, keeping the delivery columns in ``keep``.

    ``raw_columns`` are the columns of the raw pitch-line table.
    """
    ids = [f"{player_id_sql(name, team)} AS {q(col)}" for col, name, team in PITCH_PLAYER_ROLES]
    values = [P.convert_sql(raw, name, kind, P.PITCH_UNDEFINED_AS_NULL)
              for raw, name, kind in P.pitch_column_map(raw_columns)]
    return lines.selectExpr(*[q(c) for c in (*P.LINE_KEY, *keep)], *values, *ids)


def project_positioning_lines(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    ids = [f"{player_id_sql(p + '_name', 'pitcher_team')} AS {q(p + '_player_id')}" for p in P.FIELDERS]
    values = [P.convert_sql(raw, name, kind, P.POSITIONING_UNDEFINED_AS_NULL) for raw, name, kind in P.positioning_column_map()
              if name not in ("fielding_team_code",) and not name.endswith("_name")]
    return lines.selectExpr(*[q(c) for c in (*P.LINE_KEY, *keep)], *values, *ids)


def inserted_rows(projected_insert_lines: DataFrame, raw_columns, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of insert loads, positioning columns null.

    ``source_key`` and ``source_line`` record the inserting file line; they
    identify a row even when a file repeats a pitch number.
    """
    pos = [F.lit(None).cast("double" if c in P.POSITION_COLUMNS else "string").alias(c)
           for c in positioning_only_columns()]
    return projected_insert_lines.select(*keep, "game_id", "game_date", *pitch_columns(raw_columns), *pos,
                                         F.col("file_key").alias("source_key"),
                                         F.col("line_no").alias("source_line"))


def latest_per_pitch(projected: DataFrame, value_cols: list[str], prefix: str) -> DataFrame:
    """The last line per (game_id, pitch_number) in apply order, as one struct column."""
    order = F.struct(*[F.col(c) for c in APPLY_ORDER])
    return (projected.where(F.col("pitch_number").isNotNull())
            .groupBy(*ROW_KEY)
            .agg(F.max_by(F.struct(*value_cols), order).alias(prefix), F.max(order).alias(f"{prefix}_order")))


def pitch_history(inserted: DataFrame, pitch_updates: DataFrame, positioning_updates: DataFrame, raw_columns) -> DataFrame:
    """Every state of every stored pitch, with the deliveries between which it held.

    ``inserted`` holds :func:`inserted_rows` with their ``effect_seq``; the
    updates are projected lines. A row held from delivery ``valid_from`` until
    ``valid_to`` (exclusive; null for the current one). All changes of a
    pitch by one delivery count as one.
    """
    def changes(lines, columns, prefix):
        order = F.struct(*[F.col(c) for c in APPLY_ORDER])
        return lines.where(F.col("pitch_number").isNotNull()).groupBy(*ROW_KEY, "effect_seq").agg(
            F.max_by(F.struct(*columns), order).alias(prefix), F.max(order).alias(f"{prefix}_order"))

    pcols = [c for c in pitch_columns(raw_columns) if c != "pitch_number"]
    both = changes(pitch_updates, pcols, "pu").join(
        changes(positioning_updates, positioning_only_columns() + list(P.SHARED_COLUMNS), "po"), [*ROW_KEY, "effect_seq"], "full")
    so_far = Window.partitionBy(*ROW_KEY).orderBy("effect_seq").rowsBetween(Window.unboundedPreceding, 0)
    latest = ["pu", "pu_order", "po", "po_order"]
    states = both.select(*ROW_KEY, F.col("effect_seq").alias("valid_from"), *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in latest])
    unchanged = inserted.withColumnRenamed("effect_seq", "valid_from").select(
        "*", *[F.lit(None).cast(states.schema[c].dataType).alias(c) for c in latest])
    rows = unchanged.unionByName(inserted.drop("effect_seq").join(states, ROW_KEY))
    # A file that waited for a delivery takes effect with it: the state in between never held.
    until = F.lead("valid_from").over(Window.partitionBy("source_key", "source_line").orderBy("valid_from", F.expr("pu IS NOT NULL OR po IS NOT NULL")))
    return rows.withColumn("valid_to", until).where("valid_to IS NULL OR valid_to > valid_from").selectExpr("valid_from", "valid_to", *updated_columns(raw_columns))


def held_at(history: DataFrame, effect_seq: int) -> DataFrame:
    """The pitch table as delivery ``effect_seq`` left it."""
    return history.where((F.col("valid_from") <= effect_seq) & (F.col("valid_to").isNull() | (F.col("valid_to") > effect_seq))).drop(
        "valid_from", "valid_to")


def apply_updates(rows: DataFrame, pitch_latest: DataFrame | None, pos_latest: DataFrame | None,
                  raw_columns) -> DataFrame:
    """Overwrite matched rows' columns with the latest update values."""
    out = rows
    if pitch_latest is not None:
        out = out.join(pitch_latest, ROW_KEY, "left")
    else:
        out = out.withColumn("pu", F.lit(None)).withColumn("pu_order", F.lit(None))
    if pos_latest is not None:
        out = out.join(pos_latest, ROW_KEY, "left")
    else:
        out = out.withColumn("po", F.lit(None)).withColumn("po_order", F.lit(None))
    return out.selectExpr(*updated_columns(raw_columns))


def updated_columns(raw_columns) -> list[str]:
    """SQL text of a row's columns after its latest updates ``pu`` and ``po``, which may be null."""
    pcols = [c for c in pitch_columns(raw_columns) if c != "pitch_number"]
    ocols = positioning_only_columns()
    po_last = "(po IS NOT NULL AND (pu IS NULL OR po_order > pu_order))"
    exprs = []
    for c in table_columns(raw_columns):
        if c in ("game_id", "pitch_number"):
            exprs.append(q(c))
        elif c in P.SHARED_COLUMNS:
            exprs.append(f"CASE WHEN {po_last} THEN po.{q(c)} WHEN pu IS NOT NULL THEN pu.{q(c)} "
                         f"ELSE {q(c)} END AS {q(c)}")
        elif c in pcols:
            exprs.append(f"CASE WHEN pu IS NOT NULL THEN pu.{q(c)} ELSE {q(c)} END AS {q(c)}")
        elif c in ocols:
            exprs.append(f"CASE WHEN po IS NOT NULL THEN po.{q(c)} ELSE {q(c)} END AS {q(c)}")
    return [*exprs, "source_key", "source_line", "game_date"]
