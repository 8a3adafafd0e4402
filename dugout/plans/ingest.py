"""The tracking load: deliveries in, team/ballpark/player/game/pitch tables out.

One *run* applies a set of notifications to the tables left by the previous
run (none for the first). The steps, all Spark jobs:

1. new notification records are numbered after the ones already seen;
2. these deliveries, and positioning files that still wait, are classified,
   summarised, matched to their sibling pitch file and resolved to a game.
   Decisions come from :func:`dugout.operators.admission.decide_ingest` and
   the state of their games; earlier deliveries are not looked at again;
3. the run's decisions are written **before** any table; a retried run finds
   its recorded decisions and reuses them;
4. the effects of this run's admitted deliveries are applied: games created
   or promoted, player sightings merged into the player table, stub teams
   added, pitch rows inserted or updated in the affected game-date
   partitions only, and rejected deliveries and lines written with reasons;
5. the run's tables are published together as one version.

Every table version is keyed by run number, so a retry rebuilds exactly its
own versions from the state the run started from. A run writes the game dates
of the pitch table that it touches, whole, and leaves the others as they are.
Of line tables partitioned by landing day it reads only the days of its files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.ids import stable_id
from dugout.operators import admission as A
from dugout.operators import files as FL
from dugout.operators import league as LG
from dugout.operators import pitches as PT
from dugout.operators import players as PL
from dugout.operators import projection as P
from dugout.session import configure, new_work_dir
from dugout.sources.notifications import read_object_events
from dugout.sources.seed import read_seed
from dugout.sources.tables import TableStore, raw_path, read_raw

DELIVERY_COLUMNS = ["arrival_seq", "message_id", "record_index", "sent_at", "key", "file_name"]
LOG_SCHEMA = (
    "arrival_seq bigint, message_id string, record_index int, sent_at timestamp_ntz, key string, "
    "file_name string, decision string, reason string, effect_seq bigint, home_team_code string, "
    "visiting_team_code string, game_date date, daily_game_number int, file_type string, verified boolean, "
    "ballpark_name string, storable boolean, matched_key string, released int, run_id bigint")
SUMMARY_SCHEMA = ("file_key string, file_type string, home_team_code string, away_team_code string, "
                  "game_date date, date_ok boolean, line_count bigint, storable boolean")
GAME_SCHEMA = ("game_id string, home_team_code string, visiting_team_code string, date date, "
               "daily_game_number int, ballpark_name string, verified boolean, rows_seq bigint")
PLAYER_SCHEMA = ("player_id string, player_name string, team_code string, "
                 "player_pitching_handedness string, player_batting_handedness string")
REJECT_SCHEMA = "arrival_seq bigint, file_key string, line_no int, reason string"
DECISION_OUTPUT = ["arrival_seq", "key", "decision", "reason", "effect_seq", "home_team_code",
                   "visiting_team_code", "game_date", "daily_game_number"]
GAME_OUTPUT = ["game_id", "home_team_code", "visiting_team_code", "date", "daily_game_number",
               "ballpark_name", "verified"]


#: Column by which line tables may be partitioned: the first three folders of a file's key.
LANDING_DAY = "landing_day"


@dataclass
class TrackingInputs:
    """Raw inputs of the load.

    ``landed`` holds the keys (``key``) of the whole landing area, in which
    positioning files look for their sibling; by default those of ``events`` and earlier runs.
    """
    events: DataFrame
    pitch_rows: DataFrame
    positioning_rows: DataFrame
    seed_docs: DataFrame
    landed: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "TrackingInputs":
        return cls(read_raw(spark, folder, "object_events"), read_raw(spark, folder, "pitch_rows"),
                   read_raw(spark, folder, "positioning_rows"), read_raw(spark, folder, "seed_docs"))


def game_id_col() -> F.Column:
    return stable_id("game", *A.GAME_KEY)


def seed_tables(seed_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Seeded team and ballpark tables (one row per team or ballpark).

    Both are joined several times by the load; materialising them keeps the
    seed's JSON parsing and aggregation out of every later plan.
    """
    entries = read_seed(seed_docs)
    return LG.seed_teams(entries).checkpoint(eager=True), LG.seed_ballparks(entries).checkpoint(eager=True)


def _scalar(df: DataFrame, expr: F.Column, default):
    value = df.agg(expr.alias("v")).first()["v"]
    return default if value is None else value


def landing_day(key: str) -> F.Column:
    return F.substring_index(key, "/", 3)


def by_landing_day(rows: DataFrame, path: str) -> DataFrame:
    """A line table written to ``path`` in partitions by landing day, sorted by file. A busy day spreads over tasks."""
    placed = rows.withColumn(LANDING_DAY, landing_day("file_key"))
    (placed.repartitionByRange(LANDING_DAY, "file_key").sortWithinPartitions(LANDING_DAY, "file_key", "line_no")
     .write.mode("overwrite").partitionBy(LANDING_DAY).parquet(path))
    # Without lines there is no file to take the columns from.
    return rows.sparkSession.read.schema(placed.schema).parquet(path)


def lines_of(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Lines that may belong to the files in ``keys`` (``file_key``): of a partitioned table, those of their landing days."""
    if LANDING_DAY not in rows.columns:
        return rows
    # One small row for each day reaches the Spark driver.
    days = [row["d"] for row in keys.select(landing_day("file_key").alias("d")).distinct().collect()]
    return rows.where(F.col(LANDING_DAY).isin(days)).drop(LANDING_DAY)


def decision_log(store: TableStore, before: int | None = None) -> DataFrame:
    """The last decision on every delivery; waiting ones are decided again by later runs."""
    rows = store.read_run_partitions("decisions", store.spark.createDataFrame([], LOG_SCHEMA), before).drop("run")
    if len(store.run_partitions("decisions", before)) < 2:
        return rows
    others = [c for c in rows.columns if c != "arrival_seq"]
    return rows.groupBy("arrival_seq").agg(F.max_by(F.struct(*others), "run_id").alias("d")).select("arrival_seq", "d.*")


def record_decisions(store: TableStore, inputs: TrackingInputs, run: int, teams: DataFrame,
                     ballparks: DataFrame) -> DataFrame:
    """Decide this run's deliveries and those still waiting, and write the decisions."""
    spark = inputs.events.sparkSession
    if run in store.run_partitions("decisions"):
        return store.read_run("decisions", run)
    prior = decision_log(store, before=run)
    records = read_object_events(inputs.events)
    first_run = not store.run_partitions("decisions", before=run)
    landed = inputs.landed
    if landed is None:
        landed = records.select("key").unionByName(prior.select("key"))
    if not first_run:
        records = records.join(prior.select("message_id").distinct(), "message_id", "left_anti")
    start = 1 if first_run else _scalar(prior, F.max("arrival_seq"), 0) + 1
    fresh = FL.number_deliveries(records, start).select(*DELIVERY_COLUMNS)
    waiting = prior.where(is_pending(F.col("decision"), F.col("reason"))).select(*DELIVERY_COLUMNS)
    # Manifest-level frames hold one row per delivered file; checkpointing them
    # keeps the later plans small instead of re-deriving them in every join.
    classified = FL.classify_files(waiting.unionByName(fresh)).checkpoint(eager=True)
    matches = FL.match_pitch_file(classified, landed).checkpoint(eager=True)

    empty_summary = spark.createDataFrame([], SUMMARY_SCHEMA)
    known = store.read_run_partitions("file_summaries", empty_summary, before=run)
    needed = classified.select(F.col("key").alias("file_key")).unionByName(
        matches.select(F.col("matched_key").alias("file_key")).dropna()).distinct().join(known, "file_key", "left_anti")
    new_summaries = FL.summarize_files(lines_of(inputs.pitch_rows, needed).join(needed, "file_key", "left_semi"),
                                       lines_of(inputs.positioning_rows, needed).join(needed, "file_key", "left_semi"))
    store.write_run_partition(new_summaries, "file_summaries", run)
    summaries = store.read_run_partitions("file_summaries", empty_summary, before=run + 1).drop("run")

    resolved = FL.resolve_games(classified, summaries, matches, teams, ballparks).checkpoint(eager=True)
    games = store.read_or("game", spark.createDataFrame([], GAME_SCHEMA), before=run).withColumnRenamed("date", "game_date")
    computed = A.decide_ingest(classified, resolved, matches, prior.select("key", "arrival_seq"), games)
    decided = computed.join(classified.select(*[c for c in DELIVERY_COLUMNS if c != "key"]), "arrival_seq").withColumn(
        "run_id", F.lit(run).cast("bigint"))
    store.write_run_partition(decided.select(*prior.columns), "decisions", run)
    return store.read_run("decisions", run)


def merge_games(prior_games: DataFrame, admitted: DataFrame) -> DataFrame:
    """Games after applying admitted decisions: creates add a game with the
    creating file's ballpark, creates and promotes of verified files set
    ``verified``; a game is never demoted. ``rows_seq`` is the delivery that
    inserted the game's pitches, null if none of its lines could be stored."""
    changes = admitted.where(F.col("decision").isin("create", "promote")).select(
        *A.GAME_KEY, F.when(F.col("decision") == "create", F.col("ballpark_name")).alias("ballpark_name"),
        "verified", F.when((F.col("decision") == "create") & F.col("storable"), F.col("effect_seq")).alias("rows_seq"),
        F.col("effect_seq").alias("o"))
    known = prior_games.select(
        "home_team_code", "visiting_team_code", F.col("date").alias("game_date"), "daily_game_number",
        "ballpark_name", "verified", "rows_seq", F.lit(0).cast("bigint").alias("o"))
    games = known.unionByName(changes).groupBy(*A.GAME_KEY).agg(
        F.min(F.when(F.col("ballpark_name").isNotNull(), F.struct("o", "ballpark_name"))).alias("b"),
        F.bool_or("verified").alias("verified"), F.min("rows_seq").alias("rows_seq"))
    return games.select(game_id_col().alias("game_id"), "home_team_code", "visiting_team_code",
                        F.col("game_date").alias("date"), "daily_game_number",
                        F.col("b.ballpark_name").alias("ballpark_name"), "verified", "rows_seq")


def admitted_sightings(inputs: TrackingInputs, admitted: DataFrame) -> DataFrame:
    """Player sightings on the lines of admitted deliveries."""
    lines_p = _lines(inputs.pitch_rows, admitted.where(F.col("file_type") == FL.PITCH_DATA))
    lines_o = _lines(inputs.positioning_rows, admitted.where(F.col("file_type") == FL.POSITIONING))
    return PL.player_sightings(lines_p, lines_o)


def is_pending(decision: F.Column, reason: F.Column) -> F.Column:
    """Decisions that a later delivery can still change."""
    return (decision == F.lit("held")) | ((decision == F.lit("reject")) & (reason == F.lit("no_sibling")))


def _lines(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    d = deliveries.select(F.col("key").alias("file_key"), "arrival_seq", "effect_seq", "released", "decision",
                          *A.GAME_KEY, game_id_col().alias("game_id"))
    return rows.join(d, "file_key")


@dataclass
class RunLines:
    """Lines of a run's admitted deliveries, with their delivery's columns.

    ``pitches`` and ``positions`` hold typed values and ``bad``, true if a cell does not fit its column.
    """
    sightings: DataFrame
    pitches: DataFrame
    positions: DataFrame
    raw_columns: list[str]


LINE_DELIVERY = ("effect_seq", "released", "arrival_seq", "decision", "game_id", "game_date")


def typed_lines(pitch_lines: DataFrame, positioning_lines: DataFrame, keep: tuple[str, ...], raw_columns) -> tuple[DataFrame, DataFrame]:
    """Lines with typed values, player ids and the flag ``bad``."""
    p_bad = P.has_bad_cell(P.pitch_column_map(raw_columns))
    o_bad = P.has_bad_cell(P.positioning_column_map())
    return (PT.project_pitch_lines(pitch_lines.withColumn("bad", p_bad), (*keep, "bad"), raw_columns),
            PT.project_positioning_lines(positioning_lines.withColumn("bad", o_bad), (*keep, "bad")))


def admitted_lines(inputs: TrackingInputs, admitted: DataFrame) -> RunLines:
    """Lines of a run, staged once for all of its writes."""
    pitches = admitted.where(F.col("file_type") == FL.PITCH_DATA)
    positions = admitted.where(F.col("file_type") == FL.POSITIONING)
    pitch_rows = lines_of(inputs.pitch_rows, pitches.select(F.col("key").alias("file_key")))
    positioning_rows = lines_of(inputs.positioning_rows, positions.select(F.col("key").alias("file_key")))
    lines_p, lines_o = P.spread(_lines(pitch_rows, pitches)), P.spread(_lines(positioning_rows, positions))
    frames = (PL.player_sightings(lines_p, lines_o), *typed_lines(lines_p, lines_o, LINE_DELIVERY, pitch_rows.columns))
    return RunLines(*[f.persist(StorageLevel.MEMORY_AND_DISK) for f in frames], pitch_rows.columns)


def write_games(store: TableStore, run: int, decisions: DataFrame) -> None:
    prior = store.read_or("game", store.spark.createDataFrame([], GAME_SCHEMA), before=run)
    store.write(merge_games(prior, decisions.where(F.col("decision").isin(*A.ADMITTED))), "game", run)


def apply_effects(store: TableStore, run: int, decisions: DataFrame, lines: RunLines, teams: DataFrame, dates: list) -> None:
    """Apply this run's admitted deliveries, of games on ``dates``, to the player, team, pitch and reject tables.

    The writes are independent Spark jobs and are submitted concurrently.
    """
    spark = store.spark
    eff = decisions.where(F.col("decision").isin(*A.ADMITTED))
    writes = []

    # Players: stored hands act as the earliest sightings of each player.
    prior_players = store.read_or("player", spark.createDataFrame([], PLAYER_SCHEMA), before=run)
    earlier = prior_players.select(
        F.lit(-1).cast("bigint").alias("effect_seq"), F.lit(-1).alias("line_no"),
        F.inline(F.array(
            F.struct(F.lit("pitcher").alias("role"), F.col("player_pitching_handedness").alias("hand")),
            F.struct(F.lit("batter").alias("role"), F.col("player_batting_handedness").alias("hand")))),
        "player_name", "team_code", F.lit(None).cast("string").alias("file_key"))
    players = PL.build_player_table(lines.sightings.unionByName(earlier.select(*PL.SIGHTING_COLUMNS)))
    writes.append(lambda: store.write(players, "player", run))
    prior_teams = store.read_or("team", teams, before=run)
    writes.append(lambda: store.write(LG.ensure_teams(prior_teams, lines.sightings), "team", run))

    raw_cols = lines.raw_columns
    ok_p = lines.pitches.where(~F.col("bad"))
    ok_o = lines.positions.where(~F.col("bad"))
    inserted = PT.inserted_rows(ok_p.where(F.col("decision") == "create"), raw_cols)
    base = inserted
    if store.exists("pitch_columns", before=run):
        created = eff.where(F.col("decision") == "create").select(game_id_col().alias("game_id"))
        existing = store.read_dates("pitch", before=run, only=[f"game_date={d}" for d in dates]).join(created, "game_id", "left_anti")
        base = existing.select(*inserted.columns).unionByName(inserted)
    upd_p = ok_p.where(F.col("decision") != "create")
    pcols = [c for c in PT.pitch_columns(raw_cols) if c != "pitch_number"]
    ocols = PT.positioning_only_columns() + list(P.SHARED_COLUMNS)
    pu = PT.latest_per_pitch(upd_p, pcols, "pu")
    po = PT.latest_per_pitch(ok_o, ocols, "po")
    updated = PT.apply_updates(base, pu, po, raw_cols)
    # A date's rows go to one file, or several if it is large; sorted by game, so that lookups skip most of it.
    laid_out = updated.hint("rebalance", "game_date").sortWithinPartitions("game_date", "game_id", "pitch_number")
    writes.append(lambda: store.write_dates(laid_out, "pitch", run, "game_date", PT.LOOKUP_IDS))

    # Rejected lines of this run (rejected deliveries are read from the log).
    bad_lines = lines.pitches.where("bad").select("arrival_seq", "file_key", "line_no").unionByName(
        lines.positions.where("bad").select("arrival_seq", "file_key", "line_no")).withColumn("reason", F.lit("bad_value"))
    upd_lines = upd_p.select("arrival_seq", "file_key", "line_no", *PT.ROW_KEY).unionByName(
        ok_o.select("arrival_seq", "file_key", "line_no", *PT.ROW_KEY))
    unmatched = upd_lines.join(base.select(*PT.ROW_KEY).distinct(), PT.ROW_KEY, "left_anti").select(
        "arrival_seq", "file_key", "line_no", F.lit("no_matching_pitch").alias("reason"))
    rejects = bad_lines.unionByName(unmatched)
    writes.append(lambda: store.write_run_partition(rejects, "rejects", run))
    run_concurrently(writes)


def pitch_history(store: TableStore, inputs: TrackingInputs) -> DataFrame:
    """Every state of the stored pitches, from the store's decisions and the lines of its admitted files."""
    loads = decision_log(store).where(F.col("decision").isin(*A.ADMITTED))
    keys = loads.select(F.col("key").alias("file_key"))
    pitch_rows, positioning_rows = lines_of(inputs.pitch_rows, keys), lines_of(inputs.positioning_rows, keys)
    raw_cols = pitch_rows.columns
    keep = ("effect_seq", "released", "arrival_seq", "decision", "game_id", "game_date")
    pitches = P.spread(_lines(pitch_rows, loads.where(F.col("file_type") == FL.PITCH_DATA))).where(~P.has_bad_cell(P.pitch_column_map(raw_cols)))
    positions = P.spread(_lines(positioning_rows, loads.where(F.col("file_type") == FL.POSITIONING))).where(~P.has_bad_cell(P.positioning_column_map()))
    projected = PT.project_pitch_lines(pitches, keep, raw_cols).checkpoint(eager=True)
    inserts = projected.where(F.col("decision") == "create")
    inserted = PT.inserted_rows(inserts, raw_cols, keep=("effect_seq",))
    return PT.pitch_history(inserted, projected.where(F.col("decision") != "create"), PT.project_positioning_lines(positions, keep), raw_cols)


def run_concurrently(actions) -> list:
    """Submit independent Spark actions from threads so their jobs share the cluster; returns their results."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        return [future.result() for future in [pool.submit(a) for a in actions]]


def ingest_run(store: TableStore, inputs: TrackingInputs, run: int, label: str | None = None) -> DataFrame:
    """One run of the load; returns the decision log after the run."""
    teams, ballparks = seed_tables(inputs.seed_docs)
    if not store.exists("ballpark", before=run + 1):
        store.write(ballparks, "ballpark", run)
    decisions = record_decisions(store, inputs, run, teams, ballparks)
    admitted = decisions.where(F.col("decision").isin(*A.ADMITTED))
    # One small row for each game date of the run; only these partitions of the pitch table are read.
    dates = [row["game_date"] for row in admitted.select("game_date").distinct().collect()]
    lines = admitted_lines(inputs, admitted)
    run_concurrently([lambda: write_games(store, run, decisions), lambda: apply_effects(store, run, decisions, lines, teams, dates)])
    for df in (lines.sightings, lines.pitches, lines.positions):
        df.unpersist()
    store.publish(run, label)
    return decision_log(store, before=run + 1)


def rejects_of(store: TableStore) -> DataFrame:
    """Rejected deliveries (from the current decision log) and rejected lines."""
    spark = store.spark
    refused = decision_log(store).where(F.col("decision") == "reject").select(
        "arrival_seq", F.col("key").alias("file_key"), F.lit(None).cast("int").alias("line_no"), "reason")
    lines = store.read_run_partitions("rejects", spark.createDataFrame([], REJECT_SCHEMA)).select(
        "arrival_seq", "file_key", "line_no", "reason")
    return refused.unionByName(lines)


def decision_output(decisions: DataFrame) -> DataFrame:
    return decisions.select(*DECISION_OUTPUT)


#: Where the tables of already loaded inputs are, by application, folder and state of the inputs.
_LOADED: dict[tuple[str, str, str], str] = {}


def input_state(spark: SparkSession, folder: str) -> str:
    """Sizes and times of the load's inputs: another text whenever one of them changed."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    out = []
    for name in ("object_events", "pitch_rows", "positioning_rows", "seed_docs"):
        p = path(raw_path(folder, name))
        fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
        size = fs.getContentSummary(p)
        out.append(f"{size.getLength()}/{size.getFileCount()}/{fs.getFileStatus(p).getModificationTime()}")
    return " ".join(out)


def run_batch(spark: SparkSession, folder: str, store: TableStore | None = None) -> TableStore:
    """Load every landed delivery in one run."""
    configure(spark)
    state = input_state(spark, folder)
    store = store or TableStore(spark, new_work_dir(spark, "tracking"))
    ingest_run(store, TrackingInputs.from_folder(spark, folder), 0)
    _LOADED[spark.sparkContext.applicationId, folder, state] = store.root
    return store


def loaded(spark: SparkSession, folder: str) -> TableStore:
    """The tables of a folder's inputs: those that this application loaded before, or else of a new load."""
    configure(spark)
    root = _LOADED.get((spark.sparkContext.applicationId, folder, input_state(spark, folder)))
    return run_batch(spark, folder) if root is None else TableStore(spark, root)


@dataclass
class Landing:
    """What the files of a whole landing area say, whatever the tables hold; worked out once for many runs.

    ``deliveries`` are numbered, parsed, matched and resolved (``resolved`` is null if the name does not parse).
    The lines are partitioned by landing day.
    """
    deliveries: DataFrame
    sightings: DataFrame
    pitches: DataFrame
    positions: DataFrame
    raw_columns: list[str]


def read_landing(store: TableStore, inputs: TrackingInputs, teams: DataFrame, ballparks: DataFrame) -> Landing:
    """Read all files of a landing area, before the first run of a replay."""
    raw_columns = inputs.pitch_rows.columns

    def deliveries() -> DataFrame:
        numbered = FL.number_deliveries(read_object_events(inputs.events)).select(*DELIVERY_COLUMNS)
        classified = FL.classify_files(numbered).checkpoint(eager=True)
        store.write_run_partition(FL.summarize_files(inputs.pitch_rows, inputs.positioning_rows), "file_summaries", 0)
        matches = FL.match_pitch_file(classified).checkpoint(eager=True)
        resolved = FL.resolve_games(classified, store.read_run("file_summaries", 0), matches, teams, ballparks)
        return store.write(classified.join(matches.select("arrival_seq", "matched_key"), "arrival_seq", "left").join(
            resolved.select("arrival_seq", F.struct(*resolved.columns).alias("resolved")), "arrival_seq", "left"), "deliveries", 0)

    pitches, positions = typed_lines(P.spread(inputs.pitch_rows), P.spread(inputs.positioning_rows), (), raw_columns)
    unplaced = F.lit(None).cast("bigint").alias("effect_seq")
    sightings = PL.player_sightings(inputs.pitch_rows.select("*", unplaced), inputs.positioning_rows.select("*", unplaced))
    parts = [deliveries, lambda: by_landing_day(sightings.drop("effect_seq"), store.path("sighting_lines")),
             lambda: by_landing_day(pitches, store.path("pitch_lines")), lambda: by_landing_day(positions, store.path("positioning_lines"))]
    return Landing(*run_concurrently(parts), raw_columns)


def decide_day(store: TableStore, landing: Landing, run: int, day) -> DataFrame:
    """Decide the deliveries of ``day`` and those that the run before left waiting, and write the decisions and games."""
    if not store.has_run("decisions", run):
        sent = F.to_date("sent_at")
        current = landing.deliveries.where(sent == F.lit(day))
        if store.has_run("decisions", run - 1):
            # Every run decides all waiting deliveries again, so the last one knows them.
            waiting = store.read_run("decisions", run - 1).where(is_pending(F.col("decision"), F.col("reason")))
            current = current.unionByName(landing.deliveries.join(waiting.select("arrival_seq"), "arrival_seq", "left_semi"))
        games = store.read_or("game", store.spark.createDataFrame([], GAME_SCHEMA), before=run).withColumnRenamed("date", "game_date")
        decided = A.decide_ingest(current.drop("resolved", "matched_key"), current.where("resolved is not null").select("resolved.*"),
                                  current.select("arrival_seq", "matched_key"),
                                  landing.deliveries.where(sent < F.lit(day)).select("key", "arrival_seq"), games)
        log = decided.join(current.select(*[c for c in DELIVERY_COLUMNS if c != "key"]), "arrival_seq").withColumn(
            "run_id", F.lit(run).cast("bigint"))
        columns = store.spark.createDataFrame([], LOG_SCHEMA).columns
        store.write_run_partition(log.select(*columns), "decisions", run)
    decisions = store.read_run("decisions", run)
    write_games(store, run, decisions)
    return decisions


def apply_day(store: TableStore, landing: Landing, run: int, label: str, decisions: DataFrame, teams: DataFrame) -> None:
    """Apply a day's admitted deliveries to the tables that the day before left, and publish them."""
    admitted = decisions.where(F.col("decision").isin(*A.ADMITTED))
    # One small row for each landing day and game date of the run; only these partitions are read.
    places = admitted.select(landing_day("key").alias("day"), "game_date").distinct().collect()
    days, dates = sorted({p["day"] for p in places}), sorted({p["game_date"] for p in places})

    def lines(table: DataFrame, deliveries: F.Column) -> DataFrame:
        return _lines(table.where(F.col(LANDING_DAY).isin(days)).drop(LANDING_DAY), admitted.where(deliveries))

    pitching, positioning = F.col("file_type") == FL.PITCH_DATA, F.col("file_type") == FL.POSITIONING
    fielding = F.col("role").isin(*P.FIELDER_ROLES.values())
    sightings = lines(landing.sightings.where(~fielding), pitching).unionByName(lines(landing.sightings.where(fielding), positioning))
    apply_effects(store, run, decisions, RunLines(sightings.select(*PL.SIGHTING_COLUMNS), lines(landing.pitches, pitching),
                                                  lines(landing.positions, positioning), landing.raw_columns), teams, dates)
    store.publish(run, label)


def run_daily(spark: SparkSession, folder: str, store: TableStore | None = None) -> TableStore:
    """Replay the load one landing day (UTC date of ``sent_at``) at a time.

    The first version holds only the seeded teams and ballparks. Each day is
    then one run that starts from the tables and held positioning files left by
    the day before, and reads only the lines of its own files. The days are
    the distinct notification dates: one small row per day reaches the Spark
    driver to schedule the runs.
    """
    configure(spark)
    store = store or TableStore(spark, new_work_dir(spark, "tracking-daily"))
    base = TrackingInputs.from_folder(spark, folder)
    teams, ballparks = publish_seed(store, base.seed_docs)
    landing = read_landing(store, base, teams, ballparks)
    days = [r["d"] for r in base.events.select(F.to_date("sent_at").alias("d")).distinct().orderBy("d").collect()]
    # A day is decided from the games of the day before, while the lines of that day are still being applied.
    with ThreadPoolExecutor(1) as pool:
        applied = None
        for run, day in enumerate(days, 1):
            decisions = decide_day(store, landing, run, day)
            if applied is not None:
                applied.result()
            applied = pool.submit(apply_day, store, landing, run, str(day), decisions, teams)
        if applied is not None:
            applied.result()
    return store


def publish_seed(store: TableStore, seed_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Version 0: the seeded league without games, players and pitches. Returns its teams and ballparks."""
    teams, ballparks = seed_tables(seed_docs)
    none = store.spark.createDataFrame([], "team_code string")
    run_concurrently([lambda: store.write(LG.ensure_teams(teams, none), "team", 0), lambda: store.write(ballparks, "ballpark", 0)])
    store.publish(0)
    return teams, ballparks
