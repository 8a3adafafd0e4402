import os

import pyarrow.parquet as pq

from dugout.plans import ingest as I
from dugout.plans import tracking as T
from dugout.sources.tables import RAW_TABLES, TableStore

KEYS = ["arrival_seq", "key", "decision", "reason", "effect_seq"]


def _log(df):
    return sorted(tuple(r) for r in df.select(*KEYS).collect())


def test_load_on_odd_rows(spark, odd, tmp_path):
    store = I.run_batch(spark, odd, TableStore(spark, str(tmp_path)))
    decisions = I.decision_log(store)
    events = spark.read.parquet(f"{odd}/object_events.parquet").dropDuplicates(["message_id"]).count()
    assert decisions.count() >= events
    assert decisions.select("arrival_seq").distinct().count() == decisions.count()
    pitch = store.read_dates("pitch")
    games = store.read("game")
    assert pitch.join(games, "game_id", "left_anti").count() == 0
    assert set(r.decision for r in decisions.collect()) <= {"create", "promote", "attach", "skip", "reject", "held"}
    assert len(pitch.columns) >= 170


def test_rerun_changes_nothing(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path))
    inputs = I.TrackingInputs.from_folder(spark, sf001)
    I.ingest_run(store, inputs, 0)
    first = sorted(tuple(r) for r in store.read_dates("pitch").select("game_id", "pitch_number", "time").collect())
    I.ingest_run(store, inputs, 0)
    again = sorted(tuple(r) for r in store.read_dates("pitch").select("game_id", "pitch_number", "time").collect())
    assert first == again


def test_daily_equals_batch(spark, sf001):
    batch = _log(T.ingest_tracking_files_job(spark, sf001))
    daily = _log(T.ingest_daily_batches_job(spark, sf001))
    assert batch == daily


def _split_folder(src, dst, name, parts):
    """A copy of ``src`` whose table ``name`` is a folder of ``parts`` files (by time)."""
    os.makedirs(dst, exist_ok=True)
    for t in RAW_TABLES:
        if t != name and os.path.exists(os.path.join(src, f"{t}.parquet")):
            os.symlink(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    order = "sent_at" if name == "object_events" else table.column_names[1]
    table = table.sort_by(order)
    os.makedirs(os.path.join(dst, f"{name}.parquet"))
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def _land(part, folder, name, number):
    """Write one arriving file, a minute younger than the one before: streams take files by age."""
    path = os.path.join(folder, f"{name}.parquet", f"part-{number}.parquet")
    pq.write_table(part, path)
    os.utime(path, (1_700_000_000 + 60 * number,) * 2)


def _tables(store):
    """The rows that a load leaves in its tables."""
    def rows(df):
        return sorted(map(str, df.select(*sorted(df.columns)).collect()))
    return {"pitch": rows(store.read_dates("pitch")), "rejects": rows(I.rejects_of(store)),
            **{t: rows(store.read(t)) for t in ("game", "player", "team")}}


def test_daily_tables_equal_batch(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    batch = _tables(I.run_batch(spark, folder, TableStore(spark, str(tmp_path / "batch"))))
    daily = _tables(I.run_daily(spark, folder, TableStore(spark, str(tmp_path / "daily"))))
    for table, rows in batch.items():
        assert daily[table] == rows, table


def test_positioning_a_day_before_its_sibling(spark, sf001, tmp_path):
    """Daily runs hold a positioning file whose pitch file lands on a later day."""
    import datetime as dt

    import pyarrow as pa
    import pyarrow.compute as pc

    folder = str(tmp_path / "in")
    os.makedirs(folder)
    for t in RAW_TABLES:
        if t != "object_events":
            os.symlink(os.path.join(sf001, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    events = pq.read_table(os.path.join(sf001, "object_events.parquet"))
    is_pos = pc.match_substring(events["body"], "TistalStoPark-1_unverified_playerpositioning")
    earlier = pa.scalar(dt.datetime(2025, 6, 3, 23, 0), type=events.schema.field("sent_at").type)
    events = events.set_column(events.schema.get_field_index("sent_at"), "sent_at",
                               pc.if_else(is_pos, earlier, events["sent_at"]))
    pq.write_table(events, os.path.join(folder, "object_events.parquet"))
    batch = _log(T.ingest_tracking_files_job(spark, folder))
    daily = _log(T.ingest_daily_batches_job(spark, folder))
    assert batch == daily
    positioning = [r for r in batch if "playerpositioning" in r[1] and "Tistal" in r[1]]
    assert positioning[0][2] == "attach" and positioning[0][4] > positioning[0][0]


def test_retry_after_failure_reuses_recorded_decisions(spark, sf001, tmp_path):
    inputs = I.TrackingInputs.from_folder(spark, sf001)
    clean = TableStore(spark, str(tmp_path / "clean"))
    I.ingest_run(clean, inputs, 0)

    retried = TableStore(spark, str(tmp_path / "retried"))
    teams, ballparks = I.seed_tables(inputs.seed_docs)
    recorded = _log(I.record_decisions(retried, inputs, 0, teams, ballparks))  # the run stops here
    I.ingest_run(retried, inputs, 0)  # and is retried
    assert _log(I.decision_log(retried)) == recorded == _log(I.decision_log(clean))

    def rows(store):
        return sorted(tuple(r) for r in store.read_dates("pitch").select(
            "game_id", "pitch_number", "source_line", "time", "first_b_player_id").collect())
    assert rows(retried) == rows(clean)
    for name in ("game", "player", "team"):
        assert sorted(map(tuple, retried.read(name).collect())) == sorted(map(tuple, clean.read(name).collect()))


def test_undefined_play_results(spark, sf001):
    """``Undefined`` is a play result in pitch files and missing in positioning files."""
    from dugout.operators import projection as P
    for table, project, kept in (("pitch_rows", P.project_pitches, "Undefined"), ("positioning_rows", P.project_positioning, None)):
        lines = spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).where("play_result = 'Undefined'").limit(5)
        assert {r.play_result for r in project(lines).collect()} <= {kept}
