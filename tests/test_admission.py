"""Admission decisions against a step-by-step model of the rules, on made-up deliveries."""

import datetime as dt
import random

import pytest

from dugout.operators import admission as A

PITCH, POS = "pitch data", "player positioning"
DAY = dt.date(2024, 6, 29)


def _frames(spark, deliveries):
    """deliveries: dicts with seq, key, type, verified, game, reason, matched and, if no line can be stored, storable."""
    classified = spark.createDataFrame(
        [(d["seq"], d["key"], True) for d in deliveries], "arrival_seq bigint, key string, parsed boolean")
    resolved = spark.createDataFrame(
        [(d["seq"], d["key"], d["type"], d["verified"], "Park", d["game"], "VIS", DAY, 1, d["reason"],
          d.get("storable", True))
         for d in deliveries],
        "arrival_seq bigint, key string, file_type string, verified boolean, ballpark_name string, "
        "home_team_code string, visiting_team_code string, game_date date, daily_game_number int, reason string, "
        "storable boolean")
    matches = spark.createDataFrame(
        [(d["seq"], d["key"], d.get("matched"), 1 if d.get("matched") else None) for d in deliveries
         if d["type"] == POS], "arrival_seq bigint, key string, matched_key string, priority int")
    return classified, resolved, matches


def model_admit(deliveries):
    games, out = {}, {}
    for d in deliveries:
        if d["reason"]:
            continue
        g = games.get(d["game"])
        if g is None:
            dec = "create"
            games[d["game"]] = {"verified": d["verified"]}
        elif d["verified"] and not g["verified"]:
            dec = "promote"
            g["verified"] = True
        elif d["type"] == POS:
            dec = "attach"
        else:
            dec = "skip"
        out[d["seq"]] = dec
    return out


def model_ingest(deliveries):
    games, has_rows, processed, held, out = {}, set(), set(), [], {}

    def decide(d, effect):
        g = games.get(d["game"])
        if g is None:
            games[d["game"]] = {"verified": d["verified"]}
            dec = "create"
        elif d["verified"] and not g["verified"]:
            g["verified"] = True
            dec = "promote"
        elif d["type"] == POS:
            dec = "attach"
        else:
            dec = "skip"
        # Only the file that creates a game inserts pitches; later ones update what is there.
        if d["type"] == PITCH and dec == "create" and d["storable"]:
            has_rows.add(d["game"])
        out[d["seq"]] = (dec, effect)

    for d in deliveries:
        if d["reason"]:
            out[d["seq"]] = ("reject", d["seq"])
        elif d["type"] == POS and not (d["matched"] in processed and d["game"] in has_rows):
            held.append(d)
        else:
            decide(d, d["seq"])
        processed.add(d["key"])
        for h in list(held):
            if h["matched"] in processed and h["game"] in has_rows:
                held.remove(h)
                decide(h, d["seq"])
    for h in held:
        out[h["seq"]] = ("held", None)
    return out


def _random_deliveries(rng, n):
    out, pitch_keys = [], {}
    for seq in range(1, n + 1):
        game = rng.choice(["G1", "G2"])
        kind = rng.choice([PITCH, PITCH, POS])
        verified = rng.random() < 0.4
        reason = "unknown_team" if rng.random() < 0.1 else None
        key = f"{game}-{seq}.csv"
        d = {"seq": seq, "key": key, "type": kind, "verified": verified, "game": game, "reason": reason,
             "matched": None, "storable": rng.random() < 0.8}
        if kind == PITCH:
            pitch_keys.setdefault(game, []).append(key)
        out.append(d)
    for d in out:
        if d["type"] == POS:
            candidates = pitch_keys.get(d["game"], [])
            if candidates:
                d["matched"] = rng.choice(candidates)
            else:
                d["reason"] = "no_sibling"
    return out


def test_game_identity_cases(spark):
    # U, V, P of one game and a doubleheader (two game numbers are two keys)
    seqs = [
        {"seq": 1, "key": "U", "type": PITCH, "verified": False, "game": "G1", "reason": None},
        {"seq": 2, "key": "P", "type": POS, "verified": False, "game": "G1", "reason": None, "matched": "U"},
        {"seq": 3, "key": "V", "type": PITCH, "verified": True, "game": "G1", "reason": None},
        {"seq": 4, "key": "U", "type": PITCH, "verified": False, "game": "G1", "reason": None},
        {"seq": 5, "key": "V", "type": PITCH, "verified": True, "game": "G1", "reason": None},
    ]
    c, r, m = _frames(spark, seqs)
    got = {row.arrival_seq: row.decision for row in A.admit_files(r).collect()}
    assert got == {1: "create", 2: "attach", 3: "promote", 4: "skip", 5: "skip"}


def test_positioning_first_is_held_then_applied(spark):
    seqs = [
        {"seq": 1, "key": "P", "type": POS, "verified": False, "game": "G1", "reason": None, "matched": "U"},
        {"seq": 2, "key": "U", "type": PITCH, "verified": False, "game": "G1", "reason": None},
    ]
    c, r, m = _frames(spark, seqs)
    assert {row.arrival_seq: row.decision for row in A.admit_files(r).collect()} == {1: "create", 2: "skip"}
    got = {row.arrival_seq: (row.decision, row.effect_seq) for row in A.decide_ingest(c, r, m).collect()}
    assert got == {2: ("create", 2), 1: ("attach", 2)}


@pytest.mark.parametrize("seed", range(12))
def test_closed_form_matches_sequential_model(spark, seed):
    rng = random.Random(seed)
    deliveries = _random_deliveries(rng, rng.randint(3, 9))
    c, r, m = _frames(spark, deliveries)
    admitted = {row.arrival_seq: row.decision for row in A.admit_files(r).collect()}
    assert admitted == model_admit(deliveries)
    ingest = {row.arrival_seq: (row.decision, row.effect_seq) for row in A.decide_ingest(c, r, m).collect()}
    assert ingest == model_ingest(deliveries)


@pytest.mark.parametrize("seed", range(20, 28))
def test_runs_that_know_only_their_games_decide_alike(spark, seed):
    """Deliveries in several runs: each sees its own, the waiting ones, and the state of the games."""
    rng = random.Random(seed)
    deliveries = _random_deliveries(rng, rng.randint(5, 10))
    cuts = sorted(rng.sample(range(1, len(deliveries)), 2))
    got, games, waiting, seen = {}, {}, [], []
    for low, high in zip([0, *cuts], [*cuts, len(deliveries)]):
        batch = waiting + deliveries[low:high]
        c, r, m = _frames(spark, batch)
        state = spark.createDataFrame([(g, "VIS", DAY, 1, v, s) for g, (v, s) in games.items()],
                                      "home_team_code string, visiting_team_code string, game_date date, daily_game_number int, "
                                      "verified boolean, rows_seq bigint")
        before = spark.createDataFrame([(d["key"], d["seq"]) for d in seen], "key string, arrival_seq bigint")
        decided = {row.arrival_seq: row for row in A.decide_ingest(c, r, m, before, state).collect()}
        got |= {seq: (row.decision, row.effect_seq) for seq, row in decided.items()}
        for row in decided.values():
            if row.decision in A.ADMITTED:
                verified, rows = games.get(row.home_team_code, (False, None))
                inserts = row.decision == "create" and row.storable
                games[row.home_team_code] = (verified or row.verified, row.effect_seq if inserts else rows)
        waiting = [d for d in batch if decided[d["seq"]].decision == "held"]
        seen += deliveries[low:high]
    assert got == model_ingest(deliveries)


def test_positioning_waits_for_pitches_that_can_be_stored(spark):
    seqs = [{"seq": 1, "key": "U", "type": PITCH, "verified": False, "game": "G1", "reason": None, "storable": False},
            {"seq": 2, "key": "P", "type": POS, "verified": False, "game": "G1", "reason": None, "matched": "U"},
            {"seq": 3, "key": "V", "type": PITCH, "verified": True, "game": "G1", "reason": None}]
    got = {row.arrival_seq: (row.decision, row.effect_seq) for row in A.decide_ingest(*_frames(spark, seqs)).collect()}
    assert got == {1: ("create", 1), 2: ("held", None), 3: ("promote", 3)}
