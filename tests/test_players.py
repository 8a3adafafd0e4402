import random

import pytest

from dugout.operators import players as PL


def _sightings(spark, rows):
    return spark.createDataFrame(
        [(seq, 1, role, "Doe, Jo", "ABC", hand, "f") for seq, role, hand in rows],
        "effect_seq bigint, line_no int, role string, player_name string, team_code string, hand string, "
        "file_key string")


def model_batting(hands):
    state = None
    for h in hands:
        if state == "Switch":
            continue
        if state is None:
            state = h
        elif h != state:
            state = "Switch"
    return state


def model_pitching(hands):
    return next((h for h in hands if h is not None), None)


@pytest.mark.parametrize("hands,want", [
    (["Left", None], "Switch"), ([None, "Left"], "Left"), (["Left", "Right", "Left"], "Switch"),
    (["Right"], "Right"), ([None, None], None)])
def test_batting_examples(spark, hands, want):
    df = _sightings(spark, [(i, "batter", h) for i, h in enumerate(hands, 1)])
    assert PL.batting_hand(df).first().batting_hand == want


def test_pitching_first_known_wins(spark):
    df = _sightings(spark, [(1, "pitcher", None), (2, "pitcher", "Left"), (3, "pitcher", "Right"),
                            (4, "catcher", "Right")])
    assert PL.pitching_hand(df).first().pitching_hand == "Left"


def test_one_player_across_roles(spark):
    df = _sightings(spark, [(1, "batter", "Left"), (2, "batter", "Right"), (3, "pitcher", "Right")])
    row = PL.build_player_table(df).collect()
    assert len(row) == 1
    assert (row[0].player_batting_handedness, row[0].player_pitching_handedness) == ("Switch", "Right")


@pytest.mark.parametrize("seed", range(8))
def test_random_sequences(spark, seed):
    rng = random.Random(seed)
    hands = [rng.choice(["Left", "Right", None]) for _ in range(rng.randint(1, 6))]
    df = _sightings(spark, [(i, "batter", h) for i, h in enumerate(hands, 1)])
    assert PL.batting_hand(df).first().batting_hand == model_batting(hands)
    df = _sightings(spark, [(i, "pitcher", h) for i, h in enumerate(hands, 1)])
    assert PL.pitching_hand(df).first().pitching_hand == model_pitching(hands)
