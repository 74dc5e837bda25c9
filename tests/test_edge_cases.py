"""Hand-written documents for the rules that are easy to get wrong.

All names, ids and documents here are made up for the tests.
"""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import docs_frame, rows
from touchline.functions.expressions import round_div
from touchline.operators import flatten as fl
from touchline.operators import kpis, reports
from touchline.sources import documents


def ev(i, type_name, team="A", player=(1, "P One"), index=None, **extra):
    d = {"id": f"e{i}", "index": i if index is None else index, "period": 1, "timestamp": "00:00:01.000",
         "minute": 1, "second": 1, "type": {"name": type_name}, "team": {"name": team}}
    if player is not None:
        d["player"] = {"id": player[0], "name": player[1]}
    d.update(extra)
    return json.dumps(d)


def event_docs(spark, docs, match=1):
    return docs_frame(spark, [(f"events/{match}.json", i, d) for i, d in enumerate(docs)])


def test_locations_and_missing_player(spark):
    docs = [ev(1, "Carry", player=None), ev(2, "Carry", location=[]), ev(3, "Carry", location=[1.5]),
            ev(4, "Carry", location=[1.5, 2.25])]
    out = {r.event_id: r for r in fl.flatten_events(event_docs(spark, docs)).collect()}
    assert out["e1"].player_id is None and out["e1"].location_x is None
    assert (out["e2"].location_x, out["e2"].location_y) == (None, None)
    assert (out["e3"].location_x, out["e3"].location_y) == (Decimal("1.5"), None)
    assert out["e4"].location_y == Decimal("2.25")
    assert fl.extract_players(fl.flatten_events(event_docs(spark, docs))).count() == 1


def test_files_landed_together_keep_all_their_events(spark):
    docs = [(f, 0, ev(i, "Carry")) for i, f in enumerate(["events/7.json", "events/07.json", "events/a.json", "events/b.json"])]
    found = fl.flatten_events(docs_frame(spark, docs + docs[:1])).collect()
    assert sorted((r.event_id, r.match_id) for r in found) == [("e0", 7), ("e1", 7), ("e2", None), ("e3", None)]


def test_outcome_of_own_payload_only(spark):
    docs = [
        ev(1, "Foul Won", foul_won={"outcome": {"name": "Won"}}),
        ev(2, "Ball Receipt*", ball_receipt={"outcome": {"name": "Incomplete"}}),
        ev(3, "Duel", duel={"outcome": "Won"}),
        ev(4, "Duel", interception={"outcome": {"name": "Lost"}}),
        ev(5, "Made Up Type", made_up_type={"outcome": {"name": "Odd"}}),
    ]
    out = {r.event_id: r.outcome for r in fl.flatten_events(event_docs(spark, docs)).collect()}
    assert out == {"e1": "Won", "e2": None, "e3": None, "e4": None, "e5": "Odd"}


def test_shot_payload_presence(spark):
    docs = [ev(1, "Shot"), ev(2, "Shot", shot={}), ev(3, "Shot", shot={"statsbomb_xg": 0.1, "outcome": "Goal"})]
    out = {r.event_id: r for r in fl.extract_shots(event_docs(spark, docs)).collect()}
    assert set(out) == {"e2", "e3"}
    assert out["e3"].xg == Decimal("0.1") and out["e3"].shot_outcome is None


def test_empty_pass_is_completed_with_false_flags(spark):
    docs = [ev(1, "Pass", **{"pass": {}}), ev(2, "Pass", **{"pass": {"switch": None}}),
            ev(3, "Pass", **{"pass": {"technique": {"name": "Through Ball"}, "switch": True}})]
    out = {r.event_id: r for r in fl.extract_passes(event_docs(spark, docs)).collect()}
    assert out["e1"].pass_outcome is None
    assert (out["e1"].pass_through_ball, out["e1"].pass_switch) == (False, False)
    assert (out["e2"].pass_switch, out["e3"].pass_through_ball, out["e3"].pass_switch) == (False, True, True)


def test_latest_valid_landing_wins_and_repeats_count_once(spark):
    rows = [
        ("events/7.json", "2024-01-01 00:00:00", 0, ev(1, "Carry")),
        ("events/7.json", "2024-01-01 00:00:00", 1, ev(2, "Carry")),
        ("events/7.json", "2024-01-02 00:00:00", 0, ev(1, "Carry")),
        ("events/7.json", "2024-01-02 00:00:00", 0, ev(1, "Carry")),
        ("events/7.json", "2024-01-03 00:00:00", 0, ev(9, "Carry")),
        ("events/7.json", "2024-01-03 00:00:00", 1, '{"id": "e10", "ind'),
    ]
    docs = docs_frame(spark, rows)
    out = fl.flatten_events(docs).collect()
    assert [r.event_id for r in out] == ["e1"]
    assert out[0].match_id == 7
    rejected = documents.rejected_landings(docs.limit(0), docs, docs.limit(0)).collect()
    assert len(rejected) == 1 and rejected[0].bad_elements == 1 and rejected[0].first_bad_element == 1
    assert rejected[0].superseded is False
    cur = documents.current_file_landings(docs.limit(0), docs, docs.limit(0)).collect()[0]
    assert (cur.n_elements, cur.n_landings, cur.invalid_landings) == (1, 3, 1)


def test_escaped_and_plain_text_are_the_same(spark):
    plain = ev(1, "Carry", team="Valmorá")
    escaped = plain.replace("á", "\\u00e1")
    out = fl.flatten_events(event_docs(spark, [escaped])).collect()
    assert out[0].team == "Valmorá"


def test_shooting_view_example(spark):
    shots = spark.createDataFrame(
        [(1, 7, "P", "A", Decimal("0.105"), "Goal"), (1, 7, "P", "A", Decimal("0.2"), "Saved"),
         (2, 7, "P", "A", None, "Blocked")],
        "match_id bigint, player_id bigint, player_name string, team string, xg decimal(38,18), shot_outcome string")
    r = kpis.player_shooting_stats(shots).collect()[0]
    assert (r.matches_played, r.total_shots, r.shots_on_target, r.goals) == (2, 3, 2, 1)
    assert (r.total_xg, r.xg_per_shot, r.goals_minus_xg, r.shots_per_match) == (
        Decimal("0.31"), Decimal("0.102"), Decimal("0.69"), Decimal("1.50"))


def test_all_null_xg_ranks_first(spark):
    shots = spark.createDataFrame(
        [(1, 7, "P", "A", None, "Goal"), (1, 8, "Q", "A", Decimal("3"), "Goal")],
        "match_id bigint, player_id bigint, player_name string, team string, xg decimal(38,18), shot_outcome string")
    top = reports.top_shooters(kpis.player_shooting_stats(shots), k=1).collect()
    assert top[0].player_id == 7 and top[0].total_xg is None


def test_exact_rounding_of_ratios(spark):
    df = spark.createDataFrame([(23, 80), (1, 8), (5, 0), (-1, 8)], "n bigint, d bigint")
    got = [r[0] for r in df.select(round_div(F.col("n") * 100, F.col("d"), 1)).collect()]
    assert got == [Decimal("28.8"), Decimal("12.5"), None, Decimal("-12.5")]


def test_passing_progressive_and_average(spark):
    passes = spark.createDataFrame(
        [(7, "P", "A", Decimal("25"), None, False, False), (7, "P", "A", Decimal("25.01"), "Incomplete", True, False),
         (7, "P", "A", None, None, False, True)],
        "player_id bigint, player_name string, team string, pass_length decimal(38,18), pass_outcome string, "
        "pass_through_ball boolean, pass_switch boolean")
    r = kpis.player_passing_stats(passes).collect()[0]
    assert (r.progressive_passes, r.avg_pass_length, r.completed_passes, r.completion_rate_pct) == (
        1, Decimal("25.0"), 2, Decimal("66.7"))


def _press(spark, rows):
    return spark.createDataFrame(rows, "event_id string, match_id bigint, team string, index int, event_type string")


def test_pressing_band(spark):
    rows = [("p1", 1, "A", 10, "Pressure"), ("r1", 1, "A", 15, "Ball Recovery"),
            ("p2", 2, "A", 10, "Pressure"), ("r2", 2, "A", 16, "Ball Recovery"),
            ("p3", 3, "A", 10, "Pressure"), ("r3", 3, "B", 11, "Ball Recovery"), ("r4", 4, "A", 11, "Ball Recovery"),
            ("p5", 5, "A", 10, "Pressure"), ("p6", 5, "A", 11, "Pressure"),
            ("r5", 5, "A", 12, "Ball Recovery"), ("r6", 5, "A", 13, "Ball Recovery"),
            ("p7", 6, None, 10, "Pressure"), ("r7", 6, None, 11, "Ball Recovery"),
            ("p8", 7, "A", None, "Pressure"), ("r8", 7, "A", None, "Ball Recovery")]
    out = {r.event_id: r.success for r in kpis.pressure_success(_press(spark, rows)).collect()}
    assert out == {"p1": 1, "p2": 0, "p3": 0, "p5": 1, "p6": 1, "p7": 0, "p8": 0}


def test_match_summary_missing_side_is_zero(spark):
    matches = spark.createDataFrame([(1, "H", "W", 2, 1)], "match_id bigint, home_team string, away_team string, "
                                    "home_score int, away_score int").withColumn("match_date", F.lit(None).cast("date"))
    xg = spark.createDataFrame([(1, "H", Decimal("0.31"))], "match_id bigint, team string, xg decimal(38,2)")
    r = kpis.match_xg_summary(matches, xg).collect()[0]
    assert (r.home_xg, r.away_xg, r.total_xg_diff) == (Decimal("0.31"), Decimal("0.00"), Decimal("2.69"))


def test_first_seen_player(spark):
    events = spark.createDataFrame(
        [("a", 2, 1, 9, "P", "B"), ("b", 2, 2, 9, "P", "B"), ("c", 1, 5, 9, "P", "A")],
        "event_id string, match_id bigint, index int, player_id bigint, player_name string, team string")
    assert fl.extract_players(events).collect()[0].team == "A"


def test_qualified_passers_boundary(spark):
    passing = spark.createDataFrame([(1, "a", "T", 49, 40, Decimal("81.6")), (2, "b", "T", 50, 40, Decimal("80.0"))],
                                    "player_id bigint, player_name string, team string, total_passes bigint, "
                                    "completed_passes bigint, completion_rate_pct decimal(38,1)")
    assert [r.player_id for r in reports.qualified_passers(passing).collect()] == [2]


def test_required_fields_quarantine(spark):
    m_ok = {"match_id": 1, "match_date": "2024-01-01", "home_score": None, "away_score": None,
            "home_team": {"home_team_name": "H"}, "away_team": {"away_team_name": "W"},
            "competition": {"competition_name": "C"}, "season": {"season_name": "S"}}
    m_bad = dict(m_ok, match_id=2)
    del m_bad["season"]
    mdocs = docs_frame(spark, [("matches/1/2.json", 0, json.dumps(m_ok)), ("matches/1/2.json", 1, json.dumps(m_bad))])
    lineup = {"team_name": "H", "lineup": [{"player_id": 5, "player_name": "X", "jersey_number": None, "positions": []},
                                            {"player_id": 6}]}
    ldocs = docs_frame(spark, [("lineups/1.json", 0, json.dumps(lineup))])
    edocs = docs_frame(spark, [("events/1.json", 0, json.dumps({"index": 1}))])
    bad = {(r.kind, r.element, r.field) for r in fl.required_field_violations(mdocs, edocs, ldocs).collect()}
    assert bad == {("matches", 1, "season.season_name"), ("events", 0, "id"), ("lineups", 0, "lineup.player_name")}
    assert [r.match_id for r in fl.flatten_matches(mdocs).collect()] == [1]
    lu = fl.flatten_lineups(ldocs).collect()
    assert [(r.player_id, r.position, r.jersey_number) for r in lu] == [(5, None, None)]
    assert fl.flatten_events(edocs).count() == 0


def test_rankings_share_ties(spark):
    df = spark.createDataFrame([("a", Decimal("2.0")), ("b", Decimal("2.0")), ("c", Decimal("1.0")), ("d", None)],
                               "team string, press_success_rate_pct decimal(38,1)").withColumn(
        "total_pressures", F.lit(1))
    got = {r.team: r.rank for r in reports.pressing_success_ranking(df).collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 4}


def test_score_corrections_between_landings(spark):
    def m(mid, h, a):
        return json.dumps({"match_id": mid, "match_date": "2024-01-01", "home_score": h, "away_score": a,
                           "home_team": {"home_team_name": "H"}, "away_team": {"away_team_name": "W"},
                           "competition": {"competition_name": "C"}, "season": {"season_name": "S"}})

    docs = docs_frame(spark, [
        ("matches/1/1.json", "2024-01-01 00:00:00", 0, m(1, 3, 1)),
        ("matches/1/1.json", "2024-01-01 00:00:00", 1, m(2, None, None)),
        ("matches/1/1.json", "2024-01-01 00:00:00", 2, m(3, 0, 0)),
        ("matches/1/1.json", "2024-01-02 00:00:00", 0, m(1, 2, 1)),
        ("matches/1/1.json", "2024-01-02 00:00:00", 1, m(2, 1, 0)),
        ("matches/1/1.json", "2024-01-03 00:00:00", 0, m(1, 2, 1)),
        ("matches/1/1.json", "2024-01-03 00:00:00", 1, m(2, 1, 0)),
        ("matches/1/1.json", "2024-01-03 00:00:00", 2, '{"match_id": 3, "home_sc'),
    ])
    from touchline.operators import quality

    got = {(r.match_id, r.landed_at.day): (r.old_home_score, r.old_away_score, r.home_score, r.away_score)
           for r in quality.match_score_corrections(docs).collect()}
    # The third landing is broken, so the second is current; match 3 is missing from it.
    assert got == {(1, 1): (3, 1, 2, 1), (3, 1): (0, 0, None, None)}


def test_event_keys_are_counted_per_table(spark):
    """Repeated and missing event ids show in each table that has them; the rows are made up for the test."""
    from touchline.operators import quality

    events = spark.createDataFrame(
        [("a", True, False), ("a", False, True), ("b", False, True), ("b", False, True), (None, True, False), ("c", True, False)],
        "event_id string, _is_shot boolean, _is_pass boolean")
    tables = {"events": events, "shots": events.where("_is_shot"), "passes": events.where("_is_pass")}
    found = rows(quality.check_event_keys(events).collect())
    assert found == rows(quality.check_primary_keys(tables).collect())
    assert found == rows([("events", "a", 2), ("events", "b", 2), ("passes", "b", 2), ("events", None, 1), ("shots", None, 1)])
