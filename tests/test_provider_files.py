"""From the providers' own files to bronze tables.  All records here are made up for the test."""

from __future__ import annotations

import gzip
import json

from tests.support import data_dir
from touchline.plans import layers
from touchline.sources.layers import read_layer_table
from touchline.sources.raw import RawTables, read_event_json, read_results_csv

MATCH = {"match_id": 7, "match_date": "2018-06-14", "home_score": 2, "away_score": 1,
         "home_team": {"home_team_id": 1, "home_team_name": "North"},
         "away_team": {"away_team_id": 2, "away_team_name": "South"},
         "competition_stage": {"id": 10, "name": "Group Stage"}, "stadium": {"name": "Park"}}
SHOT = {"id": "e1", "period": 1, "minute": 3, "second": 9, "type": {"id": 16, "name": "Shot"},
        "team": {"id": 1, "name": "North"}, "player": {"id": 5, "name": "A"}, "location": [108, 40.0],
        "shot": {"statsbomb_xg": 0.25, "outcome": {"name": "Goal"}, "end_location": [120, 40, 1]}}
PASS = {"id": "e2", "type": {"name": "Pass"}, "team": {"id": 2, "name": "South"}, "pass": {"length": 9.5}}
FIXTURE = {"fixture": {"id": 3, "date": "2025-03-21T19:45:00+00:00", "status": {"short": "FT"}},
           "league": {"round": "Group A"}, "goals": {"home": 0, "away": 0},
           "teams": {"home": {"id": 8, "name": "East"}, "away": {"id": 9, "name": "West"}}}


def _bronze(spark, folder, out):
    raw = RawTables.from_files(
        spark, data_dir("sf0.001"), [f"{folder}/matches_2018.json", f"{folder}/matches_2022.json"],
        f"{folder}/events", f"{folder}/results.csv", f"{folder}/fixtures_*.json")
    report = {r["table"]: r["rows"] for r in layers.write_bronze(raw, str(out)).collect()}
    return report, lambda name: read_layer_table(spark, str(out), "bronze", name).collect()


def test_provider_files_become_bronze_tables(spark, tmp_path):
    (tmp_path / "events").mkdir()
    (tmp_path / "matches_2018.json").write_text(json.dumps([MATCH]))  # there is no file for 2022
    (tmp_path / "events" / "7.json").write_text(json.dumps([SHOT, PASS]))
    (tmp_path / "fixtures_europe.json").write_text(json.dumps([FIXTURE]))
    (tmp_path / "results.csv").write_text(
        "match_id,league_division,season,date,home_team,away_team,home_goals,away_goals,result\n"
        "11,World Cup - Qualification Europe,2026,2025-03-22,East,North,3,1,H\n")
    report, table = _bronze(spark, tmp_path, tmp_path / "out")
    assert report == {"matches": 1, "qualifiers": 2, "shots": 1, "team_stats": 6}
    match, shot = table("matches")[0], table("shots")[0]
    assert (match.year, match.home_team, match.home_result) == (2018, "North", "win")
    assert (shot.provider_xg, shot.x, shot.is_goal, shot.stage) == (0.25, 108.0, 1, "Group Stage")
    assert {(r.team, r.passes, r.shots_on_target) for r in table("team_stats") if r.match_id == "7"} == {
        ("North", 0, 1), ("South", 1, 0)}


def test_missing_provider_files_give_empty_tables(spark, tmp_path):
    report, _ = _bronze(spark, tmp_path / "nothing", tmp_path / "out")
    assert report == {"matches": 0, "qualifiers": 0, "shots": 0, "team_stats": 0}


def test_cells_of_the_results_csv_stay_as_written(spark, tmp_path):
    cells = ['Big "Old" Park', "two\nlines", "a\r\nb", " blanks ", "", None, "a,b", "\\", 'é"']
    lines = ["match_id,stadium,round"]
    for k, cell in enumerate(cells):
        written = "" if cell is None else '"' + cell.replace('"', '""') + '"'
        lines.append(f"{k},{written},x")
    (tmp_path / "results.csv").write_bytes("\n".join(lines).encode())
    rows = read_results_csv(spark, f"{tmp_path}/results.csv").collect()
    assert [(r.match_id, r.stadium, r.round, r.season) for r in rows] == [(str(k), c, "x", None) for k, c in enumerate(cells)]


def test_event_files_may_be_compressed(spark, tmp_path):
    (tmp_path / "7.json").write_text(json.dumps([SHOT, PASS]))
    (tmp_path / "8.json.gz").write_bytes(gzip.compress(json.dumps([PASS]).encode()))
    rows = read_event_json(spark, str(tmp_path)).collect()
    assert sorted((r.match_id, r.event_index, r.id) for r in rows) == [(7, 1, "e1"), (7, 2, "e2"), (8, 1, "e2")]
