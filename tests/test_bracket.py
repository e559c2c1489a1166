"""Chances of whole tournaments: made-up brackets, and what must hold for any of them."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tipoff.plans.bracket import bracket_odds, tournament_chances


def chances(spark, games: list[tuple], strengths: dict[int, float]) -> dict[tuple, float]:
    seasons = {g[0] for g in games} or {1}
    strong = spark.createDataFrame([(s, t, x) for s in seasons for t, x in strengths.items()], "Season int, TeamID long, strength double")
    rows = tournament_chances(spark.createDataFrame(games, "Season int, DayNum int, WTeamID long, LTeamID long"), strong).collect()
    found = {(r.Season, r.DayNum, r.WTeamID, r.TeamID): r.p_win for r in rows}
    assert len(found) == len(rows)
    return found


def test_four_equal_teams(spark):
    got = chances(spark, [(1, 1, 1, 2), (1, 1, 3, 4), (1, 2, 1, 3)], dict.fromkeys(range(1, 5), 0.3))
    assert got == {(1, 1, 1, 1): 0.5, (1, 1, 1, 2): 0.5, (1, 1, 3, 3): 0.5, (1, 1, 3, 4): 0.5} | {(1, 2, 1, t): 0.25 for t in range(1, 5)}


def test_a_late_entrant_and_improper_tournaments(spark):
    """A bye is a first game later on. A team that loses twice, or wins after it lost, spoils its bracket but no other."""
    proper = [(1, 1, 2, 3), (1, 2, 1, 2)]
    spoiled = [(1, 1, 11, 12), (1, 2, 11, 13), (1, 3, 14, 12), (1, 4, 11, 14)] + [(2, 1, 1, 2), (2, 2, 2, 3)] + [(3, 1, 1, 1)]
    got = chances(spark, proper + spoiled, {t: 0.0 for t in range(1, 15)})
    assert got == {(1, 1, 2, 2): 0.5, (1, 1, 2, 3): 0.5, (1, 2, 1, 1): 0.5, (1, 2, 1, 2): 0.25, (1, 2, 1, 3): 0.25}
    assert chances(spark, [], {1: 0.0}) == {}


def test_another_winner_of_the_final_changes_only_its_name(spark):
    strengths = {1: 1.0, 2: 0.2, 3: -0.5, 4: 0.4}
    first = [(1, 1, 1, 2), (1, 1, 3, 4)]
    one, other = chances(spark, [*first, (1, 2, 1, 3)], strengths), chances(spark, [*first, (1, 2, 3, 1)], strengths)
    finals = lambda p: {k[3]: v for k, v in p.items() if k[1] == 2}
    assert finals(one) == pytest.approx(finals(other)) and sum(finals(one).values()) == pytest.approx(1)


def test_laws_on_given_tournaments(spark, sf0001):
    rows = bracket_odds(spark, sf0001).collect()
    totals, courses = defaultdict(float), defaultdict(list)
    for r in rows:
        totals[r.Season, r.DayNum, r.WTeamID] += r.p_win
        courses[r.Season, r.TeamID].append((r.DayNum, r.p_win))
    assert rows and all(total == pytest.approx(1) for total in totals.values())
    for course in courses.values():
        falling = [p for _, p in sorted(course)]
        assert all(later <= earlier + 1e-12 for earlier, later in zip(falling, falling[1:]))
