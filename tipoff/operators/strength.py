"""Team ratings from winning margins that account for the strength of all opponents.

A game says that the winner's rating exceeds the loser's by its margin. The ratings that come closest to all games (least squares)
solve one linear equation for each team and season: its rating times its games, less its opponents' ratings, is its total margin.
All seasons are solved together by conjugate gradients. Vectors are table columns. The pairings are dealt once over chunks of teams and
stay there; a step brings each chunk its opponents' values, so what it shuffles follows the number of teams, not of games. Only one row
of sums a season reaches the driver. The same pass spreads the smallest team id over each group of teams linked by games, which tells
whose ratings have to average 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.schemas import TEAM_SEASON
from tipoff.session import checkpointed, ship_package

#: A season is solved when its remaining error is this part of the first one.
TOLERANCE = 1e-13
#: Team rows of a season for each chunk that its teams are dealt over.
CHUNK_ROWS = 1_000_000
#: What is kept of a team between steps; `near` are the chunks of its opponents.
STATE = ["Season", "chunk", "TeamID", "near", "games", "group", "rating", "r", "u", "p", "s"]


def _chunk(team: str, chunks: int) -> Column:
    return F.pmod(F.hash(team), F.lit(chunks)).alias("chunk")


def _pairings(rows: DataFrame) -> tuple[DataFrame, int]:
    """(Season, chunk, TeamID, OppID, n, margin): games and total margin of each team against each opponent, and the number of chunks.

    A season's teams are dealt over chunks. All pairings of a chunk's teams are in one partition and stay there.
    """
    largest = rows.groupBy("Season").count().agg(F.max("count")).first()[0] or 0
    chunks = 1 + largest // CHUNK_ROWS
    margin = (F.col("TeamScore") - F.col("OppScore")).cast("double").alias("margin")
    dealt = rows.where("Season is not null and TeamID is not null").select("Season", _chunk("TeamID", chunks), "TeamID", "OppID", margin)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairings = dealt.repartition(parts, "Season", "chunk").groupBy("Season", "chunk", "TeamID", "OppID").agg(F.count(F.lit(1)).alias("n"), F.sum("margin").alias("margin"))
    pairings = pairings.persist(StorageLevel.DISK_ONLY)
    pairings.count()  # once stored, later plans know how they are partitioned
    return pairings, chunks


def _around(pairings: pa.Table, teams: pa.Table) -> pa.Table:
    """A chunk's own teams with the sum of their opponents' values, by games, and the smallest group id among the opponents."""
    own = teams.filter(teams["own"])
    column = lambda table, name: table[name].to_numpy()
    place = lambda table, ids: (order := np.argsort(column(table, "TeamID")))[np.searchsorted(column(table, "TeamID"), ids, sorter=order)]
    team, opponent = place(own, column(pairings, "TeamID")), place(teams, column(pairings, "OppID"))
    total = np.bincount(team, column(pairings, "n") * teams["u"].fill_null(0.0).to_numpy()[opponent], own.num_rows)
    group = column(own, "group").copy()
    np.minimum.at(group, team, column(teams, "group")[opponent])
    return own.select(STATE).append_column("opp_u", pa.array(total)).append_column("opp_group", pa.array(group))


def _with_product(teams: DataFrame, pairings: DataFrame) -> DataFrame:
    """`teams` with `w`, the equations' left sides for the values `u`, and the smallest group id among the opponents.

    A team's row goes to its own chunk; its value alone goes once to each other chunk where it has opponents.
    """
    own = F.col("to") == F.col("chunk")
    sent = teams.withColumn("to", F.explode(F.array_union(F.array("chunk"), "near")))
    shared = ["Season", "TeamID", "group", "u"]
    sent = sent.select(*shared, F.col("to").alias("chunk"), own.alias("own"), *[F.when(own, F.col(c)).alias(c) for c in STATE if c not in [*shared, "chunk"]])
    known = pairings.where("OppID is not null").select("Season", "chunk", "TeamID", "OppID", "n")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in teams.select(STATE).schema) + ", opp_u double, opp_group long"
    around = known.groupBy("Season", "chunk").cogroup(sent.groupBy("Season", "chunk")).applyInArrow(_around, schema)
    return around.withColumns(
        {"w": F.col("games") * F.col("u") - F.col("opp_u"), "moved": F.col("opp_group") < F.col("group"), "group": F.least("group", "opp_group")}
    ).drop("opp_u", "opp_group")


def schedule_adjusted_ratings(rows: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(Season, TeamID, games, rating) from team rows (two a game: Season, TeamID, OppID, TeamScore, OppScore).

    Every row counts, repeats included. Ratings are in points and average 0 in each group of teams that are linked by games, directly
    or through others. Without rows there are no ratings. Each step is stored, so a lost executor costs one step. The number of steps
    grows with the distance between teams (by games), not with their number.
    """
    spark = rows.sparkSession
    ship_package(spark)
    pairings, chunks = _pairings(rows)
    near = F.collect_set(F.when(F.col("OppID").isNotNull(), _chunk("OppID", chunks))).alias("near")
    teams = pairings.groupBy("Season", "chunk", "TeamID").agg(F.sum("n").alias("games"), F.sum("margin").alias("r"), near).where(F.size("near") > 0)
    zero = F.lit(0.0)
    teams = teams.select("Season", "chunk", "TeamID", "near", "games", F.col("TeamID").alias("group"), zero.alias("rating"), "r", (F.col("r") / F.col("games")).alias("u"), zero.alias("p"), zero.alias("s"))
    teams = checkpointed(_with_product(checkpointed(teams, "teams"), pairings), "ratings")
    before: dict[int, tuple[float, float]] = {}
    first: dict[int, float] = {}
    while True:
        sums = teams.groupBy("Season").agg(F.sum(F.col("r") * F.col("u")).alias("size"), F.sum(F.col("w") * F.col("u")).alias("curve"), F.max("moved").alias("moved")).collect()
        factors, unsolved = [], False
        for season, size, curve, moved in sums:
            first.setdefault(season, size)
            if size <= tolerance**2 * first[season]:
                factors.append((season, 0.0, 0.0))
                unsolved |= moved
                continue
            unsolved = True
            turn = 0.0
            if season in before:
                last_size, last_step = before[season]
                turn = size / last_size
                curve -= turn * size / last_step
            step = size / curve
            before[season] = size, step
            factors.append((season, step, turn))
        if not unsolved:
            break
        p, s = F.col("u") + F.col("turn") * F.col("p"), F.col("w") + F.col("turn") * F.col("s")
        r = F.col("r") - F.col("step") * s
        teams = teams.join(F.broadcast(spark.createDataFrame(factors, "Season int, step double, turn double")), "Season").select(
            "Season", "chunk", "TeamID", "near", "games", "group", (F.col("rating") + F.col("step") * p).alias("rating"), r.alias("r"), (r / F.col("games")).alias("u"), p.alias("p"), s.alias("s")
        )
        teams = checkpointed(_with_product(teams, pairings), "ratings")
    pairings.unpersist()
    centres = teams.groupBy("Season", "group").agg(F.avg("rating").alias("centre"))
    return teams.join(centres, ["Season", "group"]).select(*TEAM_SEASON, "games", (F.col("rating") - F.col("centre")).alias("rating"))
