"""Report queries over the fact: slicers, cards, the scatter chart, rankings and trends.

Every query first applies the shared slicers (``filtered_standings``) and works
per competition, the competition being read from ``snapshot_name``.

The fact is a periodic snapshot: Wins and Losses are running totals as of each
date.  They add across teams, not across dates, which is why the cards take
``max`` over time and the scatter picks one snapshot before it sums.

Plans avoid windows over whole competitions: a competition can hold a large
share of all rows, so "latest date" or "top team" is found by aggregating
first (per team, per date) and joining the small result back, never by
partitioning raw rows by competition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdeck import spec
from snapdeck.functions.names import competition_code
from snapdeck.functions.running import running_total
from snapdeck.functions.values import nan_to_null
from snapdeck.spec import NO_SLICERS, SNAPSHOT_PREFIX, Slicers

# Stops of the scatter's diverging colour scale on summed win percentage.
DIVERGING_LOW = 0.499
DIVERGING_MID = 0.5


def filtered_standings(fact: DataFrame, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Fact rows passing every given slicer: date range, win-percentage range, team list.

    A NULL WinPct fails a given percentage bound and a NULL team fails a given
    team list, whether it selects or excludes.
    """
    if slicers.is_empty():
        return fact
    cond = F.lit(True)
    if slicers.date_from is not None:
        cond = cond & (F.col("SnapshotDate") >= F.lit(slicers.date_from).cast("date"))
    if slicers.date_to is not None:
        cond = cond & (F.col("SnapshotDate") <= F.lit(slicers.date_to).cast("date"))
    if slicers.pct_from is not None:
        cond = cond & (F.col("WinPct") >= F.lit(float(slicers.pct_from)))
    if slicers.pct_to is not None:
        cond = cond & (F.col("WinPct") <= F.lit(float(slicers.pct_to)))
    out = fact.filter(F.coalesce(cond, F.lit(False)))
    if slicers.teams is None:
        return out
    teams = list(dict.fromkeys(slicers.teams))
    out = out.filter(F.col(spec.TEAM).isNotNull())
    member = F.col(spec.TEAM).isin(teams)
    return out.filter(~member if slicers.exclude else member)


def with_competition(df: DataFrame, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Add ``competition_code`` read from ``snapshot_name``."""
    return df.withColumn("competition_code", competition_code("snapshot_name", prefix))


def _selected(fact: DataFrame, slicers: Slicers, prefix: str) -> DataFrame:
    return with_competition(filtered_standings(fact, slicers), prefix)


def team_count(fact: DataFrame, slicers: Slicers = NO_SLICERS,
               prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Distinct non-NULL teams per competition over all selected dates."""
    return (_selected(fact, slicers, prefix).groupBy("competition_code")
            .agg(F.count_distinct(spec.TEAM).alias("teams")))


def team_count_latest(fact: DataFrame, slicers: Slicers = NO_SLICERS,
                      prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Distinct teams per competition on its greatest selected date."""
    per_date = (_selected(fact, slicers, prefix).groupBy("competition_code", "SnapshotDate")
                .agg(F.count_distinct(spec.TEAM).alias("teams")))
    latest = per_date.groupBy("competition_code").agg(
        F.max(F.struct("SnapshotDate", "teams")).alias("latest"))
    return latest.select("competition_code", F.col("latest.SnapshotDate").alias("latest_date"),
                         F.col("latest.teams").alias("teams"))


def _leader(fact: DataFrame, slicers: Slicers, prefix: str, score_col: str, other_col: str
            ) -> DataFrame:
    """Per competition: the best per-team max of ``score_col``, the least tied team name,
    and the max of ``other_col`` over all tied teams (an independent aggregate)."""
    sel = _selected(fact, slicers, prefix)
    teams = (sel.filter(F.col(spec.TEAM).isNotNull())
                .groupBy("competition_code", spec.TEAM)
                .agg(F.max(score_col).alias("score"), F.max(other_col).alias("other")))
    ranked = teams.filter(F.col("score").isNotNull())
    best = ranked.groupBy("competition_code").agg(
        F.max(F.struct("score", "other")).alias("by_score"),
        F.min(F.struct((-F.col("score")).alias("neg"), F.col(spec.TEAM).alias("team"))).alias("by_name"))
    comps = sel.select("competition_code").distinct()
    return comps.join(best, "competition_code", "left").select(
        "competition_code",
        F.col("by_score.score").alias("score"),
        F.col("by_score.other").alias("other"),
        F.col("by_name.team").alias("team"))


def most_wins(fact: DataFrame, slicers: Slicers = NO_SLICERS,
              prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """The wins leader per competition (ties kept; the least name is shown)."""
    lead = _leader(fact, slicers, prefix, "Wins", "Losses")
    return lead.select("competition_code", F.col("score").alias("most_wins"), "team")


def most_losses(fact: DataFrame, slicers: Slicers = NO_SLICERS,
                prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """The losses leader per competition (ties kept; the least name is shown)."""
    lead = _leader(fact, slicers, prefix, "Losses", "Wins")
    return lead.select("competition_code", F.col("score").alias("most_losses"), "team")


def most_wins_record(fact: DataFrame, slicers: Slicers = NO_SLICERS,
                     prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Most wins, the most losses among the tied leaders, and the least leader name."""
    lead = _leader(fact, slicers, prefix, "Wins", "Losses")
    return lead.select("competition_code", F.col("score").alias("most_wins"),
                       F.col("other").alias("losses"), "team")


def most_losses_record(fact: DataFrame, slicers: Slicers = NO_SLICERS,
                       prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Most losses, the most wins among the tied leaders, and the least leader name."""
    lead = _leader(fact, slicers, prefix, "Losses", "Wins")
    return lead.select("competition_code", F.col("score").alias("most_losses"),
                       F.col("other").alias("wins"), "team")


def freshness(fact: DataFrame, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Latest snapshot date and latest load time: two independent maxima."""
    return filtered_standings(fact, slicers).agg(
        F.max("SnapshotDate").alias("latest_date"), F.max("ingested_at").alias("latest_ingested_at"))


def latest_dates(sel: DataFrame) -> DataFrame:
    """Per competition, its greatest snapshot date (one row per competition)."""
    return sel.groupBy("competition_code").agg(F.max("SnapshotDate").alias("SnapshotDate"))


def latest_load_dates(sel: DataFrame) -> DataFrame:
    """Per competition, the dates whose load time equals the competition's latest load time.

    A date's load time is the max ``ingested_at`` of its rows; a backfill gives
    several dates the same time, and all of them are chosen.  The window runs
    over one row per (competition, date), never over fact rows.
    """
    per_date = sel.groupBy("competition_code", "SnapshotDate").agg(
        F.max("ingested_at").alias("loaded"))
    newest = F.max("loaded").over(Window.partitionBy("competition_code"))
    return (per_date.withColumn("newest", newest)
                    .filter(F.col("loaded") == F.col("newest"))
                    .select("competition_code", "SnapshotDate"))


def _rows_on(sel: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows on the chosen dates; the earliest of these bounds the scan, so older partitions aren't read."""
    earliest = chosen.agg(F.min("SnapshotDate")).scalar()
    return sel.where(F.col("SnapshotDate") >= earliest).join(chosen, ["competition_code", "SnapshotDate"], "left_semi")


def latest_standings(fact: DataFrame, slicers: Slicers = NO_SLICERS,
                     prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Each competition's rows on its greatest selected date, columns unchanged."""
    sel = _selected(fact, slicers, prefix)
    return _rows_on(sel, latest_dates(sel)).select(*spec.FACT_COLUMNS)


def latest_loaded_standings(fact: DataFrame, slicers: Slicers = NO_SLICERS,
                            prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Each competition's rows of the date or dates loaded most recently."""
    sel = _selected(fact, slicers, prefix)
    return _rows_on(sel, latest_load_dates(sel)).select(*spec.FACT_COLUMNS)


def _team_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("competition_code", spec.TEAM).agg(
        F.sum("Losses").alias("Losses"), F.sum("Wins").alias("Wins"), F.sum("WinPct").alias("WinPct"))


def standings_scatter_latest_load(fact: DataFrame, slicers: Slicers = NO_SLICERS,
                                  prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Per team, sums of the measures over the most recently loaded date(s)."""
    sel = _selected(fact, slicers, prefix)
    return _team_sums(_rows_on(sel, latest_load_dates(sel)))


def standings_scatter_latest_date(fact: DataFrame, slicers: Slicers = NO_SLICERS,
                                  prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Per team, sums of the measures on the competition's greatest date."""
    sel = _selected(fact, slicers, prefix)
    return _team_sums(_rows_on(sel, latest_dates(sel)))


def winpct_diverging_scores(fact: DataFrame, slicers: Slicers = NO_SLICERS,
                            prefix: str = SNAPSHOT_PREFIX, low: float = DIVERGING_LOW,
                            mid: float = DIVERGING_MID) -> DataFrame:
    """Place each scatter team's summed win percentage on a three-stop scale from -1 to 1.

    At or below ``low`` the score is -1; between ``low`` and ``mid`` it rises
    linearly to 0; above ``mid`` it scales to 1 at the competition's greatest sum.
    """
    scatter = (standings_scatter_latest_load(fact, slicers, prefix)
               .select("competition_code", spec.TEAM,
                       F.coalesce(F.col("WinPct"), F.lit(0.0)).alias("pct_sum")))
    # The greatest sum per competition is aggregated and joined back (one row per
    # competition), so a competition with a huge entrant list never sits in one task.
    highest = scatter.groupBy("competition_code").agg(F.max("pct_sum").alias("hi"))
    with_hi = scatter.join(highest, "competition_code")
    p = F.col("pct_sum")
    score = (F.when(p <= low, F.lit(-1.0))
              .when(p < mid, (p - mid) / F.lit(round(mid - low, 12)))
              .when(F.col("hi") == mid, F.lit(0.0))
              .otherwise((p - mid) / (F.col("hi") - mid)))
    return with_hi.select("competition_code", spec.TEAM, "pct_sum", score.alias("score"))


def slicer_bounds(fact: DataFrame, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Per competition, the date and win-percentage ranges the slicers offer."""
    pct = nan_to_null(F.col("WinPct"))
    return (with_competition(fact, prefix).groupBy("competition_code")
            .agg(F.min("SnapshotDate").alias("min_date"), F.max("SnapshotDate").alias("max_date"),
                 F.min(pct).alias("min_pct"), F.max(pct).alias("max_pct")))


def slicer_team_choices(fact: DataFrame, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Per competition, the exact team names the team picker offers, with their row counts."""
    return (with_competition(fact, prefix).filter(F.col(spec.TEAM).isNotNull())
            .groupBy("competition_code", spec.TEAM).agg(F.count(F.lit(1)).alias("fact_rows")))


def team_trend(fact: DataFrame, slicers: Slicers = NO_SLICERS,
               prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Each team's standings per snapshot date, summed as the report aggregates."""
    return (_selected(fact, slicers, prefix)
            .groupBy("competition_code", spec.TEAM, "SnapshotDate")
            .agg(F.sum("Wins").alias("Wins"), F.sum("Losses").alias("Losses"),
                 F.sum("WinPct").alias("WinPct"), F.count(F.lit(1)).alias("copies")))


def team_totals(fact: DataFrame, slicers: Slicers = NO_SLICERS,
                prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Each team's measures summed over all selected snapshots (the model's default)."""
    return (_selected(fact, slicers, prefix).groupBy("competition_code", spec.TEAM)
            .agg(F.sum("Wins").alias("Wins"), F.sum("Losses").alias("Losses"),
                 F.sum("WinPct").alias("WinPct"),
                 F.count_distinct("SnapshotDate").alias("snapshots")))


def team_extremes(fact: DataFrame, slicers: Slicers = NO_SLICERS,
                  prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Each team's highest wins and losses, win-percentage range and first and last dates."""
    return (_selected(fact, slicers, prefix).groupBy("competition_code", spec.TEAM)
            .agg(F.max("Wins").alias("max_wins"), F.max("Losses").alias("max_losses"),
                 F.min("WinPct").alias("min_pct"), F.max("WinPct").alias("max_pct"),
                 F.min("SnapshotDate").alias("first_date"), F.max("SnapshotDate").alias("last_date")))


def teams_having_avg_winpct(fact: DataFrame, threshold: float = 0.5,
                            slicers: Slicers = NO_SLICERS,
                            prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Teams whose average win percentage over the selection reaches ``threshold``."""
    return (_selected(fact, slicers, prefix).groupBy("competition_code", spec.TEAM)
            .agg(F.avg("WinPct").alias("avg_pct"))
            .filter(F.col("avg_pct") >= F.lit(float(threshold))))


def top_teams_by_max_wins(fact: DataFrame, k: int = 3, slicers: Slicers = NO_SLICERS,
                          prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Top ``k`` teams per competition by highest win total, ties at the boundary kept.

    The rank window runs over one row per team (after aggregation), and the
    ``rank <= k`` filter lets Spark cut each window group early.
    """
    teams = (_selected(fact, slicers, prefix).groupBy("competition_code", spec.TEAM)
             .agg(F.max("Wins").alias("max_wins"))
             .filter(F.col("max_wins").isNotNull()))
    rank = F.rank().over(Window.partitionBy("competition_code").orderBy(F.col("max_wins").desc()))
    return (teams.withColumn("rank", rank.cast("int"))
                 .filter(F.col("rank") <= k))


def team_daily_changes(fact: DataFrame, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """How each team's measures changed since its previous loaded snapshot date.

    One row per (competition, team, date) from the latest load of that date;
    the lag window runs per team, whose length is its number of dates.
    """
    per_date = (with_competition(fact, prefix)
                .groupBy("competition_code", spec.TEAM, "SnapshotDate")
                .agg(F.max_by(F.struct("Wins", "Losses", "WinPct"), "ingested_at").alias("m")))
    w = Window.partitionBy("competition_code", spec.TEAM).orderBy("SnapshotDate")
    prev = F.lag("m").over(w)
    prev_date = F.lag("SnapshotDate").over(w)
    return per_date.select(
        "competition_code", spec.TEAM, "SnapshotDate",
        prev_date.alias("previous_date"),
        (F.col("m.Wins") - prev["Wins"]).alias("wins_change"),
        (F.col("m.Losses") - prev["Losses"]).alias("losses_change"),
        (F.col("m.WinPct") - prev["WinPct"]).alias("pct_change"))


def latest_team_rows(fact: DataFrame, slicers: Slicers = NO_SLICERS,
                     prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """One row per (competition, team, date): the measures of that date's latest load."""
    per_date = (_selected(fact, slicers, prefix).filter(F.col(spec.TEAM).isNotNull())
                .groupBy("competition_code", spec.TEAM, "SnapshotDate")
                .agg(F.max_by(F.struct("Wins", "Losses", "WinPct"), "ingested_at").alias("m")))
    return per_date.select("competition_code", spec.TEAM, "SnapshotDate",
                           F.col("m.Wins").alias("Wins"), F.col("m.Losses").alias("Losses"),
                           F.col("m.WinPct").alias("WinPct"))


def games_behind(fact: DataFrame, slicers: Slicers = NO_SLICERS,
                 prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Games each team trails its competition's leader by on every snapshot date.

    The leader has the greatest wins minus losses that day; a team's games
    behind is half the gap in that difference (0 for the leader, NULL when a
    measure is missing).  The leader's difference is aggregated per
    (competition, date) and joined back, one row per pair.
    """
    rows = latest_team_rows(fact, slicers, prefix)
    diff = F.col("Wins") - F.col("Losses")
    lead = (rows.groupBy("competition_code", "SnapshotDate")
                .agg(F.max(nan_to_null(diff)).alias("lead")))
    out = rows.join(lead, ["competition_code", "SnapshotDate"], "left")
    return out.select("competition_code", "SnapshotDate", spec.TEAM, "Wins", "Losses",
                      ((F.col("lead") - nan_to_null(diff)) / 2).alias("games_behind"))


def standings_positions(fact: DataFrame, slicers: Slicers = NO_SLICERS,
                        prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Each team's position in its competition on every date, by win percentage.

    Position is 1 plus the number of teams with a strictly greater win
    percentage that day (ties share a position); ``teams`` counts the teams
    ranked that day.  Teams without a win percentage are not ranked.  The
    count of teams ahead is a running total over the distinct percentages of
    each (competition, date), computed so that one very large competition
    day is still spread over many tasks.
    """
    rows = latest_team_rows(fact, slicers, prefix).filter(
        F.col("WinPct").isNotNull() & ~F.isnan("WinPct"))
    group = ["competition_code", "SnapshotDate"]
    per_value = rows.groupBy(*group, "WinPct").agg(F.count(F.lit(1)).alias("n"))
    totals = running_total(per_value, group, F.col("WinPct").desc(), "n", "through")
    day_size = per_value.groupBy(*group).agg(F.sum("n").alias("teams"))
    positions = (totals.select(*group, "WinPct",
                               (F.col("through") - F.col("n") + 1).cast("int").alias("position"))
                 .join(day_size, group))
    return rows.join(positions, [*group, "WinPct"]).select(
        "competition_code", "SnapshotDate", spec.TEAM, "WinPct", "position", "teams")
