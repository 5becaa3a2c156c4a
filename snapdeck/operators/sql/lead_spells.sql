WITH best AS (
  SELECT regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) AS competition_code, Team, SnapshotDate, CASE WHEN isnan(WinPct) THEN '-inf'::DOUBLE ELSE WinPct END AS rated
  FROM standings_fact
  QUALIFY row_number() OVER (PARTITION BY competition_code, Team, SnapshotDate ORDER BY ingested_at DESC, WinPct DESC) = 1
), positions AS (
  SELECT competition_code, Team, SnapshotDate,
         CAST(rank() OVER (PARTITION BY competition_code, SnapshotDate ORDER BY rated DESC) AS INTEGER) AS position
  FROM best
), dates AS (
  SELECT competition_code, SnapshotDate, row_number() OVER (PARTITION BY competition_code ORDER BY SnapshotDate) AS number,
         count(*) FILTER (WHERE position = 1) > 1 AS shared
  FROM positions GROUP BY competition_code, SnapshotDate
), ahead AS (
  SELECT p.competition_code, p.Team, p.SnapshotDate, d.number, d.shared,
         lag(d.number) OVER (PARTITION BY p.competition_code, p.Team ORDER BY p.SnapshotDate) AS before
  FROM positions p JOIN dates d USING (competition_code, SnapshotDate) WHERE p.position = 1
), spells AS (
  SELECT *, sum(CASE WHEN before = number - 1 THEN 0 ELSE 1 END) OVER (PARTITION BY competition_code, Team ORDER BY SnapshotDate) AS spell
  FROM ahead
)
SELECT competition_code, Team, min(SnapshotDate) AS first_date, max(SnapshotDate) AS last_date, count(*) AS dates,
       count(*) FILTER (WHERE shared) AS shared_dates,
       max(SnapshotDate) = (SELECT max(d.SnapshotDate) FROM dates d WHERE d.competition_code = s.competition_code) AS ongoing
FROM spells s GROUP BY competition_code, Team, spell
