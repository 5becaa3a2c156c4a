WITH sel AS (
  SELECT *, CASE WHEN regexp_matches(snapshot_name, '^raw_standings_.*_') THEN regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) END AS competition_code FROM standings_fact
)
, team_scores AS (
  SELECT competition_code, Team, max(Losses) AS score FROM sel
  WHERE Team IS NOT NULL GROUP BY 1, 2
), best AS (
  SELECT competition_code, max(score) AS best FROM team_scores GROUP BY 1
), top AS (
  SELECT t.competition_code, t.Team FROM team_scores t JOIN best b
    ON b.competition_code = t.competition_code AND t.score = b.best
), comps AS (SELECT DISTINCT competition_code FROM sel)
SELECT c.competition_code, x.most_losses, x.team
FROM comps c LEFT JOIN (
  SELECT s.competition_code, max(s.Losses) AS most_losses, min(s.Team) AS team
  FROM sel s JOIN top t ON t.competition_code = s.competition_code AND t.Team = s.Team
  GROUP BY 1
) x ON x.competition_code = c.competition_code
