"""Reference SQL (DuckDB dialect) for the relational job's queries.

Each constant states what one query returns, over views named as the raw
tables.  History features are written as brute-force self-joins, independent
of the window plans the Spark jobs use, so the two can check each other.
"""

_MATCH_LIMITS = (
    "coalesce(length(match_type) <= 20, true) AND coalesce(length(team1) <= 50, true) "
    "AND coalesce(length(team2) <= 50, true) AND coalesce(length(toss_winner) <= 50, true) "
    "AND coalesce(length(toss_decision) <= 10, true)")
_BALL_LIMITS = (_MATCH_LIMITS + " AND coalesce(length(batsman) <= 50, true) "
                "AND coalesce(length(bowler) <= 50, true) AND coalesce(length(wicket_type) <= 30, true)")

LOADED_CTES = f"""
valid_matches AS (SELECT * FROM match_info WHERE match_id IS NOT NULL AND {_MATCH_LIMITS}),
distinct_matches AS (SELECT DISTINCT * FROM valid_matches),
matches AS (SELECT * FROM distinct_matches WHERE match_id IN
            (SELECT match_id FROM distinct_matches GROUP BY match_id HAVING count(*) = 1)),
balls AS (SELECT DISTINCT * FROM deliveries WHERE {_BALL_LIMITS})"""

WINNER_CTES = LOADED_CTES + """,
summary AS (SELECT match_id, count_if(inning = 1) > 0 AS has1, count_if(inning = 2) > 0 AS has2,
                   sum(CASE WHEN inning = 1 THEN total_runs END) AS s1,
                   sum(CASE WHEN inning = 2 THEN total_runs END) AS s2
            FROM balls GROUP BY match_id),
winners AS (SELECT m.*, s.s1, CASE WHEN s.s1 > s.s2 THEN m.team1 ELSE m.team2 END AS winner
            FROM matches m JOIN summary s USING (match_id) WHERE s.has1 AND s.has2)"""

FEATURE_CTES = WINNER_CTES + """,
h2h AS (SELECT w.match_id,
               CASE WHEN w.date IS NULL OR count(e.match_id) = 0 THEN NULL
                    ELSE CAST((20000 * count_if(e.winner = w.team1) + count(e.match_id))
                              // (2 * count(e.match_id)) AS DOUBLE) / 100 END AS head_to_head_win_pct
        FROM winners w LEFT JOIN winners e
          ON e.date < w.date AND least(e.team1, e.team2) = least(w.team1, w.team2)
         AND greatest(e.team1, e.team2) = greatest(w.team1, w.team2)
        GROUP BY w.match_id, w.date),
phases AS (SELECT match_id,
                  CAST(sum(CASE WHEN inning = 1 AND "over" BETWEEN 1 AND 6 THEN total_runs END) AS BIGINT) AS powerplay_runs,
                  CAST(sum(CASE WHEN inning = 1 AND "over" BETWEEN 16 AND 20 THEN total_runs END) AS BIGINT) AS death_overs_runs
           FROM balls GROUP BY match_id),
features AS (SELECT w.match_id, w.date, w.team1, w.team2, w.venue, w.toss_winner, w.toss_decision,
                    p.powerplay_runs, p.death_overs_runs,
                    CAST(CASE WHEN w.winner = w.toss_winner THEN 1 ELSE 0 END AS INTEGER) AS toss_win_helped,
                    CAST(CASE WHEN w.winner = w.team1 THEN 1 ELSE 0 END AS INTEGER) AS outcome_label,
                    h.head_to_head_win_pct, w.s1 AS first_innings_runs
             FROM winners w JOIN phases p USING (match_id) JOIN h2h h USING (match_id)),
split_rows AS (SELECT *, CASE WHEN date < DATE '2021-01-01' THEN 'train' ELSE 'test' END AS split
               FROM features WHERE date IS NOT NULL)"""

FEATURE_COLUMNS = ("match_id, date, team1, team2, venue, toss_winner, toss_decision, powerplay_runs, "
                   "death_overs_runs, toss_win_helped, outcome_label, head_to_head_win_pct")

LOADED_MATCHES_SQL = f"WITH {LOADED_CTES} SELECT * FROM matches"

MATCH_QUARANTINE_SQL = f"""
WITH tagged AS (
  SELECT *, CASE WHEN match_id IS NULL THEN 'match_id_null'
                 WHEN length(match_type) > 20 THEN 'match_type_len'
                 WHEN length(team1) > 50 THEN 'team1_len'
                 WHEN length(team2) > 50 THEN 'team2_len'
                 WHEN length(toss_winner) > 50 THEN 'toss_winner_len'
                 WHEN length(toss_decision) > 10 THEN 'toss_decision_len' END AS rule
  FROM match_info),
{LOADED_CTES}
SELECT * EXCLUDE (rule), rule FROM tagged WHERE rule IS NOT NULL
UNION ALL
SELECT *, 'conflicting_rows' FROM valid_matches WHERE match_id IN
  (SELECT match_id FROM distinct_matches GROUP BY match_id HAVING count(*) > 1)"""

LOADED_DELIVERIES_SQL = f"WITH {LOADED_CTES} SELECT * FROM balls"

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'match_info' AS table_name, rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'match_id_null' AS rule, count_if(match_id IS NULL) AS violations FROM match_info
  UNION ALL SELECT 'match_id_repeated', count(match_id) - count(DISTINCT match_id) FROM match_info
  UNION ALL SELECT 'match_type_len', count_if(length(match_type) > 20) FROM match_info
  UNION ALL SELECT 'team1_len', count_if(length(team1) > 50) FROM match_info
  UNION ALL SELECT 'team2_len', count_if(length(team2) > 50) FROM match_info
  UNION ALL SELECT 'toss_winner_len', count_if(length(toss_winner) > 50) FROM match_info
  UNION ALL SELECT 'toss_decision_len', count_if(length(toss_decision) > 10) FROM match_info)
UNION ALL
SELECT 'deliveries', rule, CAST(violations AS BIGINT) FROM (
  SELECT 'match_type_len' AS rule, count_if(length(match_type) > 20) AS violations FROM deliveries
  UNION ALL SELECT 'team1_len', count_if(length(team1) > 50) FROM deliveries
  UNION ALL SELECT 'team2_len', count_if(length(team2) > 50) FROM deliveries
  UNION ALL SELECT 'toss_winner_len', count_if(length(toss_winner) > 50) FROM deliveries
  UNION ALL SELECT 'toss_decision_len', count_if(length(toss_decision) > 10) FROM deliveries
  UNION ALL SELECT 'batsman_len', count_if(length(batsman) > 50) FROM deliveries
  UNION ALL SELECT 'bowler_len', count_if(length(bowler) > 50) FROM deliveries
  UNION ALL SELECT 'wicket_type_len', count_if(length(wicket_type) > 30) FROM deliveries)
UNION ALL
SELECT 'prediction_uploads', rule, CAST(violations AS BIGINT) FROM (
  SELECT 'match_id_null' AS rule, count_if(match_id IS NULL) AS violations FROM prediction_uploads
  UNION ALL SELECT 'model_name_null', count_if(model_name IS NULL) FROM prediction_uploads
  UNION ALL SELECT 'label_not_binary', count_if(predicted_label IS NULL OR predicted_label NOT IN (0, 1))
            FROM prediction_uploads
  UNION ALL SELECT 'key_repeated', coalesce(sum(n - k), 0) FROM (
      SELECT upload_id, count(*) AS n, count(DISTINCT (match_id, model_name)) AS k FROM prediction_uploads
      WHERE match_id IS NOT NULL AND model_name IS NOT NULL GROUP BY upload_id))"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'match_info' AS table_name, CAST(count(*) AS BIGINT) AS total_rows FROM match_info
UNION ALL SELECT 'deliveries', count(*) FROM deliveries
UNION ALL SELECT 'match_yaml', count(*) FROM match_yaml
UNION ALL SELECT 'prediction_uploads', count(*) FROM prediction_uploads
UNION ALL SELECT 'score_requests', count(*) FROM score_requests"""

PREVIEW_MATCHES_SQL = f"WITH {LOADED_CTES} SELECT * FROM matches ORDER BY match_id LIMIT 10"

MATCH_SCORES_SQL = f"""WITH {LOADED_CTES}
SELECT match_id, inning, CAST(sum(total_runs) AS BIGINT) AS total_runs FROM balls GROUP BY match_id, inning"""

MATCH_WINNERS_SQL = f"WITH {WINNER_CTES} SELECT match_id, date, team1, team2, winner FROM winners"

POWERPLAY_RUNS_SQL = f"""WITH {LOADED_CTES}
SELECT match_id, CAST(sum(CASE WHEN inning = 1 AND "over" BETWEEN 1 AND 6 THEN total_runs END) AS BIGINT)
       AS powerplay_runs FROM balls GROUP BY match_id"""

DEATH_OVERS_RUNS_SQL = f"""WITH {LOADED_CTES}
SELECT match_id, CAST(sum(CASE WHEN inning = 1 AND "over" BETWEEN 16 AND 20 THEN total_runs END) AS BIGINT)
       AS death_overs_runs FROM balls GROUP BY match_id"""

HEAD_TO_HEAD_WIN_PCT_SQL = f"WITH {FEATURE_CTES} SELECT match_id, head_to_head_win_pct FROM h2h"

MATCH_FEATURES_SQL = f"WITH {FEATURE_CTES} SELECT {FEATURE_COLUMNS} FROM features"

BUILD_TRAINING_TABLES_SQL = f"""WITH {FEATURE_CTES}
SELECT {FEATURE_COLUMNS}, CASE WHEN date < DATE '2021-01-01' THEN 'train'
                               WHEN date >= DATE '2021-01-01' THEN 'test' END AS split FROM features"""

CHRONOLOGICAL_SPLIT_SQL = f"WITH {FEATURE_CTES} SELECT {FEATURE_COLUMNS}, split FROM split_rows"

SPLIT_SUMMARY_SQL = f"""WITH {FEATURE_CTES}, names AS (SELECT 'train' AS split UNION ALL SELECT 'test')
SELECT n.split, CAST(count(s.match_id) AS BIGINT) AS total_rows, min(s.date) AS first_date, max(s.date) AS last_date
FROM names n LEFT JOIN split_rows s ON s.split = n.split GROUP BY n.split"""

MATCHES_PER_TEAM_SQL = f"""WITH {LOADED_CTES}
SELECT team, CAST(count(*) AS BIGINT) AS match_count FROM
  (SELECT team1 AS team FROM matches UNION ALL SELECT team2 FROM matches) GROUP BY team"""

DELIVERIES_PER_MATCH_SQL = f"""WITH {LOADED_CTES}
SELECT match_id, CAST(count(*) AS BIGINT) AS deliveries_per_match FROM balls GROUP BY match_id"""

DELIVERIES_PER_TEAM_SQL = f"""WITH {LOADED_CTES}
SELECT team1 AS batting_team, CAST(count(*) AS BIGINT) AS total_deliveries FROM balls GROUP BY team1"""

RUNS_PER_TEAM_SQL = f"""WITH {LOADED_CTES}
SELECT team1 AS batting_team, CAST(sum(total_runs) AS BIGINT) AS total_runs_scored FROM balls GROUP BY team1"""

WICKET_TYPE_COUNTS_SQL = f"""WITH {LOADED_CTES}
SELECT wicket_type, CAST(count(*) AS BIGINT) AS occurrences FROM balls WHERE wicket_type IS NOT NULL
GROUP BY wicket_type"""

DEATH_OVER_AVERAGE_SQL = f"""WITH {LOADED_CTES}
SELECT match_id, CAST(sum(total_runs) AS BIGINT) AS death_runs, CAST(count(DISTINCT "over") AS BIGINT) AS death_overs,
       CAST(sum(total_runs) AS DOUBLE) / count(DISTINCT "over") AS death_over_average
FROM balls WHERE inning = 1 AND "over" BETWEEN 16 AND 20 GROUP BY match_id"""

VENUE_STATS_SQL = f"""WITH {FEATURE_CTES}
SELECT venue, CAST(count(*) AS BIGINT) AS matches, avg(first_innings_runs) AS avg_first_innings_runs,
       avg(outcome_label) AS team1_win_share
FROM features WHERE venue IS NOT NULL GROUP BY venue"""

TOSS_IMPACT_SQL = f"""WITH {FEATURE_CTES}
SELECT toss_decision, CAST(count(*) AS BIGINT) AS matches, avg(toss_win_helped) AS toss_winner_win_share
FROM features GROUP BY toss_decision"""

_TEAM_RESULTS = """team_results AS (
  SELECT date, team1 AS team, CASE WHEN winner = team1 THEN 1 ELSE 0 END AS won FROM winners
  UNION ALL
  SELECT date, team2, CASE WHEN winner = team2 AND team1 <> team2 THEN 1 ELSE 0 END FROM winners)"""

TEAM_WIN_RATIO_SQL = f"""WITH {WINNER_CTES}, {_TEAM_RESULTS}
SELECT team, CAST(count(*) AS BIGINT) AS played, CAST(sum(won) AS BIGINT) AS won,
       CAST(sum(won) AS DOUBLE) / count(*) AS win_ratio FROM team_results GROUP BY team"""

TEAM_YEAR_SUMMARY_SQL = f"""WITH {WINNER_CTES}, {_TEAM_RESULTS}
SELECT team, CAST(year(date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS played,
       CAST(sum(won) AS BIGINT) AS won, CAST(sum(won) AS DOUBLE) / count(*) AS win_ratio
FROM team_results WHERE date IS NOT NULL GROUP BY team, year(date)"""

HEAD_TO_HEAD_RECORDS_SQL = f"""WITH {WINNER_CTES}
SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b, CAST(count(*) AS BIGINT) AS meetings,
       CAST(count_if(winner = least(team1, team2)) AS BIGINT) AS wins_a,
       CAST(count_if(winner = greatest(team1, team2) AND team1 <> team2) AS BIGINT) AS wins_b,
       min(date) AS first_date, max(date) AS last_date
FROM winners GROUP BY least(team1, team2), greatest(team1, team2)"""

VENUE_WIN_RATE_SQL = f"""WITH {FEATURE_CTES},
played AS (SELECT f.match_id, count(e.match_id) AS n,
                  count_if(CASE WHEN e.outcome_label = 1 THEN e.team1 ELSE e.team2 END = f.team1) AS w
           FROM features f LEFT JOIN features e
             ON e.venue = f.venue AND e.date < f.date AND (e.team1 = f.team1 OR e.team2 = f.team1)
           GROUP BY f.match_id)
SELECT match_id, CASE WHEN n = 0 THEN NULL ELSE CAST((20000 * w + n) // (2 * n) AS DOUBLE) / 100 END
       AS venue_win_rate FROM played"""

_SIDE_FORM = """
{side}_form AS (
  SELECT m.match_id, count(e.match_id) AS played,
         100 * CAST(count_if(e.winner = m.{side}) AS DOUBLE) / nullif(count(e.match_id), 0) AS win_pct,
         avg(CASE WHEN e.team1 = m.{side} THEN e.powerplay_runs END) AS powerplay_avg,
         avg(CASE WHEN e.team1 = m.{side} THEN e.death_overs_runs END) AS death_avg
  FROM matches m LEFT JOIN results e ON e.date < m.date AND (e.team1 = m.{side} OR e.team2 = m.{side})
  GROUP BY m.match_id)"""

PRE_MATCH_FEATURES_SQL = f"""
WITH {FEATURE_CTES},
results AS (SELECT f.*, w.winner FROM features f JOIN winners w USING (match_id)),
{_SIDE_FORM.format(side="team1")},
{_SIDE_FORM.format(side="team2")},
meetings AS (
  SELECT m.match_id, count(e.match_id) AS n, count_if(e.winner = m.team1) AS won
  FROM matches m LEFT JOIN winners e
    ON e.date < m.date AND least(e.team1, e.team2) = least(m.team1, m.team2)
   AND greatest(e.team1, e.team2) = greatest(m.team1, m.team2)
  GROUP BY m.match_id)
SELECT m.match_id, m.date, m.team1, m.team2,
       a.played AS team1_played, a.win_pct AS team1_win_pct,
       a.powerplay_avg AS team1_powerplay_avg, a.death_avg AS team1_death_avg,
       b.played AS team2_played, b.win_pct AS team2_win_pct,
       b.powerplay_avg AS team2_powerplay_avg, b.death_avg AS team2_death_avg,
       CASE WHEN h.n > 0 THEN CAST((20000 * h.won + h.n) // (2 * h.n) AS DOUBLE) / 100 END AS head_to_head_win_pct,
       f.outcome_label
FROM matches m JOIN team1_form a USING (match_id) JOIN team2_form b USING (match_id)
JOIN meetings h USING (match_id) LEFT JOIN features f USING (match_id)"""

_DIFFERING_HEADER = """
SELECT b.match_id, '{column}' AS problem, CAST(m.{column} AS VARCHAR) AS header_value,
       CAST(b.{column} AS VARCHAR) AS ball_value, count(*) AS balls
FROM balls b JOIN matches m USING (match_id) WHERE m.{column} IS DISTINCT FROM b.{column} GROUP BY ALL"""

RECONCILE_MATCH_HEADERS_SQL = f"WITH {LOADED_CTES}" + " UNION ALL ".join(
    _DIFFERING_HEADER.format(column=column)
    for column in ("match_type", "date", "team1", "team2", "venue", "toss_winner", "toss_decision")) + """
UNION ALL SELECT b.match_id, 'no_header', NULL, NULL, count(*)
FROM balls b LEFT JOIN matches m USING (match_id) WHERE m.match_id IS NULL GROUP BY b.match_id
UNION ALL SELECT m.match_id, 'no_balls', NULL, NULL, 0
FROM matches m WHERE NOT EXISTS (SELECT 1 FROM balls b WHERE b.match_id = m.match_id)"""

PLAYER_RECORDS_SQL = f"""
WITH {LOADED_CTES},
played AS (SELECT *, lower(trim(wicket_type, e' \\t\\n\\r')) AS kind FROM balls WHERE inning IN (1, 2)),
batted AS (SELECT batsman AS player, match_id, inning, count(*) AS balls, coalesce(sum(batsman_runs), 0) AS runs,
                  count_if(kind NOT IN ('', 'retired hurt')) AS outs
           FROM played GROUP BY ALL),
batsmen AS (SELECT player, count(*) AS innings, sum(balls) AS balls, sum(runs) AS runs, max(runs) AS best, sum(outs) AS outs
            FROM batted GROUP BY player),
bowlers AS (SELECT bowler AS player, count(*) AS balls, coalesce(sum(total_runs), 0) AS runs,
                   count_if(kind IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')) AS wickets
            FROM played GROUP BY bowler),
present AS (SELECT player, count(DISTINCT match_id) AS matches FROM
            (SELECT batsman AS player, match_id FROM played UNION ALL SELECT bowler, match_id FROM played) GROUP BY player)
SELECT player, matches, coalesce(a.innings, 0) AS innings, coalesce(a.balls, 0) AS balls_faced, coalesce(a.runs, 0) AS runs,
       a.best AS highest_score, coalesce(a.outs, 0) AS dismissals, CAST(a.runs AS DOUBLE) / nullif(a.outs, 0) AS batting_average,
       coalesce(b.balls, 0) AS balls_bowled, coalesce(b.runs, 0) AS runs_conceded, coalesce(b.wickets, 0) AS wickets,
       CAST(b.runs AS DOUBLE) / nullif(b.wickets, 0) AS bowling_average
FROM present LEFT JOIN batsmen a USING (player) LEFT JOIN bowlers b USING (player)"""

# One column at a time: its values in the header rows and on balls, then the rule that applies.
_REPAIRED_COLUMN = """
{column}_header AS (SELECT DISTINCT match_id, {column} AS value FROM valid_matches WHERE {column} IS NOT NULL),
{column}_balls AS (SELECT match_id, {column} AS value, count(*) AS n FROM balls WHERE {column} IS NOT NULL GROUP BY ALL),
{column}_voted AS (SELECT b.* FROM {column}_balls b WHERE b.match_id NOT IN (SELECT match_id FROM {column}_header)
                   OR (b.match_id, b.value) IN (SELECT (match_id, value) FROM {column}_header)),
{column}_best AS (SELECT match_id, min(value) AS value FROM {column}_voted v
                  WHERE n = (SELECT max(n) FROM {column}_voted w WHERE w.match_id = v.match_id)
                  GROUP BY match_id HAVING count(*) = 1),
{column}_only AS (SELECT match_id, min(value) AS value FROM {column}_header GROUP BY match_id HAVING count(*) = 1)"""

_HEADER_COLUMNS = ["match_type", "date", "team1", "team2", "venue", "toss_winner", "toss_decision"]

REPAIR_MATCH_HEADERS_SQL = (
    f"WITH {LOADED_CTES}," + ",".join(_REPAIRED_COLUMN.format(column=c) for c in _HEADER_COLUMNS) + """,
ids AS (SELECT match_id FROM valid_matches UNION SELECT match_id FROM balls)
SELECT match_id, """
    + ", ".join(f"coalesce({c}_only.value, {c}_best.value) AS {c}" for c in _HEADER_COLUMNS)
    + ", list_filter([" + ", ".join(
        f"CASE WHEN {c}_only.value IS NULL AND {c}_best.value IS NOT NULL THEN '{c}' END" for c in _HEADER_COLUMNS)
    + "], lambda name: name IS NOT NULL) AS repaired FROM ids "
    + " ".join(f"LEFT JOIN {c}_only USING (match_id) LEFT JOIN {c}_best USING (match_id)" for c in _HEADER_COLUMNS))

CHASE_STATES_SQL = f"""
WITH {WINNER_CTES}
SELECT DISTINCT b.match_id, w.date, b."over", b.ball,
       CAST(w.s1 - (SELECT coalesce(sum(e.total_runs), 0) FROM balls e WHERE e.match_id = b.match_id AND e.inning = 2
                    AND (e."over", e.ball) <= (b."over", b.ball)) AS BIGINT) AS runs_needed,
       (SELECT count(*) FROM balls e WHERE e.match_id = b.match_id AND e.inning = 2
        AND (e."over", e.ball) <= (b."over", b.ball) AND e.wicket_type NOT IN ('', 'retired hurt')) AS wickets,
       CASE WHEN w.match_type = 'ODI' THEN 50 ELSE 20 END - b."over" AS overs_left,
       CAST(w.winner = w.team2 AS INTEGER) AS outcome_label
FROM balls b JOIN winners w USING (match_id)
WHERE b.inning = 2 AND b."over" IS NOT NULL AND w.date IS NOT NULL AND w.match_type IS NOT NULL AND w.s1 IS NOT NULL"""
