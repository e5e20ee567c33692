"""Reference SQL (DuckDB dialect) for model input preparation."""

from crease.plans.tables_sql import FEATURE_CTES, FEATURE_COLUMNS

_COMPLETE = f"""{FEATURE_CTES},
complete AS (SELECT {FEATURE_COLUMNS}, split FROM split_rows
             WHERE venue IS NOT NULL AND toss_winner IS NOT NULL AND toss_decision IS NOT NULL
               AND powerplay_runs IS NOT NULL AND death_overs_runs IS NOT NULL
               AND head_to_head_win_pct IS NOT NULL AND date IS NOT NULL),
stats AS (SELECT avg(powerplay_runs) AS m1, CASE WHEN stddev_pop(powerplay_runs) = 0 THEN 1 ELSE stddev_pop(powerplay_runs) END AS s1,
                 avg(death_overs_runs) AS m2, CASE WHEN stddev_pop(death_overs_runs) = 0 THEN 1 ELSE stddev_pop(death_overs_runs) END AS s2,
                 avg(toss_win_helped) AS m3, CASE WHEN stddev_pop(toss_win_helped) = 0 THEN 1 ELSE stddev_pop(toss_win_helped) END AS s3,
                 avg(head_to_head_win_pct) AS m4,
                 CASE WHEN stddev_pop(head_to_head_win_pct) = 0 THEN 1 ELSE stddev_pop(head_to_head_win_pct) END AS s4
          FROM complete WHERE split = 'train')"""

COMPLETE_FEATURE_ROWS_SQL = f"WITH {_COMPLETE} SELECT * FROM complete"

IMPUTE_TRAINING_MEDIAN_SQL = f"""WITH {FEATURE_CTES},
med AS (SELECT median(CAST(powerplay_runs AS DOUBLE)) AS p, median(CAST(death_overs_runs AS DOUBLE)) AS d,
               median(head_to_head_win_pct) AS h FROM split_rows WHERE split = 'train')
SELECT match_id, split, coalesce(CAST(powerplay_runs AS DOUBLE), p) AS powerplay_runs,
       coalesce(CAST(death_overs_runs AS DOUBLE), d) AS death_overs_runs, toss_win_helped,
       coalesce(head_to_head_win_pct, h) AS head_to_head_win_pct, outcome_label
FROM split_rows CROSS JOIN med"""

STANDARDIZE_FEATURES_SQL = f"""WITH {_COMPLETE}
SELECT match_id, split, (powerplay_runs - m1) / s1 AS powerplay_runs, (death_overs_runs - m2) / s2 AS death_overs_runs,
       (toss_win_helped - m3) / s3 AS toss_win_helped, (head_to_head_win_pct - m4) / s4 AS head_to_head_win_pct
FROM complete CROSS JOIN stats"""

ONE_HOT_ENCODE_SQL = f"""WITH {_COMPLETE},
cats AS (SELECT list_sort(list(DISTINCT toss_decision)) AS c FROM complete WHERE split = 'train')
SELECT match_id, split, toss_decision AS value,
       list_transform(c, lambda x: CASE WHEN toss_decision = x THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS indicators
FROM complete CROSS JOIN cats"""

PREPROCESS_FEATURES_SQL = f"""WITH {_COMPLETE}
SELECT match_id, split, outcome_label,
       [(powerplay_runs - m1) / s1, (death_overs_runs - m2) / s2, (toss_win_helped - m3) / s3,
        (head_to_head_win_pct - m4) / s4]::DOUBLE[] AS features
FROM complete CROSS JOIN stats"""
