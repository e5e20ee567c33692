"""Reference SQL (DuckDB dialect) for stored predictions, evaluation and dashboard queries.

Scores are compared by brute force where that is independent of the Spark plan:
AUC over all (positive, negative) pairs, ranks with plain window row numbers.
"""

from crease.plans.tables_sql import WINNER_CTES

_PROB = "CAST(round(CAST(CAST(predicted_probability AS VARCHAR) AS DECIMAL(38,18)), 4) AS DECIMAL(6,4))"

MERGE_CTES = WINNER_CTES + f""",
valid_rows AS (SELECT DISTINCT * FROM prediction_uploads WHERE match_id IS NOT NULL AND predicted_label IN (0, 1)),
single_keys AS (SELECT upload_id, match_id, model_name FROM valid_rows GROUP BY ALL HAVING count(*) = 1),
clean_rows AS (SELECT v.* FROM valid_rows v JOIN single_keys USING (upload_id, match_id, model_name)),
merged AS (SELECT match_id, model_name, CAST(predicted_label AS SMALLINT) AS predicted_label,
                  {_PROB} AS predicted_probability, predicted_winner, uploaded_at AS created_at
           FROM (SELECT *, row_number() OVER (PARTITION BY match_id, model_name
                                              ORDER BY uploaded_at DESC, upload_id DESC) AS rn FROM clean_rows)
           WHERE rn = 1),
scored AS (SELECT m.model_name, m.match_id, CAST(CASE WHEN w.winner = w.team1 THEN 1 ELSE 0 END AS INTEGER) AS actual,
                  CAST(m.predicted_label AS INTEGER) AS pred, CAST(m.predicted_probability AS DOUBLE) AS proba
           FROM merged m JOIN winners w USING (match_id) WHERE w.date >= DATE '2021-01-01'),
counts AS (SELECT model_name, count_if(actual = 1 AND pred = 1) AS tp, count_if(actual = 0 AND pred = 1) AS fp,
                  count_if(actual = 1 AND pred = 0) AS fn, count_if(actual = 0 AND pred = 0) AS tn, count(*) AS n
           FROM scored GROUP BY model_name),
metrics AS (SELECT model_name, CAST(n AS BIGINT) AS n_rows, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
                   CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
                   CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy,
                   CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS "precision",
                   CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
                   CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
            FROM counts),
auc AS (SELECT s.model_name, CAST(count(s.proba) AS BIGINT) AS n_scored, a.auc
        FROM scored s LEFT JOIN (
          SELECT p.model_name,
                 sum(CASE WHEN p.proba > q.proba THEN 1.0 WHEN p.proba = q.proba THEN 0.5 ELSE 0.0 END)
                 / (count(DISTINCT p.match_id) * count(DISTINCT q.match_id)) AS auc
          FROM scored p JOIN scored q ON p.model_name = q.model_name AND p.actual = 1 AND q.actual = 0
          WHERE p.proba IS NOT NULL AND q.proba IS NOT NULL GROUP BY p.model_name) a USING (model_name)
        GROUP BY s.model_name, a.auc),
export AS (SELECT model_name, CAST(row_number() OVER (PARTITION BY model_name ORDER BY match_id) - 1 AS BIGINT) AS sample_id,
                  match_id, CAST(actual AS BIGINT) AS actual,
                  CASE actual WHEN 1 THEN 'Team1 Win' ELSE 'Team2 Win' END AS actual_label,
                  CAST(pred AS BIGINT) AS pred, CASE pred WHEN 1 THEN 'Team1 Win' ELSE 'Team2 Win' END AS pred_label,
                  proba AS proba_class1, 1.0 - proba AS proba_class0,
                  CAST(CASE WHEN actual = pred THEN 1 ELSE 0 END AS BIGINT) AS correct
           FROM scored),
ranked AS (SELECT *, CASE WHEN proba_class1 IS NOT NULL THEN CAST(row_number() OVER (
                        PARTITION BY model_name, proba_class1 IS NULL ORDER BY proba_class1, sample_id) AS BIGINT) END
                        AS prob_rank_asc,
                     CASE WHEN proba_class1 IS NOT NULL THEN CAST(row_number() OVER (
                        PARTITION BY model_name, proba_class1 IS NULL ORDER BY proba_class1 DESC, sample_id) AS BIGINT) END
                        AS prob_rank_desc
           FROM export)"""

MERGE_PREDICTIONS_SQL = f"WITH {MERGE_CTES} SELECT * FROM merged"

SCORED_TEST_PREDICTIONS_SQL = f"WITH {MERGE_CTES} SELECT * FROM scored"

CONFUSION_MATRIX_SQL = f"""WITH {MERGE_CTES},
cells AS (SELECT * FROM (VALUES (1, 1), (0, 1), (1, 0), (0, 0)) t(actual, pred))
SELECT m.model_name, CAST(c.actual AS INTEGER) AS actual, CAST(c.pred AS INTEGER) AS pred,
       CASE c.actual WHEN 1 THEN 'Team1 Win' ELSE 'Team2 Win' END AS actual_label,
       CASE c.pred WHEN 1 THEN 'Team1 Win' ELSE 'Team2 Win' END AS pred_label,
       CAST(count(s.match_id) AS BIGINT) AS n
FROM (SELECT DISTINCT model_name FROM scored) m CROSS JOIN cells c
LEFT JOIN scored s ON s.model_name = m.model_name AND s.actual = c.actual AND s.pred = c.pred
GROUP BY m.model_name, c.actual, c.pred"""

BINARY_METRICS_SQL = f"WITH {MERGE_CTES} SELECT * FROM metrics"

ROC_AUC_SQL = f"WITH {MERGE_CTES} SELECT * FROM auc"

_THRESHOLDS = """
points AS (SELECT model_name, proba,
                  sum(count_if(actual = 1)) OVER w AS tp, sum(count_if(actual <> 1)) OVER w AS fp
           FROM scored WHERE proba IS NOT NULL GROUP BY model_name, proba
           WINDOW w AS (PARTITION BY model_name ORDER BY proba DESC ROWS UNBOUNDED PRECEDING)),
totals AS (SELECT model_name, count_if(actual = 1) AS positives, count_if(actual <> 1) AS negatives
           FROM scored WHERE proba IS NOT NULL GROUP BY model_name)"""

ROC_CURVE_SQL = f"""WITH {MERGE_CTES}, {_THRESHOLDS},
nb AS (SELECT *, lag(tp) OVER o AS tp_prev, lead(tp) OVER o AS tp_next, lag(fp) OVER o AS fp_prev,
              lead(fp) OVER o AS fp_next
       FROM points WINDOW o AS (PARTITION BY model_name ORDER BY proba DESC)),
kept AS (SELECT model_name, proba, tp, fp FROM nb
         WHERE tp_prev IS NULL OR tp_next IS NULL OR tp_prev - 2 * tp + tp_next <> 0 OR fp_prev - 2 * fp + fp_next <> 0),
curve AS (SELECT model_name, CAST(row_number() OVER (PARTITION BY model_name ORDER BY proba DESC) AS INTEGER) AS point,
                 proba AS threshold, tp, fp FROM kept
          UNION ALL SELECT model_name, 0, NULL, 0, 0 FROM totals)
SELECT c.model_name, c.point, c.threshold,
       CASE WHEN t.negatives > 0 THEN c.fp / t.negatives END AS fpr,
       CASE WHEN t.positives > 0 THEN c.tp / t.positives END AS tpr
FROM curve c JOIN totals t USING (model_name)"""

PR_CURVE_SQL = f"""WITH {MERGE_CTES}, {_THRESHOLDS}
SELECT p.model_name, p.proba AS threshold, p.tp / (p.tp + p.fp) AS "precision",
       CASE WHEN t.positives > 0 THEN p.tp / t.positives ELSE 1.0 END AS recall
FROM points p JOIN totals t USING (model_name)
UNION ALL SELECT model_name, NULL, 1.0, 0.0 FROM totals"""

CLASSIFICATION_REPORT_SQL = f"""WITH {MERGE_CTES},
s AS (SELECT model_name, n,
             CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
             CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0, tn + fp AS s0,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1, tp + fn AS s1,
             CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS acc
      FROM counts),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
                CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM s)
SELECT model_name, '0' AS label, p0 AS "precision", r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT model_name, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, acc, n FROM f
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model_name, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f0 * s0 + f1 * s1) / n, n FROM f"""

METRIC_SCORES_SQL = f"""WITH {MERGE_CTES}
SELECT model_name, 'Accuracy' AS metric, accuracy AS score FROM metrics
UNION ALL SELECT model_name, 'Precision', "precision" FROM metrics
UNION ALL SELECT model_name, 'Recall', recall FROM metrics
UNION ALL SELECT model_name, 'F1 Score', f1 FROM metrics
UNION ALL SELECT model_name, 'AUC Score', auc FROM auc"""

COMPARE_MODELS_SQL = f"""WITH {MERGE_CTES},
long AS (SELECT model_name, 'Accuracy' AS metric, accuracy AS score FROM metrics
         UNION ALL SELECT model_name, 'Precision', "precision" FROM metrics
         UNION ALL SELECT model_name, 'Recall', recall FROM metrics
         UNION ALL SELECT model_name, 'F1 Score', f1 FROM metrics
         UNION ALL SELECT model_name, 'AUC', auc FROM auc),
names AS (SELECT * FROM (VALUES ('Accuracy'), ('Precision'), ('Recall'), ('F1 Score'), ('AUC')) t(metric))
SELECT n.metric,
       max(CASE WHEN l.model_name = 'LogReg' THEN l.score END) AS "LogReg",
       max(CASE WHEN l.model_name = 'RF' THEN l.score END) AS "RF",
       max(CASE WHEN l.model_name = 'XGB' THEN l.score END) AS "XGB",
       max(CASE WHEN l.model_name = 'SVM' THEN l.score END) AS "SVM"
FROM names n LEFT JOIN long l USING (metric) GROUP BY n.metric"""

RANK_MODELS_SQL = f"""WITH {MERGE_CTES}
SELECT CAST(row_number() OVER (ORDER BY accuracy DESC, model_name) AS INTEGER) AS rank, model_name, accuracy
FROM metrics"""

BEST_MODEL_SQL = f"""WITH {MERGE_CTES}
SELECT model_name, accuracy, printf('%.4f', accuracy) AS accuracy_text FROM metrics
ORDER BY accuracy DESC, model_name LIMIT 1"""

PREDICTION_EXPORT_SQL = f"""WITH {MERGE_CTES}
SELECT model_name, sample_id, match_id, actual, actual_label, pred, pred_label, proba_class1, proba_class0, correct,
       prob_rank_asc, prob_rank_desc FROM ranked"""

EXPORT_DASHBOARD_SQL = f"""WITH {MERGE_CTES}
SELECT CASE model_name WHEN 'LogReg' THEN 'Logistic Regression' WHEN 'RF' THEN 'Random Forest' ELSE 'XGBoost' END
         AS "Model", sample_id, actual, actual_label,
       CASE WHEN model_name = 'LogReg' THEN pred END AS log_pred,
       CASE WHEN model_name = 'LogReg' THEN pred_label END AS log_pred_label,
       CASE WHEN model_name = 'LogReg' THEN proba_class1 END AS log_proba_class1,
       CASE WHEN model_name = 'LogReg' THEN proba_class0 END AS log_proba_class0,
       CASE WHEN model_name = 'RF' THEN pred END AS rf_pred,
       CASE WHEN model_name = 'RF' THEN pred_label END AS rf_pred_label,
       CASE WHEN model_name = 'RF' THEN proba_class1 END AS rf_proba_class1,
       CASE WHEN model_name = 'RF' THEN proba_class0 END AS rf_proba_class0,
       CASE WHEN model_name = 'XGB' THEN pred END AS xgb_pred,
       CASE WHEN model_name = 'XGB' THEN pred_label END AS xgb_pred_label,
       CASE WHEN model_name = 'XGB' THEN proba_class1 END AS xgb_proba_class1,
       CASE WHEN model_name = 'XGB' THEN proba_class0 END AS xgb_proba_class0,
       correct, prob_rank_asc, prob_rank_desc
FROM ranked WHERE model_name IN ('LogReg', 'RF', 'XGB')"""

ACCURACY_BY_OUTCOME_SQL = f"""WITH {MERGE_CTES}
SELECT model_name, actual_label, CAST(count(*) AS BIGINT) AS n_rows, avg(correct) AS accuracy
FROM ranked GROUP BY model_name, actual_label"""

ACCURACY_BY_TEAM_SQL = f"""WITH {MERGE_CTES},
sides AS (SELECT r.model_name, r.correct, m.team1 AS team FROM ranked r JOIN matches m USING (match_id)
          UNION ALL SELECT r.model_name, r.correct, m.team2 FROM ranked r JOIN matches m USING (match_id))
SELECT model_name, team, CAST(count(*) AS BIGINT) AS n_matches, avg(correct) AS accuracy
FROM sides GROUP BY model_name, team"""

PROBABILITY_TREND_SQL = f"""WITH {MERGE_CTES}
SELECT model_name, prob_rank_asc, avg(proba_class1) AS avg_proba FROM ranked WHERE prob_rank_asc IS NOT NULL
GROUP BY model_name, prob_rank_asc"""

_BINNED = """binned AS (SELECT *, CAST(greatest(least(floor(10 * proba), 9), 0) AS INTEGER) AS bin
                        FROM scored WHERE proba IS NOT NULL)"""

PROBABILITY_HISTOGRAM_SQL = f"""WITH {MERGE_CTES}, {_BINNED}
SELECT model_name, bin, bin / 10.0 AS bin_low, (bin + 1) / 10.0 AS bin_high, CAST(count(*) AS BIGINT) AS n_rows
FROM binned GROUP BY model_name, bin"""

CALIBRATION_BINS_SQL = f"""WITH {MERGE_CTES}, {_BINNED}
SELECT model_name, bin, CAST(count(*) AS BIGINT) AS n_rows, avg(proba) AS mean_proba, avg(actual) AS win_rate
FROM binned GROUP BY model_name, bin"""

KPI_CARDS_SQL = f"""WITH {MERGE_CTES}
SELECT r.model_name, CAST(count(*) AS BIGINT) AS n_rows, avg(correct) AS accuracy,
       CAST(sum(correct) AS BIGINT) AS total_match, avg(proba_class1) AS avg_probability,
       any_value(m."precision") AS "precision", any_value(m.recall) AS recall
FROM ranked r JOIN metrics m USING (model_name) GROUP BY r.model_name"""
