"""DuckDB SQL for the queries over predictions, fit scores and archived logs."""

R2 = """
    CASE WHEN count(label) < 2 THEN NULL
         WHEN min(label) = max(label) THEN IF(bool_and(label = prediction), 1, 0)
         ELSE 1 - sum((label - prediction) ^ 2) / (count(label) * var_pop(label)) END
"""

HELD_OUT = """
    SELECT *, abs(label - prediction) AS error FROM past_predictions
    WHERE data_set = 'test set' AND isfinite(label) AND isfinite(prediction)
"""

R2_BY_FIT = f"""
    SELECT thing_cd, learning_date, target_nm, model, fold_number, data_set, count(label) AS n_rows, {R2} AS r2
    FROM (SELECT * REPLACE (IF(isfinite(label) AND isfinite(prediction), label, NULL) AS label) FROM past_predictions)
    GROUP BY ALL
"""

DISTRICT_ERRORS = f"""
    SELECT thing_cd, learning_date, target_nm, model, admd_cd, count(*) AS n_rows, count(DISTINCT mtr_no) AS n_cells,
           avg(error) AS mae, sqrt(avg(error ^ 2)) AS rmse, max(error) AS max_error,
           first(mtr_no ORDER BY error DESC, mtr_no) AS worst_mtr_no
    FROM ({HELD_OUT}) WHERE admd_cd IS NOT NULL AND mtr_no IS NOT NULL GROUP BY ALL
"""

FAMILY_SCORES = """
    SELECT thing_nm, learning_date, target_nm, model,
           count(*) FILTER (WHERE isfinite(test_score)) AS n_scores,
           count(DISTINCT fold_number) FILTER (WHERE isfinite(test_score)) AS n_folds,
           sum(test_score) FILTER (WHERE isfinite(test_score)) AS total_score,
           avg(test_score) FILTER (WHERE isfinite(test_score)) AS mean_score,
           avg(train_score - test_score) FILTER (WHERE isfinite(test_score) AND isfinite(train_score)) AS mean_gap
    FROM fit_scores GROUP BY ALL
"""

BEST_FAMILY = f"""
    SELECT thing_nm, learning_date, target_nm, model, mean_score, n_families
    FROM (
        SELECT *, count(*) OVER contest AS n_families, max(mean_score) OVER contest - mean_score <= 1e-9 AS is_top
        FROM ({FAMILY_SCORES}) WINDOW contest AS (PARTITION BY thing_nm, learning_date, target_nm)
    )
    QUALIFY row_number() OVER (
        PARTITION BY thing_nm, learning_date, target_nm
        ORDER BY is_top DESC NULLS LAST,
                 list_position(['linear', 'forest', 'gbt_depth', 'gbt_leaf'], model) NULLS LAST,
                 model
    ) = 1
"""

WINNER_MODEL_PATHS = f"""
    SELECT DISTINCT thing_nm, learning_date, target_nm, fold_number, model,
           concat('Models/', thing_nm, '/', target_nm, '_model_', lower(thing_nm), '_', learning_date, '_',
                  fold_number, 'fold') AS model_path,
           concat('Logs/', target_nm, '_log_', learning_date) AS log_path,
           learning_date = max(learning_date) OVER (PARTITION BY thing_nm, target_nm) AS is_newest
    FROM ({BEST_FAMILY}) JOIN fit_scores USING (thing_nm, learning_date, target_nm, model)
"""

TRAINING_LOG_LINES = """
    SELECT target_nm, row_number() OVER (
               PARTITION BY target_nm, learning_date
               ORDER BY thing_nm, model, data_set, fold_number, r2_score NULLS FIRST
           ) AS line_no,
           learning_date, thing_nm, model, data_set, fold_number, r2_score
    FROM (
        SELECT *, IF(isfinite(score), round_even(score * 1000, 0) / 1000, NULL) AS r2_score
        FROM (
            SELECT *, unnest(['train set', 'test set']) AS data_set, unnest([train_score, test_score]) AS score
            FROM fit_scores
        )
    )
"""

LOG_ARCHIVE_LINES = r"""
    WITH logs AS (
        SELECT file_path, string_split(file_text, chr(10)) AS lines,
               regexp_extract(file_path, '/(alpha|beta)_log_([0-9]{8})\.csv$', ['target_nm', 'learning_date']) AS name
        FROM log_files
    ), lines AS (
        SELECT file_path, name, generate_subscripts(lines, 1)::INT AS line_no,
               regexp_replace(unnest(lines), '\r$', '') || ',' AS line
        FROM logs WHERE name.target_nm != ''
    ), quoted AS (
        SELECT *, regexp_extract_all(line, '("(?:[^"]|"")*"|[^",]*),', 1) AS parts FROM lines WHERE line_no > 1
    ), plain AS (
        SELECT *, [IF(starts_with(part, '"'), replace(part[2:-2], '""', '"'), part) FOR part IN parts] AS fields
        FROM quoted WHERE len(parts) = 6 AND array_to_string(parts, ',') || ',' = line
    )
    SELECT file_path, line_no, name.target_nm, name.learning_date, fields[2] AS thing_nm, fields[3] AS model,
           fields[4] AS data_set, try_cast(fields[5][1] AS INT) AS fold_number,
           try_cast(fields[6] AS DOUBLE) AS r2_score
    FROM plain
    WHERE fields[2] != '' AND fields[3] != '' AND fields[4] IN ('train set', 'test set')
      AND regexp_full_match(fields[5], '[0-9](\.0)?') AND regexp_full_match(fields[6], '(-?[0-9]+(\.[0-9]+)?)?')
"""

SCORE_TREND = f"""
    SELECT *, lag(learning_date) OVER runs AS previous_date, lag(mean_score) OVER runs AS previous_score,
           max(mean_score) OVER (runs ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_earlier_score
    FROM (
        SELECT thing_nm, target_nm, model, learning_date, count(*) AS n_scores, avg(r2_score) AS mean_score
        FROM ({LOG_ARCHIVE_LINES}) WHERE data_set = 'test set' AND r2_score IS NOT NULL GROUP BY ALL
    )
    WINDOW runs AS (PARTITION BY thing_nm, target_nm, model ORDER BY learning_date)
"""
