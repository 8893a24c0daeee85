SELECT git_sha, min(started_ts)::TIMESTAMP AS first_run_ts,
       count(*) FILTER (status = 'SUCCESS') AS success_count,
       count(*) FILTER (status = 'FAIL') AS fail_count,
       count(*) FILTER (status = 'ERROR') AS error_count,
       count(*) FILTER (has_moved) AS move_count,
       count(*) FILTER (has_moved AND turn IN ('SUCCESS>FAIL', 'SUCCESS>ERROR', 'FAIL>ERROR'))
           AS worse_count,
       count(*) FILTER (has_moved AND turn IN ('FAIL>SUCCESS', 'ERROR>SUCCESS', 'ERROR>FAIL'))
           AS better_count
FROM (
    SELECT *, git_sha <> lag(git_sha) OVER in_turn AS has_moved,
           lag(status) OVER in_turn || '>' || status AS turn
    FROM run_audit
    WHERE status IN ('SUCCESS', 'FAIL', 'ERROR') AND git_sha IS NOT NULL
    WINDOW in_turn AS (PARTITION BY data_dir ORDER BY started_ts, run_id)
)
GROUP BY git_sha
