WITH started AS (
    SELECT * FROM run_audit
    UNION ALL BY NAME
    (SELECT DISTINCT ON (run_id) run_id, data_dir, git_sha, update_ts AS started_ts, status
     FROM run_updates ANTI JOIN run_audit USING (run_id)
     WHERE status = 'RUNNING'
     ORDER BY run_id, update_ts, update_id)
), finished AS (
    SELECT DISTINCT ON (run_id) run_id, s.data_dir, s.git_sha, started_ts, update_ts AS finished_ts,
           u.* EXCLUDE (update_id, run_id, update_ts, data_dir, git_sha)
    FROM started s JOIN run_updates u USING (run_id)
    WHERE u.status <> 'RUNNING'
    ORDER BY run_id, update_ts DESC, update_id DESC
)
SELECT * REPLACE (started_ts::TIMESTAMP AS started_ts, finished_ts::TIMESTAMP AS finished_ts)
FROM (SELECT * FROM started ANTI JOIN finished USING (run_id) UNION ALL BY NAME FROM finished)
