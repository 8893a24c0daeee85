-- uses: judged_records
SELECT feed, record_id, ref_id, event_ts, status, amount, reason
FROM judged_records
WHERE reason IS NOT NULL
