-- uses: row_mismatches
SELECT row_number() OVER (ORDER BY mismatch_type, mismatch_key)::INT AS position,
       mismatch_type, mismatch_key, details, count(*) OVER () AS active_total,
       (SELECT count(*) FROM row_mismatches WHERE suppressed) AS suppressed_total
FROM row_mismatches
WHERE NOT suppressed
QUALIFY position <= 20
