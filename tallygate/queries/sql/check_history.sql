SELECT row_number() OVER (ORDER BY run_ts DESC, run_id, test_name) AS position,
       * REPLACE (run_ts::TIMESTAMP AS run_ts)
FROM past_tests
