"""Jobs that write to tables: quality gate runs, backfills and incremental updates."""
