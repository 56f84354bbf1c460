-- uses: pair_stats
SELECT * EXCLUDE (busy_rank) FROM pair_stats
