SELECT *, count(*) AS row_count FROM feed_verdicts WHERE reason IS NOT NULL GROUP BY ALL
