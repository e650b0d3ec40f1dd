SELECT org_id, side,
    CASE WHEN late > 90 THEN 'over_90' WHEN late > 60 THEN '61-90' WHEN late > 30 THEN '31-60'
        WHEN late > 0 THEN '1-30' WHEN late <= 0 THEN 'current' ELSE 'undated' END AS bucket,
    count(*) AS document_count, ifnull(sum(balance * rate), 0) AS balance_usd,
    count(*) - count(rate) AS unconverted_count
FROM owing_documents
GROUP BY ALL
