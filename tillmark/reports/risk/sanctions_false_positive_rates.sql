WITH once AS (SELECT DISTINCT * FROM stg_sanctions_screenings),
versions AS (
    SELECT screening_list_version, target_type, is_problematic_list_version,
        count(*) AS screening_count,
        count(*) FILTER (is_false_positive) AS false_positive_count,
        count(*) FILTER (is_true_positive) AS true_positive_count,
        count(*) FILTER (caused_delay) AS delayed_count,
        ifnull(sum(delay_seconds) FILTER (caused_delay), 0) / 3600 AS delay_hours
    FROM once
    GROUP BY ALL
)
SELECT *, false_positive_count / screening_count AS false_positive_rate,
    (SELECT count(*) FILTER (is_false_positive) / nullif(count(*), 0) FROM once
        WHERE once.target_type IS NOT DISTINCT FROM versions.target_type
            AND once.screening_list_version IS DISTINCT FROM versions.screening_list_version
    ) AS other_versions_rate
FROM versions
