-- What failed requests cost each service, by kind of failure, and what part of the service's spend that is.
WITH spend AS (
    SELECT service_name, sum(estimated_cost_usd) AS service_cost_usd
    FROM stg_raw_logs
    GROUP BY service_name
)
SELECT
    f.service_name,
    f.http_status DIV 100 AS status_class,
    count(*) AS failed_requests,
    sum(f.estimated_cost_usd) AS failed_cost_usd,
    100 * sum(f.estimated_cost_usd) / nullif(any_value(s.service_cost_usd), 0) AS part_of_spend_pct
FROM stg_raw_logs AS f
JOIN spend AS s ON f.service_name <=> s.service_name
WHERE f.http_status >= 400
GROUP BY f.service_name, f.http_status DIV 100
