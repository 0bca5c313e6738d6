WITH used AS (SELECT category, month, net FROM claims WHERE month IS NOT NULL AND net IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM used),
series AS (
  SELECT category, month, total(net) AS net_total
  FROM (SELECT DISTINCT category FROM used) CROSS JOIN months LEFT JOIN used USING (category, month) GROUP BY 1, 2
)
SELECT *,
       CAST(sum(net_total) OVER (PARTITION BY category, year(month) ORDER BY month) AS DECIMAL(18, 2)) AS year_to_date,
       CAST(sum(net_total) OVER (PARTITION BY category ORDER BY month ROWS 11 PRECEDING) AS DECIMAL(18, 2)) AS trailing_12,
       lag(net_total, 12) OVER (PARTITION BY category ORDER BY month) AS year_earlier
FROM series
