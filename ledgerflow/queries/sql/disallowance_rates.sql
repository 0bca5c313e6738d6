SELECT year AS numano, category, count(*) AS n_claims, count(*) FILTER (disallowed > 0) AS n_disallowed,
       total(gross) AS gross_total, total(disallowed) AS disallowed_total, total(refund) AS refund_total,
       CAST(disallowed_total AS DOUBLE) / gross_total AS disallowed_rate, CAST(refund_total AS DOUBLE) / gross_total AS refund_rate
FROM claims WHERE year IS NOT NULL AND gross > 0 AND disallowed IS NOT NULL AND refund IS NOT NULL GROUP BY year, category
