-- Rows of every report table refreshed from the marts.
SELECT 'processor_summary' AS report, CAST(count(*) AS BIGINT) AS row_count FROM ({{processor_summary}})
UNION ALL SELECT 'processor_totals', count(*) FROM ({{processor_totals}})
UNION ALL SELECT 'payment_method_mix', count(*) FROM ({{payment_method_mix}})
UNION ALL SELECT 'customer_country_volume', count(*) FROM ({{customer_country_volume}})
UNION ALL SELECT 'status_by_processor', count(*) FROM ({{status_by_processor}})
UNION ALL SELECT 'currency_totals_by_processor', count(*) FROM ({{currency_totals_by_processor}})
UNION ALL SELECT 'monthly_processor_volume', count(*) FROM ({{monthly_processor_volume}})
UNION ALL SELECT 'daily_processor_volume', count(*) FROM ({{daily_processor_volume}})
UNION ALL SELECT 'merchant_totals', count(*) FROM ({{merchant_totals}})
UNION ALL SELECT 'merchant_currency_volume', count(*) FROM ({{merchant_currency_volume}})
UNION ALL SELECT 'top_merchants_by_processor', count(*) FROM ({{top_merchants_by_processor}})
UNION ALL SELECT 'volume_at_inactive_merchants', count(*) FROM ({{volume_at_inactive_merchants}})
UNION ALL SELECT 'volume_at_inactive_processors', count(*) FROM ({{volume_at_inactive_processors}})
UNION ALL SELECT 'business_totals_by_merchant_code', count(*) FROM ({{business_totals_by_merchant_code}})
UNION ALL SELECT 'merchant_accounts_by_business', count(*) FROM ({{merchant_accounts_by_business}})
