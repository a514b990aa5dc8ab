-- Registry rows per feed processor name: ok, missing or ambiguous.
SELECT f.processor, CAST(count(p.name) AS BIGINT) AS matches,
    CASE count(p.name) WHEN 1 THEN 'ok' WHEN 0 THEN 'missing' ELSE 'ambiguous' END AS outcome
FROM (VALUES ('stripe'), ('adyen'), ('rapyd'), ('checkout')) f(processor)
LEFT JOIN processors p ON p.name = f.processor
GROUP BY f.processor
