-- The rounded cells that only one of the two releases has.
(WITH baseline AS (SELECT {{rate_key}}, measure, round(value)::BIGINT AS rounded_value
                   FROM {{rate_cells: rate_baseline}}),
      candidate AS (SELECT {{rate_key}}, measure, round(value)::BIGINT AS rounded_value
                    FROM {{rate_cells: rate_candidate}})
 SELECT *, 'baseline' AS side FROM (FROM baseline EXCEPT FROM candidate)
 UNION ALL
 SELECT *, 'candidate' AS side FROM (FROM candidate EXCEPT FROM baseline))
