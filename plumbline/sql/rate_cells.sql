-- The rate table $1 with one row per measure, whose number is in value.
(SELECT {{rate_key}}, rate_key, unnest({{measures}}) AS measure, unnest(numbers) AS value
 FROM {{rate_numbers: $1}})
