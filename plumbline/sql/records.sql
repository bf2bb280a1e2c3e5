-- Each distributor record once, flagged.
{{flagged: (SELECT DISTINCT * FROM distributor_rows)}}
