-- A rule's result, given n_rows and n_match.
CASE WHEN n_rows > 0 AND n_match = n_rows THEN 'Success' ELSE 'Failure' END
