-- A row's outcomes for the 17 distributor rules: true (match), false (broken) or null (not covered).
[
    distibutor_id IS NULL OR distibutor_id IN (SELECT distibutor_id FROM distributor_registry),
    distibutor_id IS NOT NULL,
    state IS NULL OR state IN ('PARIS', 'INDIA', 'OKLAHOMA'),
    state IS NOT NULL,
    state IS NULL OR state = upper(state),
    state IS NULL OR state = trim(state, ' '),
    gender IS NULL OR gender IN ('M', 'F'),
    gender IS NOT NULL,
    gender IS NULL OR gender = upper(gender),
    gender IS NULL OR gender = trim(gender, ' '),
    coalesce({{whole_number: age}} BETWEEN 0 AND 100, false),
    coalesce({{number: age}} >= 0, true),
    age IS NOT NULL,
    age IS NULL OR age = trim(age, ' '),
    salary IS NOT NULL,
    coalesce({{number: salary}} >= 0, true),
    CASE WHEN {{whole_number: age}} < 15 THEN coalesce({{number: salary}} = 0, false) END
]
