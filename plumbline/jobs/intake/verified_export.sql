SELECT * FROM {{rule_totals: distributor_rows}}
