SELECT book_id, rule_name, {{counts}}, {{result}} AS result
FROM (
    SELECT book_id, unnest(['payer_blank', 'payer_null', 'payer_given', 'wm_all_null']) AS rule_name, unnest([
        CASE WHEN lob = 'INDIVIDUAL' THEN coalesce(payer_type, '') = '' END,
        CASE WHEN lob = 'INDIVIDUAL' THEN payer_type IS NULL END,
        CASE WHEN lob <> 'INDIVIDUAL' THEN coalesce(payer_type, '') <> '' END,
        CASE WHEN wm_acpt IS NULL THEN coalesce(wm_aupt, wm_ac, wm_acpmpm) IS NULL END
    ]) AS outcome
    FROM rate_candidate
)
GROUP BY book_id, rule_name
