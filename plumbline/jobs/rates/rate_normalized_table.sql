SELECT {{rate_key}},
       whole[1] AS lm_acpt, whole[2] AS lm_aupt, whole[3] AS lm_ac, whole[4] AS lm_acpmpm,
       whole[5] AS wm_acpt, whole[6] AS wm_aupt, whole[7] AS wm_ac, whole[8] AS wm_acpmpm,
       whole[17] AS faclm_trd, whole[18] AS baclm_trd
FROM (SELECT *, list_transform(numbers, lambda x: round(x)::BIGINT) AS whole FROM {{rate_numbers: rate_candidate}})
