-- The names of the 20 measures, in table order.
['lm_acpt', 'lm_aupt', 'lm_ac', 'lm_acpmpm', 'wm_acpt', 'wm_aupt', 'wm_ac', 'wm_acpmpm',
 'fcptlm_trd', 'bcptlm_trd', 'fuptlm_trd', 'buptlm_trd', 'fcptwm_trd', 'bcptwm_trd',
 'fuptwm_trd', 'buptwm_trd', 'faclm_trd', 'baclm_trd', 'facwm_trd', 'bacwm_trd']
