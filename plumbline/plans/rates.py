"""Validation rules for rate files, all written as raw SQL over string columns."""

from plumbline.plans.rules import Suite, satisfies
from plumbline.sources.tables import RATE_KEY, RATE_MEASURES

RATES = Suite.of(
    "RATES",
    [
        satisfies(
            "BENCH_YEAR BETWEEN 2019 AND 2024", "BENCH_YEAR should be from 2019 to 2024"
        ),
        satisfies(
            "FCPTLM_TRD BETWEEN -0.5 AND 0.5",
            "FCPTLM_TRD should be at most a half either way",
        ),
        satisfies("COALESCE(LM_AUPT,1) > 0", "LM_AUPT should be greater than zero"),
        satisfies("ISNULL(NULLIF(PAYER_TYPE,''))", "PAYER_TYPE should be blank").where(
            "LOB == 'INDIVIDUAL'"
        ),
        satisfies(
            "ABS(LM_AUPT*LM_AC/12000-LM_ACPMPM) < 0.01", "LM_ACPMPM should add up"
        ).where("BENCH_YEAR > 2020"),
        satisfies(
            "LM_ACPMPM < 25.0", "LM_ACPMPM should be low for rare services"
        ).where("LM_AUPT < 15"),
    ],
).compared_by(RATE_KEY, RATE_MEASURES)
