"""Feature-table jobs against reference SQL over the same tables."""

import pytest

from tierwise.plans import features
from tests.conftest import check_against_sql

CASES = [
    (features.care_flag_pivot_job, features.FLAG_SPEND_PIVOT_SQL),
    (features.semester_flag_counts_job, features.SEMESTER_FLAG_COUNTS_SQL),
    (features.cohort_flag_spend_job, features.COHORT_FLAG_SPEND_SQL),
    (features.register_valid_job, features.REGISTER_VALID_SQL),
    (features.register_low_cohort_job, features.REGISTER_LOW_COHORT_SQL),
    (features.feature_base_high_job, features.FEATURE_BASE_HIGH_SQL),
    (features.feature_base_mid_job, features.FEATURE_BASE_MID_SQL),
    (features.feature_base_low_job, features.FEATURE_BASE_LOW_SQL),
    (features.blended_base_job, features.BLENDED_BASE_SQL),
    (features.tier_clinical_profile_job, features.TIER_CLINICAL_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_feature_job_matches_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    check_against_sql(job(spark, path), sql, path)
