import pytest
from oracle import assert_matches

from medlake.operators import dashboard as dash_ops
from medlake.operators import harmonise as harm_ops
from medlake.operators import identity as id_ops
from medlake.operators import joins as join_ops
from medlake.operators import similarity as sim_ops
from medlake.plans import dashboard as dash
from medlake.plans import harmonise as jobs

CASES = [
    (jobs.duplicate_patient_groups, id_ops.DUPLICATE_PATIENT_GROUPS_SQL),
    (jobs.dedupe_patients, id_ops.DEDUPE_PATIENTS_SQL),
    (jobs.dedupe_patients_reference, id_ops.DEDUPE_PATIENTS_REFERENCE_SQL),
    (jobs.rekey_patients, id_ops.REKEY_PATIENTS_SQL),
    (jobs.patient_left_join, join_ops.PATIENT_LEFT_JOIN_SQL),
    (jobs.patient_full_outer_join, join_ops.PATIENT_FULL_OUTER_JOIN_SQL),
    (jobs.fhir_patient_resource, harm_ops.FHIR_PATIENT_RESOURCE_SQL),
    (jobs.fhir_encounter_resource, harm_ops.FHIR_ENCOUNTER_RESOURCE_SQL),
    (jobs.fhir_observation_resource, harm_ops.FHIR_OBSERVATION_RESOURCE_SQL),
    (jobs.quarantine_orphan_records, harm_ops.QUARANTINE_ORPHAN_RECORDS_SQL),
    (jobs.upsert_latest_evaluations, harm_ops.UPSERT_LATEST_EVALUATIONS_SQL),
    (jobs.prepare_terminology, harm_ops.PREPARE_TERMINOLOGY_SQL),
    (jobs.code_diagnoses_trigram, harm_ops.CODE_DIAGNOSES_TRIGRAM_SQL),
    (jobs.select_tables_by_trigram_similarity, sim_ops.SELECT_TABLES_BY_TRIGRAM_SIMILARITY_SQL),
    (jobs.fhir_condition_resource, harm_ops.FHIR_CONDITION_RESOURCE_SQL),
    (jobs.build_pivot_table, harm_ops.BUILD_PIVOT_TABLE_SQL),
    (jobs.build_pivot_table_coalesce, harm_ops.BUILD_PIVOT_TABLE_COALESCE_SQL),
    (dash.ward_month_heatmap, dash_ops.WARD_MONTH_HEATMAP_SQL),
    (dash.appointment_state_stacks, dash_ops.APPOINTMENT_STATE_STACKS_SQL),
    (dash.ward_radar_profile, dash_ops.WARD_RADAR_PROFILE_SQL),
    (dash.latest_measure_points, dash_ops.LATEST_MEASURE_POINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_harmonise_queries_match_sql(spark, lake, job, sql):
    assert_matches(job(spark, lake), lake, sql)
