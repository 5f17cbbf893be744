"""Clinical vocabularies the selection and mapping rules rely on.

These values define which source tables and columns count as clinical, and
which observation codes measurements carry; the outputs depend on them
exactly, so they are kept here as plain data.
"""

# Keywords whose presence in a lower-cased table name marks it as clinical.
CLINICAL_KEYWORDS = (
    "patient", "evaluation", "hospitalization", "ward", "disease", "diagnosis",
    "treatment", "appointment", "clinical", "medical", "laboratory", "imaging",
    "vaccination", "surgery", "medication", "health_service", "perinatal",
)

# Case-insensitive LIKE patterns on table names and on column names.
TABLE_NAME_PATTERNS = ("%patient%", "%diagn%", "%hospitalization%", "%encounter%",
                       "%consultation%")
COLUMN_NAME_PATTERNS = ("%patient_id%", "%diagnosis%", "%admission_date%",
                        "%diagnosis_code%")

# Measurement keys and their observation codes, in match order (these are the
# codes the lake has always used; they are not checked against LOINC).
OBSERVATION_CODES = (
    ("weight", "29463-7"), ("height", "8302-2"), ("bmi", "39156-5"),
    ("birth_weight", "8339-4"), ("birth_height", "8302-2"),
    ("birth_head_circum", "8287-5"), ("screatinine", "2160-0"), ("hb", "718-7"),
    ("rbs", "1558-6"), ("gravida", "11612-9"), ("abortions", "11612-9"),
    ("stillbirths", "11612-9"), ("hiv", "55277-8"), ("hbsag", "5196-1"),
)

# Quantity measures of the rule-based mapping (exact lower-cased names).
QUANTITY_CODES = (
    ("weight", "29463-7"), ("height", "8302-2"), ("bmi", "39156-5"),
    ("birth_weight", "8339-4"), ("birth_height", "8302-2"),
    ("birth_head_circum", "8287-5"), ("screatinine", "2160-0"), ("hb", "718-7"),
    ("rbs", "1558-6"),
)
DATE_COLUMNS = ("date", "evaluation_date", "appointment_date", "admission_date",
                "create_date", "write_date", "mammography_last", "pap_test_last",
                "colposcopy_last")
OBSTETRIC_COLUMNS = ("gravida", "gravida_number", "abortions", "stillbirths", "full_term",
                     "premature", "cesarean_birth", "vaginal_birth", "menarche", "menopause")
OBSTETRIC_CODE = "11612-9"
CODED_CONCEPTS = (("hiv", "55277-8"), ("hbsag", "5196-1"))

# FHIR candidate fields for similarity matching, in tie-break order.
FHIR_CANDIDATE_FIELDS = ("id", "name.given", "valueQuantity", "effectiveDateTime", "code",
                         "name", "valueCodeableConcept", "birthDate", "gender")
