"""Declared schemas of the raw discharge export and of the star-schema warehouse.

Nothing is ever inferred: the export lands as 33 nullable text columns bound by
position, and the warehouse tables have fixed, declared types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Header names of the raw export, in file order.
EXPORT_HEADER = [
    "Hospital Service Area",
    "Hospital County",
    "Operating Certificate Number",
    "Permanent Facility Id",
    "Facility Name",
    "Age Group",
    "Zip Code - 3 digits",
    "Gender",
    "Race",
    "Ethnicity",
    "Length of Stay",
    "Type of Admission",
    "Patient Disposition",
    "Discharge Year",
    "CCSR Diagnosis Code",
    "CCSR Diagnosis Description",
    "CCSR Procedure Code",
    "CCSR Procedure Description",
    "APR DRG Code",
    "APR DRG Description",
    "APR MDC Code",
    "APR MDC Description",
    "APR Severity of Illness Code",
    "APR Severity of Illness Description",
    "APR Risk of Mortality",
    "APR Medical Surgical Description",
    "Payment Typology 1",
    "Payment Typology 2",
    "Payment Typology 3",
    "Birth Weight",
    "Emergency Department Indicator",
    "Total Charges",
    "Total Costs",
]

# Snake-case staging names, in the same order as EXPORT_HEADER.
RAW_COLUMNS = [
    "hospital_service_area",
    "hospital_county",
    "operating_certificate_number",
    "permanent_facility_id",
    "facility_name",
    "age_group",
    "zip_code_3_digits",
    "gender",
    "race",
    "ethnicity",
    "length_of_stay",
    "type_of_admission",
    "patient_disposition",
    "discharge_year",
    "ccsr_diagnosis_code",
    "ccsr_diagnosis_description",
    "ccsr_procedure_code",
    "ccsr_procedure_description",
    "apr_drg_code",
    "apr_drg_description",
    "apr_mdc_code",
    "apr_mdc_description",
    "apr_severity_of_illness_code",
    "apr_severity_of_illness_description",
    "apr_risk_of_mortality",
    "apr_medical_surgical_description",
    "payment_typology_1",
    "payment_typology_2",
    "payment_typology_3",
    "birth_weight",
    "emergency_department_indicator",
    "total_charges",
    "total_costs",
]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Exact money types: cleaned staging keeps six places, the warehouse two.
STAGING_MONEY = T.DecimalType(25, 6)
MONEY = T.DecimalType(15, 2)

DIM_HOSPITAL_SCHEMA = T.StructType([
    T.StructField("hospital_id", T.LongType()),
    T.StructField("permanent_facility_id", T.StringType()),
    T.StructField("facility_name", T.StringType()),
    T.StructField("hospital_county", T.StringType()),
    T.StructField("hospital_service_area", T.StringType()),
    T.StructField("hospital_key", T.StringType()),
])

DIM_PATIENT_SCHEMA = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("race", T.StringType()),
    T.StructField("ethnicity", T.StringType()),
    T.StructField("patient_key", T.StringType()),
])

DIM_CLINICAL_SCHEMA = T.StructType([
    T.StructField("clinical_id", T.LongType()),
    T.StructField("apr_drg_code", T.StringType()),
    T.StructField("ccsr_diagnosis_code", T.StringType()),
    T.StructField("apr_severity_code", T.StringType()),
    T.StructField("ccsr_diagnosis_description", T.StringType()),
    T.StructField("apr_drg_description", T.StringType()),
    T.StructField("severity_label", T.StringType()),
    T.StructField("clinical_key", T.StringType()),
])

DIM_PAYMENT_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("payment_typology", T.StringType()),
    T.StructField("payer_category", T.StringType()),
    T.StructField("payment_key", T.StringType()),
])

DIM_ADMISSION_SCHEMA = T.StructType([
    T.StructField("admission_id", T.LongType()),
    T.StructField("type_of_admission", T.StringType()),
    T.StructField("patient_disposition", T.StringType()),
    T.StructField("is_emergency", T.BooleanType()),
    T.StructField("admission_key", T.StringType()),
])

FACT_SCHEMA = T.StructType([
    T.StructField("encounter_id", T.LongType()),
    T.StructField("hospital_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("clinical_id", T.LongType()),
    T.StructField("payment_id", T.LongType()),
    T.StructField("admission_id", T.LongType()),
    T.StructField("discharge_year", T.IntegerType()),
    T.StructField("length_of_stay", T.IntegerType()),
    T.StructField("total_charges", MONEY),
    T.StructField("total_costs", MONEY),
    T.StructField("cost_per_day", MONEY),
    T.StructField("has_procedure", T.BooleanType()),
    T.StructField("has_complete_data", T.BooleanType()),
])

# Warehouse table name -> declared schema.
WAREHOUSE_SCHEMAS = {
    "dim_hospital": DIM_HOSPITAL_SCHEMA,
    "dim_patient": DIM_PATIENT_SCHEMA,
    "dim_clinical": DIM_CLINICAL_SCHEMA,
    "dim_payment": DIM_PAYMENT_SCHEMA,
    "dim_admission": DIM_ADMISSION_SCHEMA,
    "fact_hospital_encounter": FACT_SCHEMA,
}

DIMENSIONS = ["dim_hospital", "dim_patient", "dim_clinical", "dim_payment", "dim_admission"]
FACT = "fact_hospital_encounter"
