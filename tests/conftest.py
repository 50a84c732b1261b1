import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from wardhouse.sources.schema import RAW_COLUMNS, RAW_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("wardhouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")


# A complete, valid raw export row; tests override single fields.
BASE_ROW = {
    "hospital_service_area": "Area A",
    "hospital_county": "County A",
    "operating_certificate_number": "100",
    "permanent_facility_id": "1",
    "facility_name": "Facility One",
    "age_group": "30 to 49",
    "zip_code_3_digits": "123",
    "gender": "F",
    "race": "White",
    "ethnicity": "Not Hispanic",
    "length_of_stay": "3",
    "type_of_admission": "Emergency",
    "patient_disposition": "Home or Self Care",
    "discharge_year": "2020",
    "ccsr_diagnosis_code": "DX1",
    "ccsr_diagnosis_description": "Diagnosis one",
    "ccsr_procedure_code": "PR1",
    "ccsr_procedure_description": None,
    "apr_drg_code": "101",
    "apr_drg_description": "DRG one",
    "apr_mdc_code": None,
    "apr_mdc_description": None,
    "apr_severity_of_illness_code": "2",
    "apr_severity_of_illness_description": None,
    "apr_risk_of_mortality": None,
    "apr_medical_surgical_description": None,
    "payment_typology_1": "Medicare",
    "payment_typology_2": None,
    "payment_typology_3": None,
    "birth_weight": None,
    "emergency_department_indicator": "Y",
    "total_charges": "$300.00",
    "total_costs": "$100.00",
}


def raw_frame(spark, rows):
    """A raw export DataFrame from partial rows layered over BASE_ROW."""
    full = [tuple({**BASE_ROW, **r}[c] for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)
