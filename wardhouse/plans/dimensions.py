"""The five dimensions of the warehouse, each derived from prepared staging.

Every dimension is a de-duplication of a few staging columns: Spark runs it as
a partial (map-side) hash aggregate followed by a small shuffle of distinct
values, so a facility holding a third of all rows costs no more than any other.
Surrogate ids are derived from the business key (its first 15 hex digits as a
60-bit integer): stable across reruns, computed without a global sort or a
single-task window.  Should two distinct keys ever share those digits (about
n² / 2⁶¹ for n rows), that dimension is rebuilt with sequence ids from
``monotonically_increasing_id`` instead, which are unique by construction.

Each builder also returns the ``key_text`` its business key hashes, which the
fact uses for its lookups; ``dimension_table`` gives the table without it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..functions import keys as K
from ..operators.materialize import materialize, run_concurrently


class DuplicateBusinessKeyError(ValueError):
    """A dimension holds one business key on more than one row."""


KEY_IDS = "key"
SEQUENCE_IDS = "sequence"


def key_id(key: F.Column) -> F.Column:
    """A 60-bit id from the first 15 hex digits of an MD5 business key."""
    return F.conv(F.substring(key, 1, 15), 16, 10).cast("bigint")


def _with_id(df: DataFrame, id_col: str, key_col: str, ids: str) -> DataFrame:
    new_id = key_id(F.col(key_col)) if ids == KEY_IDS else F.monotonically_increasing_id()
    return df.select(new_id.alias(id_col), *df.columns)


def _distinct_parts(stg: DataFrame, keep, parts: list[str]) -> DataFrame:
    """Distinct raw key parts of the kept rows.

    De-duplicating the raw text first lets the map-side partial aggregate
    shrink a skewed input to its few distinct values before anything is
    hashed, so each business key is computed once per distinct value.
    """
    return stg.where(keep).select(*parts).distinct()


def dim_hospital(stg: DataFrame, ids: str = KEY_IDS) -> DataFrame:
    """One row per distinct facility identity among rows with a usable name."""
    usable = F.col("facility_name").isNotNull() & (F.col("facility_name") != "")
    raw = _distinct_parts(stg, usable, K.HOSPITAL_KEY_PARTS)
    rows = raw.select(
        C.fill_unknown(F.col("permanent_facility_id")).alias("permanent_facility_id"),
        F.col("facility_name"),
        C.fill_unknown(F.col("hospital_county")).alias("hospital_county"),
        C.fill_unknown(F.col("hospital_service_area")).alias("hospital_service_area"),
        K.hospital_key().alias("hospital_key"),
        K.hospital_key_text().alias(K.KEY_TEXT),
    )
    return _with_id(rows.distinct(), "hospital_id", "hospital_key", ids)


def dim_patient(stg: DataFrame, ids: str = KEY_IDS) -> DataFrame:
    """One row per demographic profile: normalised age label, keyed on the raw age text."""
    raw = _distinct_parts(stg, F.col("age_group").isNotNull(), K.PATIENT_KEY_PARTS)
    rows = raw.select(
        C.normalize_age_group(F.col("age_group")).alias("age_group"),
        "gender",
        "race",
        "ethnicity",
        K.patient_key().alias("patient_key"),
        K.patient_key_text().alias(K.KEY_TEXT),
    )
    return _with_id(rows.distinct(), "patient_id", "patient_key", ids)


def dim_clinical(stg: DataFrame, ids: str = KEY_IDS) -> DataFrame:
    """One row per DRG, diagnosis and severity code with descriptions and a severity label.

    Each description is the greatest non-NULL text of its group, taken
    independently.  Distinct code and description tuples are taken first so
    the text ``max`` (a sort-based aggregate) only ever sees de-duplicated rows.
    """
    codes = K.CLINICAL_KEY_PARTS
    raw = _distinct_parts(
        stg, F.col("apr_drg_code").isNotNull(), [*codes, "ccsr_diagnosis_description", "apr_drg_description"]
    )
    grouped = raw.groupBy(*codes).agg(
        F.max("ccsr_diagnosis_description").alias("ccsr_diagnosis_description"),
        F.max("apr_drg_description").alias("apr_drg_description"),
    )
    rows = grouped.select(
        "apr_drg_code",
        "ccsr_diagnosis_code",
        F.col("apr_severity_of_illness_code").alias("apr_severity_code"),
        "ccsr_diagnosis_description",
        "apr_drg_description",
        C.classify_severity(F.col("apr_severity_of_illness_code")).alias("severity_label"),
        K.clinical_key().alias("clinical_key"),
        K.clinical_key_text().alias(K.KEY_TEXT),
    )
    return _with_id(rows, "clinical_id", "clinical_key", ids)


def dim_payment(stg: DataFrame, ids: str = KEY_IDS) -> DataFrame:
    """Each distinct primary payer text with its payer category."""
    raw = _distinct_parts(stg, F.col("payment_typology_1").isNotNull(), [K.PAYMENT_KEY_PART])
    rows = raw.select(
        F.col("payment_typology_1").alias("payment_typology"),
        C.classify_payer(F.col("payment_typology_1")).alias("payer_category"),
        K.payment_key().alias("payment_key"),
        K.payment_key_text().alias(K.KEY_TEXT),
    )
    return _with_id(rows, "payment_id", "payment_key", ids)


def dim_admission(stg: DataFrame, ids: str = KEY_IDS) -> DataFrame:
    """Each distinct admission type, disposition and emergency flag."""
    raw = _distinct_parts(
        stg,
        F.col("type_of_admission").isNotNull(),
        ["type_of_admission", "patient_disposition", "emergency_department_indicator"],
    )
    emergency = C.flag_emergency(F.col("emergency_department_indicator"))
    rows = raw.select(
        "type_of_admission",
        "patient_disposition",
        emergency.alias("is_emergency"),
        K.admission_key(emergency).alias("admission_key"),
        K.admission_key_text(emergency).alias(K.KEY_TEXT),
    )
    return _with_id(rows.distinct(), "admission_id", "admission_key", ids)


def dimension_table(dim: DataFrame) -> DataFrame:
    """A built dimension without its lookup text: the columns of the stored table."""
    return dim.drop(K.KEY_TEXT)


# Dimension table -> (builder, business key column).
DIMENSION_BUILDERS = {
    "dim_hospital": (dim_hospital, "hospital_key"),
    "dim_patient": (dim_patient, "patient_key"),
    "dim_clinical": (dim_clinical, "clinical_key"),
    "dim_payment": (dim_payment, "payment_key"),
    "dim_admission": (dim_admission, "admission_key"),
}

DIMENSION_KEYS = {name: key for name, (_, key) in DIMENSION_BUILDERS.items()}
DIMENSION_IDS = {
    "dim_hospital": "hospital_id",
    "dim_patient": "patient_id",
    "dim_clinical": "clinical_id",
    "dim_payment": "payment_id",
    "dim_admission": "admission_id",
}


@dataclass(frozen=True)
class Dimensions:
    hospital: DataFrame
    patient: DataFrame
    clinical: DataFrame
    payment: DataFrame
    admission: DataFrame
    # Row counts of stored dimensions, when known, for the broadcast decision.
    row_counts: dict[str, int] | None = None

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "dim_hospital": self.hospital,
            "dim_patient": self.patient,
            "dim_clinical": self.clinical,
            "dim_payment": self.payment,
            "dim_admission": self.admission,
        }


@dataclass(frozen=True)
class KeyProfile:
    rows: int
    repeated_keys: int
    examples: list
    id_collisions: int


def key_profile(dim: DataFrame, key: str, id_col: str) -> KeyProfile:
    """Row count, repeated keys (with at most two examples) and id collisions, from one small aggregate.

    Only counts and the least and greatest repeated key travel to the
    driver, however many keys repeat.
    """
    per_key = dim.groupBy(key).agg(F.count(F.lit(1)).alias("count"), F.min(id_col).alias("_id"))
    repeated = F.col("count") > 1
    example = F.when(repeated, F.struct(key, "count"))
    row = per_key.agg(
        F.sum("count").alias("rows"),
        F.count(F.when(repeated, F.lit(1))).alias("repeated"),
        F.min(example).alias("first"),
        F.max(example).alias("last"),
        (F.count(F.lit(1)) - F.count_distinct("_id")).alias("collisions"),
    ).first()
    examples = [e for e in {row["first"], row["last"]} if e is not None]
    return KeyProfile(int(row["rows"] or 0), int(row["repeated"]), examples, int(row["collisions"] or 0))


def _fail_on_repeats(name: str, key: str, profile: KeyProfile) -> None:
    if profile.repeated_keys:
        shown = ", ".join(f"{r[key]!r} x{r['count']}" for r in profile.examples)
        raise DuplicateBusinessKeyError(
            f"{name} holds {profile.repeated_keys} repeated {key} values, e.g. {shown}"
        )


def fail_on_repeats(dim: DataFrame, name: str) -> None:
    """Fails when a stored dimension holds a business key twice."""
    key = DIMENSION_KEYS[name]
    _fail_on_repeats(name, key, key_profile(dim, key, DIMENSION_IDS[name]))


def check_keys(dims: Dimensions) -> dict[str, KeyProfile]:
    """Fails when any dimension holds a business key twice; returns each dimension's profile.

    A repeated key would multiply fact rows in the key lookup, so the build
    stops before the fact is written.  Dimensions are small and stored when
    this runs, so each check is one tiny aggregate that also counts the rows
    (for the broadcast decision) and any id collisions.
    """
    profiles = run_concurrently({
        name: (lambda d=dim, n=name: key_profile(d, DIMENSION_KEYS[n], DIMENSION_IDS[n]))
        for name, dim in dims.by_name().items()
    })
    for name, profile in profiles.items():
        _fail_on_repeats(name, DIMENSION_KEYS[name], profile)
    return profiles


def checked_dimension(stg: DataFrame, name: str) -> DataFrame:
    """One dimension, stored in the shared folder and checked for repeated business keys."""
    builder, key = DIMENSION_BUILDERS[name]
    dim = materialize(dimension_table(builder(stg)))
    profile = key_profile(dim, key, DIMENSION_IDS[name])
    _fail_on_repeats(name, key, profile)
    if profile.id_collisions:
        dim = materialize(dimension_table(builder(stg, SEQUENCE_IDS)))
    return dim
