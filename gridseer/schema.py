"""Input table schemas and column groups shared across jobs.

``thing_cd`` is a region, ``admd_cd`` a district in it and ``mtr_no`` a grid cell. An observation is one
cell at one date (``stdr_de``, yyyyMMdd) and time slot (``stdr_tm``), with its weekday (``day_nm``),
humidity (``hd_val``), temperature (``atp_val``), beta score (``dcr_estn_scr``) and alpha count
(``falpha_co``).
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CELL_KEY = ("thing_cd", "mtr_no")
OBSERVATION_KEY = ("thing_cd", "stdr_de", "stdr_tm", "mtr_no")
ROW_KEYS = (*OBSERVATION_KEY, "admd_cd", "day_nm")
LOOKUP_KEYS = ("mtr_no", "stdr_tm", "day_nm", "admd_cd")
MEASUREMENTS = ("hd_val", "atp_val", "dcr_estn_scr")

# Each model is trained on one segment: a region and target pair.
SEGMENT_KEY = ("thing_cd", "target_nm")
SEGMENT_DDL = "thing_cd bigint, target_nm string"

TRAIN_SET = "train set"
TEST_SET = "test set"

SLOTS_PER_DAY = 24
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Sentinel for missing values in the source labels and the training table.
PLACEHOLDER = -1


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


_CELL_HOUR_SCHEMA = _build_schema(
    thing_cd=LongType(),
    stdr_de=StringType(),
    stdr_tm=IntegerType(),
    mtr_no=LongType(),
    admd_cd=LongType(),
    day_nm=StringType(),
)

OBSERVATIONS_SCHEMA = _build_schema(
    *_CELL_HOUR_SCHEMA,
    hd_val=DoubleType(),
    atp_val=DoubleType(),
    dcr_estn_scr=DoubleType(),
    falpha_co=LongType(),
)

# Observations with an ingestion timestamp, for jobs that depend on arrival time.
DELIVERIES_SCHEMA = _build_schema(*OBSERVATIONS_SCHEMA, loaded_at=TimestampNTZType())

REGIONS_SCHEMA = _build_schema(thing_cd=LongType(), thing_nm=StringType())

CELLS_SCHEMA = _build_schema(mtr_no=LongType(), thing_cd=LongType(), admd_cd=LongType())

REQUESTS_SCHEMA = _build_schema(
    *_CELL_HOUR_SCHEMA, request_id=LongType(), requested_at=TimestampNTZType()
)

_FIT_KEY_SCHEMA = _build_schema(
    learning_date=StringType(),
    target_nm=StringType(),
    model=StringType(),
    fold_number=IntegerType(),
)

PREDICTIONS_SCHEMA = _build_schema(
    *_FIT_KEY_SCHEMA,
    thing_cd=LongType(),
    data_set=StringType(),
    mtr_no=LongType(),
    admd_cd=LongType(),
    label=DoubleType(),
    prediction=DoubleType(),
)

FIT_SCORES_SCHEMA = _build_schema(
    *_FIT_KEY_SCHEMA,
    thing_nm=StringType(),
    train_score=DoubleType(),
    test_score=DoubleType(),
)

LOG_FILES_SCHEMA = _build_schema(file_path=StringType(), file_text=StringType())
