"""Source tables of the job board, each read with a declared schema.

A declared schema keeps a drifting extract from silently changing column
types, and lets the Parquet reader prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DateType()
TS = T.TimestampNTZType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "code_dict": _schema(("kbn", S), ("code", S), ("code_name", S)),
    "companies": _schema(("u_id", S), ("org_name", S), ("hos_addr", S), ("org_type", S),
                         ("hop_loc_code", S), ("hop_city_code", S)),
    "postings": _schema(("board_idx", L), ("u_id", S), ("title", S), ("content", S),
                        ("pay_type", I), ("pay", L), ("incentive_flag", S), ("reg_date", TS),
                        ("start_date", D), ("end_date", D), ("expire_date", D),
                        ("career_type", S), ("invite_type", S), ("rec_reason", S),
                        ("apply_type", S), ("approval_flag", S), ("display_flag", S),
                        ("del_flag", S)),
    "posting_codes": _schema(("board_idx", L), ("map_type", S), ("map_code", S)),
    "applications": _schema(("board_idx", L), ("u_id", S), ("apply_ts", TS)),
    "resumes": _schema(("resume_idx", L), ("u_id", S), ("default_flag", S), ("address", S),
                       ("title", S), ("content", S)),
    "resume_careers": _schema(("resume_idx", L), ("u_id", S), ("from_date", S), ("to_date", S)),
    "resume_codes": _schema(("resume_idx", L), ("map_type", S), ("map_code", S)),
    "preferences": _schema(("u_id", S), ("ivt_code", S), ("spc_code", S), ("loc_code", S),
                           ("city_code", S), ("org_code", S)),
    "user_details": _schema(("u_id", S), ("u_home_addr", S), ("u_office_addr", S)),
    "user_specialties": _schema(("u_id", S), ("major_specialty", S), ("detail_specialty", S)),
    "gazetteer": _schema(("address", S), ("lat", T.DoubleType()), ("lon", T.DoubleType())),
    "address_rewrites": _schema(("raw_address", S), ("reply", S)),
}

TABLES = tuple(SCHEMAS)

# Python workers get postings and résumés this many bytes at a time; 10,000 long texts at once would fill their memory.
TEXT_BATCH = str(1 << 20)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Sources:
    """Lazy access to the source tables stored in one folder.

    ``src.postings`` reads ``<folder>/postings.parquet`` on first use; every
    later access returns the same DataFrame so one plan reuses one scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", TEXT_BATCH)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
