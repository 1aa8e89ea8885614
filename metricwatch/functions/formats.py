"""Text formats expected by downstream consumers of alerts and samples."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricwatch.schemas import SAMPLE_FIELDS

# Prefixes for numbered record labels and for service responses in the line job's output.
LABEL_PREFIX = "result_"
RESPONSE_PREFIX = "out put: "


def alert_json() -> Column:
    """Build compact JSON from ``oracle_sid``, ``hostname``, ``sample_value`` and ``sample_tm``, including nulls."""
    # The keys and fixed values of the alert message, in wire order.
    message = F.struct(
        F.col("oracle_sid").alias("ORACLE_SID"),
        F.col("hostname").alias("HOSTNAME"),
        F.lit("Os_Cpu").alias("SAMPLE_TYPE"),
        F.col("sample_value").alias("SAMPLE_VALUE"),
        F.lit("------").alias("EXT_COL1"),
        F.lit("------").alias("EXT_COL2"),
        F.col("sample_tm").alias("SAMPLE_TM"),
    )
    return F.to_json(message, {"ignoreNullFields": "false"})


def format_sample_line() -> Column:
    """Format a sample's fields and ``threshold`` as ``CpuStatExt(...)``, comma-separated and unquoted."""
    fields = [
        F.coalesce(F.col(name).cast("string"), F.lit("null"))
        for name in (*SAMPLE_FIELDS, "threshold")
    ]
    return F.concat(F.lit("CpuStatExt("), F.concat_ws(",", *fields), F.lit(")"))


def format_record_label(position: Column) -> Column:
    """Format a record's position as a label: ``result_1``, ``result_2`` and so on."""
    return F.concat(F.lit(LABEL_PREFIX), position.cast("string"))
