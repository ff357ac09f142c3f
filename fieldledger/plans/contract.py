"""The column contract of the submission tables.

Each table lists its columns in template order with a type, whether the column is mandatory, and
whether the archive profile needs it. The contract is data: a program with its own rules passes
its own mapping of the same shape to the checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Column_:
    name: str
    type: str = "string"
    required: bool = False
    archive: bool = False


def _cols(spec: str, required: set[str] = frozenset(), archive: set[str] = frozenset()) -> list[Column_]:
    out = []
    for item in spec.split(","):
        name, _, typ = item.strip().partition(" ")
        out.append(Column_(name, (typ or "string").lower(), name in required, name in archive or name in required))
    return out


# Submission table columns in template order, with declared types.
CONTRACT: dict[str, list[Column_]] = {
    "deployments": _cols(
        "organization_code, deployment_code, project_code, site_code, deployment_device_codes, "
        "deployment_platform_type_code, deployment_water_depth_m double, deployment_datetime timestamp, "
        "deployment_latitude double, deployment_longitude double, deployment_vessel, deployment_cruise, "
        "deployment_alias, deployment_json, deployment_comments, recovery_datetime timestamp, "
        "recovery_latitude double, recovery_longitude double, recovery_vessel, recovery_cruise, "
        "recovery_surface_datetime timestamp, recovery_burn_datetime timestamp, recovery_json, recovery_comments, "
        "parent_deployment_code",
        required={"organization_code", "deployment_code", "deployment_datetime"},
        archive={"deployment_latitude", "deployment_longitude", "deployment_water_depth_m"}),
    "recordings": _cols(
        "organization_code, deployment_code, recording_code, recording_device_codes, "
        "recording_start_datetime timestamp, recording_end_datetime timestamp, recording_duration_secs double, "
        "recording_interval_secs double, recording_sample_rate_khz double, recording_bit_depth bigint, "
        "recording_channel bigint, recording_n_channels bigint, recording_filetypes, recording_timezone, "
        "recording_usable_start_datetime timestamp, recording_usable_end_datetime timestamp, "
        "recording_usable_min_frequency_khz double, recording_usable_max_frequency_khz double, "
        "recording_quality_code, recording_device_lost boolean, recording_device_depth_m double, "
        "recording_redacted boolean, recording_json, recording_uri, recording_comments",
        required={"organization_code", "deployment_code", "recording_code", "recording_start_datetime",
                  "recording_duration_secs", "recording_interval_secs", "recording_sample_rate_khz",
                  "recording_n_channels", "recording_timezone"},
        archive={"recording_bit_depth", "recording_quality_code"}),
    "recording_intervals": _cols(
        "organization_code, deployment_code, recording_code, recording_interval_channel bigint, "
        "recording_interval_start_datetime timestamp, recording_interval_end_datetime timestamp, "
        "recording_interval_min_frequency_khz double, recording_interval_max_frequency_khz double, "
        "recording_interval_quality_code, recording_interval_json, recording_interval_comments",
        required={"deployment_code", "recording_code", "recording_interval_start_datetime"}),
}

# Keys against the stored snapshot, per table.
TABLE_KEYS = {
    "deployments": ["organization_code", "deployment_code"],
    "recordings": ["organization_code", "deployment_code", "recording_code"],
    "recording_intervals": ["deployment_code", "recording_code", "recording_interval_start_datetime"],
}

# Recording settings waived when the recorder was lost or the recording is unusable.
WAIVED_WHEN_LOST = ["recording_start_datetime", "recording_duration_secs", "recording_interval_secs",
                    "recording_sample_rate_khz", "recording_n_channels", "recording_timezone"]

_SPARK_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType(),
                "boolean": T.BooleanType(), "timestamp": T.TimestampType()}


def schema_of(table: str) -> T.StructType:
    return T.StructType([T.StructField(c.name, _SPARK_TYPES[c.type], True) for c in CONTRACT[table]])


def conform(df: DataFrame, table: str, keep_extra: bool = False, keep_time_text: bool = False) -> DataFrame:
    """Columns in contract order and type; absent columns are added as typed nulls, extras go last
    (or are dropped). With ``keep_time_text`` timestamp columns stay text so bad values survive."""
    cols = []
    for c in CONTRACT[table]:
        typ = "string" if (keep_time_text and c.type == "timestamp") else c.type
        if c.name in df.columns:
            cols.append(F.col(c.name).try_cast(typ).alias(c.name) if typ != "string"
                        else F.col(c.name).cast("string").alias(c.name))
        else:
            cols.append(F.lit(None).cast(typ).alias(c.name))
    known = {c.name for c in CONTRACT[table]}
    extra = [F.col(c) for c in df.columns if c not in known] if keep_extra else []
    return df.select(*cols, *extra)
