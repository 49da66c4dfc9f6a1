"""Detail-table loads: raw JSON log lines to typed, masked warehouse tables.

Each loader keeps the lines that are one whole JSON object, reads every
field with a single ``from_json`` into text, applies the integer rule to id
fields and masks personal data. Nothing is deduplicated: a repeated line
gives a repeated row. Facts are partitioned by ``(dt, dn)``, dimensions by
``dn``; a load replaces only the partitions present in its rows.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.functions import (
    int_field,
    is_json_object,
    json_text_fields,
    mask_name,
    mask_phone,
    redact,
    regsource_name,
)
from marten.operators.writers import partition_value, write_partitions
from marten.session import configure, output_path
from marten.sources import read_table


@dataclass(frozen=True)
class DetailTable:
    """How one raw log becomes one detail table."""

    log: str
    table: str
    columns: tuple[str, ...]
    int_columns: frozenset[str]
    partition_by: tuple[str, ...]
    # Output column -> JSON key, where they differ.
    keys: dict[str, str] = field(default_factory=dict)

    def key(self, column: str) -> str:
        return self.keys.get(column, column)

    @property
    def is_fact(self) -> bool:
        """Facts are partitioned by day; dimensions only by site."""
        return "dt" in self.partition_by


ADS = DetailTable(
    log="ad_log",
    table="ads",
    columns=("adid", "adname", "dn"),
    int_columns=frozenset({"adid"}),
    partition_by=("dn",),
)
WEBSITES = DetailTable(
    log="website_log",
    table="websites",
    columns=("siteid", "sitename", "siteurl", "delete", "createtime", "creator", "dn"),
    int_columns=frozenset({"siteid", "delete"}),
    partition_by=("dn",),
)
VIP_LEVELS = DetailTable(
    log="vip_level_log",
    table="vip_levels",
    columns=(
        "vip_id", "vip_level", "start_time", "end_time", "last_modify_time",
        "max_free", "min_free", "next_level", "operator", "dn",
    ),
    int_columns=frozenset({"vip_id"}),
    partition_by=("dn",),
)
MEMBERS = DetailTable(
    log="member_log",
    table="members",
    columns=(
        "uid", "ad_id", "birthday", "email", "fullname", "iconurl", "lastlogin",
        "mailaddr", "memberlevel", "password", "paymoney", "phone", "qq", "register",
        "regupdatetime", "unitname", "userip", "zipcode", "dt", "dn",
    ),
    int_columns=frozenset({"uid", "ad_id"}),
    partition_by=("dt", "dn"),
)
REGISTRATIONS = DetailTable(
    log="member_reg_log",
    table="registrations",
    columns=(
        "uid", "appkey", "appregurl", "bdp_uuid", "createtime", "domain", "isranreg",
        "regsource", "regsourcename", "websiteid", "dt", "dn",
    ),
    int_columns=frozenset({"uid", "websiteid"}),
    partition_by=("dt", "dn"),
    # The site's domain arrives under the key webA.
    keys={"domain": "webA"},
)
PAYMENTS = DetailTable(
    log="pay_log",
    table="payments",
    columns=("uid", "paymoney", "siteid", "vip_id", "dt", "dn"),
    int_columns=frozenset({"uid", "siteid", "vip_id"}),
    partition_by=("dt", "dn"),
)

#: The six loads in the order a nightly run performs them.
DETAIL_TABLES = (ADS, WEBSITES, VIP_LEVELS, MEMBERS, REGISTRATIONS, PAYMENTS)

# Columns computed from others rather than read from a key.
_DERIVED = {"regsourcename"}


def json_object_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Lines that are one whole JSON object; all others are skipped."""
    return lines.where(is_json_object(F.col(column)))


def rejected_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Lines that are not one whole JSON object, unchanged."""
    return lines.where(~is_json_object(F.col(column)))


def _typed(spec: DetailTable, lines: DataFrame, column: str) -> DataFrame:
    read_cols = [c for c in spec.columns if c not in _DERIVED]
    fields = json_text_fields(F.col(column), [spec.key(c) for c in read_cols])
    parsed = json_object_lines(lines.select(column), column).select(fields.alias("j"))

    def value(c: str) -> Column:
        text = F.col("j").getField(spec.key(c))
        return int_field(text) if c in spec.int_columns else text

    return parsed.select(*[value(c).alias(c) for c in read_cols])


def load_ads(lines: DataFrame, column: str = "line") -> DataFrame:
    """Ad dimension ``(adid, adname, dn)``; repeated ``(adid, dn)`` keys are kept as they come."""
    return _typed(ADS, lines, column)


def load_websites(lines: DataFrame, column: str = "line") -> DataFrame:
    """Website dimension; ``delete`` is carried, never used to filter."""
    return _typed(WEBSITES, lines, column)


def load_vip_levels(lines: DataFrame, column: str = "line") -> DataFrame:
    """VIP level dimension; the discount key is read by nobody and dropped."""
    return _typed(VIP_LEVELS, lines, column)


def load_members(lines: DataFrame, column: str = "line") -> DataFrame:
    """Member detail rows with name, phone and password masked."""
    typed = _typed(MEMBERS, lines, column)
    masked = {
        "fullname": mask_name(F.col("fullname")),
        "phone": mask_phone(F.col("phone")),
        "password": redact(),
    }
    return typed.select(*[masked.get(c, F.col(c)).alias(c) for c in MEMBERS.columns])


def load_registrations(lines: DataFrame, column: str = "line") -> DataFrame:
    """Registration detail rows with the registration source named."""
    typed = _typed(REGISTRATIONS, lines, column)
    derived = {"regsourcename": regsource_name(F.col("regsource"))}
    return typed.select(*[derived.get(c, F.col(c)).alias(c) for c in REGISTRATIONS.columns])


def load_payments(lines: DataFrame, column: str = "line") -> DataFrame:
    """Payment detail rows; money stays text and is validated downstream."""
    return _typed(PAYMENTS, lines, column)


LOADERS = {
    "ads": load_ads,
    "websites": load_websites,
    "vip_levels": load_vip_levels,
    "members": load_members,
    "registrations": load_registrations,
    "payments": load_payments,
}


@dataclass(frozen=True)
class DetailTables:
    """The six detail tables as DataFrames."""

    ads: DataFrame
    websites: DataFrame
    vip_levels: DataFrame
    members: DataFrame
    registrations: DataFrame
    payments: DataFrame


def detail_tables(spark: SparkSession, raw_dir: str) -> DetailTables:
    """All six loaders over the raw logs under ``raw_dir`` (lazy; nothing is written)."""
    return DetailTables(
        **{spec.table: LOADERS[spec.table](read_table(spark, raw_dir, spec.log)) for spec in DETAIL_TABLES}
    )


def stored_table(spark: SparkSession, warehouse_dir: str, spec: DetailTable, *more: str) -> DataFrame:
    """One stored detail table, with the text columns ``more``; filters on ``dt`` and ``dn`` prune folders."""
    # Declared, since the types of day and site would otherwise be guessed from folder names.
    columns = [*spec.columns, *more]
    schema = ", ".join(f"`{c}` {'int' if c in spec.int_columns else 'string'}" for c in columns)
    rows = spark.read.schema(schema).parquet(posixpath.join(warehouse_dir, spec.table))
    return rows.select(*[partition_value(F.col(c)).alias(c) if c in spec.partition_by else c for c in columns])


def stored_detail_tables(spark: SparkSession, warehouse_dir: str) -> DetailTables:
    """The six detail tables as stored under ``warehouse_dir``."""
    return DetailTables(**{spec.table: stored_table(spark, warehouse_dir, spec) for spec in DETAIL_TABLES})


def write_detail_table(df: DataFrame, spec: DetailTable, warehouse_dir: str) -> str:
    """Write one detail table, replacing only the partitions present in ``df``."""
    path = posixpath.join(warehouse_dir, spec.table)
    write_partitions(df, path, spec.partition_by)
    return path


def partition_counts(df: DataFrame, spec: DetailTable) -> DataFrame:
    """Rows per written partition: ``table_name, dt, dn, row_count``."""
    dt = F.col("dt") if "dt" in spec.partition_by else F.lit(None).cast("string")
    return (
        df.groupBy(dt.alias("dt"), F.col("dn"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(spec.table).alias("table_name"), "dt", "dn", "row_count")
    )


def load_detail_tables(spark: SparkSession, raw_dir: str, warehouse_dir: str) -> DataFrame:
    """Nightly load of the six logs; returns the rows written per table and partition."""
    configure(spark)
    tables = detail_tables(spark, raw_dir)
    counts = []
    for spec in DETAIL_TABLES:
        df = getattr(tables, spec.table)
        write_detail_table(df, spec, warehouse_dir)
        counts.append(partition_counts(df, spec))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def quarantine_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw warehouse log line a loader rejects: ``log_name, line``."""
    parts = [
        rejected_lines(read_table(spark, raw_dir, spec.log)).select(
            F.lit(spec.log).alias("log_name"), F.col("line")
        )
        for spec in DETAIL_TABLES
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def write_quarantine(df: DataFrame, quarantine_dir: str) -> None:
    """Write rejected lines as text-bearing Parquet, one folder per log, in place of all earlier ones."""
    write_partitions(df, quarantine_dir, ("log_name",), whole=True)


# Jobs over a folder of raw tables -------------------------------------------


def _load_one(spec: DetailTable):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        configure(spark)
        df = LOADERS[spec.table](read_table(spark, raw_dir, spec.log))
        write_detail_table(df, spec, output_path(spark, "warehouse", "dwd"))
        return df

    job.__name__ = f"load_{spec.table}_job"
    job.__doc__ = f"Load ``{spec.log}`` into detail table ``{spec.table}`` and return its rows."
    return job


load_ads_job = _load_one(ADS)
load_websites_job = _load_one(WEBSITES)
load_vip_levels_job = _load_one(VIP_LEVELS)
load_members_job = _load_one(MEMBERS)
load_registrations_job = _load_one(REGISTRATIONS)
load_payments_job = _load_one(PAYMENTS)


def detail_load_all_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load all six logs into the warehouse's detail tables; rows per partition written."""
    return load_detail_tables(spark, raw_dir, output_path(spark, "warehouse", "dwd"))


def raw_json_quarantine_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the rejected raw lines to the quarantine folder and return them."""
    configure(spark)
    df = quarantine_lines(spark, raw_dir)
    write_quarantine(df, output_path(spark, "warehouse", "quarantine"))
    return df
