"""Reports over the member warehouse's detail and wide tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.functions import MONEY_SUM_TYPE, money, parse_day
from marten.operators.distinct import approx_distinct
from marten.operators.topn import top_n
from marten.plans.detail import DetailTables, detail_tables
from marten.plans.member_wide import DEFAULT_DAY, member_wide
from marten.plans.payment_history import payment_history
from marten.session import configure


def ad_member_revenue(t: DetailTables, day: str = DEFAULT_DAY) -> DataFrame:
    """Members, payers and revenue per ``(dn, ad_id, adname)`` of the wide table for ``day``."""
    return (
        member_wide(t, day)
        .groupBy("dn", "ad_id", "adname")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count("paymoney").alias("payers"),
            F.sum("paymoney").cast(MONEY_SUM_TYPE).alias("revenue"),
        )
    )


#: Columns of the wide table that :func:`member_day_report` divides members by.
REPORT_DIMENSIONS = ("appregurl", "sitename", "regsourcename", "adname", "memberlevel", "vip_level")


def member_day_report(t: DetailTables, day: str = DEFAULT_DAY) -> DataFrame:
    """Members, payers and revenue of ``day`` per site and value of each of :data:`REPORT_DIMENSIONS`.

    Each member counts once in every dimension, so a site's dimensions have equal totals.
    """
    values = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in REPORT_DIMENSIONS])
    return (
        member_wide(t, day)
        .select("dn", "paymoney", F.inline(values))
        .groupBy("dn", "dimension", "value")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count("paymoney").alias("payers"),
            F.sum("paymoney").cast(MONEY_SUM_TYPE).alias("revenue"),
        )
    )


def top_paying_members(t: DetailTables, day: str = DEFAULT_DAY, n: int = 3) -> DataFrame:
    """The ``n`` members of ``day`` who have paid most, per site and member level, and how they came to the site."""
    paying = member_wide(t, day).where(F.col("paymoney").isNotNull())
    best = top_n(paying, ["dn", "memberlevel"], [F.desc("paymoney"), F.asc_nulls_last("uid")], n)
    return best.select(
        "dn", "memberlevel", "rank", "uid", "paymoney", "register", "appregurl", "regsourcename", "adname", "sitename", "vip_level"
    )


def regsource_member_counts(t: DetailTables) -> DataFrame:
    """Registrations and distinct members per site, day and registration channel."""
    return t.registrations.groupBy("dn", "dt", "regsourcename").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.countDistinct("uid").alias("members"),
    )


def site_daily_revenue(t: DetailTables) -> DataFrame:
    """Payments, distinct payers, revenue and unreadable amounts per site and day."""
    m = money(F.col("paymoney"))
    return t.payments.groupBy("dn", "dt").agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("uid").alias("members"),
        F.sum(m).cast(MONEY_SUM_TYPE).alias("revenue"),
        F.count_if(m.isNull()).alias("bad_money"),
    )


def vip_level_revenue(t: DetailTables) -> DataFrame:
    """Payments and revenue per site and VIP level over all days.

    A payment matching two VIP rows counts once per match; one matching none
    falls in the NULL level.
    """
    vips = t.vip_levels.select(F.col("vip_id").alias("_vip_id"), "vip_level", F.col("dn").alias("_vip_dn"))
    joined = t.payments.join(
        vips,
        (F.col("vip_id") == F.col("_vip_id")) & (F.col("dn") == F.col("_vip_dn")),
        "left",
    )
    return joined.groupBy("dn", "vip_level").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(money(F.col("paymoney"))).cast(MONEY_SUM_TYPE).alias("revenue"),
    )


def site_daily_payers_approx(t: DetailTables) -> DataFrame:
    """Estimated distinct paying members per site and day, from mergeable sketches."""
    return approx_distinct(t.payments, ["dn", "dt"], "uid", "payers")


def member_churn_days(history: DataFrame, as_of: str = "2024-01-31", days: int = 14) -> DataFrame:
    """Members whose last payment lies more than ``days`` days before ``as_of``, from the payment history."""
    version = F.struct("start_time", "paymoney", "vip_level")
    last = (
        history.where(F.col("start_time") <= F.lit(as_of))
        .groupBy("uid", "dn")
        .agg(F.max_by(version, "start_time").alias("_v"))
    )
    since = F.date_diff(F.lit(as_of).cast("date"), F.col("_v.start_time").cast("date"))
    return last.where(since > F.lit(days)).select(
        "uid",
        "dn",
        F.col("_v.start_time").alias("last_payment_day"),
        since.alias("days_since"),
        F.col("_v.paymoney").alias("paymoney"),
        F.col("_v.vip_level").alias("vip_level"),
    )


def registration_channel_conversion(t: DetailTables, days: int = 7) -> DataFrame:
    """New members, early payers and early revenue per site, registration day and channel.

    A member counts once, at its first registration; its early payments fall on
    that day or one of the ``days - 1`` after it. Payments are summed per member
    and day before they meet the registrations.
    """
    member = ["uid", "dn"]
    known = F.col("uid").isNotNull() & F.col("dn").isNotNull() & F.col("_day").isNotNull()
    registration = F.struct(
        "dt", F.col("createtime").isNull().alias("undated"), "createtime", "regsourcename", "_day"
    )
    first = (
        t.registrations.withColumn("_day", parse_day(F.col("dt")))
        .where(known)
        .groupBy(*member)
        .agg(F.min(registration).alias("_r"))
    )
    paid = (
        t.payments.withColumn("_day", parse_day(F.col("dt")))
        .where(known)
        .groupBy(*member, F.col("_day").alias("_paid_on"))
        .agg(F.sum(money(F.col("paymoney"))).alias("_money"))
    )
    early = F.date_diff(F.col("_paid_on"), F.col("_r._day")).between(0, days - 1)
    per_member = (
        first.join(paid, member, "left")
        .groupBy(*member, "_r")
        .agg(F.count_if(early).alias("_paid_days"), F.sum(F.when(early, F.col("_money"))).alias("_money"))
    )
    return per_member.groupBy("dn", F.col("_r.dt").alias("dt"), F.col("_r.regsourcename").alias("regsourcename")).agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("_paid_days") > 0).alias("payers"),
        F.sum("_money").cast(MONEY_SUM_TYPE).alias("revenue"),
    )


#: Referring columns of each detail table, with the table and key they point to.
REFERENCES = {
    "members": {"ad_id": ("ads", "adid")},
    "registrations": {"websiteid": ("websites", "siteid"), "uid": ("members", "uid")},
    "payments": {"siteid": ("websites", "siteid"), "uid": ("members", "uid"), "vip_id": ("vip_levels", "vip_id")},
}


def detail_reference_audit(t: DetailTables) -> DataFrame:
    """Per reference and site: referring rows, those pointing nowhere and those a join would multiply.

    Both ends are counted per id before they meet, so a frequent id is one row
    of the join. Each table is scanned once for all of its references.
    """
    referring, targets = [], {}
    for table, columns in REFERENCES.items():
        ends = [
            F.struct(F.lit(f"{table}.{c}").alias("reference"), F.lit(target).alias("_target"), F.col(c).alias("_id"))
            for c, (target, _) in columns.items()
        ]
        referring.append(getattr(t, table).select("dn", F.inline(F.array(*ends))))
        targets |= dict(columns.values())
    rows = reduce(DataFrame.unionByName, referring)
    counted = rows.groupBy("reference", "_target", "dn", "_id").agg(F.count(F.lit(1)).alias("_rows"))
    keys = [
        getattr(t, table).select(F.lit(table).alias("_target"), "dn", F.col(key).alias("_id"))
        for table, key in targets.items()
    ]
    matches = (
        reduce(DataFrame.unionByName, keys)
        .where(F.col("_id").isNotNull() & F.col("dn").isNotNull())
        .groupBy("_target", "dn", "_id")
        .agg(F.count(F.lit(1)).alias("_matches"))
    )
    orphan, none = F.col("_matches").isNull(), F.lit(0)
    return counted.join(matches, ["_target", "dn", "_id"], "left").groupBy("reference", "dn").agg(
        F.sum("_rows").alias("row_count"),
        F.sum(F.when(orphan, F.col("_rows")).otherwise(none)).alias("orphans"),
        F.sum(F.when(F.col("_matches") > 1, F.col("_rows")).otherwise(none)).alias("multiplied"),
        F.count(F.when(orphan, F.col("_id"))).alias("orphan_ids"),
    )


def member_churn_days_job(spark: SparkSession, raw_dir: str, **params) -> DataFrame:
    """Members who stopped paying, judged on the history rebuilt from all payment days."""
    configure(spark)
    return member_churn_days(payment_history(detail_tables(spark, raw_dir)), **params)


def _job(fn):
    def job(spark: SparkSession, raw_dir: str, **params) -> DataFrame:
        configure(spark)
        return fn(detail_tables(spark, raw_dir), **params)

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


ad_member_revenue_job = _job(ad_member_revenue)
member_day_report_job = _job(member_day_report)
top_paying_members_job = _job(top_paying_members)
regsource_member_counts_job = _job(regsource_member_counts)
site_daily_revenue_job = _job(site_daily_revenue)
vip_level_revenue_job = _job(vip_level_revenue)
site_daily_payers_approx_job = _job(site_daily_payers_approx)
registration_channel_conversion_job = _job(registration_channel_conversion)
detail_reference_audit_job = _job(detail_reference_audit)
