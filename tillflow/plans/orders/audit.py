"""Write audit records, parse legacy audit logs and reconcile them with orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.functions.times import to_micros, micros_between, utc_date
from tillflow.operators.audit_lines import parse_audit_lines
from tillflow.operators.messages import decode
from tillflow.operators.ordered import running_min, scan
from tillflow.operators.pairing import build_all_orders, arrivals
from tillflow.records import ORDER
from tillflow.sinks.audit import AuditLog, Deployment
from tillflow.sinks.base import new_write_id
from tillflow.sinks.rejects import filter_accepted, reject_sink, route_rejects
from tillflow.sources.tables import SCHEMAS, read_archived_topics, read_table

# Maximum delay between an audit record and the creation of its order.
MAX_CREATION_GAP = timedelta(seconds=1)


def order_audit_log(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    deployment: Deployment | None = None,
) -> DataFrame:
    """Write a JSON audit record for every order in the stored history, and return the log."""
    log = AuditLog(
        spark, output_path or storage.new_work_folder(spark, "audit"), deployment
    )
    users = read_table(spark, data_dir, "users")
    events = arrivals(users, read_table(spark, data_dir, "purchases"))
    orders = build_all_orders(events).select("uid", "product", "created_at")
    # Rebalance by day so that each task doesn't write a small file for every day.
    rebalanced = orders.withColumn("day", utc_date(F.col("created_at"))).hint(
        "rebalance", "day"
    )
    log.write(rebalanced, new_write_id())
    return log.read()


def parse_audit_log(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    rejects_path: str | None = None,
) -> DataFrame:
    """Parse legacy audit logs into a typed table, deduplicating redelivered lines."""
    rejects = reject_sink(
        spark, rejects_path, f"{SCHEMAS['audit_lines']}, reason string"
    )
    lines = parse_audit_lines(read_table(spark, data_dir, "audit_lines"))
    deduplicated = route_rejects(lines, rejects, new_write_id()).distinct()
    records = deduplicated.select("worker", "logged_at", "uid", "product")
    return storage.materialize(records, "audit-records", output_path)


def audit_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buyer-product pairs whose published order and audit record counts differ.

    Both sides count distinct timestamps, so duplicate messages and log lines are ignored.
    """
    orders = filter_accepted(
        decode(read_archived_topics(spark, data_dir, ORDER.topic), ORDER)
    )
    audit_records = filter_accepted(
        parse_audit_lines(read_table(spark, data_dir, "audit_lines"))
    )
    is_order = F.col("is_order")
    return (
        orders.select("uid", "product", "created_at", F.lit(True).alias("is_order"))
        .union(audit_records.select("uid", "product", "logged_at", F.lit(False)))
        .distinct()
        .groupBy("uid", "product")
        .agg(
            F.count_if(is_order).alias("published"),
            F.count_if(~is_order).alias("audited"),
        )
        .filter(F.col("published") != F.col("audited"))
    )


def worker_publish_latency(
    spark: SparkSession, data_dir: str, max_gap: timedelta = MAX_CREATION_GAP
) -> DataFrame:
    """Report order latency from audit record to topic arrival, per worker and day.

    Each record is matched to the next order for its buyer and product, if created within `max_gap`.
    Redelivered orders use their first arrival. One reverse-chronological scan avoids a range join.
    """
    orders = filter_accepted(
        decode(read_archived_topics(spark, data_dir, ORDER.topic), ORDER)
    )
    audit_records = filter_accepted(
        parse_audit_lines(read_table(spark, data_dir, "audit_lines"))
    )
    events = (
        audit_records.select("worker", "logged_at", "uid", "product", "line")
        .distinct()
        .drop("line")
        .unionByName(orders.select("uid", "product", "created_at", "arrived_at"), True)
        .withColumn("age", -F.unix_micros(F.coalesce("logged_at", "created_at")))
        .withColumn("is_record", F.isnotnull("logged_at"))
    )
    order_times = F.when(~F.col("is_record"), F.struct("created_at", "arrived_at"))
    events = storage.materialize(events, "audit-events")
    with_next_order = scan(
        events, ["uid", "product"], ["age", "is_record"], next=running_min(order_times)
    )
    logged_at = F.col("logged_at")
    is_within_gap = micros_between(logged_at, F.col("next.created_at")) <= to_micros(
        max_gap
    )
    latency = F.when(is_within_gap, micros_between(logged_at, F.col("next.arrived_at")))
    return (
        with_next_order.filter("is_record")
        .groupBy("worker", utc_date(logged_at).alias("log_date"))
        .agg(
            F.count("*").alias("records"),
            F.count(latency).alias("traced"),
            F.avg(latency).alias("mean_micros"),
            F.max(latency).alias("max_micros"),
        )
    )
