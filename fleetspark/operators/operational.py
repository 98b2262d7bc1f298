"""Aggregates, reports and archives over the operational tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.columns import moment


def order_totals(orders: DataFrame) -> DataFrame:
    """Exact decimal total of order amounts per (airport, product); nulls group together."""
    return (orders.groupBy("airport_id", "product_id")
            .agg(F.sum("order_amount").cast("decimal(28,2)").alias("total_order_amount")))


def order_totals_named(orders: DataFrame, airports: DataFrame, products: DataFrame) -> DataFrame:
    """Order totals and counts with the airport's name and the product's type and maker.

    Products may repeat a key with identical rows; one copy per key is kept
    before the join, so repeats never multiply totals.
    """
    totals = (orders.groupBy("airport_id", "product_id")
              .agg(F.count("*").alias("order_count"),
                   F.sum("order_amount").cast("decimal(28,2)").alias("total_order_amount")))
    names = airports.select("airport_id", "airport_name").dropDuplicates(["airport_id"])
    kinds = (products.where(F.col("product_id").isNotNull())
             .select("product_id", "product_type", "manufacturer_name").dropDuplicates(["product_id"]))
    return (totals.join(names, "airport_id", "left").join(kinds, "product_id", "left")
            .select("airport_id", "airport_name", "product_id", "product_type", "manufacturer_name",
                    "order_count", "total_order_amount"))


def maintenance_report(actions: DataFrame) -> DataFrame:
    """Actions and latest maintenance date per (technician, engine); no date filter."""
    return (actions.groupBy("technician_id", "engine_id")
            .agg(F.count("*").alias("total_actions"), F.max("date").alias("last_maintenance_date")))


def archive_older_than(df: DataFrame, as_of: dt.datetime | str, date_col: str = "date",
                       years: int = 1) -> DataFrame:
    """Rows dated (as midnight) strictly before ``as_of`` minus ``years`` calendar years.

    The cutoff keeps the time of day of ``as_of``; rows with a null date are
    left out. Nothing is deleted from the source.
    """
    cutoff = moment(as_of) - F.make_interval(F.lit(years))
    return df.where(F.col(date_col).cast("timestamp_ntz") < cutoff)


def orphan_references(tables: dict[str, DataFrame], references) -> DataFrame:
    """Fact rows whose non-null reference matches no key of the referenced table.

    Each check is an anti join against the target's distinct keys; adaptive
    execution broadcasts a small key set and splits a hot key otherwise.
    """
    parts = []
    for source, column, target in references:
        src = tables[source]
        tgt = tables[target]
        key = src.columns[0]
        target_key = tgt.columns[0]
        keys = tgt.select(F.col(target_key).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
        orphans = (src.where(F.col(column).isNotNull())
                   .join(keys, F.col(column) == F.col("_ref"), "left_anti")
                   .select(F.lit(source).alias("source_table"), F.col(key).cast("long").alias("source_key"),
                           F.lit(column).alias("ref_column"), F.lit(target).alias("target_table"),
                           F.col(column).cast("long").alias("ref_value")))
        parts.append(orphans)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def engine_service_history(actions: DataFrame, orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per engine: maintenance actions, latest action date, orders and their total, shipments.

    Each fact table is aggregated by engine first (partial aggregation before
    the shuffle), then the three small per-engine tables are outer-joined, so
    a heavily serviced engine never concentrates raw rows in one task. Engines
    with no row in a table get zero counts there; null engine ids form a group.
    """
    a = actions.groupBy("engine_id").agg(F.count("*").alias("maintenance_actions"),
                                         F.max("date").alias("last_maintenance_date"))
    o = orders.groupBy("engine_id").agg(F.count("*").alias("orders"),
                                        F.sum("order_amount").cast("decimal(28,2)").alias("order_amount"))
    s = shipments.groupBy("engine_id").agg(F.count("*").alias("shipments"))
    joined = (a.join(o, a["engine_id"].eqNullSafe(o["engine_id"]), "full_outer")
              .select(F.coalesce(a["engine_id"], o["engine_id"]).alias("engine_id"), "maintenance_actions",
                      "last_maintenance_date", "orders", "order_amount"))
    joined = (joined.join(s, joined["engine_id"].eqNullSafe(s["engine_id"]), "full_outer")
              .select(F.coalesce(joined["engine_id"], s["engine_id"]).alias("engine_id"), "maintenance_actions",
                      "last_maintenance_date", "orders", "order_amount", "shipments"))
    return joined.select("engine_id", F.coalesce("maintenance_actions", F.lit(0)).alias("maintenance_actions"),
                         "last_maintenance_date", F.coalesce("orders", F.lit(0)).alias("orders"), "order_amount",
                         F.coalesce("shipments", F.lit(0)).alias("shipments"))


def technician_workload(actions: DataFrame) -> DataFrame:
    """Per technician: actions, distinct engines serviced, first and last action date."""
    return (actions.groupBy("technician_id")
            .agg(F.count("*").alias("actions"), F.count_distinct("engine_id").alias("engines"),
                 F.min("date").alias("first_action_date"), F.max("date").alias("last_action_date")))


def order_fulfilment(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per order: its date, its distinct shipments with their first and last date, and whether it is still open.

    Shipments are counted per order before the join, so an order listed on many rows
    and a shipment delivered twice change nothing.
    """
    shipped = shipments.groupBy("order_id").agg(
        F.count_distinct("shipment_id").alias("shipment_count"),
        F.min("shipment_date").cast("date").alias("first_shipment_date"),
        F.max("shipment_date").cast("date").alias("last_shipment_date"))
    placed = orders.groupBy("order_id").agg(F.min("order_date").cast("date").alias("order_date"))
    count = F.coalesce("shipment_count", F.lit(0))
    return placed.join(shipped, "order_id", "left").select(
        "order_id", "order_date", count.alias("shipment_count"), "first_shipment_date", "last_shipment_date",
        (count == 0).alias("is_open"))
