"""End-to-end check on a shop's real tables that every backlog view reflects an export."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.audits.jobs import pending_line_validation
from orderloom.cluster.concurrency import run_in_parallel
from orderloom.cluster.scratch import resolve_output_dir
from orderloom.defaults import EARLIER_RUN_TIME
from orderloom.export.jobs import merchant_feed_us, payments_feed_us, warehouse_feed_us
from orderloom.export.run import run_export
from orderloom.ledger.jobs import subscription_schedule
from orderloom.plans.jobs import pending_lines
from orderloom.plans.lines import invoiced_order
from orderloom.plans.orders import as_of, order_headers
from orderloom.profiles import US
from orderloom.sources.store import read_store

VIEWS = {
    "lines_pending": pending_lines,
    "warehouse_rows": warehouse_feed_us,
    "merchant_rows": merchant_feed_us,
    "payment_rows": payments_feed_us,
    "instalments_owed": subscription_schedule,
    "lines_quarantined": pending_line_validation,
}


def pending_after_export(
    spark: SparkSession, source: str, run_time: datetime = EARLIER_RUN_TIME
) -> DataFrame:
    """Export orders up to the run time, then count each view's pending rows per order."""
    store = read_store(spark, source)
    archive = resolve_output_dir(spark).path
    run_export(US, as_of(store, run_time), archive, run_time)

    def get_view_order_ids(name: str) -> DataFrame:
        df = VIEWS[name](spark, source, archive)
        if "quarantined" in df.columns:
            df = df.where("quarantined")
        order_id = F.col("order_id") if "order_id" in df.columns else invoiced_order(US)
        return df.select(order_id.alias("order_id"), F.lit(name).alias("view"))

    pending = reduce(
        DataFrame.union,
        run_in_parallel(spark, *[partial(get_view_order_ids, n) for n in VIEWS]),
    )
    counts = [F.count_if(F.col("view") == name).alias(name) for name in VIEWS]
    statuses = order_headers(store).select("order_id", "status")
    return statuses.join(pending.groupBy("order_id").agg(*counts), "order_id")
