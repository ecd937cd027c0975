"""In-place maintenance of a stored sales table and of a stored clean sales table.

Stored tables are bucketed by ``parcel_id`` (see ``sources.stored``).  Every cleaning
step depends only on the rows of one parcel -- fills take donors from the same parcel,
and duplicate keys include the parcel -- so a change rewrites only the buckets of the
parcels it touches, and the rest of the table is never read or written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import stored
from ..sources.tables import read_table
from . import housing

KEY = "parcel_id"


def update_property_address(spark: SparkSession, path: str) -> int:
    """Fill NULL property addresses in the stored sales table in place.

    Returns the number of buckets rewritten; 0 means nothing needed filling (a second
    run is always 0)."""
    table = stored.read_stored(spark, path, keep_bucket=True)
    needs = table.where(F.col("property_address").isNull() & F.col(KEY).isNotNull()).select(KEY, stored.BUCKET)
    fillable = needs.join(housing.parcel_donors(table), KEY, "left_semi")
    buckets = stored.touched_buckets(fillable)
    if not buckets:
        return 0
    part = stored.read_stored(spark, path, buckets, keep_bucket=True)
    stored.replace_buckets(housing.fill_property_address(part), path)
    return len(buckets)


def delete_duplicate_sales(spark: SparkSession, path: str) -> int:
    """Delete repeated sales from the stored table in place, keeping the lowest id of each.

    Returns the number of buckets rewritten; a second run deletes nothing and returns 0."""
    table = stored.read_stored(spark, path, keep_bucket=True)
    keys = list(housing.DUPLICATE_KEYS)
    repeated = table.groupBy(stored.BUCKET, *keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    buckets = stored.touched_buckets(repeated)
    if not buckets:
        return 0
    part = stored.read_stored(spark, path, buckets, keep_bucket=True)
    stored.replace_buckets(housing.deduplicate(part, keys, "unique_id"), path)
    return len(buckets)


def merge_sales_batch(spark: SparkSession, batch: DataFrame, raw_path: str, clean_path: str,
                      n_buckets: int = stored.DEFAULT_BUCKETS) -> int:
    """Merge a batch of newly recorded sales into the stored clean table.

    Sales are kept in a raw store (new ids appended once) so that a late donor address
    or a late copy of a sale can restate earlier rows.  The clean contents of every
    bucket the batch touches are recomputed from the raw store and replaced, so after
    each batch the clean table equals ``clean_housing`` over all sales received.  A batch
    without new sales changes nothing, and nothing is rewritten for it unless an earlier
    run was lost before its clean contents were stored.  Returns the number of buckets
    rewritten."""
    incoming = stored.with_bucket(batch, KEY, n_buckets)
    buckets = stored.touched_buckets(incoming)
    if not buckets:
        return 0
    stored.finish_replacement(spark, clean_path)
    fresh = incoming
    if stored.exists(spark, raw_path):
        known = stored.read_stored(spark, raw_path, buckets, keep_bucket=True).select("unique_id", stored.BUCKET)
        # ids alone tell whether whole rows have to be compared with the raw store
        n_fresh = incoming.select(*known.columns).join(known, known.columns, "left_anti").count()
        if n_fresh == 0:
            fresh = None
        elif n_fresh < incoming.count():
            fresh = incoming.join(known, known.columns, "left_anti")
    if fresh is not None:
        stored.append_stored(fresh, raw_path)
    else:
        buckets = stored.stale_buckets(spark, clean_path, raw_path, buckets)
        if not buckets:
            return 0
    raw = stored.read_stored(spark, raw_path, buckets, keep_bucket=True)
    stored.replace_buckets(housing.clean_housing(raw), clean_path)
    return len(buckets)


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    return stored.read_stored(spark, clean_path)


# Jobs over a data folder ------------------------------------------------------------

def _stage_copy(spark, data_dir, job):
    from ..session import new_work_dir

    path = new_work_dir(spark, job) + "/sales"
    stored.store_table(read_table(spark, data_dir, "housing"), path, KEY)
    return path


def update_property_address_job(spark, data_dir):
    """Copy the sales table into a stored table, fill its addresses in place, read it back."""
    path = _stage_copy(spark, data_dir, "update_property_address")
    update_property_address(spark, path)
    return stored.read_stored(spark, path)


def delete_duplicate_sales_job(spark, data_dir):
    """Copy the sales table into a stored table, delete repeated sales in place, read it back."""
    path = _stage_copy(spark, data_dir, "delete_duplicate_sales")
    delete_duplicate_sales(spark, path)
    return stored.read_stored(spark, path)
