"""In-place updates, deletes and batch merges of stored tables, and the streams."""

import shutil

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from tessera.plans import epidemic, housing, housing_store, vaccination_store
from tessera.sources import stored
from tessera.sources.tables import SCHEMAS, read_table
from tessera.streaming import jobs as streams


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def stage(spark, path, folder="odd", n_buckets=8):
    stored.store_table(read_table(spark, data_dir(folder), "housing"), path, "parcel_id", n_buckets)


def test_update_in_place_then_rerun_is_a_no_op(spark, work_dir):
    path = f"{work_dir}/sales"
    stage(spark, path)
    source = read_table(spark, data_dir("odd"), "housing")
    assert housing_store.update_property_address(spark, path) > 0
    after = stored.read_stored(spark, path)
    assert rows_of(after) == rows_of(housing.fill_property_address(source))
    assert housing_store.update_property_address(spark, path) == 0
    assert rows_of(stored.read_stored(spark, path)) == rows_of(after)


def test_delete_in_place_then_rerun_deletes_nothing(spark, work_dir):
    path = f"{work_dir}/sales"
    stage(spark, path)
    source = read_table(spark, data_dir("odd"), "housing")
    assert housing_store.delete_duplicate_sales(spark, path) > 0
    assert rows_of(stored.read_stored(spark, path)) == rows_of(housing.deduplicate_sales(source))
    assert housing_store.delete_duplicate_sales(spark, path) == 0


def test_a_replacement_lost_between_delete_and_move_is_finished(spark, work_dir, monkeypatch):
    path, write = f"{work_dir}/sales", stored.write_stored
    stage(spark, path)

    def lost(df, path, mode):
        for bucket in stored.touched_buckets(df):
            shutil.rmtree(f"{path}/{stored.BUCKET}={bucket}")
        raise RuntimeError("lost")

    monkeypatch.setattr(stored, "write_stored", lost)
    with pytest.raises(RuntimeError, match="lost"):
        housing_store.update_property_address(spark, path)
    monkeypatch.setattr(stored, "write_stored", write)
    expected = rows_of(housing.fill_property_address(read_table(spark, data_dir("odd"), "housing")))
    assert rows_of(stored.read_stored(spark, path)) == expected
    assert housing_store.update_property_address(spark, path) == 0


def test_merge_batches_equal_a_full_clean(spark, work_dir):
    source = read_table(spark, data_dir("odd"), "housing")
    bounds = source.select(F.percentile_approx("unique_id", [0.3, 0.7], 10000)).first()[0]
    batches = [source.where(F.col("unique_id") <= bounds[0]),
               source.where((F.col("unique_id") > bounds[0]) & (F.col("unique_id") <= bounds[1])),
               source.where(F.col("unique_id") > bounds[1])]
    raw, clean = f"{work_dir}/raw", f"{work_dir}/clean"
    for b in batches:
        housing_store.merge_sales_batch(spark, b, raw, clean, n_buckets=8)
    expected = rows_of(housing.clean_housing(source))
    assert rows_of(housing_store.read_clean(spark, clean)) == expected
    housing_store.merge_sales_batch(spark, batches[1], raw, clean, n_buckets=8)
    assert rows_of(housing_store.read_clean(spark, clean)) == expected


def test_merge_rewrites_nothing_for_known_sales_unless_a_run_was_lost(spark, work_dir, monkeypatch):
    source = spark.createDataFrame([], SCHEMAS["housing"]).unionByName(
        spark.range(400).selectExpr("id unique_id", "concat('P', id % 90) parcel_id", "if(id % 3 = 0, null, concat(id % 90, ' Elm, X')) property_address",
                                    "'1 Oak, Y, TN' owner_address", "double(id % 5) sale_price"), allowMissingColumns=True)
    source = stored.with_bucket(source, "parcel_id", 4)
    early, late = (source.where(f"unique_id % 2 = {k}").drop(stored.BUCKET) for k in (0, 1))
    other = source.where(f"{stored.BUCKET} = 0").drop(stored.BUCKET).orderBy("unique_id").limit(1).withColumn("unique_id", F.lit(-1).cast("long"))
    source = source.drop(stored.BUCKET).unionByName(other)
    raw, clean = f"{work_dir}/raw", f"{work_dir}/clean"
    assert housing_store.merge_sales_batch(spark, early, raw, clean, n_buckets=4) == 4
    assert housing_store.merge_sales_batch(spark, early, raw, clean, n_buckets=4) == 0

    def lost(*args):
        raise RuntimeError("lost")

    with monkeypatch.context() as patched:
        patched.setattr(stored, "replace_buckets", lost)
        with pytest.raises(RuntimeError, match="lost"):
            housing_store.merge_sales_batch(spark, late, raw, clean, n_buckets=4)
    assert housing_store.merge_sales_batch(spark, other, raw, clean, n_buckets=4) == 1
    assert housing_store.merge_sales_batch(spark, late, raw, clean, n_buckets=4) == 3
    assert rows_of(housing_store.read_clean(spark, clean)) == rows_of(housing.clean_housing(source))
    assert housing_store.merge_sales_batch(spark, source, raw, clean, n_buckets=4) == 0


def test_late_donor_fills_earlier_rows_and_late_copy_replaces(spark, work_dir):
    import datetime as dt

    from tessera.sources.tables import SCHEMAS

    cols = SCHEMAS["housing"].fieldNames()

    def sale(uid, parcel, addr, ref="L1"):
        r = dict.fromkeys(cols)
        r.update(unique_id=uid, parcel_id=parcel, property_address=addr, sale_date=dt.datetime(2020, 1, 1),
                 sale_price=1.0, legal_reference=ref)
        return tuple(r[c] for c in cols)

    mk = lambda rows: spark.createDataFrame(rows, SCHEMAS["housing"])
    raw, clean = f"{work_dir}/raw", f"{work_dir}/clean"
    housing_store.merge_sales_batch(spark, mk([sale(10, "P", None, "A"), sale(20, "Q", "9 Elm, X")]), raw, clean, 4)
    housing_store.merge_sales_batch(spark, mk([sale(11, "P", "1 Oak, Y", "B"), sale(5, "Q", "9 Elm, X")]), raw, clean, 4)
    got = {r.unique_id: (r.property_split_address, r.property_split_city)
           for r in housing_store.read_clean(spark, clean).collect()}
    assert got == {10: ("1 Oak", " Y"), 11: ("1 Oak", " Y"), 5: ("9 Elm", " X")}


def test_upsert_batches_equal_rolling_totals(spark, work_dir):
    path = data_dir("odd")
    d = read_table(spark, path, "deaths")
    v = read_table(spark, path, "vaccinations")
    # Batches by date; then a batch of late rows: every report again for the first dates.
    cut = "2020-06-01"
    batches = [(d.where(F.col("date") < cut), v.where(F.col("date") < cut)),
               (d.where(F.col("date") >= cut), v.where(F.col("date") >= cut))]
    for i, (bd, bv) in enumerate(batches):
        vaccination_store.upsert_vaccination_batch(spark, i, bd, bv, work_dir, n_buckets=8)
    expected = rows_of(epidemic.rolling_vaccinations(d, v))
    assert rows_of(vaccination_store.read_rolling(spark, work_dir)) == expected
    vaccination_store.upsert_vaccination_batch(spark, 1, *batches[1], work_dir, n_buckets=8)
    assert rows_of(vaccination_store.read_rolling(spark, work_dir)) == expected
    late_d = d.where(F.col("date") < "2020-03-01")
    vaccination_store.upsert_vaccination_batch(spark, 2, late_d, v.limit(0), work_dir, n_buckets=8)
    assert rows_of(vaccination_store.read_rolling(spark, work_dir)) == rows_of(
        epidemic.rolling_vaccinations(d.unionByName(late_d), v))


def test_daily_totals_stream_survives_restarts(spark, work_dir):
    path = data_dir("odd")
    deaths = read_table(spark, path, "deaths")
    source, sink, ckpt = f"{work_dir}/src", f"{work_dir}/sink", f"{work_dir}/ckpt"
    early, late = deaths.where(F.col("date") < "2020-06-01"), deaths.where(F.col("date") >= "2020-06-01")
    early.write.parquet(source)
    streams.run_to_completion(streams.daily_totals_stream(spark, source, sink, ckpt))
    assert rows_of(streams.read_daily_totals(spark, sink)) == rows_of(epidemic.daily_totals(early))
    late.write.mode("append").parquet(source)
    early.limit(50).write.mode("append").parquet(source)  # late rows for old dates
    streams.run_to_completion(streams.daily_totals_stream(spark, source, sink, ckpt))
    streams.run_to_completion(streams.daily_totals_stream(spark, source, sink, ckpt))
    everything = spark.read.parquet(source)
    assert rows_of(streams.read_daily_totals(spark, sink)) == rows_of(epidemic.daily_totals(everything))


@pytest.mark.parametrize("table,start,batch_fn", [
    ("result_pages", streams.ingest_listing_pages, lambda df: __import__("tessera.plans.postings", fromlist=["x"]).job_listings(df)),
    ("detail_pages", streams.ingest_detail_pages, lambda df: __import__("tessera.plans.postings", fromlist=["x"]).job_details(df)),
])
def test_page_ingestion_is_exactly_once(spark, work_dir, table, start, batch_fn):
    pages = read_table(spark, data_dir("odd"), table)
    source, sink, ckpt = f"{work_dir}/src", f"{work_dir}/sink", f"{work_dir}/ckpt"
    pages.where(F.col("page_id") % 2 == 0).write.parquet(source)
    streams.run_to_completion(start(spark, source, sink, ckpt))
    pages.where(F.col("page_id") % 2 == 1).write.mode("append").parquet(source)
    streams.run_to_completion(start(spark, source, sink, ckpt))
    streams.run_to_completion(start(spark, source, sink, ckpt))
    assert rows_of(spark.read.parquet(sink)) == rows_of(batch_fn(pages))
