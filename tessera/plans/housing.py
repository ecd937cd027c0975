"""Cleaning of recorded property sales.

The steps mirror how an analyst tidies the sales table: normalise sale dates, fill
missing property addresses from other sales of the same parcel, split both addresses
into parts, recode the sold-as-vacant flag, remove sales keyed more than once and drop
the source columns.  ``clean_housing`` chains them; dates and fills come before the removal,
because the truncated date and the filled address both take part in duplicate keys.

Every function takes and returns a DataFrame and leaves its input alone; other columns
pass through unchanged.

Scale notes: filling aggregates one donor address per parcel (map-side combined, so a
crowded parcel costs one row per task) and shuffles only the rows that need a fill.
De-duplication keeps the lowest id per key with a ``min(struct)`` aggregation instead of
a window, so a key group holding a large share of rows is reduced map-side and never
lands whole in one task; numbering the removed copies slices large groups by id range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import UNICODE_SPACE, parts_from_right, split_at_first, ustrip
from ..operators.medians import value_spread
from ..operators.skew import hot_keys, salted_join
from ..session import checkpoint_root
from ..sources.tables import read_table

DUPLICATE_KEYS = ("parcel_id", "property_address", "sale_price", "sale_date", "legal_reference")
UNUSED_COLUMNS = ("owner_address", "tax_district", "property_address", "sale_date")
# Vacancy flag spellings and what they are recoded to (compared upper-cased, trailing spaces removed).
VACANT_RECODE = {"Y": "Yes", "N": "No"}


def standardize_sale_date(df: DataFrame, col: str = "sale_date", out: str = "sale_date_converted") -> DataFrame:
    """Set the sale timestamp to midnight of its day and add the day as a date column."""
    day = F.col(col).cast("date")
    return df.withColumns({col: day.cast("timestamp_ntz"), out: day})


def sales_by_parcel(df: DataFrame) -> DataFrame:
    """All sales sorted by parcel (NULL parcels first), then by record id."""
    return df.orderBy(F.asc_nulls_first("parcel_id"), "unique_id")


def parcel_donors(df: DataFrame, key: str = "parcel_id", col: str = "property_address") -> DataFrame:
    """One row per parcel: the smallest non-NULL address recorded for it."""
    return (
        df.where(F.col(key).isNotNull() & F.col(col).isNotNull())
        .groupBy(key)
        .agg(F.min(col).alias("_donor"))
    )


def fill_property_address(df: DataFrame, key: str = "parcel_id", col: str = "property_address") -> DataFrame:
    """Fill a NULL address from the smallest non-NULL address of another sale of the same
    parcel.  Only the rows needing a fill are joined and shuffled; the rest pass through.
    The hash in the join key makes Spark deal the donors anew, so that it can split a crowded
    parcel."""
    needs = F.col(col).isNull() & F.col(key).isNotNull()
    keep = df.where(~needs)
    filled = (
        df.where(needs).withColumn("_hash", F.xxhash64(key))
        .join(parcel_donors(df, key, col).withColumn("_hash", F.xxhash64(key)), [key, "_hash"], "left")
        .withColumn(col, F.coalesce(F.col(col), F.col("_donor")))
        .select(*df.columns)
    )
    return keep.unionByName(filled)


def fill_candidates(df: DataFrame, key: str = "parcel_id", id_col: str = "unique_id",
                    col: str = "property_address", rows_per_task: int = 1_000_000) -> DataFrame:
    """Every (sale lacking an address, other sale of the same parcel) pair, as a preview of
    the fill.  The output is pairwise by definition (k x (n-1) rows per parcel); a parcel
    with more than ``rows_per_task`` sales is spread over several tasks by a salted join."""
    a = df.where(F.col(col).isNull() & F.col(key).isNotNull()).select(
        F.col(id_col), F.col(key), F.col(col)
    )
    b = df.where(F.col(key).isNotNull()).select(
        F.col(key), F.col(id_col).alias("donor_unique_id"), F.col(col).alias("donor_address")
    )
    return (
        salted_join(a, b, key, spread_by="donor_unique_id", rows_per_task=rows_per_task)
        .where(F.col(id_col) != F.col("donor_unique_id"))
        .select(id_col, key, col, "donor_unique_id", "donor_address",
                F.coalesce(F.col(col), F.col("donor_address")).alias("filled_address"))
    )


def split_property_address(df: DataFrame, col: str = "property_address",
                           out: tuple[str, str] = ("property_split_address", "property_split_city"),
                           trim: bool = False) -> DataFrame:
    """Street part before the first comma and city after it, untrimmed (the city keeps its
    leading space) unless ``trim=True``."""
    street, city = split_at_first(col, ",")
    if trim:
        street, city = F.trim(street), F.trim(city)
    return df.withColumns({out[0]: street, out[1]: city})


def split_owner_address(df: DataFrame, col: str = "owner_address",
                        out: tuple[str, str, str] = ("owner_split_address", "owner_split_city", "owner_split_state"),
                        commas_only: bool = False) -> DataFrame:
    """Street, city and state as parts 3, 2 and 1 from the right; commas and full stops both
    separate, empty parts are NULL and more than four parts make all three NULL.  With
    ``commas_only=True`` full stops stay inside the parts (``1 ST. ANN RD`` stays whole)."""
    state, city, street = parts_from_right(col, 3, seps="," if commas_only else ",.", max_parts=4)
    return df.withColumns({out[0]: street, out[1]: city, out[2]: state})


def recode(col: str, mapping: dict[str, str]):
    """Map values compared upper-cased with trailing spaces removed; others stay as they are."""
    probe = F.upper(F.rtrim(F.col(col)))
    expr = None
    for src, dst in mapping.items():
        expr = (F.when(probe == src, F.lit(dst)) if expr is None else expr.when(probe == src, F.lit(dst)))
    return expr.otherwise(F.col(col))


def recode_sold_as_vacant(df: DataFrame, col: str = "sold_as_vacant") -> DataFrame:
    """'Y' and 'N' (any case, trailing spaces) become 'Yes' and 'No'."""
    return df.withColumn(col, recode(col, VACANT_RECODE))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """One row per distinct value (NULL one group) with the count of non-NULL values."""
    return df.groupBy(col).agg(F.count(col).alias("n")).orderBy("n", F.asc_nulls_first(col))


def sold_as_vacant_counts(df: DataFrame) -> DataFrame:
    return value_counts(df, "sold_as_vacant")


def recoded_vacant_counts(df: DataFrame) -> DataFrame:
    return value_counts(recode_sold_as_vacant(df), "sold_as_vacant")


def deduplicate(df: DataFrame, keys=DUPLICATE_KEYS, order: str = "unique_id") -> DataFrame:
    """Keep, per key (NULLs grouping together), the row with the lowest ``order`` value."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    packed = F.struct(F.col(order), *[F.col(c) for c in rest])
    kept = df.groupBy(*keys).agg(F.min(packed).alias("_kept"))
    return kept.select(*[F.col(c) if c in keys else F.col(f"_kept.{c}").alias(c) for c in df.columns])


def deduplicate_sales(df: DataFrame) -> DataFrame:
    return deduplicate(df, DUPLICATE_KEYS, "unique_id")


def duplicate_rows(df: DataFrame, keys=DUPLICATE_KEYS, order: str = "unique_id", out: str = "row_num",
                   rows_per_task: int = 1_000_000) -> DataFrame:
    """The rows ``deduplicate`` removes, numbered 2, 3, ... by ``order`` within their key.

    ``order`` must be unique (a record id).  Rows meet their group's size and lowest id
    through a join on a hash of the keys (a null-safe key check drops hash collisions).
    Hash values with more than ``rows_per_task`` rows are counted first; with none, every
    group is small and is numbered as one slice.  Otherwise the join is salted for those
    hash values, and the rows of groups larger than ``rows_per_task`` are
    range-partitioned by (group, ``order``): Spark samples the bounds, so slices hold
    about the same number of rows whatever the ids look like, and each slice is a
    contiguous id range of one group, numbered by its partition.  Those slices are
    checkpointed so that the numbering and the slice offsets read the same slices.  Rows
    are numbered inside their slice and shifted by the sizes of the group's earlier
    slices, so a key holding a large share of the table is numbered by many tasks.
    """
    keys = list(keys)
    stats = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_lo"))
        .where(F.col("_n") > 1)
    )
    renamed = stats.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_n", "_lo",
                           F.xxhash64(*keys).alias("_gk"))
    hashed = df.withColumn("_gk", F.xxhash64(*keys))
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)])
    hot = hot_keys(hashed, "_gk", rows_per_task)
    n_hot = hot.count()
    if n_hot == 0:
        sliced = (
            renamed.join(hashed, "_gk").where(same_key)
            .select(*df.columns, "_lo", F.lit(0).cast("long").alias("_slice"))
        )
    else:
        matched = (
            salted_join(renamed, hashed, "_gk", spread_by=order, rows_per_task=rows_per_task, hot=hot, n_hot=n_hot)
            .where(same_key)
            .select(*df.columns, "_lo", "_n")
        )
        crowded = F.col("_n") > F.lit(rows_per_task)
        n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        checkpoint_root(df.sparkSession)
        ranged = (
            matched.where(crowded).repartitionByRange(n_ranges, "_lo", order)
            .withColumn("_slice", F.spark_partition_id().cast("long"))
            .select(*df.columns, "_lo", "_slice")
            .checkpoint(eager=True)
        )
        small_groups = matched.where(~crowded).select(*df.columns, "_lo", F.lit(0).cast("long").alias("_slice"))
        sliced = small_groups.unionByName(ranged)
    piece = ["_lo", "_slice"]
    local = sliced.withColumn("_local", F.row_number().over(Window.partitionBy(*piece).orderBy(order)))
    earlier = Window.partitionBy("_lo").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy(*piece).agg(F.count(F.lit(1)).alias("_size"))
        .withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
        .select(*piece, "_offset")
    )
    numbered = local.join(offsets, piece).withColumn(out, (F.col("_offset") + F.col("_local")).cast("int"))
    return numbered.where(F.col(out) > 1).select(*df.columns, out)


def duplicate_sales(df: DataFrame) -> DataFrame:
    return duplicate_rows(df).orderBy(F.asc_nulls_first("property_address"), "unique_id")


def drop_unused_columns(df: DataFrame, cols=UNUSED_COLUMNS) -> DataFrame:
    return df.drop(*cols)


def clean_housing(df: DataFrame) -> DataFrame:
    """The whole clean-up: dates, fill, recode, de-duplicate, splits, drop.

    Removing duplicates shuffles every row, so the columns that are split from others are
    added after it, and the tax district, which no step needs, is dropped before it."""
    return (
        df.transform(standardize_sale_date)
        .transform(fill_property_address)
        .transform(recode_sold_as_vacant)
        .transform(drop_unused_columns, ("tax_district",))
        .transform(deduplicate_sales)
        .transform(split_property_address)
        .transform(split_owner_address)
        .transform(drop_unused_columns)
    )


def cleaned_sale_rows(df: DataFrame) -> DataFrame:
    """The rows ``clean_housing`` keeps, with only the columns that decide them.

    Which sales survive the clean-up depends on the truncated date, the filled address
    and the other duplicate keys; the address splits and the vacancy recode change no
    row's presence, day or price.  Running just those steps on the six columns involved
    lets the scan read six columns instead of the whole table."""
    needed = ["unique_id", *DUPLICATE_KEYS]
    return (
        df.select(*needed)
        .transform(standardize_sale_date)
        .transform(fill_property_address)
        .transform(deduplicate_sales)
    )


def parcel_sale_history(clean: DataFrame) -> DataFrame:
    """Per parcel of the cleaned sales: the number of sales, the first and last sale day,
    the price of the first and of the last sale (sales on the same day ordered by record
    id) and the change from the first price to the last.  Sales without a day count
    towards the number but are neither first nor last; sales without a parcel are left
    out.  Sorted by parcel.

    First and last are picked with ``min``/``max`` of a (day, id, price) struct, which
    Spark combines map-side, so a parcel holding a large share of the sales is reduced
    in every task before the shuffle instead of being ordered in one.
    """
    dated = F.when(
        F.col("sale_date_converted").isNotNull(),
        F.struct("sale_date_converted", "unique_id", "sale_price"),
    )
    per_parcel = (
        clean.where(F.col("parcel_id").isNotNull())
        .groupBy("parcel_id")
        .agg(F.count(F.lit(1)).alias("sales"), F.min(dated).alias("_first"), F.max(dated).alias("_last"))
    )
    return per_parcel.select(
        "parcel_id", "sales",
        F.col("_first.sale_date_converted").alias("first_sale_date"),
        F.col("_last.sale_date_converted").alias("last_sale_date"),
        F.col("_first.sale_price").alias("first_price"),
        F.col("_last.sale_price").alias("last_price"),
        (F.col("_last.sale_price") - F.col("_first.sale_price")).alias("price_change"),
    ).orderBy("parcel_id")


def city_price_trend(clean: DataFrame) -> DataFrame:
    """Per city and calendar year of the cleaned sales, their number, the exact median price
    and its change from the year before (NULL if the city has no sale in that year).

    Sales without a city, day or positive price are left out.  Cities are compared upper-cased
    and without white space around them.
    """
    price = F.col("sale_price")
    usable = F.col("property_split_address").isNotNull() & (price > 0) & (price < float("inf"))
    sales = clean.where(usable).select(
        F.upper(ustrip("property_split_city")).alias("city"), F.year("sale_date_converted").alias("sale_year"), "sale_price"
    ).where((F.col("city") != "") & F.col("sale_year").isNotNull())
    yearly = value_spread(sales, ["city", "sale_year"], "sale_price")
    year_before = Window.partitionBy("city").orderBy("sale_year").rangeBetween(-1, -1)
    return yearly.select(
        "city", "sale_year", F.col("n").alias("n_sales"), F.col("median").alias("median_price"),
        (F.col("median") / F.first("median").over(year_before) - 1).alias("price_change"))


def parcel_address_conflicts(df: DataFrame) -> DataFrame:
    """Parcels recorded under two or more different property addresses, with the number of
    their sales that lack one and the address that ``fill_property_address`` gives those.

    Addresses that differ only in case or white space are the same.  Rows are first reduced
    to one per parcel and address, so a crowded parcel is combined before any shuffle.
    """
    address = F.col("property_address")
    plain = F.lower(F.trim(F.regexp_replace(address, f"{UNICODE_SPACE}+", " ")))
    each = df.where(F.col("parcel_id").isNotNull()).groupBy("parcel_id", plain.alias("_plain")).agg(
        F.count(F.when(address.isNull(), 1)).alias("_missing"), F.min(address).alias("_lowest"))
    return each.groupBy("parcel_id").agg(
        F.count("_plain").alias("n_addresses"), F.sum("_missing").alias("n_missing"), F.min("_lowest").alias("fill_address")
    ).where(F.col("n_addresses") > 1)


# Jobs over a data folder ------------------------------------------------------------

def _h(spark, data_dir):
    return read_table(spark, data_dir, "housing")


def standardize_sale_date_job(spark, data_dir):
    return standardize_sale_date(_h(spark, data_dir))


def sales_by_parcel_job(spark, data_dir):
    return sales_by_parcel(_h(spark, data_dir))


def fill_candidates_job(spark, data_dir):
    return fill_candidates(_h(spark, data_dir))


def fill_property_address_job(spark, data_dir):
    return fill_property_address(_h(spark, data_dir))


def split_property_address_job(spark, data_dir):
    return split_property_address(_h(spark, data_dir))


def split_owner_address_job(spark, data_dir):
    return split_owner_address(_h(spark, data_dir))


def sold_as_vacant_counts_job(spark, data_dir):
    return sold_as_vacant_counts(_h(spark, data_dir))


def recode_sold_as_vacant_job(spark, data_dir):
    return recode_sold_as_vacant(_h(spark, data_dir))


def recoded_vacant_counts_job(spark, data_dir):
    return recoded_vacant_counts(_h(spark, data_dir))


def deduplicate_sales_job(spark, data_dir):
    return deduplicate_sales(_h(spark, data_dir))


def duplicate_sales_job(spark, data_dir):
    return duplicate_sales(_h(spark, data_dir))


def drop_unused_columns_job(spark, data_dir):
    return drop_unused_columns(_h(spark, data_dir))


def parcel_sale_history_job(spark, data_dir):
    return parcel_sale_history(cleaned_sale_rows(_h(spark, data_dir)))


def city_price_trend_job(spark, data_dir):
    return city_price_trend(cleaned_sale_rows(_h(spark, data_dir)).transform(split_property_address))


def parcel_address_conflicts_job(spark, data_dir):
    return parcel_address_conflicts(_h(spark, data_dir))


def clean_housing_job(spark, data_dir, output: str | None = None):
    """Clean the housing table into a new location and read the result back."""
    from ..session import new_work_dir

    output = output or new_work_dir(spark, "clean_housing")
    clean_housing(_h(spark, data_dir)).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)
