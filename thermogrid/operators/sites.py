"""Site reference data: cities, their coordinates and their grid regions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CITIES_PER_SHARD = 10_000


def site_dimension(city_list: DataFrame, region_map: DataFrame) -> DataFrame:
    """Full outer join the city list and region map. `in_both` is false for cities missing from either table."""
    sites = city_list.withColumn("listed", F.lit(True)).join(
        region_map.withColumn("mapped", F.lit(True)), "city", "full"
    )
    in_both = F.col("listed").isNotNull() & F.col("mapped").isNotNull()
    return sites.select("city", "lat", "lon", "region_id", in_both.alias("in_both"))


def count_cities_per_region(region_map: DataFrame) -> DataFrame:
    """Return one row per region with its `city_count`."""
    return region_map.groupBy("region_id").agg(F.count("*").alias("city_count"))


def cities_by_region(region_map: DataFrame) -> DataFrame:
    """Collect each region's cities into a sorted array.

    All of a region's city names must fit in a single row. This output is intended
    for display; jobs use `fan_out`, which has no such limit.
    """
    return region_map.groupBy("region_id").agg(
        F.count("*").alias("city_count"),
        F.sort_array(F.collect_list("city")).alias("cities"),
    )


def fan_out(
    region_rows: DataFrame,
    region_map: DataFrame,
    cities_per_shard: int = CITIES_PER_SHARD,
) -> DataFrame:
    """Replicate each row, with unchanged values, for every city in its region. Regions without cities are dropped.

    The join has small inputs and a large output, which Spark's skew handling cannot detect. The join key is
    therefore salted: a large region's cities are split into shards and its rows are replicated to each shard.
    """
    large_regions = count_cities_per_region(region_map).filter(
        F.col("city_count") > cities_per_shard
    )
    shard_counts = large_regions.select(
        "region_id", F.ceil(F.col("city_count") / cities_per_shard).alias("shards")
    )
    num_shards = F.coalesce("shards", F.lit(1))

    sharded_cities = region_map.join(shard_counts, "region_id", "left").select(
        "city", "region_id", F.pmod(F.xxhash64("city"), num_shards).alias("shard")
    )
    replicated = region_rows.join(shard_counts, "region_id", "left").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    return replicated.join(sharded_cities, ["region_id", "shard"]).select(
        "city", *region_rows.columns
    )
