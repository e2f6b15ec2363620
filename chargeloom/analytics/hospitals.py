"""Hospital analytics from the metadata log: price list freshness and file-to-hospital linkage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.functions.dates import parse_date, utc_date
from chargeloom.scaling.checkpoints import checkpoint, checkpoint_and_measure
from chargeloom.scaling.components import components_from_memberships
from chargeloom.scaling.joins import join_lookup, join_unique


def compute_freshness(
    metadata: DataFrame, charges: DataFrame, max_age_days: int = 365
) -> DataFrame:
    """Return each logged file's latest reported update date and its age when last logged."""
    file_ages = (
        metadata.where("source_file IS NOT NULL")
        .groupBy("source_file")
        .agg(
            F.max("logged_at").alias("last_seen"),
            F.max(parse_date("last_updated_on")).alias("updated_on"),
        )
        .withColumn("age_days", F.datediff(utc_date("last_seen"), "updated_on"))
        .withColumn("stale", F.col("age_days") > max_age_days)
    )
    row_counts = charges.groupBy("source_file").agg(F.count("*").alias("charge_rows"))
    return join_unique(file_ages, row_counts, ["source_file"], "left").fillna(
        {"charge_rows": 0}
    )


def link_hospital_files(metadata: DataFrame) -> DataFrame:
    """Group files into hospitals using connected components over shared licenses or addresses.

    ``hospital_key`` is the minimum file name in the component. Licenses are matched on their digits
    without leading zeros, and addresses on their alphanumeric characters, ignoring case.
    """
    match_keys = metadata.where("source_file IS NOT NULL").select(
        F.col("source_file").alias("item"),
        F.ltrim(F.regexp_replace("license_number", "[^0-9]+", ""), F.lit("0")).alias(
            "license"
        ),
        F.regexp_replace(F.lower("hospital_address"), r"[^\p{L}\p{N}]+", "").alias(
            "address"
        ),
    )
    memberships = (
        match_keys.unpivot("item", ["license", "address"], "kind", "key")
        .where("key != ''")
        .select("item", F.concat_ws(":", "kind", "key").alias("link"))
    )
    components = join_unique(
        match_keys.select("item").distinct(),
        components_from_memberships(memberships),
        ["item"],
        "left",
    )
    files = checkpoint(
        components.selectExpr(
            "item AS source_file", "coalesce(root, item) AS hospital_key"
        )
    )
    file_counts = checkpoint_and_measure(
        files.groupBy("hospital_key").agg(F.count("*").alias("hospital_files"))
    )
    return join_lookup(files, file_counts, ["hospital_key"]).select(
        *files.columns, "hospital_files"
    )
