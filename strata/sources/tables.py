"""Typed readers for the input tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a data folder.
The project's own tables are read with explicit schemas, so that a producer
changing a type fails loudly at the scan instead of deep inside a job; the
shared star-schema tables are read with the schema stored in their files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.session import ensure_workers_import

SCHEMAS = {
    "accounts": (
        "user_id bigint, creation_time timestamp, name string, email string, "
        "creation_source string, last_session_creation_time bigint, "
        "opted_in_to_mailing_list int, enabled_for_marketing_drip int, org_id int, "
        "invited_by_user_id bigint"),
    "engagement": "time_stamp timestamp, user_id bigint, visited int",
    "logins": "login_time string",
    "riders": (
        "rider_id bigint, city string, phone string, signup_date date, last_trip_date date, "
        "avg_dist double, avg_rating_by_driver double, avg_rating_of_driver double, "
        "avg_surge double, surge_pct double, trips_in_first_30_days int, weekday_pct double, "
        "ultimate_black_user boolean"),
    "codebook": (
        "variable string, type string, variable_description string, feature string, "
        "include string, output_input string, data_type string, response_values string, "
        "response_labels string"),
    "genres": "genre_id int, title string, parent int, top_level int",
    "tracks": (
        "track_id bigint, title string, artist_name string, date_created timestamp, "
        "duration int, listens bigint, split string, subset string, genre_top string, "
        "genres string"),
    "track_features": (
        "track_id bigint, acousticness double, danceability double, energy double, "
        "instrumentalness double, liveness double, speechiness double, tempo double, "
        "valence double, mfcc_mean array<float>, chroma_mean array<float>, "
        "spectral_centroid_mean double, zcr_mean double"),
    "spectrograms": "track_id bigint, n_frames int, n_mels int, db array<float>",
    "reviews": (
        "review_id bigint, critic string, rtid bigint, fresh string, publication string, "
        "review_date date, quote string"),
    "projects": (
        "project_id string, project_name string, countryshortname string, countrycode string, "
        "regionname string, approvalfy int, board_approval_date timestamp, totalamt bigint, "
        "mjtheme_namecode array<struct<code:string,name:string>>, "
        "sector array<struct<name:string>>"),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; uses the explicit schema when the table has one."""
    ensure_workers_import(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int = 1) -> DataFrame:
    """Read one table as a file stream with its explicit schema, in file arrival order.

    A table stored as a folder of part files streams that folder; a table stored
    as a single file streams its parent folder filtered to that file name.
    """
    from strata.sources.sinks import _fs
    ensure_workers_import(spark)
    path = table_path(data_dir, name)
    fs, jpath = _fs(spark, path)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_trigger)
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
