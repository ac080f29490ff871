"""Single warehouse operations as jobs: create, drop, reset, insert and the plain projections.

Each takes ``(spark, tables_dir)``, works in a fresh warehouse under the
shared checkpoint folder and returns what the operation leaves behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.operators import star
from playstar.plans.warehouse import Warehouse
from playstar.schemas import ALL_TABLES, USERS
from playstar.session import read_table

TABLE_COUNTS = "table_name string, row_count bigint"


def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the seven tables, fill users and create all again, which keeps the rows; row counts."""
    wh = Warehouse.fresh(spark)
    wh.create_all()
    wh.append(USERS, star.dim_users(read_table(spark, tables_dir, "listen_log")))
    wh.create_all()
    return spark.createDataFrame([(s.name, wh.count(s.name)) for s in ALL_TABLES], TABLE_COUNTS)


def drop_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load users, drop every table (twice), and list the tables that still exist."""
    wh = Warehouse.fresh(spark)
    wh.create_all()
    wh.append(USERS, star.dim_users(read_table(spark, tables_dir, "listen_log")))
    for _ in range(2):
        for s in ALL_TABLES:
            wh.drop(s)
    return spark.createDataFrame([(s.name, int(wh.exists(s.name))) for s in ALL_TABLES], TABLE_COUNTS)


def reset_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill users, then drop and recreate every table: all seven exist and are empty."""
    wh = Warehouse.fresh(spark)
    wh.create_all()
    wh.append(USERS, star.dim_users(read_table(spark, tables_dir, "listen_log")))
    return spark.createDataFrame(wh.reset(), TABLE_COUNTS)


def insert_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a query result to users by position (names differ), then read the table back."""
    wh = Warehouse.fresh(spark)
    wh.create(USERS)
    events = read_table(spark, tables_dir, "listen_log")
    rows = (events.where(F.col("userId").isNotNull())
            .select("userId", "firstName", "lastName", "gender", "level").distinct())
    wh.append(USERS, rows)
    return wh.table(USERS.name)


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged events that carry a user id (the users insert's only filter)."""
    events = read_table(spark, tables_dir, "listen_log")
    return events.where(F.col("userId").isNotNull())


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged event columns under their warehouse names, as the fact insert picks them."""
    events = read_table(spark, tables_dir, "listen_log")
    return events.select(F.col("ts").alias("start_time"), F.col("userId").alias("user_id"),
                         F.col("sessionId").alias("session_id"), "location",
                         F.col("userAgent").alias("user_agent"))


CREATE_TABLES_SQL = """
SELECT unnest(['staging_events', 'staging_songs', 'songplays', 'users', 'songs', 'artists', 'time']) AS table_name,
       unnest([0, 0, 0, (SELECT count(*) FROM (SELECT DISTINCT userId, firstName, lastName, gender, level
                                               FROM listen_log WHERE userId IS NOT NULL)), 0, 0, 0]) AS row_count
"""

FILTER_NOT_NULL_SQL = "SELECT * FROM listen_log WHERE userId IS NOT NULL"

PROJECT_RENAME_SQL = """
SELECT ts AS start_time, userId AS user_id, sessionId AS session_id, location, userAgent AS user_agent
FROM listen_log
"""

INSERT_SELECT_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_log WHERE userId IS NOT NULL
"""
