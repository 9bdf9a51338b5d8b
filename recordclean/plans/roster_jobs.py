"""Jobs over the second HR system's roster and across both systems."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from recordclean.operators import roster as RS
from recordclean.operators.masters import master_records
from recordclean.operators.matching import link_persons, person_records
from recordclean.plans.jobs import clean_rows, raw_extract
from recordclean.plans.pipeline import DEFAULT_AS_OF
from recordclean.sources.io import checkpoint_root, read_table

DEFAULT_PROCESSED_AT = dt.datetime(2027, 1, 1, 0, 0, 0)


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second HR system's roster extract."""
    return read_table(spark, data_dir, "roster_extract")


def roster_repair_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active roster staff with missing email and salary filled, banded and stamped valid or not."""
    return RS.repair_profile(roster(spark, data_dir), DEFAULT_AS_OF, DEFAULT_PROCESSED_AT)


def unified_staff_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff of both HR systems in one shape, tagged by source."""
    return RS.directory(clean_rows(spark, data_dir), roster_repair_profile(spark, data_dir))


def cross_source_email_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of clean rows and roster rows sharing a normalised email."""
    return RS.email_matches(clean_rows(spark, data_dir), roster(spark, data_dir))


def roster_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster ids that collide once case and blanks are ignored."""
    return RS.id_collisions(roster(spark, data_dir))


def duplicate_person_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of both systems with the person it belongs to and that person's record count."""
    checkpoint_root(spark)
    return link_persons(person_records(clean_rows(spark, data_dir), roster(spark, data_dir)))


def staff_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One master record per person of both HR systems, with every id the person holds."""
    return master_records(raw_extract(spark, data_dir), roster(spark, data_dir), DEFAULT_AS_OF)
