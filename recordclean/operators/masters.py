"""One master record per person from both HR systems."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordclean.functions import columns as C
from recordclean.operators.matching import connect
from recordclean.operators.validate import flag_rows, split_valid
from recordclean.schemas import EXTRACT_ORDER
from recordclean.sources.io import stage

#: Addresses that stand for a missing one and so tell nothing about a person.
NO_EMAILS = ("", "unknown@company.com")


def _records(raw: DataFrame, roster: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Accepted raw rows and roster rows in one shape; ``place`` orders raw rows and is NULL for the roster."""
    accepted, _ = split_valid(flag_rows(raw, as_of))

    def shaped(rows: DataFrame, system: str, id: Column, place: Column) -> DataFrame:
        email = C.normalize_email("email")
        return rows.select(
            F.lit(system).alias("system"), id.alias("id"), C.proper_name("first_name").alias("first_name"), C.proper_name("last_name").alias("last_name"),
            F.nullif(email, F.lit("")).alias("email"), "department", C.normalize_status("status").alias("status"), place.alias("place"),
        )

    hris = shaped(accepted, "H", F.trim("employee_id"), F.struct(*EXTRACT_ORDER))
    return hris.unionByName(shaped(roster, "R", F.upper(F.trim("employee_id")), F.lit(None).cast(hris.schema["place"].dataType)))


def master_records(raw: DataFrame, roster: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Merge the records of each person: all ids, and the most recent email, department and status.

    Records belong together if their cleaned names are equal and they share an id of one system
    or an email, directly or through other records. Values come from the latest raw row that has
    one, else the least of the roster. Records of one name, system and id are merged first, so
    only these are linked, and only by emails that several of them have.
    """
    values = ("email", "department", "status")
    holder = F.to_json(F.array("first_name", "last_name", "system", "id"))
    merged = _records(raw, roster, as_of).groupBy("first_name", "last_name", "system", "id").agg(
        *[F.max(F.when(F.col(v).isNotNull() & F.col("place").isNotNull(), F.struct("place", F.col(v).alias("value")))).alias(f"latest_{v}") for v in values],
        *[F.min(F.when(F.col("place").isNull(), F.col(v))).alias(f"least_{v}") for v in values],
        F.collect_set(F.when(~F.col("email").isin(*NO_EMAILS), F.col("email"))).alias("emails"),
    )
    merged = stage(merged.withColumn("holder", holder), "masters")
    addresses = merged.select("holder", "first_name", "last_name", F.explode("emails").alias("address"))
    pairs = addresses.select("holder", F.to_json(F.array("first_name", "last_name", "address")).alias("key"))
    shared = pairs.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    pairs = stage(pairs.join(shared, "key", "left_semi"), "master-links")
    labels = connect(pairs.select("holder").distinct(), pairs, "holder")
    people = merged.join(labels, "holder", "left").withColumn("label", F.coalesce("label", "holder"))

    def ids(system: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("system") == system, F.col("id"))))

    persons = people.groupBy("label", "first_name", "last_name").agg(
        ids("H").alias("hris_ids"), ids("R").alias("roster_ids"), *[F.coalesce(F.max(f"latest_{v}")["value"], F.min(f"least_{v}")).alias(v) for v in values]
    )
    person_id = F.coalesce(F.concat(F.lit("H:"), F.get("hris_ids", F.lit(0))), F.concat(F.lit("R:"), F.get("roster_ids", F.lit(0))))
    return persons.select(person_id.alias("person_id"), "first_name", "last_name", "hris_ids", "roster_ids", *values)
