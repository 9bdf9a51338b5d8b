"""Link records of the same person across ids and both HR systems.

Records are compared through blocking keys built from normalised values (letters of
the names only, lower case; trimmed lower-case email). Records sharing a key are linked
to the key's least record, never to every other member, so a popular key costs one
edge per record; persons are then the connected components of those links, found by
iterative least-label propagation (a handful of shuffle rounds, each stored).

Keys (a record may have several):

* email and last name, so a shared inbox does not merge its different users;
* first name, last name and hire date;
* first name, last name and birth date (only the HRIS side carries one).

Accents don't count. Last names may also differ by a letter left out, added, changed or
swapped with its neighbour: two such spellings become equal when each loses one letter at
most, so these shortened forms serve as keys too, without comparing names in pairs. Short
last names need both an equal email and an equal first name for that.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordclean.operators.roster import matchable_email, roster_id
from recordclean.sources.io import stage


#: Accented Latin letters and their plain forms.
_PLAIN = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, [*range(0xDF, 0x250), *range(0x1E00, 0x1F00)]) if "a" <= unicodedata.normalize("NFD", c)[0] <= "z"} | {"ø": "o", "ł": "l", "đ": "d", "ı": "i"}

#: From this length on, a misspelt last name is told from another name by one equal key; shorter ones need email and first name.
LONG_NAME = 5


def letters(c: str) -> Column:
    """Lower-case letters of a name without accents, blanks, hyphens, apostrophes or digits."""
    plain = F.translate(F.lower(F.col(c)), "".join(_PLAIN), "".join(_PLAIN.values()))
    return F.regexp_replace(plain, r"[^\p{L}]", "")


def person_records(clean: DataFrame, roster: DataFrame) -> DataFrame:
    """Both systems' people as one record set with normalised matching fields."""
    hris = clean.select(
        F.concat(F.lit("hris:"), F.coalesce(F.col("employee_id").cast("string"), F.lit("?")), F.lit(":"),
                 F.xxhash64(*clean.columns).cast("string")).alias("record_id"),
        F.lit("hris").alias("source"),
        F.col("employee_id").cast("string").alias("source_id"),
        "full_name",
        "email",
        letters("first_name").alias("_first"),
        letters("last_name").alias("_last"),
        matchable_email().alias("_email"),
        F.col("hire_date").cast("string").alias("_hired"),
        F.col("birth_date").cast("string").alias("_born"),
    )
    distinct_roster = roster.distinct()
    ros = distinct_roster.select(
        F.concat(F.lit("roster:"), F.coalesce(roster_id(), F.lit("?")), F.lit(":"),
                 F.xxhash64(*distinct_roster.columns).cast("string")).alias("record_id"),
        F.lit("roster").alias("source"),
        roster_id().alias("source_id"),
        F.concat_ws(" ", "first_name", "last_name").alias("full_name"),
        "email",
        letters("first_name").alias("_first"),
        letters("last_name").alias("_last"),
        matchable_email().alias("_email"),
        F.col("hire_date").alias("_hired"),
        F.lit(None).cast("string").alias("_born"),
    )
    return hris.unionByName(ros).dropDuplicates(["record_id"])


def _key(tag: str, *parts: str) -> Column:
    """A short print of a key; NULL unless all its parts are present and non-empty."""
    present = F.lit(True)
    for p in parts:
        present = present & F.col(p).isNotNull() & (F.col(p) != "")
    return F.when(present, F.unhex(F.md5(F.concat_ws("|", F.lit(tag), *[F.col(p) for p in parts]))))


def _to_least(rows: DataFrame, *key: str) -> DataFrame:
    """``node, near``: every node but the least of a key with that least one."""
    near = F.min("node").over(Window.partitionBy(*key))
    return rows.select("node", near.alias("near")).filter("near < node")


def person_links(records: DataFrame) -> DataFrame:
    """Links ``node, near`` between records that share a key; ``node`` numbers the records.

    Spellings are compared within a group of records that agree in all but the last name. One
    record stands for all of a spelling there, as these are linked by an exact key already. All
    rows of a group are in one partition, so its many shortened forms are never shuffled.
    """
    exact = F.array_compact(F.array(_key("e", "_email", "_last"), _key("h", "_first", "_last", "_hired"), _key("b", "_first", "_last", "_born")))
    same = _to_least(records.select("node", F.explode(exact).alias("key")), "key")

    in_long = [F.when(F.length("_last") >= LONG_NAME, k) for k in (_key("me", "_email"), _key("mh", "_first", "_hired"), _key("mb", "_first", "_born"))]
    groups = F.array_compact(F.array(_key("mf", "_email", "_first"), *in_long))
    named = records.filter("length(_last) > 2").select("node", "_last", F.explode(groups).alias("group"))
    spellings = named.repartition("group").groupBy("group", "_last").agg(F.min("node").alias("node"))
    several = spellings.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("group"))).filter("_n > 1")
    shorter = F.transform(F.sequence(F.lit(1), F.length("_last")), lambda i: F.concat(F.substring("_last", F.lit(1), i - 1), F.substring(F.col("_last"), i + 1, F.length("_last"))))
    forms = several.select("group", "node", F.explode(F.array_distinct(F.concat(F.array("_last"), shorter))).alias("form"))
    return same.unionByName(_to_least(forms, "group", "form")).distinct()


def connect(members: DataFrame, pairs: DataFrame, member: str) -> DataFrame:
    """``member, label``: members linked by shared keys, directly or through others, get one label.

    ``pairs`` has rows of ``member`` and ``key``. The label is the least member of a group. Each
    round offers every member the least label of its keys and then follows labels to
    their own labels, so the rounds grow with the logarithm of the longest chain. It ends
    when no label moves.
    """
    labels = members.select(member, F.col(member).alias("label"))
    while True:
        per_key = pairs.join(labels, member).groupBy("key").agg(F.min("label").alias("key_label"))
        offered = pairs.join(per_key, "key").groupBy(member).agg(F.min("key_label").alias("offer"))
        nxt = labels.join(offered, member, "left").select(
            member, F.least("label", "offer").alias("label"), (F.col("offer") < F.col("label")).alias("_moved")
        )
        nxt = stage(nxt, "labels")
        followed = nxt.select(F.col(member).alias("label"), F.col("label").alias("_next"))
        nxt = stage(nxt.join(followed, "label").select(member, F.least("label", "_next").alias("label"), "_moved"), "labels")
        moved = nxt.filter("_moved").limit(1).count()
        labels = nxt.drop("_moved")
        if moved == 0:
            return labels


def link_persons(records: DataFrame) -> DataFrame:
    """Assign every record the least record id of its connected component as ``person_id``.

    Records are numbered and stored once, so that linking moves numbers instead of texts.
    """
    numbered = stage(records.withColumn("node", F.monotonically_increasing_id()), "persons")
    links = stage(person_links(numbered), "person-links")
    pairs = links.select("node", F.col("near").alias("key")).unionByName(links.select(F.col("near").alias("node"), F.col("near").alias("key")).distinct())
    labels = connect(pairs.select("node").distinct(), pairs, "node")
    named = numbered.select("node", "record_id").join(labels, "node")
    persons = named.groupBy("label").agg(F.min("record_id").alias("person_id"), F.count(F.lit(1)).alias("records"))
    members = labels.join(persons, "label").select("node", "person_id", "records")
    return numbered.join(members, "node", "left").select(
        "record_id", "source", "source_id", "full_name", "email",
        F.coalesce("person_id", "record_id").alias("person_id"), F.coalesce("records", F.lit(1)).cast("long").alias("records"),
    )
