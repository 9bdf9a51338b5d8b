"""Person linking across ids and systems on made-up records."""

from __future__ import annotations

import datetime as dt

from recordclean.operators.matching import link_persons, person_links, person_records
from recordclean.schemas import CLEAN_SCHEMA, ROSTER_COLUMNS


def clean_row(i, first, last, email, hired, born=None):
    row = dict.fromkeys(CLEAN_SCHEMA.fieldNames())
    row.update(employee_id=i, first_name=first, last_name=last, full_name=f"{first} {last}", email=email,
               hire_date=hired, birth_date=born)
    return tuple(row[c] for c in CLEAN_SCHEMA.fieldNames())


def test_links_follow_keys_transitively_and_keep_shared_inboxes_apart(spark):
    d1, d2 = dt.date(2020, 1, 1), dt.date(2021, 6, 1)
    # Made-up people: 1 and 2 are the same person under two ids (same email and last name);
    # 3 and 4 share an inbox but are different people; 5 matches roster E9 by name and hire date.
    clean = spark.createDataFrame(
        [
            clean_row(1, "Ann", "Lee", "ann.lee@x.com", d1),
            clean_row(2, "Anne", "Lee", "ann.lee@x.com", d2),
            clean_row(3, "Bo", "Kim", "team@x.com", d1),
            clean_row(4, "Cy", "Fox", "team@x.com", d1),
            clean_row(5, "Dee", "O'Hara", "dee@x.com", d2),
        ],
        CLEAN_SCHEMA,
    )
    roster = spark.createDataFrame(
        [
            ("E9", "dee", "OHARA", None, "IT", "1", "2021-06-01", "M1", "active"),
            ("E8", "Anne", "LEE", " ANN.LEE@x.com ", "IT", "1", "2019-01-01", "M1", "active"),
        ],
        ", ".join(f"{c} string" for c in ROSTER_COLUMNS),
    )
    linked = link_persons(person_records(clean, roster)).collect()
    person = {(r.source, r.source_id): r.person_id for r in linked}
    assert person[("hris", "1")] == person[("hris", "2")] == person[("roster", "E8")]
    assert person[("hris", "3")] != person[("hris", "4")]
    assert person[("hris", "5")] == person[("roster", "E9")]
    assert len(set(person.values())) == 4
    sizes = {r.person_id: r.records for r in linked}
    assert sizes[person[("hris", "1")]] == 3


def test_misspelt_last_names_are_linked(spark):
    # Made-up people: 1 to 5 are one person, spelt in five ways; 6 shares the inbox, 7 the first name and date.
    d, other = dt.date(2020, 1, 1), dt.date(2021, 6, 1)
    rows = [
        clean_row(1, "Ann", "Müller", "ann@x.com", d), clean_row(2, "Ann", "Muller", "ann@x.com", other), clean_row(3, "Ann", "Mulelr", "ann@x.com", dt.date(2019, 1, 1)),
        clean_row(4, "Ann", "Mullers", "a@x.com", d), clean_row(5, "A", "Mullr", "ann@x.com", None), clean_row(6, "Bo", "Fox", "ann@x.com", other), clean_row(7, "Ann", "Sommer", "s@x.com", d),
    ]
    linked = link_persons(person_records(spark.createDataFrame(rows, CLEAN_SCHEMA), spark.createDataFrame([], ", ".join(f"{c} string" for c in ROSTER_COLUMNS))))
    assert {r.source_id: r.records for r in linked.collect()} == {**dict.fromkeys("12345", 5), "6": 1, "7": 1}


def test_a_long_chain_is_one_person(spark):
    # Made-up people: each record shares its address with the one before and its name and date with the next.
    d = dt.date(2020, 1, 1)
    rows = [clean_row(i, f"F{chr(97 + i // 2 % 26)}{chr(97 + i // 52)}", "Lee", f"e{(i + 1) // 2}@x.com", d) for i in range(140)]
    linked = link_persons(person_records(spark.createDataFrame(rows, CLEAN_SCHEMA), spark.createDataFrame([], ", ".join(f"{c} string" for c in ROSTER_COLUMNS))))
    assert {r.records for r in linked.collect()} == {140}


def test_only_shared_keys_and_near_spellings_make_links(spark):
    # Made-up people at one address: 300 unlike last names, the last of them also misspelt, and held by two records.
    d = dt.date(2020, 1, 1)
    names = [f"{chr(97 + i // 26) * 3}{chr(97 + i % 26) * 3}" for i in range(300)]
    rows = [clean_row(i, f"F{name}", name, "team@x.com", d) for i, name in enumerate([*names, names[-1], names[-1] + "q"])]
    records = person_records(spark.createDataFrame(rows, CLEAN_SCHEMA), spark.createDataFrame([], ", ".join(f"{c} string" for c in ROSTER_COLUMNS)))
    links = person_links(records.withColumn("node", records.source_id.cast("long"))).collect()
    assert sorted((r.node, r.near) for r in links) == [(300, 299), (301, 299)]
