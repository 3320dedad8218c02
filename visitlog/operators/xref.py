"""Cross-reference of personal contact lists against visitors.

People are compared by their ``[last, first]`` key as exact text. Contacts are
few and visits are many, so visits are filtered by the contact keys first, with
the contacts on the right of a left-semi join: that is the side Spark can
broadcast when its size allows, and visits are then never shuffled before they
are filtered. Only what is left is reduced to distinct keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlog.functions.text import field, jvm_trim, person_key, split_fields
from visitlog.operators.visits import is_host, is_tour, visitor_key
from visitlog.schema import (
    CONTACT_FIRST,
    CONTACT_HEADER_MARKER,
    CONTACT_LAST,
    CONTACT_MIDDLE,
    CONTACT_MIN_FIELDS,
    FLOTUS,
    POTUS,
    TOUR_KEYWORD,
)

_PIECES = "_pieces"


def _contact_keep() -> Column:
    first = jvm_trim(field(_PIECES, CONTACT_FIRST))
    last = jvm_trim(field(_PIECES, CONTACT_LAST))
    return (
        (F.size(_PIECES) >= CONTACT_MIN_FIELDS)
        & (first != F.lit(CONTACT_HEADER_MARKER))
        & (first != F.lit(""))
        & (last != F.lit(""))
    )


def contact_names(contact_lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``keep`` columns plus ``last``, ``first`` and ``kept`` for every contact line.

    A line is kept when it has at least four fields after dropping trailing
    empty ones, is not a header and has both a first and a last name. Names
    of lines that are not kept are null.
    """
    staged = contact_lines.select(*keep, F.explode(F.array(split_fields(F.lower("line"), ","))).alias(_PIECES))
    kept = _contact_keep()
    return staged.select(
        *keep,
        kept.alias("kept"),
        F.when(kept, jvm_trim(field(_PIECES, CONTACT_LAST))).alias("last"),
        F.when(kept, jvm_trim(field(_PIECES, CONTACT_FIRST))).alias("first"),
    )


def cleanse_contacts(contact_lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``keep`` columns plus ``person`` for each usable contact line; repeats kept."""
    names = contact_names(contact_lines, keep).where("kept")
    return names.select(*keep, person_key("last", "first").alias("person"))


def visitor_keys(visits: DataFrame) -> DataFrame:
    """Distinct visitor keys of the visits."""
    return visits.select(visitor_key().alias("person")).distinct()


def contact_keys(contacts: DataFrame) -> DataFrame:
    """Distinct person keys of cleansed contacts."""
    return contacts.select("person").distinct()


def visits_of_contacts(contacts: DataFrame, visits: DataFrame) -> DataFrame:
    """The visits whose visitor is a contact, with the visitor key as ``person``."""
    return visits.withColumn("person", visitor_key()).join(contact_keys(contacts), "person", "left_semi")


def match_contacts(contacts: DataFrame, visits: DataFrame) -> DataFrame:
    """Distinct keys that are both a contact and a visitor; visitees never count."""
    return visits_of_contacts(contacts, visits).select("person").distinct()


def contacts_never_visited(contacts: DataFrame, visits: DataFrame) -> DataFrame:
    """Distinct contact keys that never occur as a visitor."""
    return contact_keys(contacts).join(match_contacts(contacts, visits), "person", "left_anti")


def xref_counts(contacts: DataFrame, visits: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """One row: contact rows, visit rows and distinct matches.

    Each is counted where it is read; only one row for each task is shuffled.
    """
    matches = match_contacts(contacts, visits) if matches is None else matches
    named = {"contact_count": contacts, "visit_count": visits, "match_count": matches}
    counted = [rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n") for name, rows in named.items()]
    totals = reduce(DataFrame.unionAll, counted)
    return totals.agg(*(F.sum(F.when(F.col("name") == name, F.col("n"))).alias(name) for name in named))


def contact_visit_summary(contacts: DataFrame, visits: DataFrame, keyword: str = TOUR_KEYWORD) -> DataFrame:
    """Visits, tours and host visits of every contact who visited.

    """
    return visits_of_contacts(contacts, visits).groupBy("person").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(is_tour(keyword)).alias("tour_visits"),
        F.count_if(is_host(POTUS)).alias("potus_visits"),
        F.count_if(is_host(FLOTUS)).alias("flotus_visits"),
    )


def contact_initials(contact_lines: DataFrame) -> DataFrame:
    """Per contact ``person`` the distinct ``initials`` of the middle names in the contact lists."""
    staged = contact_lines.select(F.explode(F.array(split_fields(F.lower("line"), ","))).alias(_PIECES)).where(_contact_keep())
    last, first, middle = (jvm_trim(field(_PIECES, i)) for i in (CONTACT_LAST, CONTACT_FIRST, CONTACT_MIDDLE))
    named = staged.select(last.alias("last"), first.alias("first"), F.substring(middle, 1, 1).alias("initial"))
    people = named.groupBy(person_key("last", "first").alias("person"))
    return people.agg(F.collect_set(F.when(F.col("initial") != "", F.col("initial"))).alias("initials"))


def contact_match_confidence(contact_lines: DataFrame, visits: DataFrame) -> DataFrame:
    """For each contact who visited, visits whose middle name agrees, differs or says nothing.

    Visits that differ probably belong to a namesake of the contact.
    """
    initial = F.substring("visitor_middle", 1, 1)
    unknown = (initial == "") | (F.size("initials") == 0)
    agrees = F.array_contains("initials", initial)
    named = visits.select(visitor_key().alias("person"), "visitor_middle").join(contact_initials(contact_lines), "person")
    return named.groupBy("person").agg(
        F.count_if(~unknown & agrees).alias("agree_visits"),
        F.count_if(~unknown & ~agrees).alias("differ_visits"),
        F.count_if(unknown).alias("unknown_visits"),
    )


def contact_list_match_summary(contact_lines: DataFrame, visits: DataFrame) -> DataFrame:
    """Per contact list: usable rows, distinct people and people who visited."""
    names = contact_names(contact_lines, ("list_name",)).select(
        "list_name", F.when(F.col("kept"), person_key("last", "first")).alias("person")
    )
    per_list = names.groupBy("list_name").agg(
        F.count("person").alias("contact_rows"), F.count_distinct("person").alias("distinct_people")
    )
    people = names.where(F.col("person").isNotNull()).distinct()
    matched = (
        people.join(match_contacts(people, visits), "person", "left_semi")
        .groupBy("list_name")
        .agg(F.count(F.lit(1)).alias("matched_people"))
    )
    return per_list.join(matched, "list_name", "left").select(
        "list_name",
        "contact_rows",
        "distinct_people",
        F.coalesce("matched_people", F.lit(0)).cast("long").alias("matched_people"),
    )


def _deletion_variants(name: Column) -> Column:
    """The name itself and every name made by deleting one code point."""
    return F.array_distinct(
        F.transform(
            F.sequence(F.lit(0), F.length(name)),
            lambda i: F.when(i == 0, name).otherwise(
                F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))
            ),
        )
    )


def fuzzy_contact_matches(contact_lines: DataFrame, visits: DataFrame) -> DataFrame:
    """Contact and visitor keys with equal last names and first names one edit apart.

    Two names are one insertion, deletion or substitution apart only if they
    share a single-deletion variant (or one is a variant of the other), so
    pairs are generated by an equi-join on ``(last, variant)`` and then
    verified with the exact edit distance. This never forms all pairs of a
    surname; each name brings ``length + 1`` keys.
    """
    contacts = contact_names(contact_lines, ()).where("kept").select("last", "first").distinct()
    named = visits.select(F.col("visitor_last").alias("last"), F.col("visitor_first").alias("first"))
    visitors = named.join(contacts.select("last").distinct(), "last", "left_semi").groupBy("last", "first").agg(
        F.count(F.lit(1)).alias("visits")
    )
    c = contacts.select(
        "last", F.col("first").alias("c_first"), F.explode(_deletion_variants(F.col("first"))).alias("variant")
    )
    v = visitors.select(
        "last",
        F.col("first").alias("v_first"),
        "visits",
        F.explode(_deletion_variants(F.col("first"))).alias("variant"),
    )
    pairs = c.join(v, ["last", "variant"]).select("last", "c_first", "v_first", "visits").distinct()
    close = pairs.where(F.levenshtein("c_first", "v_first") == 1)
    return close.select(
        person_key("last", "c_first").alias("contact_person"),
        person_key("last", "v_first").alias("visitor_person"),
        "visits",
    )
