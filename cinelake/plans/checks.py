"""Checks around a refresh: source values that the build cannot use, and what landed answers would change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import missing, plain_int
from cinelake.plans.enrichment import normalise_responses
from cinelake.plans.titles import ENRICHED, build_titles, enrichment_by_title
from cinelake.schemas import EXCLUDED_TYPES, TYPE_MAP
from cinelake.sources.tables import Sources

NUMBERS = ["isAdult", "startYear", "endYear", "runtimeMinutes"]


def source_quarantine(src: Sources) -> DataFrame:
    """Every source value that ``build_titles`` would silently drop or blank out, with the reason.

    One row (source, id, ordering, column_name, value, reason) per value: references to unknown titles and people,
    raw types that are neither mapped nor left out on purpose, numbers that are no plain integers, and people without
    a name. ``ordering`` tells a title's credits apart and is null elsewhere.
    """
    titles, people = src.title_basics.select("tconst"), src.name_basics.select("nconst")
    no_order = F.lit(None).cast("int").alias("ordering")

    def rows(source: str, found: DataFrame, key: str, column: str, reason: str) -> DataFrame:
        order = F.col("ordering").cast("int") if source == "title_principals" else no_order
        return found.select(F.lit(source).alias("source"), F.col(key).alias("id"), order.alias("ordering"),
                            F.lit(column).alias("column_name"), F.col(column).alias("value"), F.lit(reason).alias("reason"))

    parts = [
        rows(name, src.table(name).join(titles, "tconst", "left_anti"), "tconst", "tconst", "unknown title")
        for name in ("title_ratings", "title_principals", "enrichment")
    ]
    strangers = src.title_principals.join(people, "nconst", "left_anti")
    parts.append(rows("title_principals", strangers, "tconst", "nconst", "unknown person"))
    nameless = src.name_basics.where(missing("primaryName").isNull())
    parts.append(rows("name_basics", nameless, "nconst", "primaryName", "no name"))
    # All columns of a title are looked at in one scan.
    known = F.coalesce(F.col("titleType").isin([*TYPE_MAP, *EXCLUDED_TYPES]), F.lit(False))
    faults = [F.when(~known, _fault("titleType", "unmapped type"))]
    faults += [F.when(missing(c).isNotNull() & plain_int(c).isNull(), _fault(c, "not a number")) for c in NUMBERS]
    parts.append(src.title_basics.select(
        F.lit("title_basics").alias("source"), F.col("tconst").alias("id"), no_order,
        F.inline(F.array_compact(F.array(*faults)))))
    return reduce(DataFrame.unionByName, parts)


def _fault(column: str, reason: str) -> F.Column:
    return F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value"), F.lit(reason).alias("reason"))


def refresh_changes(src: Sources) -> DataFrame:
    """Titles that the landed answers would change: names of the columns that gain, lose or revise a value.

    A column without a value is null or an empty list; zero is a value. Only titles with an answer are compared, and
    nothing is written, so the list can be read before the new enrichment table is published.
    """
    answers = enrichment_by_title(normalise_responses(src.find_responses, src.detail_responses))
    after = answers.selectExpr("tconst", f"struct({', '.join(f'{value} AS {name}' for name, value in ENRICHED.items())}) AS after")
    pairs = build_titles(src).select("tconst", "PrimaryTitle", "IMDBVotes", *ENRICHED).join(after, "tconst")

    def names(kind: str) -> F.Column:
        found = []
        for name in sorted(ENRICHED):
            empty = "size({0}) = 0" if name == "OriginCountry" else "{0} IS NULL"
            old, new = empty.format(name), empty.format(f"after.{name}")
            test = {"gained": f"{old} AND NOT {new}", "lost": f"{new} AND NOT {old}",
                    "revised": f"NOT {old} AND NOT {new} AND NOT {name} <=> after.{name}"}[kind]
            found.append(F.when(F.expr(test), F.lit(name)))
        return F.array_compact(F.array(*found)).alias(kind)

    changes = pairs.select("tconst", "PrimaryTitle", "IMDBVotes", *[names(kind) for kind in ("gained", "lost", "revised")])
    return changes.where("size(gained) + size(lost) + size(revised) > 0")
