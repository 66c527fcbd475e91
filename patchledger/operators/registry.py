"""Operators over the relational sample registry.

The registry is one table per entity (specimens, donors, organisms, projects,
structures). Specimens refer to themselves: a cell's parent is its slice.
Fixed-size dimensions are broadcast behind a size check; specimens and donors
grow with the lab and are joined by shuffle, re-planned at run time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchledger import rules
from patchledger.functions.values import (
    exact_recode, in_ranges, starts_with_any, tube_date, tube_number, tube_operator_code,
    tube_prefix, tube_team_number,
)
from patchledger.sources.sinks import materialize
from patchledger.sources.tables import small


def _cell_joins(specimens: DataFrame, donors: DataFrame, organisms: DataFrame,
                projects: DataFrame, structures: DataFrame) -> DataFrame:
    """Cells with their slice and donor (inner) and species, project, structure (left)."""
    cells = specimens.where(F.col("parent_id").isNotNull()).select(
        F.col("id").alias("cell_id"), F.col("name").alias("cell_name"),
        F.col("patched_cell_container").alias("tube_id"), "cell_depth", "parent_id", "donor_id",
        "project_id", "structure_id", "cell_reporter",
        F.col("workflow_state").alias("specimen_workflow_state"), "ephys_roi_result_id")
    slices = specimens.select(F.col("id").alias("parent_id"),
                              F.col("name").alias("slice_name"), "histology_well_name")
    donor = donors.select(F.col("id").alias("donor_id"), F.col("name").alias("donor_name"),
                          "external_donor_name", F.col("full_genotype").alias("genotype"),
                          "organism_id")
    org = organisms.select(F.col("id").alias("organism_id"), F.col("name").alias("species"))
    proj = projects.select(F.col("id").alias("project_id"), F.col("code").alias("project_code"))
    struct = structures.select(F.col("id").alias("structure_id"),
                               F.col("acronym").alias("structure"))
    return (cells.join(slices, "parent_id", "inner")
            .join(donor, "donor_id", "inner")
            .join(small(org), "organism_id", "left")
            .join(small(proj), "project_id", "left")
            .join(small(struct), "structure_id", "left"))


REGISTRY_COLUMNS = ("cell_name", "tube_id", "cell_depth", "histology_well_name",
                    "external_donor_name", "genotype", "donor_name", "species", "project_code",
                    "structure", "cell_reporter")


def registry_cells(specimens, donors, organisms, projects, structures) -> DataFrame:
    """Distinct flattened registry cells whose tube date text lies in 171001-301231."""
    joined = _cell_joins(specimens, donors, organisms, projects, structures)
    date_text = F.substring("tube_id", 6, 6)
    return (joined.where(F.col("tube_id").isNotNull()
                         & date_text.between("171001", "301231"))
            .select(*REGISTRY_COLUMNS).distinct())


def parse_tube_ids(specimens: DataFrame) -> DataFrame:
    """Operator code, prefix, date and number of each registry tube id."""
    t = F.col("patched_cell_container")
    return specimens.where(t.isNotNull()).select(
        "id", t.alias("tube_id"), tube_operator_code(t).alias("operator_code"),
        tube_prefix(t).alias("prefix"), tube_date(t).alias("tube_date"),
        tube_number(t).alias("tube_number"))


def normalize_registry(cells: DataFrame, species_map: dict[str, str] | None = None
                       ) -> DataFrame:
    """Report species names, empty genotype text and the specimen id reports show."""
    species_map = rules.REGISTRY_SPECIES if species_map is None else species_map
    out = (cells.withColumn("species", exact_recode(F.col("species"), species_map))
           .withColumn("genotype", F.coalesce(F.col("genotype"), F.lit(""))))
    return out.withColumn("specimen_id", F.when(F.col("species") == "Mouse",
                                                F.col("external_donor_name"))
                          .otherwise(F.col("donor_name")))


def select_cohort(registry: DataFrame, days: Iterable[dt.date] | DataFrame | None = None,
                  collab_prefixes: Iterable[str] = rules.COLLAB_PREFIXES,
                  hct_ranges=rules.HCT_RANGES) -> DataFrame:
    """Registry cells of the report days, split into ivscc and hct by tube number."""
    t = F.col("tube_id")
    out = (registry.where(~F.coalesce(starts_with_any(t, collab_prefixes), F.lit(False)))
           .withColumn("report_date", tube_date(t))
           .where(F.col("report_date").isNotNull()))
    out = restrict_days(out, "report_date", days)
    n = tube_team_number(t)
    return out.withColumn("cohort", F.when(in_ranges(n, hct_ranges), F.lit("hct"))
                          .otherwise(F.lit("ivscc")))


def restrict_days(df: DataFrame, col: str, days) -> DataFrame:
    """Keep rows whose ``col`` is one of ``days`` (a list of dates or a one-column frame)."""
    if days is None:
        return df
    if isinstance(days, DataFrame):
        wanted = days.select(F.col(days.columns[0]).cast("date").alias(col)).distinct()
        return df.join(small(wanted), col, "left_semi")
    return df.where(F.col(col).isin(*[F.lit(d) for d in days]))


def cohort_registry(specimens, donors, organisms, projects, structures,
                    prefixes: Iterable[str] = ("PDS4", "PGS4"), ranges=None,
                    since: dt.date = dt.date(2017, 10, 1),
                    columns: Iterable[str] = ("cell_name", "tube_id", "tube_date", "prefix",
                                              "tube_number", "species", "donor_name",
                                              "project_code")) -> DataFrame:
    """Registry cells of one cohort since a date, by tube prefix and number ranges.

    Duplicates are kept: one row per cell.
    """
    joined = _cell_joins(specimens, donors, organisms, projects, structures)
    t = F.col("tube_id")
    out = (joined.where(t.isNotNull())
           .withColumn("tube_date", tube_date(t))
           .withColumn("prefix", tube_prefix(t))
           .withColumn("tube_number", tube_number(t))
           .where(F.col("prefix").isin(*list(prefixes)) & (F.col("tube_date") >= F.lit(since))))
    if ranges:
        out = out.where(in_ranges(F.col("tube_number"), ranges))
    return out.select(*columns)


def distinct_cells(specimens: DataFrame) -> DataFrame:
    """Cell names held by two or more cells, with their cell and distinct tube counts."""
    cells = specimens.where(F.col("parent_id").isNotNull())
    return (cells.groupBy(F.col("name").alias("cell_name"))
            .agg(F.count(F.lit(1)).alias("n_cells"),
                 F.countDistinct("patched_cell_container").alias("n_tubes"))
            .where(F.col("n_cells") >= 2))


def order_report(tubes: DataFrame) -> DataFrame:
    """Position of each tube in report order: newest date, prefix, number, tube, id.

    A global order is a range-partitioned sort, not a single-task window: the
    sort keys are sampled into ranges, and the position is the rank within a
    range plus the sizes of the ranges before it.
    """
    ordered = tubes.select("id", "tube_id", "tube_date", "prefix", "tube_number").orderBy(
        F.col("tube_date").desc_nulls_last(), F.col("prefix").asc_nulls_first(),
        F.col("tube_number").asc_nulls_last(), F.col("tube_id").asc_nulls_first(),
        F.col("id").asc())
    return global_position(ordered).select("id", "tube_id", "position")


def global_position(ordered: DataFrame, out_col: str = "position") -> DataFrame:
    """1-based position of every row of an already sorted frame, without one-task windows.

    Rows get their index inside their partition; per-partition counts (one
    small row per partition) give each partition's starting offset. The sorted rows
    are stored first, since a second sort could split them into other ranges.
    """
    with_part = materialize(ordered.withColumn("_part", F.spark_partition_id())
                            .withColumn("_mono", F.monotonically_increasing_id()))
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1))).fillna(0, ["_offset"])
    inner = Window.partitionBy("_part").orderBy("_mono")
    return (with_part.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(out_col, (F.col("_offset") + F.row_number().over(inner)).cast("long"))
            .drop("_part", "_mono", "_offset"))


def read_operator_lookup(operators: DataFrame) -> DataFrame:
    """Per login: its sorted distinct names and codes, and whether either is ambiguous."""
    return (operators.groupBy("login")
            .agg(F.array_sort(F.collect_set("name")).alias("names"),
                 F.array_sort(F.collect_set("p_user")).alias("p_users"))
            .withColumn("ambiguous", (F.size("names") > 1) | (F.size("p_users") > 1)))


# DuckDB SQL stating the same result over the tables registered under their names;
# the tests compare the operator with it.

DISTINCT_CELLS_SQL = """
SELECT name AS cell_name, count(*) AS n_cells,
       count(DISTINCT patched_cell_container) AS n_tubes
FROM specimens WHERE parent_id IS NOT NULL
GROUP BY name HAVING count(*) >= 2
"""

OPERATOR_LOOKUP_SQL = """
SELECT login, list_sort(list(DISTINCT name)) AS names,
       list_sort(list(DISTINCT p_user)) AS p_users,
       count(DISTINCT name) > 1 OR count(DISTINCT p_user) > 1 AS ambiguous
FROM rig_operators GROUP BY login
"""
