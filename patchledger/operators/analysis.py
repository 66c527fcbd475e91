"""Operators that watch the lab's work over time: edited forms, lost tubes, pass rates, outliers.

They take the frames of the other operators and return small tables for people to read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchledger.operators.registry import global_position
from patchledger.sources.sinks import stored
from patchledger.sources.tables import small

COMPARED_FIELDS = ("cell_id", "status", "tube_id", "roi")


def attempt_changes(attempts: DataFrame, fields: Sequence[str] = COMPARED_FIELDS) -> DataFrame:
    """What each edited copy of a form changed against the copy before it, one row per field.

    Forms of one slice and day are copies of each other, in order of file time, then path. Attempts
    are compared by number as text; one that a copy lacks counts as all null there.
    """
    slice_day = ["slice_name", "experiment_date"]
    one = F.when(F.col("attempt").isNotNull(), F.struct("attempt", *fields))
    forms = (attempts.repartition(*slice_day).groupBy(*slice_day, "form_path", "modified_at")
             .agg(F.map_from_entries(F.transform(F.collect_list(one), lambda a: F.struct(
                 a["attempt"], a))).alias("new")))
    order = Window.partitionBy(*slice_day).orderBy("modified_at", "form_path")
    pairs = forms.withColumns({"previous_path": F.lag("form_path").over(order),
                               "old": F.lag("new").over(order)}).where("previous_path is not null")
    numbers = F.array_union(F.map_keys("new"), F.map_keys("old"))
    each = pairs.withColumn("attempt", F.explode(numbers)).withColumns({
        c: F.try_element_at(c, F.col("attempt")) for c in ("new", "old")})
    values = F.explode(F.array(*[F.struct(
        F.lit(f).alias("field"), F.col(f"old.{f}").alias("old_value"),
        F.col(f"new.{f}").alias("new_value")) for f in fields])).alias("v")
    return each.select("form_path", "attempt", *slice_day, "previous_path", "modified_at", values).where(
        ~F.col("v.old_value").eqNullSafe(F.col("v.new_value"))).select(
        "form_path", "attempt", "v.field", *slice_day, "previous_path", "modified_at", "v.old_value",
        "v.new_value")


def _passed(outcome: Column) -> Column:
    return F.coalesce(F.lower(outcome) == "pass", F.lit(False))


def tube_stages(specimens: DataFrame, results: DataFrame, qc_flags: DataFrame,
                sequencing: DataFrame) -> DataFrame:
    """How far each registered tube came: tube_id, recorded, qc_passed, sequenced and amplified.

    A tube that several registry cells name has reached a stage if any of them has.
    """
    passed = qc_flags.where(F.col("qc_status") == "Passed").select(
        F.col("directory").alias("storage_directory"), F.lit(True).alias("qc_passed"))
    recorded = (results.select(F.col("id").alias("ephys_roi_result_id"), "storage_directory",
                               F.lit(True).alias("recorded"))
                .join(passed, "storage_directory", "left"))
    amplified = (sequencing.groupBy(F.col("cell_name").alias("name"))
                 .agg(F.max(_passed(F.col("rna_amplification_pass_fail"))).alias("amplified"))
                 .withColumn("sequenced", F.lit(True)))
    stages = ("recorded", "qc_passed", "sequenced", "amplified")
    return (specimens.where(F.col("patched_cell_container").isNotNull())
            .join(recorded, "ephys_roi_result_id", "left").join(amplified, "name", "left")
            .groupBy(F.col("patched_cell_container").alias("tube_id"))
            .agg(*[F.max(F.coalesce(s, F.lit(False))).alias(s) for s in stages]))


def tube_funnel(tubes: DataFrame, stages: DataFrame) -> DataFrame:
    """How many distinct tubes of each cohort and month reached each stage.

    ``tubes`` has cohort, experiment_date and tube_id of successful attempts, repeated ones too.
    """
    month = F.trunc("experiment_date", "month").alias("month")
    known = (tubes.where(F.col("cohort").isNotNull()).select("cohort", month, "tube_id").distinct()
             .join(stages.withColumn("registered", F.lit(True)), "tube_id", "left"))
    return known.groupBy("cohort", "month").agg(
        F.count("*").alias("n_tubes"), *[F.count_if(F.coalesce(s, F.lit(False))).alias(f"n_{s}") for s in
                                         ("registered", "recorded", "qc_passed", "sequenced", "amplified")])


def stimulus_pass_rates(sweeps: DataFrame, stimuli: DataFrame, specimens: DataFrame,
                        results: DataFrame) -> DataFrame:
    """Each stimulus's monthly share of passed sweeps, and its change since the last month of use.

    Sweeps are counted per cell and stimulus before anything is joined. Those without a recording
    date are counted under a null month, which takes no part in changes.
    """
    state = F.col("workflow_state")
    counts = sweeps.groupBy("specimen_id", "ephys_stimulus_id").agg(
        F.count("*").alias("n_sweeps"),
        F.count_if(state.isin("auto_passed", "manual_passed")).alias("n_passed"),
        F.count_if(state.isin("auto_failed", "manual_failed")).alias("n_failed"))
    months = specimens.select(F.col("id").alias("specimen_id"), "ephys_roi_result_id").join(
        results.select(F.col("id").alias("ephys_roi_result_id"),
                       F.trunc("recording_date", "month").alias("month")), "ephys_roi_result_id", "left")
    names = stimuli.select(F.col("id").alias("ephys_stimulus_id"), "description")
    totals = (counts.join(small(names), "ephys_stimulus_id").join(months, "specimen_id")
              .groupBy("month", "description")
              .agg(*[F.sum(c).alias(c) for c in ("n_sweeps", "n_passed", "n_failed")])
              .withColumn("pass_rate", F.try_divide("n_passed", F.col("n_passed") + F.col("n_failed"))))
    before = Window.partitionBy("description", F.col("month").isNull()).orderBy("month")
    return totals.withColumn("change", F.when(
        F.col("month").isNotNull(), F.col("pass_rate") - F.lag("pass_rate").over(before)))


def cell_species(specimens: DataFrame, donors: DataFrame, organisms: DataFrame) -> DataFrame:
    """The species of each specimen's donor: specimen_id and species."""
    donor = donors.select(F.col("id").alias("donor_id"), "organism_id").join(
        small(organisms.select(F.col("id").alias("organism_id"), F.col("name").alias("species"))),
        "organism_id")
    return specimens.select(F.col("id").alias("specimen_id"), "donor_id").join(donor, "donor_id").select(
        "specimen_id", "species")


def feature_outliers(features: DataFrame, species: DataFrame, k: float = 3) -> DataFrame:
    """Values more than ``k`` interquartile ranges outside the quartiles of their species.

    All columns of type double are checked; null, NaN and infinite values are left out. Cells
    without a species form a group. Quartiles are exact: all values are sorted across the cluster,
    and the few at the wanted places looked up, so no species has to fit into one task.
    """
    names = [name for name, kind in features.dtypes if kind == "double"]
    value = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("value"))
                                for n in names])).alias("v")
    values = (features.join(species, "specimen_id", "left").select("specimen_id", "species", value)
              .select("specimen_id", "species", "v.*").where(F.abs("value") < float("inf")))
    group = ["species", "feature"]
    placed = global_position(values.orderBy(*group, "value"))
    groups = placed.groupBy(*group).agg(F.min("position").alias("first"), F.count("*").alias("n"))
    quarters = groups.select(*group, "first", F.explode(F.array(
        *[F.struct(F.lit(q).alias("quarter"), ((F.col("n") - 1) * q / 4).alias("place"))
          for q in (1, 3)])).alias("q")).select(*group, "first", "q.*")
    ends = quarters.select(*group, "quarter", F.explode(F.array(*[F.struct(
        (F.col("first") + f("place")).alias("position"),
        F.greatest(1 - F.abs(F.col("place") - f("place")), F.lit(0)).alias("weight"))
        for f in (F.floor, lambda p: F.floor(p) + 1)])).alias("e")).select(*group, "quarter", "e.*")
    found = ends.where("weight > 0").join(placed.select("position", "value"), "position").groupBy(*group).agg(
        *[F.sum(F.when(F.col("quarter") == q, F.col("weight") * F.col("value"))).alias(f"q{q}")
          for q in (1, 3)])
    spread = F.lit(float(k)) * (F.col("q3") - F.col("q1"))
    limits = found.select(F.col("species").alias("_species"), F.col("feature").alias("_feature"),
                          (F.col("q1") - spread).alias("low"), (F.col("q3") + spread).alias("high"))
    same = F.col("species").eqNullSafe(F.col("_species")) & (F.col("feature") == F.col("_feature"))
    return (placed.join(small(stored(limits, "feature_limits")), same)
            .where((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")))
            .select("specimen_id", "feature", "species", "value", "low", "high"))


def solution_batches(uses: DataFrame, cells: DataFrame, sequencing: DataFrame) -> DataFrame:
    """Each solution batch's share of failed amplifications, beside other batches of the same days.

    ``uses`` has tube_id, day, solution and batch_date; ``cells`` tube_id and cell_name. A tube
    passed if any of its results did, else failed if any did; others don't count. The other batches
    are those of the solution that tubes of the same days used, without tubes that used this one too.
    """
    outcome = F.lower("rna_amplification_pass_fail")
    results = (cells.join(sequencing, "cell_name").where(outcome.isin("pass", "fail"))
               .groupBy("tube_id").agg(F.min((outcome == "fail").cast("int")).alias("failed")))
    batch = ["solution", "batch_date"]
    used = uses.where("batch_date is not null").join(results, "tube_id").select(
        "tube_id", "day", *batch, "failed").distinct()
    own = used.select("tube_id", *batch, "failed").distinct().groupBy(*batch).agg(
        F.count("*").alias("n_tubes"), F.sum("failed").alias("n_failed"))
    days = used.select(*batch, "day").distinct()
    near = used.select("solution", "day", "tube_id", "failed", F.col("batch_date").alias("other"))
    others = (days.join(near, ["solution", "day"]).where("other != batch_date")
              .select(*batch, "tube_id", "failed").distinct()
              .join(used.select(*batch, "tube_id"), [*batch, "tube_id"], "left_anti")
              .groupBy(*batch).agg(F.count("*").alias("n_others"), F.avg("failed").alias("other_fail_rate")))
    return own.join(others, batch, "left").select(
        *batch, "n_tubes", "n_failed", (F.col("n_failed") / F.col("n_tubes")).alias("fail_rate"),
        F.coalesce("n_others", F.lit(0)).alias("n_others"), "other_fail_rate")


def qc_conflicts(cells: DataFrame, sweeps: DataFrame, features: DataFrame, qc_flags: DataFrame,
                 feature_states: DataFrame, sweep_tags: DataFrame) -> DataFrame:
    """Where result files and the registry contradict each other, one row per contradiction.

    ``cells`` has cell_id, directory and workflow_state of each cell's recording. Manual states are
    later decisions and conflict with nothing; neither do files that are missing or unreadable.
    """
    null_long, null_int = F.lit(None).cast("bigint"), F.lit(None).cast("int")

    def rows(df: DataFrame, check: str, file_value, registry_value) -> DataFrame:
        return df.select("cell_id", F.lit(check).alias("check"), null_long.alias("sweep_id"),
                         null_int.alias("sweep_number"), F.col(file_value).alias("file_value"),
                         registry_value.alias("registry_value"))

    state = F.col("workflow_state")
    recording = cells.join(qc_flags, "directory").where(
        ((F.col("qc_status") == "Failed") & (state == "auto_passed"))
        | ((F.col("qc_status") == "Passed") & (state == "auto_failed")))
    there = features.select(F.col("specimen_id").alias("cell_id"), F.lit("present").alias("there"))
    found = F.coalesce("there", F.lit("absent"))
    extraction = cells.join(feature_states, "directory").join(there, "cell_id", "left").where(
        ((F.col("cell_fx") == "Failed") & (found == "present"))
        | ((F.col("cell_fx") == "Passed") & (found == "absent")))
    lists = [c for c, kind in sweep_tags.dtypes if kind == "array<int>"]
    tagged = cells.join(sweep_tags, "directory").select("cell_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("file_value"), F.array_distinct(c).alias("numbers")) for c in lists]))
        .alias("t")).select("cell_id", "t.file_value", F.explode("t.numbers").alias("sweep_number"))
    # Sweeps are by far the largest table, so only their keys are moved, and the ids of those that passed.
    own = sweeps.select(F.col("specimen_id").alias("own_cell"), F.col("sweep_number").alias("own_number"),
                        F.when(state == "auto_passed", F.col("id")).alias("sweep_id"))
    same_sweep = (F.col("cell_id") == F.col("own_cell")) & (F.col("sweep_number") == F.col("own_number"))
    marked = (tagged.where("sweep_number is not null").join(own, same_sweep, "left")
              .where("own_cell is null or sweep_id is not null")
              .withColumn("registry_value", F.when(F.col("sweep_id").isNotNull(), F.lit("auto_passed"))))
    check = F.when(F.col("sweep_id").isNull(), "missing_sweep").otherwise("sweep")
    return (rows(recording, "recording", "qc_status", state)
            .union(rows(extraction, "features", "cell_fx", found))
            .union(marked.select("cell_id", check, "sweep_id", "sweep_number", "file_value", "registry_value")))


def _shortened(text: Column, most: int) -> Column:
    """A text and all that is left of it after deleting up to ``most`` characters."""
    found = F.array(text)
    for _ in range(most):
        less = F.transform(found, lambda t: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
            lambda i: F.concat(F.substring(t, 1, i - 1), F.substring(t, i + 1, F.length(t)))))
        found = F.array_distinct(F.concat(found, F.flatten(less)))
    return found


def suggest_matches(tubes: DataFrame, specimens: DataFrame, max_distance: int = 2) -> DataFrame:
    """For tubes that the registry lacks, the unclaimed registry cells they were probably meant to be.

    ``tubes`` has form_path, attempt, cell_id and tube_id of successful attempts. A cell is proposed
    if its tube is at most ``max_distance`` edits away or its name is the attempt's cell id. Texts so
    close have a shortened form in common, so they meet in a join on those and not each with each.
    Each text is shortened once, however many attempts or cells have it.
    """
    cells = specimens.where(F.col("patched_cell_container").isNotNull()).select(
        F.col("id").alias("registry_id"), F.col("name").alias("registry_cell"),
        F.col("patched_cell_container").alias("registry_tube"))
    attempts = stored(tubes.select("form_path", "attempt", F.col("cell_id").alias("form_cell"),
                                   F.col("tube_id").alias("form_tube")), "patch_tubes")
    same_tube = F.col("form_tube") == F.col("registry_tube")
    lacking = stored(attempts.join(cells, same_tube, "left_anti"), "tubes_without_cell")
    unclaimed = stored(cells.join(attempts, same_tube, "left_anti"), "unclaimed_cells")

    def shortened(df: DataFrame, tube: str) -> DataFrame:
        return df.select(tube).distinct().withColumn("short", F.explode(_shortened(F.col(tube), max_distance)))

    # Shortened forms are some hundred times the texts, which the optimizer's estimate leaves out; the
    # hint keeps them from being broadcast.
    alike = (shortened(lacking, "form_tube").join(shortened(unclaimed, "registry_tube").hint("merge"), "short")
             .where(F.levenshtein("form_tube", "registry_tube") <= max_distance)
             .select("form_tube", "registry_tube").distinct())
    near = lacking.join(alike, "form_tube").join(unclaimed, "registry_tube")
    named = lacking.join(unclaimed, F.col("form_cell") == F.col("registry_cell"))
    pairs = near.unionByName(named).distinct().withColumns({
        "tube_distance": F.levenshtein("form_tube", "registry_tube"),
        "name_distance": F.levenshtein("form_cell", "registry_cell")})
    order = Window.partitionBy("form_path", "attempt").orderBy(
        F.col("name_distance").asc_nulls_last(), "tube_distance", "registry_id")
    return pairs.select("form_path", "attempt", "registry_id", "form_cell", "form_tube", "registry_cell",
                        "registry_tube", "tube_distance", "name_distance",
                        F.row_number().over(order).alias("position"))
