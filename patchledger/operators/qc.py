"""Recording quality-control operators: result files, sweeps, sequencing and export text.

Result ("sidecar") files are read in one scan and told apart by file name; the
latest state of each core stimulus is one grouped aggregation over all sweeps,
pre-aggregated per specimen before any join, instead of one lookup per cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchledger import rules
from patchledger.sources.tables import small

KIND_PATTERN = "(" + "|".join(rules.SIDECAR_KINDS) + r")_V3_QUEUE_([0-9]+)_output\.json$"


def scan_sidecars(files: DataFrame) -> DataFrame:
    """Result files of recording directories with their kind, queue id and directory id."""
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    folder = F.regexp_extract("path", r"([^/]*)/[^/]*$", 1)
    dir_digits = F.regexp_extract(folder, r"_([^_]*)$", 1)
    out = (files.where(name.rlike(KIND_PATTERN))
           .select("path",
                   F.regexp_extract("path", r"^(.*/)", 1).alias("directory"),
                   F.regexp_extract(name, KIND_PATTERN, 1).alias("kind"),
                   F.regexp_extract(name, KIND_PATTERN, 2).try_cast("long").alias("queue_id"),
                   F.when(dir_digits.rlike(r"^[0-9]+$"), dir_digits.try_cast("long"))
                   .alias("dir_id"),
                   "content"))
    return out.withColumn("matches", F.coalesce(F.col("queue_id") == F.col("dir_id"),
                                                F.lit(False))) \
        .select("path", "directory", "kind", "queue_id", "dir_id", "matches", "content")


QC_SCHEMA = T.StructType([T.StructField("cell_state", T.StructType([
    T.StructField("failed_qc", T.BooleanType()),
    T.StructField("fail_tags", T.ArrayType(T.StringType())),
]))])

STIMULUS_SCHEMA = T.StructType([
    T.StructField("cell_tags", T.ArrayType(T.StringType())),
    T.StructField("sweep_features", T.ArrayType(T.StructType([
        T.StructField("sweep_number", T.IntegerType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]))),
])

_FX = T.StructType([T.StructField("failed_fx", T.BooleanType()),
                    T.StructField("fail_fx_message", T.StringType())])
FEATURE_SCHEMA = T.StructType([
    T.StructField("cell_state", _FX),
    T.StructField("feature_states", T.StructType([
        T.StructField("long_squares_state", _FX),
        T.StructField("short_squares_state", _FX),
        T.StructField("ramps_state", _FX),
    ])),
    T.StructField("cell_features", T.StructType([
        T.StructField("long_squares", T.StringType()),
        T.StructField("short_squares", T.StringType()),
        T.StructField("ramps", T.StringType()),
    ])),
])


def _state(failed: Column) -> Column:
    return F.when(failed == F.lit(True), F.lit("Failed")).when(failed == F.lit(False),
                                                                F.lit("Passed"))


def _holds(tags: Column, tag: str) -> Column:
    return F.when(tags.isNotNull(), F.coalesce(F.array_contains(tags, tag), F.lit(False)))


def _qc_columns(doc: Column) -> list[Column]:
    tags = doc["cell_state"]["fail_tags"]
    return [_state(doc["cell_state"]["failed_qc"]).alias("qc_status"), tags.alias("fail_tags"),
            *[_holds(tags, tag).alias(name) for name, tag in rules.QC_TAG_FLAGS]]


def _tag_columns(doc: Column) -> list[Column]:
    cell_tags = doc["cell_tags"]
    features = F.coalesce(doc["sweep_features"],
                          F.array().cast(STIMULUS_SCHEMA["sweep_features"].dataType))

    def sweeps_with(tag: str) -> Column:
        hits = F.filter(features, lambda s: F.coalesce(F.array_contains(s["tags"], tag),
                                                       F.lit(False)))
        return F.when(doc.isNotNull(), F.transform(hits, lambda s: s["sweep_number"]))

    return [F.when(F.size(cell_tags) > 0, F.array_remove(cell_tags, rules.IGNORED_CELL_TAG))
            .alias("cell_tags"), *[sweeps_with(tag).alias(name) for name, tag in rules.SWEEP_TAGS]]


def _feature_state_columns(doc: Column) -> list[Column]:
    states, features = doc["feature_states"], doc["cell_features"]
    out = [_state(doc["cell_state"]["failed_fx"]).alias("cell_fx"),
           doc["cell_state"]["fail_fx_message"].alias("cell_fx_message")]
    for name, state in (("ls", "long_squares_state"), ("ss", "short_squares_state"),
                        ("ramp", "ramps_state")):
        out += [_state(states[state]["failed_fx"]).alias(f"{name}_fx"),
                states[state]["fail_fx_message"].alias(f"{name}_fx_message")]
    for name, member in (("ls", "long_squares"), ("ss", "short_squares"), ("ramp", "ramps")):
        present = F.when(features[member].isNull(), F.lit("Failed")).otherwise(F.lit("Passed"))
        out.append(F.when(states.isNotNull() & features.isNotNull(), present).alias(f"{name}_features"))
    return out


# Each kind of result file: its schema and what is read from it.
RESULT_FILES = {"EPHYS_QC": (QC_SCHEMA, _qc_columns),
                "EPHYS_NWB_STIMULUS_SUMMARY": (STIMULUS_SCHEMA, _tag_columns),
                "EPHYS_FEATURE_EXTRACTION": (FEATURE_SCHEMA, _feature_state_columns)}


def extract_results(sidecars: DataFrame, *kinds: str) -> DataFrame:
    """What the result files of some kinds (default all) say, one row per recording directory.

    Of each kind the file with the greatest path counts, among those whose queue id is the
    directory's. One grouping serves all kinds; a missing or unreadable file gives nulls.
    """
    kinds = kinds or tuple(RESULT_FILES)
    files = sidecars.where(F.col("kind").isin(*kinds) & F.col("matches")).groupBy("directory").agg(
        *[F.max_by("content", F.when(F.col("kind") == k, F.col("path"))).alias(k) for k in kinds])
    docs = files.select("directory", *[
        F.when(F.json_object_keys(k).isNotNull(),
               F.from_json(k, RESULT_FILES[k][0], {"mode": "PERMISSIVE"})).alias(k) for k in kinds])
    return docs.select("directory", *[c for k in kinds for c in RESULT_FILES[k][1](F.col(k))])


def extract_qc_flags(sidecars: DataFrame) -> DataFrame:
    """QC pass/fail state, its fail tags and one flag per known tag."""
    return extract_results(sidecars, "EPHYS_QC")


def extract_sweep_tags(sidecars: DataFrame) -> DataFrame:
    """Cell tags without the ignorable one, and the sweeps carrying each known sweep tag."""
    return extract_results(sidecars, "EPHYS_NWB_STIMULUS_SUMMARY")


def extract_feature_states(sidecars: DataFrame) -> DataFrame:
    """Feature-extraction pass/fail states and messages per stimulus family."""
    return extract_results(sidecars, "EPHYS_FEATURE_EXTRACTION")


def recording_features(specimens: DataFrame, roi_results: DataFrame, projects: DataFrame,
                       project_codes: Iterable[str] | None = None,
                       operators: Iterable[str] | None = None) -> DataFrame:
    """Registry cells with a tube and a project, their recording result and slice."""
    cells = specimens.where(F.col("patched_cell_container").isNotNull()).select(
        F.col("id").alias("cell_id"), F.col("name").alias("cell_name"),
        F.col("patched_cell_container").alias("tube_id"),
        F.substring("patched_cell_container", 1, 2).alias("rig_operator"),
        F.col("workflow_state").alias("specimen_workflow_state"), "project_id", "parent_id",
        F.col("ephys_roi_result_id").alias("roi_result_id"))
    results = roi_results.select(
        F.col("id").alias("roi_result_id"), F.col("storage_directory").alias("storage_dir"),
        "created_at", "recording_date", F.col("workflow_state").alias("roi_workflow_state"),
        "electrode_0_pa", "failed_electrode_0", "seal_gohm", "failed_no_seal",
        "input_resistance_mohm", "initial_access_resistance_mohm",
        "input_access_resistance_ratio", "failed_bad_rs", "failed_other")
    proj = projects.select(F.col("id").alias("project_id"), F.col("code").alias("project_code"))
    slices = specimens.select(F.col("id").alias("parent_id"), F.col("name").alias("slice_name"))
    out = (cells.join(results, "roi_result_id", "left")
           .join(small(proj), "project_id")
           .join(slices, "parent_id", "left"))
    if project_codes is not None:
        out = out.where(F.col("project_code").isin(*list(project_codes)))
    if operators is not None:
        out = out.where(F.col("rig_operator").isin(*list(operators)))
    return out.drop("project_id", "parent_id")


FEATURE_COLUMNS = (
    "vrest", "ri", "tau", "sag", "vm_for_sag", "latency", "avg_isi", "adaptation", "f_i_curve_slope",
    *(f"{value}_{family}" for family in ("long_square", "short_square", "ramp")
      for value in ("threshold_v", "threshold_i", "threshold_t", "peak_v", "peak_t", "trough_v",
                    "trough_t", "fast_trough_v", "fast_trough_t", "slow_trough_v", "slow_trough_t",
                    "upstroke_downstroke_ratio")),
    "has_delay", "has_pause", "has_burst")


def attach_features(recordings: DataFrame, features: DataFrame) -> DataFrame:
    """Left-join each cell's electrophysiology features, of which it has one row at most."""
    own = features.select(F.col("specimen_id").alias("cell_id"), *FEATURE_COLUMNS)
    return recordings.join(own, "cell_id", "left")


RECORDING_COLUMNS = ("cell_id", "cell_name", "tube_id", "rig_operator", "specimen_workflow_state",
                     "project_code", "roi_result_id", "storage_dir", "created_at",
                     "recording_date", "roi_workflow_state", "seal_gohm")


def attach_sidecars(recordings: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join what result files say on the recording's storage directory.

    Recordings without a directory get keys of their own, so that they don't meet in one task."""
    key = F.coalesce("storage_dir", F.concat(F.lit("\u0000"), F.col("cell_id").cast("string")))
    return (recordings.withColumn("directory", key).join(results, "directory", "left")
            .drop("directory"))


def union_sequencing(results: DataFrame, mappings: Sequence[str] = ("mouse", "human")
                     ) -> DataFrame:
    """Mouse and human sequencing rows stacked on their four shared columns."""
    cols = ("cell_name", "batch_vendor_name", "patchseq_roi", "rna_amplification_pass_fail")
    parts = [results.where(F.col("mapping") == m).select(*cols) for m in mappings]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def one_result_per_cell(sequencing: DataFrame) -> DataFrame:
    """Of each cell's sequencing results the last by batch name, then by region and outcome."""
    rest = [c for c in sequencing.columns if c != "cell_name"]
    return (sequencing.groupBy("cell_name").agg(F.max(F.struct(*rest)).alias("last"))
            .select("cell_name", "last.*"))


def attach_sequencing(recordings: DataFrame, sequencing: DataFrame) -> DataFrame:
    """Left match on exactly equal cell name; k matches give k rows."""
    return recordings.join(sequencing, "cell_name", "left")


def sweep_catalog(sweeps: DataFrame, stimuli: DataFrame, specimens: DataFrame,
                  cells: DataFrame | None = None) -> DataFrame:
    """Every sweep of the wanted cells with its stimulus description, type and state."""
    stim = stimuli.select(F.col("id").alias("ephys_stimulus_id"), "description", "stimulus_type")
    spec = specimens.select(F.col("id").alias("specimen_id"), F.col("name").alias("cell_name"))
    if cells is not None:
        spec = spec.join(cells.select(F.col(cells.columns[0]).alias("cell_name")).distinct(),
                         "cell_name", "left_semi")
    return (sweeps.join(small(stim), "ephys_stimulus_id", "inner")
            .join(spec, "specimen_id", "inner")
            .select(F.col("id").alias("sweep_id"), "specimen_id", "cell_name", "description",
                    "stimulus_type", "sweep_number", "workflow_state"))


def state_column(prefix: str) -> str:
    return prefix.lower()


def latest_sweep_states(sweeps: DataFrame, stimuli: DataFrame, specimens: DataFrame,
                        prefixes: Sequence[str] = rules.CORE_STIMULI,
                        cells: DataFrame | None = None) -> DataFrame:
    """The state of each cell name's last sweep of each prefix: cell_name, prefix, state.

    Every cell with a sweep also has a row with a null prefix. Last is the highest sweep number,
    then the highest id. Both are packed into one number together with a code of the state, so the
    largest table is reduced by partial maxima of fixed width; codes are looked up at the end.
    Two cells sharing a name share their states.
    """
    groups = F.array(F.lit(None).cast("string"), *[
        F.when(F.col("description").startswith(p), F.lit(p)).otherwise("") for p in prefixes])
    stim = stimuli.select(F.col("id").alias("ephys_stimulus_id"), F.explode(groups).alias("prefix")) \
        .where("prefix is null or prefix != ''")
    spec = specimens.select(F.col("id").alias("specimen_id"), F.col("name").alias("cell_name"))
    if cells is not None:
        spec = spec.join(cells.select(F.col(cells.columns[0]).alias("cell_name")).distinct(),
                         "cell_name", "left_semi")
    state_code = F.when(F.col("workflow_state").isNotNull(),
                        F.pmod(F.xxhash64("workflow_state"), F.lit((1 << 32) - 1)) + 1).otherwise(0)

    def whole(value: Column | int, digits: int) -> Column:
        return (value if isinstance(value, Column) else F.lit(value)).cast(f"decimal({digits},0)")

    # Numbers take 31 bits, ids 63 and codes 32: 38 digits hold them.
    packed = ((whole(F.col("sweep_number"), 10) * whole(F.lit(str(1 << 63)), 19)
               + whole(F.col("id"), 19)) * whole(1 << 32, 10) + whole(state_code, 10))
    last = F.max("last").alias("last")
    per_specimen = (sweeps.select("specimen_id", "ephys_stimulus_id", packed.alias("last"))
                    .join(small(stim), "ephys_stimulus_id").groupBy("specimen_id", "prefix").agg(last))
    per_name = per_specimen.join(spec, "specimen_id").groupBy("cell_name", "prefix").agg(last)
    states = sweeps.where("workflow_state is not null").groupBy("workflow_state").agg(
        F.max(state_code).alias("code"))
    return (per_name.withColumn("code", (F.col("last") % whole(1 << 32, 10)).cast("bigint"))
            .join(states, "code", "left").select("cell_name", "prefix",
                                                 F.col("workflow_state").alias("state")))


def pivot_sweep_states(states: DataFrame, prefixes: Sequence[str] = rules.CORE_STIMULI
                       ) -> DataFrame:
    """One row per cell name, one state column per prefix (null where no sweep matched)."""
    known = F.collect_list(F.when(F.col("prefix").isNotNull(), F.struct("prefix", "state")))
    return (states.groupBy("cell_name").agg(F.map_from_entries(known).alias("known"))
            .select("cell_name", *[F.try_element_at("known", F.lit(p)).alias(state_column(p))
                                   for p in prefixes]))


def attach_sweep_states(recordings: DataFrame, states: DataFrame) -> DataFrame:
    """Left match of recordings to per-name sweep states; cells without sweeps keep nulls."""
    return recordings.join(states, "cell_name", "left")


def list_text(items: Column, quoted: bool = True) -> Column:
    """A list rendered as ``['a', 'b']`` (or ``[1, 2]`` for numbers); null stays null."""
    rendered = F.transform(items, lambda x: F.concat(F.lit("'"), x, F.lit("'"))) if quoted \
        else F.transform(items, lambda x: x.cast("string"))
    return F.when(items.isNotNull(),
                  F.concat(F.lit("["), F.array_join(rendered, ", "), F.lit("]")))


def windows_path(path: Column) -> Column:
    """Storage path with ``/`` as backslash and one more backslash in front."""
    return F.when(path.isNotNull(), F.concat(F.lit("\\"), F.translate(path, "/", "\\")))


def format_for_export(df: DataFrame) -> DataFrame:
    """Text forms of recording dates, tag lists and storage paths, as exported files show."""
    return df.select(
        "*",
        F.date_format("recording_date", "yyyy-MM-dd").alias("recording_date_text"),
        list_text(F.col("fail_tags")).alias("fail_tags_text"),
        windows_path(F.col("storage_dir")).alias("storage_dir_text"))


# DuckDB SQL stating the same result over the tables registered under their names;
# the tests compare the operator with it.

UNION_SEQUENCING_SQL = """
SELECT cell_name, batch_vendor_name, patchseq_roi, rna_amplification_pass_fail
FROM sequencing_results WHERE mapping IN ('mouse', 'human')
"""

SWEEP_CATALOG_SQL = """
SELECT w.id AS sweep_id, w.specimen_id, sp.name AS cell_name, st.description,
       st.stimulus_type, w.sweep_number, w.workflow_state
FROM ephys_sweeps w
JOIN ephys_stimuli st ON w.ephys_stimulus_id = st.id
JOIN specimens sp ON w.specimen_id = sp.id
"""

LATEST_SWEEP_STATE_SQL = """
WITH prefixes(prefix) AS (VALUES ('X1PS_SubThresh'), ('X3LP_Rheo'), ('X4PS_SupraThresh'),
  ('X4PS_SupraThresh_DA_1'), ('X6SP_Rheo'), ('X7RAMP'), ('C2CHIRPA180503'),
  ('C2CHIRPB180503'), ('C2CHIRPC180503'), ('C2CHIRPD180503'), ('C2MD_LP_neg50'),
  ('C2MD_LP_neg70')),
catalog AS (
  SELECT w.id AS sweep_id, sp.name AS cell_name, st.description, w.sweep_number,
         w.workflow_state
  FROM ephys_sweeps w
  JOIN ephys_stimuli st ON w.ephys_stimulus_id = st.id
  JOIN specimens sp ON w.specimen_id = sp.id),
ranked AS (
  SELECT c.cell_name, p.prefix, c.workflow_state,
         row_number() OVER (PARTITION BY c.cell_name, p.prefix
                            ORDER BY c.sweep_number DESC, c.sweep_id DESC) AS rn
  FROM catalog c JOIN prefixes p ON starts_with(c.description, p.prefix))
SELECT cell_name, prefix, workflow_state AS state FROM ranked WHERE rn = 1
"""

RECORDING_FEATURES_SQL = """
SELECT c.id AS cell_id, c.name AS cell_name, c.patched_cell_container AS tube_id,
       substr(c.patched_cell_container, 1, 2) AS rig_operator,
       c.workflow_state AS specimen_workflow_state, p.code AS project_code,
       r.id AS roi_result_id, r.storage_directory AS storage_dir, r.created_at,
       r.recording_date, r.workflow_state AS roi_workflow_state, r.seal_gohm
FROM specimens c
LEFT JOIN ephys_roi_results r ON c.ephys_roi_result_id = r.id
JOIN projects p ON c.project_id = p.id
WHERE c.patched_cell_container IS NOT NULL
"""
