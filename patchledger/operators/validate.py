"""Declared field rules over forms and attempts, reported as one violations table.

Validation needs each value's JSON type (a number is not text), so forms are
parsed to Variant here. A rule set compiles into one array of candidate
violations per row; ``explode(filter(...))`` keeps the ones that hold. Invalid
rows are reported, never dropped from other outputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchledger.operators import attempts as att
from patchledger.functions.values import version_at_least

NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?$"
ISO_DATE_START = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
STAMP_START = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{2}:[0-9]{2}"
TIME_START = r"^[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{2}:[0-9]{2}"
VERSION_START = r"^[0-9]+\.[0-9]+\.[0-9]+"
TUBE_ID = r"^[A-Z0-9]{2}S4_[0-9]{6}_[0-9]{3,4}_A01$"

VIOLATION = "struct<hit:boolean,field:string,rule:string,value:string,message:string>"


@dataclass(frozen=True)
class Rule:
    """Rules for one field: requirement, JSON type, and text constraints."""
    field: str
    required: bool = True
    kind: str = "string"          # "string", "number" or "any"
    min_length: int | None = None
    pattern: str | None = None
    allowed: tuple[str, ...] | None = None


def _violations(value: Column, rule: Rule, applies: Column, field_name: Column | None = None
                ) -> list[Column]:
    present = value.isNotNull() & ~F.is_variant_null(value)
    vtype = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    is_string = vtype == "STRING"
    is_number = vtype.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)")
    if rule.kind == "string":
        type_ok = is_string
    elif rule.kind == "number":
        type_ok = is_number | (is_string & F.coalesce(text.rlike(NUMBER_TEXT), F.lit(False)))
    else:
        type_ok = F.lit(True)
    json_text = F.when(present, F.to_json(value))
    name = field_name if field_name is not None else F.lit(rule.field)

    def v(hit: Column, kind: str, message: Column) -> Column:
        return F.struct(F.coalesce(applies & hit, F.lit(False)).alias("hit"),
                        name.alias("field"), F.lit(kind).alias("rule"),
                        json_text.alias("value"), message.alias("message"))

    checked = present & type_ok
    out = []
    if rule.required:
        out.append(v(~present, "required", F.concat(name, F.lit(" is required"))))
    if rule.kind != "any":
        out.append(v(present & ~type_ok, "type", F.concat(name, F.lit(f" must be a {rule.kind}"))))
    if rule.min_length is not None:
        out.append(v(checked & (F.length(text) < rule.min_length), "min_length",
                     F.concat(name, F.lit(f" is shorter than {rule.min_length} characters"))))
    if rule.pattern is not None:
        out.append(v(checked & ~text.rlike(rule.pattern), "pattern",
                     F.concat(name, F.lit(" does not match "), F.lit(rule.pattern))))
    if rule.allowed is not None:
        out.append(v(checked & ~text.isin(*rule.allowed), "allowed",
                     F.concat(name, F.lit(" is not one of " + ", ".join(rule.allowed)))))
    return out


def _field(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, "$." + path, "variant")


def explode_violations(df: DataFrame, keys: list[str], candidates: list[Column]) -> DataFrame:
    arr = F.filter(F.array(*candidates), lambda s: s["hit"])
    return (df.select(*keys, F.explode(arr).alias("_v"))
            .select(*keys, F.col("_v.field").alias("field"), F.col("_v.rule").alias("rule"),
                    F.col("_v.value").alias("value"), F.col("_v.message").alias("message")))


def validate_forms(forms: DataFrame) -> DataFrame:
    """Header rules per form; looser rules before version 2. ``forms`` has path, content,
    vparts (one row per path)."""
    doc = F.try_parse_json("content")
    df = forms.select(F.col("path").alias("form_path"), "vparts", doc.alias("_doc"))
    v2 = version_at_least(F.col("vparts"), "2")
    v211 = version_at_least(F.col("vparts"), "2.1.1")
    d = F.col("_doc")
    yes = F.lit(True)
    cands = []
    cands += _violations(_field(d, "limsSpecName"), Rule("limsSpecName", min_length=10), yes)
    cands += _violations(_field(d, "date"), Rule("date", pattern=STAMP_START), v2)
    cands += _violations(_field(d, "date"), Rule("date"), ~v2)
    cands += _violations(_field(d, "formVersion"),
                         Rule("formVersion", required=False, pattern=VERSION_START), yes)
    cands += _violations(_field(d, "rigOperator"), Rule("rigOperator"), yes)
    cands += _violations(_field(d, "rigNumber"), Rule("rigNumber"), v2)
    cands += _violations(_field(d, "rigNumber"), Rule("rigNumber", kind="any"), ~v2)
    cands += _violations(_field(d, "acsfProductionDate"),
                         Rule("acsfProductionDate", pattern=ISO_DATE_START), v2)
    cands += _violations(_field(d, "acsfProductionDate"), Rule("acsfProductionDate"), ~v2)
    cands += _violations(_field(d, "blankFillDate"),
                         Rule("blankFillDate", pattern=ISO_DATE_START), v2 & ~v211)
    cands += _violations(_field(d, "blankFillDate"),
                         Rule("blankFillDate", required=False, pattern=ISO_DATE_START), v211)
    cands += _violations(_field(d, "internalFillDate"),
                         Rule("internalFillDate", pattern=ISO_DATE_START), v2)
    for f in ("blankFillDate", "internalFillDate"):
        cands += _violations(_field(d, f), Rule(f, required=False), ~v2)
    cands += _violations(_field(d, "flipped"), Rule("flipped", allowed=("Yes", "No")), yes)
    out = explode_violations(df, ["form_path"], cands)
    return out.select("form_path", F.lit(None).cast("int").alias("attempt"), "field", "rule",
                      "value", "message")


def attempt_variants(forms: DataFrame, *columns: str) -> DataFrame:
    """One row per attempt with the attempt as a Variant, the form's version and other columns."""
    doc = F.try_parse_json("content")
    arr_type = "array<variant>"
    attempts = F.when(version_at_least(F.col("vparts"), "2"),
                      F.try_variant_get(doc, "$.pipettes", arr_type)) \
        .otherwise(F.try_variant_get(doc, "$.pipettesPatchSeqPilot", arr_type))
    return forms.select(F.col("path").alias("form_path"), "vparts", "form_version", *columns,
                        F.posexplode(attempts).alias("_pos", "_a")) \
        .withColumn("attempt", (F.col("_pos") + 1).cast("int")).drop("_pos")


def _attempt_rules(a: Column) -> list[Column]:
    v109 = F.col("form_version") == "1.0.9"
    v2 = version_at_least(F.col("vparts"), "2")
    v202 = version_at_least(F.col("vparts"), "2.0.2")
    yes = F.lit(True)
    health = tuple(str(i) for i in range(1, 6))
    time_rule = Rule("", pattern=TIME_START)
    cands = []
    cands += _violations(_field(a, "status"), Rule("status", allowed=("SUCCESS", "FAILURE")),
                         yes)
    cands += _violations(_field(a, "approach.depth"), Rule("approach.depth", kind="number"),
                         v109)
    cands += _violations(_field(a, "depth"), Rule("depth", kind="number"), ~v109)
    cands += _violations(_field(a, "recording.pipetteR"),
                         Rule("recording.pipetteR", kind="number"), yes)
    cands += _violations(_field(a, "approach.creCell"),
                         Rule("approach.creCell", allowed=("Cre+", "Cre-", "None")), yes)
    cands += _violations(_field(a, "approach.pilotName"), Rule("approach.pilotName"), yes)
    for f in ("approach.cellHealth", "approach.sliceHealth"):
        cands += _violations(_field(a, f), Rule(f, required=False, allowed=health), yes)
    for f in ("recording.timeStart", "recording.timeWholeCellStart"):
        cands += _violations(_field(a, f), Rule(f, pattern=time_rule.pattern), yes)
    for f in ("autoRoi", "manualRoi"):
        cands += _violations(_field(a, f), Rule(f), v202)
        cands += _violations(_field(a, "approach." + f), Rule("approach." + f), v2 & ~v202)
    cands += _violations(_field(a, "approach.anatomicalLocation"),
                         Rule("approach.anatomicalLocation"), ~v2)
    return cands


def validate_attempts(forms: DataFrame) -> DataFrame:
    """Attempt rules per attempt, reported by form and attempt."""
    df = attempt_variants(forms)
    return explode_violations(df, ["form_path", "attempt"], _attempt_rules(F.col("_a")))


def validate_tubes(forms: DataFrame, operators: DataFrame) -> DataFrame:
    """Extraction rules for successful attempts that passed attempt validation.

    ``forms`` are parsed forms. Old forms are checked on the full tube id that is built from the
    bare number, with the operator lookup.
    """
    forms = forms.withColumns({"h": F.struct(F.col("doc.rigOperator").alias("rigOperator")),
                               "_any_success": att.any_success("attempts")})
    a = F.col("_a")
    status, tube = _field(a, "status"), _field(a, "extraction.tubeID")
    success = (F.schema_of_variant(status) == "STRING") & (
        F.try_variant_get(status, "$", "string") == "SUCCESS")
    ok = (attempt_variants(forms, "h", "_any_success", "experiment_date")
          .where(F.coalesce(success, F.lit(False))
                 & ~F.exists(F.array(*_attempt_rules(a)), lambda s: s["hit"]))
          .withColumn("tube_raw", F.try_variant_get(tube, "$", "string")))
    ok = att.build_tube_ids(att.normalize_operator(ok, operators))
    v109 = F.col("form_version") == "1.0.9"
    v202 = version_at_least(F.col("vparts"), "2.0.2")
    yes = F.lit(True)
    tube_value = F.when(v202, _field(a, "extraction.tubeID")).otherwise(
        F.col("tube_id").cast("variant"))
    cands = []
    cands += _violations(tube_value, Rule("extraction.tubeID", pattern=f"(^NA$)|({TUBE_ID})"),
                         yes)
    cands += _violations(_field(a, "extraction.postPatch"),
                         Rule("extraction.postPatch",
                              allowed=("nucleus_present", "nucleus_absent", "entire_cell")), yes)
    cands += _violations(_field(a, "extraction.nucleus"),
                         Rule("extraction.nucleus", required=False,
                              allowed=("no", "intentionally", "not_intentionally")), yes)
    for f in ("extraction.endPipetteR", "extraction.pressureApplied",
              "extraction.retractionPressureApplied"):
        cands += _violations(_field(a, f), Rule(f, kind="number"), yes)
    for f in ("extraction.timeExtractionStart", "extraction.timeExtractionEnd"):
        cands += _violations(_field(a, f), Rule(f, pattern=TIME_START), yes)
    cands += _violations(_field(a, "extraction.timeEnd"),
                         Rule("extraction.timeEnd", pattern=TIME_START), v109)
    cands += _violations(_field(a, "extraction.timeRetractionEnd"),
                         Rule("extraction.timeRetractionEnd", pattern=TIME_START), ~v109)
    return explode_violations(ok, ["form_path", "attempt"], cands)
