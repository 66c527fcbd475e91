"""Column expressions that normalise free-text brain-region entries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from patchledger import rules


def _literal_map(mapping: dict[str, str]) -> Column:
    items = []
    for key, value in mapping.items():
        items.extend([F.lit(key), F.lit(value)])
    return F.create_map(*items)


def _rule_array(pairs: Sequence[tuple[str, str]]) -> Column:
    return F.array(*[
        F.struct(F.lit(sub).alias("sub"), F.lit(rep).alias("rep")) for sub, rep in pairs
    ])


def normalize_region(roi: Column,
                     aliases: dict[str, str] | None = None,
                     rewrites: Sequence[tuple[str, str]] | None = None) -> Column:
    """Layer and slash spellings, whole-value aliases, then ordered substring rewrites.

    Each rewrite is tested on the value after the alias step and applied to the
    running value, so ``Visp1`` becomes ``VISp_L1`` rather than ``VISp_L_L1``.
    The rules fold over a literal array, keeping the expression size linear.
    """
    aliases = rules.ROI_ALIASES if aliases is None else aliases
    rewrites = rules.ROI_REWRITES if rewrites is None else rewrites
    spelled = F.replace(F.replace(roi, F.lit("layer "), F.lit("L")), F.lit("/"), F.lit("-"))
    aliased = F.coalesce(F.try_element_at(_literal_map(aliases), spelled), spelled) \
        if aliases else spelled
    if not rewrites:
        return aliased
    return F.aggregate(
        _rule_array(rewrites),
        aliased,
        lambda acc, rule: F.when(F.contains(aliased, rule["sub"]),
                                 F.replace(acc, rule["sub"], rule["rep"])).otherwise(acc),
    )


def region_major(normalized: Column) -> Column:
    return F.get(F.split(normalized, "_", 2), 0)


def region_minor(normalized: Column) -> Column:
    return F.coalesce(F.get(F.split(normalized, "_", 2), 1), F.lit("NA"))


def classify_region(major: Column,
                    classes: Sequence[tuple[str, Sequence[str]]] | None = None) -> Column:
    """The first class with a listed name inside the major region, else the region itself."""
    classes = rules.ROI_CLASSES if classes is None else classes
    expr = None
    for label, names in classes:
        test = None
        for name in names:
            hit = F.contains(major, F.lit(name))
            test = hit if test is None else (test | hit)
        if test is None:
            continue
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    classified = major if expr is None else expr.otherwise(major)
    return F.when(classified == "NA", F.lit("Unknown")).otherwise(classified)
