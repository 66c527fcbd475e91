"""The lab's tables and the shared intermediate frames every job starts from.

``Lab`` reads one snapshot folder (one Parquet table per entity) and builds the
attempt and registry frames lazily. Nothing is collected: each method returns
a DataFrame plan, and Catalyst prunes whatever a job does not select.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchledger.operators import attempts as att
from patchledger.operators import registry as reg
from patchledger.sources import forms
from patchledger.sources.tables import read_table


class Lab:
    """Entry point to one snapshot of the lab's tables."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    # ---- forms ---------------------------------------------------------------------------
    def form_files(self) -> DataFrame:
        return self.table("form_files")

    @cached_property
    def parsed_forms(self) -> DataFrame:
        """Each ``*PS.json`` path once (latest file time), parsed, with its reject reason."""
        return forms.parse_forms(self.form_files())

    def good_forms(self) -> DataFrame:
        return forms.good_forms(self.parsed_forms)

    def flat_attempts(self) -> DataFrame:
        return att.flatten_attempts(self.good_forms())

    def ingested(self, project: str = "MET") -> DataFrame:
        """Ingest: flatten, harmonise, operator login, timestamps, region text and tube ids."""
        df = att.flatten_attempts(self.good_forms())
        df = att.harmonize_versions(df)
        df = att.normalize_operator(df, self.table("rig_operators"))
        df = att.normalize_timestamps(df)
        df = att.resolve_roi(df)
        df = att.build_tube_ids(df, project)
        return df.withColumns({
            "project": att.a("approach.pilotName"),
            "slice_level_project": att.h("slice_level_project"),
            "cohort": att.form_cohort(F.col("form_path")),
        })

    def cleaned(self) -> DataFrame:
        """Ingested attempts with every cleaning column of the main profile."""
        return clean_attempts(self.ingested(), "ivscc", tubes_only=False)

    # ---- registry ------------------------------------------------------------------------
    def registry_tables(self) -> tuple[DataFrame, ...]:
        return tuple(self.table(n) for n in
                     ("specimens", "donors", "organisms", "projects", "structures"))

    def registry_cells(self) -> DataFrame:
        return reg.registry_cells(*self.registry_tables())

    def normalized_registry(self) -> DataFrame:
        return reg.normalize_registry(self.registry_cells())


def clean_attempts(df: DataFrame, profile: str = "ivscc", tubes_only: bool | None = None
                   ) -> DataFrame:
    """A team's cleaning profile over ingested attempts, as one narrow projection chain.

    ``ivscc`` adds every cleaned column; ``hct`` skips durations, numbers and
    the channel-project merge; ``collab`` keeps only successful patch tubes.
    """
    if profile not in ("ivscc", "hct", "collab"):
        raise ValueError(f"unknown cleaning profile {profile!r}")
    if profile == "ivscc":
        df = att.merge_channel_project(df)
    df = att.derive_date_parts(df)
    if profile == "ivscc":
        df = att.derive_durations(df)
        df = att.clean_numerics(df)
    df = att.normalize_roi(df)
    df = att.classify_roi(df)
    df = att.recode_values(df)
    df = att.classify_tube_status(df)
    df = att.classify_species(df)
    if tubes_only if tubes_only is not None else profile == "collab":
        df = att.filter_successful(df, tubes_only=True)
    return df
