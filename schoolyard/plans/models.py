"""The whole model graph, from landed files to Gold, as lazy DataFrames.

``Models(landing)`` exposes every table of the three layers as a property. Nothing
runs until a result is written or collected, so a report built on
``models.class_days`` is one Spark plan from the Parquet scans to the output, and
Catalyst prunes every column and branch the report does not need.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from schoolyard.plans import bronze, gold, silver
from schoolyard.sources.landing import Landing


class Models:
    """Bronze, Silver and Gold tables derived from one landing zone."""

    def __init__(self, landing: Landing, existing: dict[str, DataFrame] | None = None):
        self.landing = landing
        self.existing = existing or {}
        self._loads: dict[str, bronze.FeedLoad] = {}

    # Bronze: a feed is loaded when it is first needed
    def load(self, dataset: str, stage: bool = False) -> bronze.FeedLoad:
        if dataset not in self._loads:
            self._loads[dataset] = bronze.LOADERS[dataset](self.landing, self.existing.get(dataset), stage=stage)
        return self._loads[dataset]

    @cached_property
    def students(self) -> DataFrame:
        return self.load("students").table

    @cached_property
    def attendance(self) -> DataFrame:
        return self.load("attendance").table

    @cached_property
    def assessments(self) -> DataFrame:
        return self.load("assessments").table

    # Silver
    @cached_property
    def dim_students(self) -> DataFrame:
        return silver.dim_students(self.students)

    @cached_property
    def fact_attendance(self) -> DataFrame:
        return silver.fact_attendance(self.attendance, self.dim_students)

    @cached_property
    def fact_assessments(self) -> DataFrame:
        return silver.fact_assessments(self.assessments, self.dim_students)

    @cached_property
    def silver_rejects(self) -> DataFrame:
        return silver.silver_rejects(self.attendance, self.assessments)

    # Gold, from the accepted rows: the class is looked up after they are reduced to student-days
    @cached_property
    def accepted(self) -> tuple[DataFrame, DataFrame]:
        return silver.accepted_attendance(self.attendance), silver.accepted_assessments(self.assessments)

    @cached_property
    def class_days(self) -> DataFrame:
        return gold.class_daily_performance(self.dim_students, *self.accepted)

    @cached_property
    def student_summary(self) -> DataFrame:
        return gold.student_performance_summary(self.dim_students, *self.accepted)

    def staged(self, *names: str) -> Models:
        """Compute the named tables (all without names) once and keep them in the checkpoint folder, for work that reads them often."""
        for name in names or ("students", "attendance", "assessments", "dim_students", "fact_attendance", "fact_assessments", "class_days", "student_summary"):
            if name in bronze.LOADERS and name not in self._loads:
                self.load(name, stage=True)  # keeps its rows by itself
            else:
                setattr(self, name, getattr(self, name).checkpoint())
        return self
