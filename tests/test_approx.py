"""Sketch-based distinct counts stay within 5% of the exact class-day counts."""

from __future__ import annotations

from data_folders import data_dir
from schoolyard.plans import gold
from schoolyard.plans.models import Models
from schoolyard.sources.landing import read_landing


def test_estimates_within_five_percent(spark):
    m = Models(read_landing(spark, data_dir("sf0.01")))
    est = gold.approx_class_day_students(m.dim_students, *m.accepted)
    exact = m.class_days.select("class_id", "date", "students_with_attendance", "students_with_assessment")
    rows = est.join(exact, ["class_id", "date"], "full").collect()
    assert rows
    for r in rows:
        for e, x in (("est_students_with_attendance", "students_with_attendance"),
                     ("est_students_with_assessment", "students_with_assessment")):
            assert r[e] is not None and r[x] is not None
            if r[x] == 0:
                assert r[e] == 0
            else:
                assert abs(r[e] - r[x]) <= 0.05 * r[x]
