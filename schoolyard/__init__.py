"""schoolyard: a PySpark warehouse for school roster, attendance and assessment records.

Landed files are loaded into Bronze tables (:mod:`schoolyard.plans.bronze`), cleaned
into Silver (:mod:`schoolyard.plans.silver`), rolled up into Gold
(:mod:`schoolyard.plans.gold`) and reported on (:mod:`schoolyard.plans.reports`).
:mod:`schoolyard.queries` and :mod:`schoolyard.warehouse_queries` name every job as a
function of ``(spark, landing_dir)``.
"""
