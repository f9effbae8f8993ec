"""Expected results of the named queries, stated as DuckDB SQL, used to test them.

Each statement reads the four landing tables, registered as views under their
own names, and states the query's result independently of the Spark code: one
shared chain of CTEs takes the landed files through the loads, Silver and Gold,
and a short tail selects each query's rows. Rounding is exact: values are kept in
integer hundredths and rounded half up as ``(2 * n + d) // (2 * d)``.
"""

from __future__ import annotations

# Landing files -> Bronze -> Silver -> Gold, as CTEs (no leading WITH).
WAREHOUSE_CTES = r"""
files AS (
  SELECT file_name, dataset, received_at, header,
         list_transform(string_split(coalesce(header, ''), ','), lambda x: trim(x)) AS cols
  FROM landing_files
),
r_lines AS (
  SELECT r.file_name, r.line_no, r.student_id, r.student_name, r.class_id,
         CASE WHEN regexp_full_match(trim(r.grade_level), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(r.grade_level) AS INTEGER) END AS grade_level,
         r.enrollment_status,
         CASE WHEN regexp_full_match(r.updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(replace(r.updated_at, 'T', ' ') AS TIMESTAMP) END AS updated_at,
         r.updated_at AS updated_raw
  FROM roster_rows r
),
r_files AS (
  SELECT f.file_name, f.dataset, f.received_at, count(l.line_no) AS rows_read,
         CASE WHEN NOT list_has_all(f.cols, ['student_id','student_name','class_id','grade_level','enrollment_status','updated_at'])
                THEN 'missing_column'
              WHEN coalesce(bool_or(l.student_id IS NULL OR trim(l.student_id) = ''), false) THEN 'null_key'
              WHEN coalesce(bool_or(l.line_no IS NOT NULL AND l.grade_level IS NULL), false) THEN 'bad_integer'
              WHEN coalesce(bool_or(l.updated_raw IS NOT NULL AND l.updated_at IS NULL), false) THEN 'bad_timestamp'
         END AS reason
  FROM files f LEFT JOIN r_lines l USING (file_name)
  WHERE f.dataset = 'students'
  GROUP BY f.file_name, f.dataset, f.received_at, f.cols
),
r_ok AS (
  SELECT l.*, f.received_at FROM r_lines l JOIN r_files f USING (file_name) WHERE f.reason IS NULL
),
students_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY student_id
              ORDER BY received_at DESC, file_name DESC, updated_at DESC NULLS LAST, line_no DESC) AS rn,
            min(received_at::VARCHAR || '|' || file_name) OVER (PARTITION BY student_id) AS first_key
  FROM r_ok
),
students AS (
  SELECT student_id, student_name, class_id, grade_level, enrollment_status, updated_at,
         received_at AS _ingested_at, regexp_extract(file_name, '[^/]*$') AS _source_file, first_key
  FROM students_ranked WHERE rn = 1
),
a_lines AS (
  SELECT a.file_name, a.line_no, a.attendance_id, a.student_id,
         CASE WHEN regexp_full_match(a.attendance_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(a.attendance_date AS DATE) END AS attendance_date,
         a.status,
         CASE WHEN regexp_full_match(a.created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(replace(a.created_at, 'T', ' ') AS TIMESTAMP) END AS created_at,
         a.created_at AS created_raw
  FROM attendance_rows a
),
a_files AS (
  SELECT f.file_name, f.dataset, f.received_at, count(l.line_no) AS rows_read,
         CASE WHEN NOT list_has_all(f.cols, ['attendance_id','student_id','attendance_date','status','created_at'])
                THEN 'missing_column'
              WHEN coalesce(bool_or(l.attendance_id IS NULL OR trim(l.attendance_id) = ''), false) THEN 'null_key'
              WHEN coalesce(bool_or(l.line_no IS NOT NULL AND l.attendance_date IS NULL), false) THEN 'bad_date'
              WHEN coalesce(bool_or(l.created_raw IS NOT NULL AND l.created_at IS NULL), false) THEN 'bad_timestamp'
         END AS reason
  FROM files f LEFT JOIN a_lines l USING (file_name)
  WHERE f.dataset = 'attendance'
  GROUP BY f.file_name, f.dataset, f.received_at, f.cols
),
attendance_ranked AS (
  SELECT l.*, f.received_at,
         row_number() OVER (PARTITION BY l.attendance_id
              ORDER BY f.received_at, l.file_name, l.created_at ASC NULLS LAST, l.line_no) AS rn
  FROM a_lines l JOIN a_files f USING (file_name) WHERE f.reason IS NULL
),
attendance AS (
  SELECT attendance_id, student_id, attendance_date, status, created_at,
         received_at AS _ingested_at, regexp_extract(file_name, '[^/]*$') AS _source_file, file_name
  FROM attendance_ranked WHERE rn = 1
),
docs AS (
  SELECT d.file_name, CASE WHEN json_valid(d.body) THEN d.body::JSON END AS j
  FROM assessment_docs d
),
docs_top AS (
  SELECT file_name, j, json_type(j) AS t,
         coalesce(json_type(j) = 'OBJECT' AND list_contains(json_keys(j), 'data'), false) AS has_data,
         coalesce(json_type(j) = 'OBJECT' AND list_contains(json_keys(j), 'assessments'), false) AS has_asm
  FROM docs
),
docs_chosen AS (
  SELECT file_name, has_data, has_asm,
         CASE WHEN j IS NULL THEN 'invalid' WHEN t = 'ARRAY' THEN 'array' WHEN has_data THEN 'data'
              WHEN has_asm THEN 'assessments' WHEN t = 'OBJECT' THEN 'object' ELSE 'invalid' END AS shape,
         CASE WHEN t = 'ARRAY' THEN j WHEN has_data THEN json_extract(j, '$.data')
              WHEN has_asm THEN json_extract(j, '$.assessments')
              WHEN t = 'OBJECT' THEN ('[' || j::VARCHAR || ']')::JSON END AS chosen
  FROM docs_top
),
doc_lists AS (
  SELECT file_name, shape, has_data AND has_asm AS both_keys, j_valid,
         CASE WHEN json_type(chosen) = 'ARRAY' THEN json_extract(chosen, '$[*]') END AS recs
  FROM (SELECT c.*, d.j IS NOT NULL AS j_valid FROM docs_chosen c JOIN docs d USING (file_name))
),
records AS (
  SELECT file_name, shape, rec, record_no FROM (
    SELECT file_name, shape, unnest(recs) AS rec, generate_subscripts(recs, 1) AS record_no
    FROM doc_lists WHERE len(recs) > 0)
),
rec_fields AS (
  SELECT file_name, shape, record_no::INTEGER AS record_no, json_type(rec) = 'OBJECT' AS is_object,
         CASE WHEN json_type(rec) = 'OBJECT' THEN json_keys(rec) ELSE [] END AS keys,
         json_extract_string(rec, '$.assessment_id') AS assessment_id,
         json_extract_string(rec, '$.student_id') AS student_id,
         json_extract_string(rec, '$.subject') AS subject,
         json_extract_string(rec, '$.score') AS score_text,
         json_extract_string(rec, '$.max_score') AS max_text,
         json_extract_string(rec, '$.assessment_date') AS date_text,
         json_extract_string(rec, '$.created_at') AS created_text,
         coalesce(json_type(rec, '$.score') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT'), false) AS score_num,
         coalesce(json_type(rec, '$.max_score') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT'), false) AS max_num,
         rec
  FROM records
),
rec_typed AS (
  SELECT *,
         CASE WHEN score_num OR regexp_full_match(score_text, '[+-]?[0-9]+')
              THEN TRY_CAST(trunc(TRY_CAST(score_text AS DOUBLE)) AS INTEGER) END AS score,
         CASE WHEN max_num OR regexp_full_match(max_text, '[+-]?[0-9]+')
              THEN TRY_CAST(trunc(TRY_CAST(max_text AS DOUBLE)) AS INTEGER) END AS max_score,
         CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_text AS DATE) END AS assessment_date,
         CASE WHEN regexp_full_match(created_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(substr(created_text, 1, 10) || ' ' || substr(created_text, 12, 8) AS TIMESTAMP) END AS created_at
  FROM rec_fields WHERE is_object
),
doc_checks AS (
  SELECT l.file_name, l.shape, l.both_keys, l.j_valid,
         CASE WHEN l.recs IS NOT NULL THEN len(l.recs) END AS records,
         coalesce(bool_or(NOT f.is_object), false) AS non_object,
         list_sort(list_filter(['assessment_id','student_id','subject','score','max_score','assessment_date','created_at'],
             lambda k: NOT coalesce(list_contains(flatten(list(f.keys)), k), false))) AS missing,
         coalesce(bool_or(f.is_object AND f.assessment_id IS NULL), false) AS null_key,
         coalesce(bool_or(f.is_object AND (NOT (f.score_num OR coalesce(regexp_full_match(f.score_text, '[+-]?[0-9]+'), false))
              OR NOT (f.max_num OR coalesce(regexp_full_match(f.max_text, '[+-]?[0-9]+'), false))
              OR TRY_CAST(trunc(TRY_CAST(f.score_text AS DOUBLE)) AS INTEGER) IS NULL
              OR TRY_CAST(trunc(TRY_CAST(f.max_text AS DOUBLE)) AS INTEGER) IS NULL)), false) AS bad_int,
         coalesce(bool_or(f.is_object AND (NOT coalesce(regexp_full_match(f.date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
              OR TRY_CAST(f.date_text AS DATE) IS NULL)), false) AS bad_date,
         coalesce(bool_or(f.is_object AND f.created_text IS NOT NULL AND (NOT coalesce(regexp_full_match(f.created_text,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?'), false)
              OR TRY_CAST(substr(f.created_text, 1, 10) || ' ' || substr(f.created_text, 12, 8) AS TIMESTAMP) IS NULL)), false) AS bad_ts
  FROM doc_lists l LEFT JOIN rec_fields f USING (file_name)
  GROUP BY l.file_name, l.shape, l.both_keys, l.j_valid, l.recs
),
s_files AS (
  SELECT f.file_name, f.dataset, f.received_at,
         CASE WHEN c.j_valid THEN coalesce(c.records, 0) END AS rows_read,
         CASE WHEN c.file_name IS NULL OR c.shape = 'invalid' OR c.non_object THEN 'invalid_json'
              WHEN coalesce(c.records, 0) = 0 THEN 'no_records'
              WHEN len(c.missing) > 0 THEN 'missing_column'
              WHEN c.null_key THEN 'null_key' WHEN c.bad_int THEN 'bad_integer'
              WHEN c.bad_date THEN 'bad_date' WHEN c.bad_ts THEN 'bad_timestamp' END AS reason
  FROM files f LEFT JOIN doc_checks c USING (file_name)
  WHERE f.dataset = 'assessments'
),
assessments_ranked AS (
  SELECT r.*, f.received_at,
         row_number() OVER (PARTITION BY r.assessment_id
              ORDER BY f.received_at, r.file_name, r.created_at ASC NULLS LAST, r.record_no) AS rn
  FROM rec_typed r JOIN s_files f USING (file_name) WHERE f.reason IS NULL
),
assessments AS (
  SELECT assessment_id, student_id, subject, score, max_score, assessment_date, created_at,
         received_at AS _ingested_at, regexp_extract(file_name, '[^/]*$') AS _source_file, file_name
  FROM assessments_ranked WHERE rn = 1
),
dim AS (
  SELECT student_id, coalesce(student_name, 'UNKNOWN') AS student_name, coalesce(class_id, 'UNKNOWN') AS class_id,
         coalesce(grade_level, 0) AS grade_level,
         coalesce(upper(trim(enrollment_status)), 'UNKNOWN') AS enrollment_status,
         coalesce(upper(trim(enrollment_status)), 'UNKNOWN') = 'ACTIVE' AS is_active, updated_at
  FROM students
),
fact_att AS (
  SELECT a.attendance_id, a.student_id, d.class_id, a.attendance_date, upper(trim(a.status)) AS status,
         upper(trim(a.status)) = 'PRESENT' AS is_present
  FROM attendance a LEFT JOIN dim d ON a.student_id = d.student_id
  WHERE upper(trim(a.status)) IN ('PRESENT', 'ABSENT') AND a.attendance_date IS NOT NULL
),
fact_asm AS (
  SELECT a.assessment_id, a.student_id, d.class_id, coalesce(a.subject, 'UNKNOWN') AS subject, a.score, a.max_score,
         (2 * 10000 * a.score::BIGINT + a.max_score) // (2 * a.max_score) AS pct_h,
         a.assessment_date
  FROM assessments a LEFT JOIN dim d ON a.student_id = d.student_id
  WHERE a.max_score > 0 AND a.score >= 0 AND a.score <= a.max_score AND a.assessment_date IS NOT NULL
),
rejects AS (
  SELECT 'attendance' AS fact, attendance_id AS record_id,
         CASE WHEN coalesce(upper(trim(status)) NOT IN ('PRESENT', 'ABSENT'), true) THEN 'invalid_status'
              WHEN attendance_date IS NULL THEN 'missing_date' END AS reason
  FROM attendance
  UNION ALL
  SELECT 'assessments', assessment_id,
         CASE WHEN NOT coalesce(max_score > 0, false) THEN 'non_positive_max'
              WHEN NOT coalesce(score >= 0, false) THEN 'negative_score'
              WHEN score > max_score THEN 'score_above_max'
              WHEN assessment_date IS NULL THEN 'missing_date' END
  FROM assessments
),
att_day AS (
  SELECT class_id, attendance_date AS date, count(DISTINCT student_id) AS swa,
         count(DISTINCT CASE WHEN status = 'PRESENT' THEN student_id END) AS present,
         count(DISTINCT CASE WHEN status = 'ABSENT' THEN student_id END) AS absent
  FROM fact_att WHERE class_id IS NOT NULL AND student_id IS NOT NULL GROUP BY 1, 2
),
asm_day AS (
  SELECT class_id, assessment_date AS date, count(DISTINCT student_id) AS swas, count(*) AS n, sum(pct_h) AS pct_sum
  FROM fact_asm WHERE class_id IS NOT NULL GROUP BY 1, 2
),
sizes AS (SELECT class_id, count(*) AS total FROM dim WHERE is_active GROUP BY 1),
class_days AS (
  SELECT k.class_id, k.date,
         coalesce(s.total, 0)::INTEGER AS total_students,
         coalesce(a.swa, 0)::INTEGER AS students_with_attendance,
         coalesce(a.present, 0)::INTEGER AS present_count,
         coalesce(a.absent, 0)::INTEGER AS absent_count,
         (CASE WHEN coalesce(a.swa, 0) = 0 THEN 0
               ELSE (200 * a.present + a.swa) // (2 * a.swa) END)::DECIMAL(7,0) / 100 AS rate_raw,
         coalesce(m.swas, 0)::INTEGER AS students_with_assessment,
         coalesce(m.n, 0)::INTEGER AS assessment_count,
         (CASE WHEN coalesce(m.n, 0) = 0 THEN 0 ELSE (2 * m.pct_sum + m.n) // (2 * m.n) END)::DECIMAL(9,0) / 100 AS score_raw
  FROM (SELECT class_id, date FROM att_day UNION SELECT class_id, date FROM asm_day) k
  LEFT JOIN att_day a USING (class_id, date)
  LEFT JOIN asm_day m USING (class_id, date)
  LEFT JOIN sizes s USING (class_id)
),
cdp AS (
  SELECT class_id, date, total_students, students_with_attendance, present_count, absent_count,
         rate_raw::DECIMAL(5,2) AS attendance_rate, students_with_assessment, assessment_count,
         score_raw::DECIMAL(5,2) AS avg_score,
         (rate_raw * 100)::BIGINT AS rate_h, (score_raw * 100)::BIGINT AS score_h
  FROM class_days
),
stu_day AS (
  SELECT student_id, attendance_date, max(CASE WHEN status = 'PRESENT' THEN 1 ELSE 0 END) AS p,
         max(CASE WHEN status = 'ABSENT' THEN 1 ELSE 0 END) AS a
  FROM fact_att WHERE student_id IS NOT NULL GROUP BY 1, 2
),
stu_att AS (SELECT student_id, count(*) AS days, sum(p) AS p, sum(a) AS a FROM stu_day GROUP BY 1),
stu_asm AS (
  SELECT student_id, count(*) AS n, sum(pct_h) AS pct_sum, min(score) AS lo, max(score) AS hi
  FROM fact_asm WHERE student_id IS NOT NULL GROUP BY 1
),
sps AS (
  SELECT d.student_id, d.class_id, d.student_name,
         coalesce(t.days, 0)::INTEGER AS total_attendance_days, coalesce(t.p, 0)::INTEGER AS present_days,
         coalesce(t.a, 0)::INTEGER AS absent_days,
         (CASE WHEN t.days > 0 THEN ((200 * t.p + t.days) // (2 * t.days))::DECIMAL(7,0) / 100 END)::DECIMAL(5,2) AS attendance_rate,
         coalesce(s.n, 0)::INTEGER AS total_assessments,
         (CASE WHEN s.n > 0 THEN ((2 * s.pct_sum + s.n) // (2 * s.n))::DECIMAL(9,0) / 100 END)::DECIMAL(5,2) AS avg_score,
         s.lo::INTEGER AS min_score, s.hi::INTEGER AS max_score
  FROM dim d LEFT JOIN stu_att t USING (student_id) LEFT JOIN stu_asm s USING (student_id)
)
"""

CLASS_DAY = ("class_id, date, total_students, students_with_attendance, present_count, absent_count, "
             "attendance_rate, students_with_assessment, assessment_count, avg_score")


def _mean_h(col: str) -> str:
    """Exact mean of an integer-hundredths column, rounded half up, as decimal(5,2)."""
    return f"(((2 * sum({col}) + count(*)) // (2 * count(*)))::DECIMAL(9,0) / 100)::DECIMAL(5,2)"


# The tail of each query: a SELECT over the CTEs above.
QUERY_TAILS = {
    "ingest_students": "SELECT student_id, student_name, class_id, grade_level, enrollment_status, updated_at, "
                       "_ingested_at, _source_file FROM students",
    "ingest_attendance": "SELECT attendance_id, student_id, attendance_date, status, created_at, _ingested_at, "
                         "_source_file FROM attendance",
    "ingest_assessments": "SELECT assessment_id, student_id, subject, score, max_score, assessment_date, created_at, "
                          "_ingested_at, _source_file FROM assessments",
    "failed_loads": "SELECT file_name, dataset, received_at, reason FROM r_files WHERE reason IS NOT NULL "
                    "UNION ALL SELECT file_name, dataset, received_at, reason FROM a_files WHERE reason IS NOT NULL "
                    "UNION ALL SELECT file_name, dataset, received_at, reason FROM s_files WHERE reason IS NOT NULL",
    "load_counts": """
        SELECT file_name, dataset, received_at, status, rows_read, rows_added,
               sum(rows_added) OVER (PARTITION BY dataset ORDER BY received_at, file_name
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS table_total
        FROM (
          SELECT f.file_name, f.dataset, f.received_at,
                 CASE WHEN f.reason IS NULL THEN 'loaded' ELSE 'failed' END AS status,
                 f.rows_read::BIGINT AS rows_read, coalesce(n.added, 0)::BIGINT AS rows_added
          FROM (SELECT file_name, dataset, received_at, reason, rows_read FROM r_files
                UNION ALL SELECT file_name, dataset, received_at, reason, rows_read FROM a_files
                UNION ALL SELECT file_name, dataset, received_at, reason, rows_read FROM s_files) f
          LEFT JOIN (
            SELECT split_part(first_key, '|', 2) AS file_name, count(*) AS added FROM students GROUP BY 1
            UNION ALL SELECT file_name, count(*) FROM attendance GROUP BY 1
            UNION ALL SELECT file_name, count(*) FROM assessments GROUP BY 1) n USING (file_name))""",
    "dim_students": "SELECT * FROM dim",
    "fact_attendance": "SELECT * FROM fact_att",
    "fact_assessments": "SELECT assessment_id, student_id, class_id, subject, score, max_score, "
                        "(pct_h::DECIMAL(9,0) / 100)::DECIMAL(5,2) AS score_percentage, assessment_date FROM fact_asm",
    "silver_rejects": "SELECT fact, record_id, reason FROM rejects WHERE reason IS NOT NULL",
    "rejects_summary": """
        SELECT r.fact, r.reason, count(*)::BIGINT AS rejected, (count(*) / any_value(t.n))::DOUBLE AS share
        FROM rejects r JOIN (SELECT fact, count(*) AS n FROM rejects GROUP BY 1) t USING (fact)
        WHERE r.reason IS NOT NULL GROUP BY 1, 2""",
    "class_daily_performance": f"SELECT {CLASS_DAY} FROM cdp",
    "student_performance_summary": "SELECT * FROM sps",
    "class_dashboard": "SELECT class_id, date, total_students, present_count, absent_count, "
                       "(attendance_rate * 100)::DECIMAL(5,2) AS attendance_rate_pct, assessment_count, avg_score "
                       "FROM cdp ORDER BY class_id, date LIMIT 20",
    "student_sample": "SELECT * FROM sps ORDER BY student_id LIMIT 20",
    "class_statistics": f"""
        SELECT class_id, count(*)::BIGINT AS total_days, {_mean_h('rate_h * 100')} AS avg_attendance_rate_pct,
               {_mean_h('score_h')} AS overall_avg_score, sum(present_count)::BIGINT AS total_present,
               sum(absent_count)::BIGINT AS total_absent
        FROM cdp GROUP BY class_id ORDER BY class_id""",
    "class_performance": f"SELECT {CLASS_DAY} FROM cdp ORDER BY class_id, date",
    "class_preview": f"SELECT {CLASS_DAY} FROM cdp ORDER BY class_id, date LIMIT 10",
    "student_preview": "SELECT student_id, class_id, student_name, total_attendance_days, present_days, "
                       "attendance_rate, total_assessments, avg_score FROM sps ORDER BY class_id, student_id LIMIT 10",
    "class_history": "SELECT class_id, date, total_students, students_with_attendance, present_count, absent_count, "
                     "rate_h::VARCHAR || '.0%' AS attendance_pct, "
                     "students_with_assessment, assessment_count, avg_score "
                     "FROM cdp WHERE class_id = 'CLASS-01' ORDER BY date DESC",
    "weekly_attendance": f"""
        SELECT class_id, date_trunc('week', date)::DATE AS week_start, sum(present_count)::BIGINT AS total_present,
               sum(absent_count)::BIGINT AS total_absent, {_mean_h('rate_h')} AS avg_attendance_rate
        FROM cdp GROUP BY 1, 2 ORDER BY 1, 2""",
    "low_attendance": "SELECT class_id, date, attendance_rate, present_count, absent_count FROM cdp "
                      "WHERE attendance_rate < 0.80 ORDER BY attendance_rate",
    "class_score_ranking": f"""
        SELECT class_id, {_mean_h('score_h')} AS overall_avg_score, count(DISTINCT date)::BIGINT AS days_with_assessments,
               sum(assessment_count)::BIGINT AS total_assessments
        FROM cdp WHERE assessment_count > 0 GROUP BY class_id ORDER BY overall_avg_score DESC""",
    "daily_trend": f"""
        SELECT date, count(DISTINCT class_id)::BIGINT AS active_classes, sum(present_count)::BIGINT AS total_present,
               sum(absent_count)::BIGINT AS total_absent, {_mean_h('rate_h')} AS avg_attendance,
               {_mean_h('score_h')} AS avg_score
        FROM cdp GROUP BY date ORDER BY date""",
    "class_day_lookup": f"SELECT {CLASS_DAY} FROM cdp WHERE class_id = 'CLASS-01' AND date = DATE '2025-09-03'",
    "layer_overview": """
        SELECT * FROM (VALUES
          ('bronze', 'students', (SELECT count(*) FROM students)),
          ('bronze', 'attendance', (SELECT count(*) FROM attendance)),
          ('bronze', 'assessments', (SELECT count(*) FROM assessments)),
          ('silver', 'dim_students', (SELECT count(*) FROM dim)),
          ('silver', 'fact_attendance', (SELECT count(*) FROM fact_att)),
          ('silver', 'fact_assessments', (SELECT count(*) FROM fact_asm)),
          ('gold', 'class_daily_performance', (SELECT count(*) FROM cdp)),
          ('gold', 'student_performance_summary', (SELECT count(*) FROM sps))
        ) t(layer, table_name, row_count)""",
    "check_student_ids": """
        SELECT file_name, count(*)::BIGINT AS lines,
               count(*) FILTER (WHERE NOT coalesce(regexp_full_match(student_id, 'S-[0-9]{4}'), false))::BIGINT AS invalid_ids
        FROM roster_rows GROUP BY file_name""",
    "check_status_values": """
        SELECT file_name, status, count(*)::BIGINT AS occurrences FROM attendance_rows
        WHERE status IS NULL OR status NOT IN ('PRESENT', 'ABSENT') GROUP BY file_name, status""",
    "check_class_ids": """
        SELECT class_id, count(*)::BIGINT AS students FROM students
        WHERE NOT coalesce(regexp_full_match(class_id, 'CLASS-[0-9]{2}'), false) GROUP BY class_id""",
    "check_grade_levels": "SELECT student_id, grade_level FROM students WHERE grade_level IS NULL OR grade_level <= 0",
    "check_orphans": """
        SELECT 'attendance' AS fact, attendance_id AS record_id, student_id FROM attendance
        WHERE student_id IS NULL OR student_id NOT IN (SELECT student_id FROM dim)
        UNION ALL
        SELECT 'assessments', assessment_id, student_id FROM assessments
        WHERE student_id IS NULL OR student_id NOT IN (SELECT student_id FROM dim)""",
    "check_required_columns": """
        SELECT file_name, dataset, missing FROM (
          SELECT file_name, dataset, list_sort(list_filter(
                   ['student_id','student_name','class_id','grade_level','enrollment_status','updated_at'],
                   lambda k: NOT list_contains(cols, k))) AS missing FROM files WHERE dataset = 'students'
          UNION ALL
          SELECT file_name, dataset, list_sort(list_filter(
                   ['attendance_id','student_id','attendance_date','status','created_at'],
                   lambda k: NOT list_contains(cols, k))) FROM files WHERE dataset = 'attendance'
          UNION ALL
          SELECT f.file_name, f.dataset,
                 coalesce(c.missing, ['assessment_date','assessment_id','created_at','max_score','score','student_id','subject'])
          FROM files f LEFT JOIN doc_checks c USING (file_name) WHERE f.dataset = 'assessments'
        ) WHERE len(missing) > 0""",
    "check_dates": """
        SELECT file_name, dataset, values_checked, invalid_dates FROM (
          SELECT file_name, 'attendance' AS dataset, count(*)::BIGINT AS values_checked,
                 count(*) FILTER (WHERE attendance_date IS NULL)::BIGINT AS invalid_dates
          FROM a_lines GROUP BY file_name
          UNION ALL
          SELECT file_name, 'assessments', count(*)::BIGINT, count(*) FILTER (WHERE assessment_date IS NULL)::BIGINT
          FROM rec_typed GROUP BY file_name
        ) WHERE invalid_dates > 0""",
    "check_score_ranges": """
        SELECT file_name, count(*)::BIGINT AS records,
               count(*) FILTER (WHERE score > max_score)::BIGINT AS above_max,
               count(*) FILTER (WHERE score < 0)::BIGINT AS negative,
               count(*) FILTER (WHERE max_score <= 0)::BIGINT AS non_positive_max
        FROM rec_typed GROUP BY file_name""",
    "assessment_doc_shapes": """
        SELECT d.file_name, coalesce(c.shape, 'invalid') AS shape, c.records::BIGINT AS records,
               coalesce(c.both_keys, false) AS both_keys
        FROM assessment_docs d LEFT JOIN doc_checks c USING (file_name)""",
    "parse_assessment_json": """
        SELECT file_name, record_no, shape, assessment_id, student_id, subject, score_text AS score,
               max_text AS max_score, date_text AS assessment_date, created_text AS created_at
        FROM rec_fields WHERE is_object""",
    "flatten_assessment_json": """
        SELECT file_name, record_no, assessment_id,
               json_extract_string(rec, '$.meta.term') AS meta_term,
               json_extract_string(rec, '$.meta.kind') AS meta_kind,
               json_extract_string(rec, '$.meta.grader.staff_id') AS meta_grader_staff_id,
               json_extract_string(rec, '$.comment') AS comment
        FROM rec_fields WHERE is_object""",
    "coerce_assessment_types": """
        SELECT file_name, record_no, assessment_id, student_id, subject, score, max_score, assessment_date, created_at,
               (score_text IS NOT NULL AND score IS NULL) OR (max_text IS NOT NULL AND max_score IS NULL)
               OR (date_text IS NOT NULL AND assessment_date IS NULL)
               OR (created_text IS NOT NULL AND created_at IS NULL) AS cast_failed
        FROM rec_typed""",
    "stamp_lineage": """
        SELECT f.dataset, l.file_name, l.line_no, f.received_at AS _ingested_at,
               regexp_extract(l.file_name, '[^/]*$') AS _source_file
        FROM (SELECT file_name, line_no FROM roster_rows UNION ALL SELECT file_name, line_no FROM attendance_rows) l
        JOIN landing_files f USING (file_name)""",
    "dedup_latest": """
        SELECT attendance_id, student_id, attendance_date, status, created_at, file_name, line_no FROM (
          SELECT a.*, row_number() OVER (PARTITION BY a.attendance_id
                   ORDER BY f.received_at DESC, a.file_name DESC, a.line_no DESC) AS rn
          FROM attendance_rows a JOIN landing_files f USING (file_name)
          WHERE a.attendance_id IS NOT NULL) WHERE rn = 1""",
}


def _key_check(scope: str, table: str, key: str) -> str:
    return (f"SELECT {scope} AS scope, {key} AS key_value, count(*)::BIGINT AS occurrences FROM {table} "
            f"GROUP BY 1, 2 HAVING count(*) > 1 OR {key} IS NULL")


_STORED_KEYS = {
    "ingest_students": ("students", "student_id"),
    "ingest_attendance": ("attendance", "attendance_id"),
    "ingest_assessments": ("assessments", "assessment_id"),
    "dim_students": ("dim", "student_id"),
    "fact_attendance": ("fact_att", "attendance_id"),
    "fact_assessments": ("fact_asm", "assessment_id"),
    "class_daily_performance": ("cdp", "CASE WHEN class_id IS NOT NULL AND date IS NOT NULL "
                                       "THEN class_id || '|' || strftime(date, '%Y-%m-%d') END"),
    "student_performance_summary": ("sps", "student_id"),
}

_MANDATORY = {
    "dim_students": ("dim", ("student_id", "student_name", "class_id", "grade_level", "enrollment_status")),
    "fact_attendance": ("fact_att", ("attendance_id", "attendance_date", "status")),
    "fact_assessments": ("fact_asm", ("assessment_id", "subject", "score", "max_score", "assessment_date")),
    "class_daily_performance": ("cdp", ("class_id", "date", "total_students", "students_with_attendance",
                                        "present_count", "absent_count", "attendance_rate",
                                        "students_with_assessment", "assessment_count", "avg_score")),
    "student_performance_summary": ("sps", ("student_id",)),
}

_NON_EMPTY = (("dim_students", "dim"), ("fact_attendance", "fact_att"), ("fact_assessments", "fact_asm"),
              ("class_daily_performance", "cdp"), ("student_performance_summary", "sps"))

_LAYERS = {
    "bronze": ("ingest_students", "ingest_attendance", "ingest_assessments"),
    "silver": ("dim_students", "fact_attendance", "fact_assessments"),
    "gold": ("class_daily_performance", "student_performance_summary"),
}


def _stored_key_checks(names) -> str:
    return " UNION ALL ".join(_key_check(f"'{n}'", *_STORED_KEYS[n]) for n in names)


def _not_null(names) -> str:
    parts = []
    for n in names:
        table, cols = _MANDATORY[n]
        for c in cols:
            parts.append(f"SELECT '{n}' AS table_name, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count FROM {table}")
    return " UNION ALL ".join(parts)


def _counts(names=None) -> str:
    return " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS row_count"
        for n, t in _NON_EMPTY if names is None or n in names
    )


_INCOMING_KEYS = " UNION ALL ".join([
    _key_check("file_name", "roster_rows", "student_id"),
    _key_check("file_name", "attendance_rows", "attendance_id"),
    _key_check("file_name", "(SELECT * FROM rec_fields WHERE is_object)", "assessment_id"),
])

_ROSTER_KEPT = """(SELECT * FROM (
      SELECT l.*, f.received_at, row_number() OVER (PARTITION BY l.file_name, l.student_id
               ORDER BY l.updated_at DESC NULLS LAST, l.line_no DESC) AS rn
      FROM r_lines l JOIN r_files f USING (file_name) WHERE f.reason IS NULL) WHERE rn = 1)"""


def _rule(layer, rule, severity, expr):
    return (f"SELECT '{layer}' AS layer, '{rule}' AS rule, '{severity}' AS severity, "
            f"coalesce(({expr}), 0)::BIGINT AS violations")


_BRONZE_RULES = [
    ("student_id_pattern", "warning",
     "SELECT count(*) FROM roster_rows WHERE NOT coalesce(regexp_full_match(student_id, 'S-[0-9]{4}'), false)"),
    ("accepted_status", "warning",
     "SELECT count(*) FROM attendance_rows WHERE status IS NULL OR status NOT IN ('PRESENT', 'ABSENT')"),
    ("score_above_max", "warning", "SELECT count(*) FROM rec_typed WHERE score > max_score"),
    ("negative_score", "warning", "SELECT count(*) FROM rec_typed WHERE score < 0"),
    ("positive_max_score", "warning", "SELECT count(*) FROM rec_typed WHERE max_score <= 0"),
    ("class_id_format", "warning",
     "SELECT count(*) FROM students WHERE NOT coalesce(regexp_full_match(class_id, 'CLASS-[0-9]{2}'), false)"),
    ("positive_grade", "warning", "SELECT count(*) FROM students WHERE grade_level IS NULL OR grade_level <= 0"),
    ("valid_date", "warning",
     "SELECT (SELECT count(*) FROM a_lines WHERE attendance_date IS NULL) "
     "+ (SELECT count(*) FROM rec_typed WHERE assessment_date IS NULL)"),
    ("orphan_student", "warning",
     "SELECT (SELECT count(*) FROM attendance WHERE student_id IS NULL OR student_id NOT IN (SELECT student_id FROM dim)) "
     "+ (SELECT count(*) FROM assessments WHERE student_id IS NULL OR student_id NOT IN (SELECT student_id FROM dim))"),
    ("required_columns", "error",
     "SELECT (SELECT count(*) FROM files WHERE dataset = 'students' AND NOT list_has_all(cols, "
     "['student_id','student_name','class_id','grade_level','enrollment_status','updated_at'])) "
     "+ (SELECT count(*) FROM files WHERE dataset = 'attendance' AND NOT list_has_all(cols, "
     "['attendance_id','student_id','attendance_date','status','created_at'])) "
     "+ (SELECT count(*) FROM files f LEFT JOIN doc_checks c USING (file_name) "
     "WHERE f.dataset = 'assessments' AND (c.missing IS NULL OR len(c.missing) > 0))"),
    ("primary_key", "error", f"SELECT count(*) FROM ({_stored_key_checks(_LAYERS['bronze'])})"),
]


def _layer_rules(layer):
    names = _LAYERS[layer]
    rules = [
        _rule(layer, "primary_key", "error", f"SELECT count(*) FROM ({_stored_key_checks(names)})"),
        _rule(layer, "not_null", "error", f"SELECT sum(null_count) FROM ({_not_null(names)})"),
        _rule(layer, "non_empty", "error", f"SELECT count(*) FILTER (WHERE row_count = 0) FROM ({_counts(names)})"),
    ]
    if layer == "silver":
        rules.append(_rule("silver", "silver_rejects", "warning", "SELECT count(*) FROM rejects WHERE reason IS NOT NULL"))
    return rules


_QUALITY = " UNION ALL ".join(
    [_rule("bronze", r, sev, e) for r, sev, e in _BRONZE_RULES] + _layer_rules("silver") + _layer_rules("gold")
)

_INGEST_ROWS = """
    SELECT 'students' AS dataset, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS files_loaded,
           count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS files_failed,
           coalesce(sum(rows_read) FILTER (WHERE reason IS NULL), 0)::BIGINT AS rows FROM r_files
    UNION ALL
    SELECT 'attendance', count(*) FILTER (WHERE reason IS NULL), count(*) FILTER (WHERE reason IS NOT NULL),
           (SELECT count(*) FROM attendance) FROM a_files
    UNION ALL
    SELECT 'assessments', count(*) FILTER (WHERE reason IS NULL), count(*) FILTER (WHERE reason IS NOT NULL),
           (SELECT count(*) FROM assessments) FROM s_files"""

_MODEL_ROWS = """
    SELECT 'transformation' AS stage, 'dim_students' AS table_name, (SELECT count(*) FROM dim)::BIGINT AS row_count
    UNION ALL SELECT 'transformation', 'fact_attendance', (SELECT count(*) FROM fact_att)
    UNION ALL SELECT 'transformation', 'fact_assessments', (SELECT count(*) FROM fact_asm)
    UNION ALL SELECT 'analytics', 'class_daily_performance', (SELECT count(*) FROM cdp)
    UNION ALL SELECT 'analytics', 'student_performance_summary', (SELECT count(*) FROM sps)"""

QUERY_TAILS.update({
    "class_subject_scores": f"""
        SELECT class_id, subject, count(*)::BIGINT AS assessments, count(DISTINCT student_id)::BIGINT AS students,
               {_mean_h('pct_h')} AS avg_score
        FROM fact_asm WHERE class_id IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2""",
    "late_attendance": """
        SELECT file_name, min(_ingested_at)::DATE AS received_date, count(*)::BIGINT AS rows,
               count(*) FILTER (WHERE date_diff('day', attendance_date, _ingested_at::DATE) > 7)::BIGINT AS late_rows,
               min(attendance_date) AS oldest_date
        FROM attendance GROUP BY 1""",
    "roster_changes": f"""
        SELECT file_name, student_id, old_class_id, new_class_id, old_status, new_status FROM (
          SELECT file_name, student_id, class_id AS new_class_id, enrollment_status AS new_status,
                 grade_level, student_name,
                 lag(class_id) OVER w AS old_class_id, lag(enrollment_status) OVER w AS old_status,
                 lag(grade_level) OVER w AS old_grade, lag(student_name) OVER w AS old_name,
                 lag(1) OVER w AS seen
          FROM {_ROSTER_KEPT} WINDOW w AS (PARTITION BY student_id ORDER BY received_at, file_name))
        WHERE seen IS NOT NULL AND (old_class_id IS DISTINCT FROM new_class_id OR old_status IS DISTINCT FROM new_status
              OR old_grade IS DISTINCT FROM grade_level OR old_name IS DISTINCT FROM student_name)""",
    "insert_values": f"""
        SELECT {CLASS_DAY} FROM cdp
        UNION ALL SELECT 'CLASS-01', DATE '2025-01-10', 30, 28, 25, 3, 0.89::DECIMAL(5,2), 18, 22, 74.50::DECIMAL(5,2)""",
    "late_replay": """
        SELECT * FROM (VALUES
          ('students', (SELECT count(*) FROM students)::BIGINT, (SELECT count(*) FROM students)::BIGINT, 0::BIGINT, NULL::BIGINT),
          ('attendance', (SELECT count(*) FROM attendance), (SELECT count(*) FROM attendance), 0,
             (SELECT count(*) FROM attendance WHERE date_diff('day', attendance_date, _ingested_at::DATE) > 7)),
          ('assessments', (SELECT count(*) FROM assessments), (SELECT count(*) FROM assessments), 0,
             (SELECT count(*) FROM assessments WHERE date_diff('day', assessment_date, _ingested_at::DATE) > 7))
        ) t(dataset, rows_first_pass, rows_after_replay, changed_rows, late_rows)""",
    "refresh_class_daily_incremental": f"SELECT {CLASS_DAY} FROM cdp",
    "run_transformations": "SELECT table_name, row_count FROM (" + _MODEL_ROWS + ") WHERE stage = 'transformation'",
    "run_analytics": "SELECT table_name, row_count FROM (" + _MODEL_ROWS + ") WHERE stage = 'analytics'",
    "rebuild_models": "SELECT * FROM (" + _MODEL_ROWS + ")",
    "daily_ingest": "SELECT * FROM (" + _INGEST_ROWS + ")",
    "warehouse_run": "SELECT 'ingestion' AS stage, dataset AS table_name, rows AS row_count FROM (" + _INGEST_ROWS
                     + ") UNION ALL SELECT * FROM (" + _MODEL_ROWS + ")",
    "check_primary_keys": _INCOMING_KEYS + " UNION ALL " + _stored_key_checks(_STORED_KEYS),
    "check_not_null": _not_null(_MANDATORY),
    "check_non_empty": _counts(),
    "quality_report": f"SELECT *, violations = 0 AS passed FROM ({_QUALITY})",
})


def expected_sql() -> dict[str, str]:
    """Full DuckDB statements keyed by query name."""
    return {name: f"WITH {WAREHOUSE_CTES}\n{tail}" for name, tail in QUERY_TAILS.items()}
