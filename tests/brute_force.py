"""A slow, obvious re-implementation of the loads and models, for tests only.

It replays the landed files one at a time in landing order with plain Python
dictionaries, exactly as the load rules read, then builds Silver and Gold with
``Decimal`` arithmetic. The Spark jobs compute the same results set-based; tests
compare the two on real and deliberately odd landing tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

ROSTER = ("student_id", "student_name", "class_id", "grade_level", "enrollment_status", "updated_at")
ATTEND = ("attendance_id", "student_id", "attendance_date", "status", "created_at")
ASSESS = ("assessment_id", "student_id", "subject", "score", "max_score", "assessment_date", "created_at")

DATE_RE = re.compile(r"\d{4}-\d{2}-\d{2}")
TS_RE = re.compile(r"(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})")
TS_OFF_RE = re.compile(r"(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?")


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def parse_date(s):
    s = _none(s)
    if s is None or not DATE_RE.fullmatch(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def parse_ts(s, offset=False):
    s = _none(s)
    if s is None:
        return None
    m = (TS_OFF_RE if offset else TS_RE).fullmatch(s)
    if not m:
        return None
    try:
        return dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}")
    except ValueError:
        return None


def parse_int(s):
    s = _none(s)
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?\d+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def base(name):
    return name.rsplit("/", 1)[-1]


def q2(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


class Written(str):
    """A JSON number as its document has it."""


def json_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def doc_records(body):
    """(shape, records or None, both_keys); records None when no array is chosen."""
    try:
        v = json.loads(body, parse_float=Written, parse_int=Written)
    except (ValueError, TypeError):
        return "invalid", None, False
    if isinstance(v, list):
        return "array", v, False
    if isinstance(v, dict):
        both = "data" in v and "assessments" in v
        if "data" in v:
            c = v["data"]
            return "data", c if isinstance(c, list) else None, both
        if "assessments" in v:
            c = v["assessments"]
            return "assessments", c if isinstance(c, list) else None, both
        return "object", [v], both
    return "invalid", None, False


def _trunc(v):
    """A number without its fraction, or a text that is an integer."""
    if isinstance(v, Written):
        t = math.trunc(Decimal(v))
    elif isinstance(v, str) and re.fullmatch(r"[+-]?\d+", v, re.ASCII):
        t = int(v)
    else:
        return None
    return t if -(2**31) <= t < 2**31 else None


RECORD_FAULTS = {
    "null_key": lambda r: r.get("assessment_id") is None,
    "bad_integer": lambda r: _trunc(r.get("score")) is None or _trunc(r.get("max_score")) is None,
    "bad_date": lambda r: parse_date(json_text(r.get("assessment_date"))) is None,
    "bad_timestamp": lambda r: r.get("created_at") is not None and parse_ts(json_text(r["created_at"]), True) is None,
}


class Simulation:
    """Replays a landing folder file by file, but for the files that ``skip`` names.

    With ``repair``, files come without their bad lines. ``origins`` has the file and line of each stored row.

    ``classes`` and ``states`` have each student's stored class and row after every file that holds the student, and
    ``copies`` what each loaded file would have stored of a fact.
    """

    def __init__(self, folder: str, skip=lambda file: False, repair: bool = False):
        self.repair, self.origins, self.states = repair, {}, defaultdict(list)

        def rd(name):
            return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))

        self.files = rd("landing_files").sort_values(["received_at", "file_name"], kind="stable")
        self.roster = {k: g for k, g in rd("roster_rows").groupby("file_name")}
        self.att = {k: g for k, g in rd("attendance_rows").groupby("file_name")}
        self.docs = dict(rd("assessment_docs")[["file_name", "body"]].itertuples(index=False))
        self.students, self.attendance, self.assessments = {}, {}, {}
        self.outcomes = []
        self.classes, self.copies = defaultdict(list), defaultdict(list)
        for f in self.files.itertuples(index=False):
            if not skip(f):
                self._load(f)

    def _header_missing(self, header, required):
        cols = [c.strip(" ") for c in header.split(",")] if _none(header) is not None else []
        return [c for c in required if c not in cols]

    def _load(self, f):
        ds, name = f.dataset, f.file_name
        received = pd.Timestamp(f.received_at).to_pydatetime()
        if ds == "students":
            lines = self.roster.get(name, pd.DataFrame(columns=["line_no", *ROSTER]))
            reason = None
            rows = []
            for r in lines.itertuples(index=False):
                sid = _none(r.student_id)
                rows.append(dict(
                    line_no=r.line_no, student_id=sid, student_name=_none(r.student_name), class_id=_none(r.class_id),
                    grade_level=parse_int(r.grade_level), enrollment_status=_none(r.enrollment_status),
                    updated_at=parse_ts(r.updated_at), _raw_ts=_none(r.updated_at),
                ))
            if self.repair:
                rows = [r for r in rows if r["student_id"] is not None and r["student_id"].strip(" ") and r["grade_level"] is not None
                        and (r["_raw_ts"] is None or r["updated_at"] is not None)]
            if self._header_missing(f.header, ROSTER):
                reason = "missing_column"
            elif any(r["student_id"] is None or r["student_id"].strip(" ") == "" for r in rows):
                reason = "null_key"
            elif any(r["grade_level"] is None for r in rows):
                reason = "bad_integer"
            elif any(r["_raw_ts"] is not None and r["updated_at"] is None for r in rows):
                reason = "bad_timestamp"
            added = 0
            if reason is None:
                best = {}
                for r in rows:
                    k = (r["updated_at"] is not None, r["updated_at"] or dt.datetime.min, r["line_no"])
                    if r["student_id"] not in best or k > best[r["student_id"]][0]:
                        best[r["student_id"]] = (k, r)
                for sid, (_, r) in best.items():
                    if sid not in self.students:
                        added += 1
                    self.classes[sid].append((received.date(), r["class_id"] if r["class_id"] is not None else "UNKNOWN"))
                    self.students[sid] = {c: r[c] for c in ROSTER} | {"_ingested_at": received, "_source_file": base(name)}
                    self.states[sid].append((received.date(), self.students[sid]))
                    self.origins["students", sid] = (name, r["line_no"])
            self.outcomes.append((name, ds, received, "loaded" if reason is None else "failed", reason,
                                  len(rows), added, len(self.students)))
        elif ds == "attendance":
            lines = self.att.get(name, pd.DataFrame(columns=["line_no", *ATTEND]))
            rows = []
            for r in lines.itertuples(index=False):
                rows.append(dict(
                    line_no=r.line_no, attendance_id=_none(r.attendance_id), student_id=_none(r.student_id),
                    attendance_date=parse_date(r.attendance_date), status=_none(r.status),
                    created_at=parse_ts(r.created_at), _raw_ts=_none(r.created_at),
                ))
            if self.repair:
                rows = [r for r in rows if r["attendance_id"] is not None and r["attendance_id"].strip(" ") and r["attendance_date"] is not None
                        and (r["_raw_ts"] is None or r["created_at"] is not None)]
            reason = None
            if self._header_missing(f.header, ATTEND):
                reason = "missing_column"
            elif any(r["attendance_id"] is None or r["attendance_id"].strip(" ") == "" for r in rows):
                reason = "null_key"
            elif any(r["attendance_date"] is None for r in rows):
                reason = "bad_date"
            elif any(r["_raw_ts"] is not None and r["created_at"] is None for r in rows):
                reason = "bad_timestamp"
            added = 0
            if reason is None:
                best = {}
                for r in rows:
                    k = (r["created_at"] is None, r["created_at"] or dt.datetime.min, r["line_no"])
                    if r["attendance_id"] not in best or k < best[r["attendance_id"]][0]:
                        best[r["attendance_id"]] = (k, r)
                for aid, (_, r) in best.items():
                    self.copies["attendance", aid].append((name, r))
                    if aid not in self.attendance:
                        added += 1
                        self.attendance[aid] = {c: r[c] for c in ATTEND} | {
                            "_ingested_at": received, "_source_file": base(name)}
                        self.origins["attendance", aid] = (name, r["line_no"])
            self.outcomes.append((name, ds, received, "loaded" if reason is None else "failed", reason,
                                  len(rows), added, len(self.attendance)))
        else:
            shape, recs, _ = doc_records(self.docs.get(name))
            rows_read = None if shape == "invalid" else (len(recs) if recs is not None else 0)
            reason = None
            if shape == "invalid" or (recs is not None and any(not isinstance(r, dict) for r in recs)):
                reason = "invalid_json"
            elif not recs:
                reason = "no_records"
            else:
                keys = set().union(*[r.keys() for r in recs])
                if any(k not in keys for k in ASSESS):
                    reason = "missing_column"
                elif not self.repair:
                    reason = next((fault for fault, broken in RECORD_FAULTS.items() if any(map(broken, recs))), None)
            added = 0
            if reason is None:
                best = {}
                for i, r in enumerate(recs):
                    if any(broken(r) for broken in RECORD_FAULTS.values()):
                        continue
                    row = dict(
                        assessment_id=json_text(r["assessment_id"]), student_id=json_text(r.get("student_id")),
                        subject=json_text(r.get("subject")), score=_trunc(r["score"]), max_score=_trunc(r["max_score"]),
                        assessment_date=parse_date(json_text(r["assessment_date"])),
                        created_at=parse_ts(json_text(r.get("created_at")), True),
                    )
                    k = (row["created_at"] is None, row["created_at"] or dt.datetime.min, i)
                    if row["assessment_id"] not in best or k < best[row["assessment_id"]][0]:
                        best[row["assessment_id"]] = (k, row)
                for aid, (_, row) in best.items():
                    self.copies["assessments", aid].append((name, row))
                    if aid not in self.assessments:
                        added += 1
                        self.assessments[aid] = row | {"_ingested_at": received, "_source_file": base(name)}
                        self.origins["assessments", aid] = (name, best[aid][0][2] + 1)
            self.outcomes.append((name, ds, received, "loaded" if reason is None else "failed", reason,
                                  rows_read, added, len(self.assessments)))

    # ------------------------------------------------------------------ models

    def dim(self):
        out = {}
        for sid, r in self.students.items():
            st = r["enrollment_status"]
            st = st.strip(" ").upper() if st is not None else "UNKNOWN"
            out[sid] = dict(
                student_id=sid,
                student_name=r["student_name"] if r["student_name"] is not None else "UNKNOWN",
                class_id=r["class_id"] if r["class_id"] is not None else "UNKNOWN",
                grade_level=r["grade_level"] if r["grade_level"] is not None else 0,
                enrollment_status=st, is_active=st == "ACTIVE", updated_at=r["updated_at"],
            )
        return out

    def facts(self):
        dim = self.dim()
        att, asm = [], []
        for aid, r in self.attendance.items():
            st = r["status"].strip(" ").upper() if r["status"] is not None else None
            if st in ("PRESENT", "ABSENT") and r["attendance_date"] is not None:
                cls = dim[r["student_id"]]["class_id"] if r["student_id"] in dim else None
                att.append(dict(attendance_id=aid, student_id=r["student_id"], class_id=cls,
                                attendance_date=r["attendance_date"], status=st, is_present=st == "PRESENT"))
        for aid, r in self.assessments.items():
            if r["max_score"] > 0 and 0 <= r["score"] <= r["max_score"] and r["assessment_date"] is not None:
                cls = dim[r["student_id"]]["class_id"] if r["student_id"] in dim else None
                pct = q2(Decimal(100 * r["score"]) / Decimal(r["max_score"]))
                asm.append(dict(assessment_id=aid, student_id=r["student_id"], class_id=cls,
                                subject=r["subject"] if r["subject"] is not None else "UNKNOWN",
                                score=r["score"], max_score=r["max_score"], score_percentage=pct,
                                assessment_date=r["assessment_date"]))
        return dim, att, asm

    def class_days(self):
        dim, att, asm = self.facts()
        size = defaultdict(int)
        for d in dim.values():
            if d["is_active"]:
                size[d["class_id"]] += 1
        a = defaultdict(lambda: [set(), set(), set()])
        for r in att:
            if r["class_id"] is None or r["student_id"] is None:
                continue
            g = a[(r["class_id"], r["attendance_date"])]
            g[0].add(r["student_id"])
            (g[1] if r["status"] == "PRESENT" else g[2]).add(r["student_id"])
        s = defaultdict(lambda: [set(), 0, []])
        for r in asm:
            if r["class_id"] is None:
                continue
            g = s[(r["class_id"], r["assessment_date"])]
            if r["student_id"] is not None:
                g[0].add(r["student_id"])
            g[1] += 1
            g[2].append(r["score_percentage"])
        out = {}
        for key in set(a) | set(s):
            ga, gs = a.get(key), s.get(key)
            swa = len(ga[0]) if ga else 0
            pres = len(ga[1]) if ga else 0
            absn = len(ga[2]) if ga else 0
            out[key] = dict(
                class_id=key[0], date=key[1], total_students=size.get(key[0], 0),
                students_with_attendance=swa, present_count=pres, absent_count=absn,
                attendance_rate=q2(Decimal(pres) / Decimal(swa)) if swa else Decimal("0.00"),
                students_with_assessment=len(gs[0]) if gs else 0, assessment_count=gs[1] if gs else 0,
                avg_score=q2(sum(gs[2]) / Decimal(len(gs[2]))) if gs else Decimal("0.00"),
            )
        return out

    def student_summary(self):
        dim, att, asm = self.facts()
        days = defaultdict(lambda: defaultdict(set))
        for r in att:
            days[r["student_id"]][r["attendance_date"]].add(r["status"])
        scores = defaultdict(list)
        for r in asm:
            scores[r["student_id"]].append(r)
        out = {}
        for sid, d in dim.items():
            dd = days.get(sid, {})
            tot = len(dd)
            pres = sum(1 for v in dd.values() if "PRESENT" in v)
            absn = sum(1 for v in dd.values() if "ABSENT" in v)
            sc = scores.get(sid, [])
            out[sid] = dict(
                student_id=sid, class_id=d["class_id"], student_name=d["student_name"],
                total_attendance_days=tot, present_days=pres, absent_days=absn,
                attendance_rate=q2(Decimal(pres) / Decimal(tot)) if tot else None,
                total_assessments=len(sc),
                avg_score=q2(sum(r["score_percentage"] for r in sc) / Decimal(len(sc))) if sc else None,
                min_score=min(r["score"] for r in sc) if sc else None,
                max_score=max(r["score"] for r in sc) if sc else None,
            )
        return out
