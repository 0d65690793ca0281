"""Certification and training compliance.

Exam attempts are matched to people by trimmed, lower-cased e-mail. Passing
rows have grade 'pass' in any case. Requirements, credential maps and course
lists are parameters.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.dates import as_date, months_between_boundaries
from quotaflow.functions.text import blank_to_null, norm_email, norm_label, not_true, prefix_before, text_is_true

# Exam-code prefixes and the credential each one certifies.
CREDENTIALS = {"ACE-": "Associate", "ARP-": "Professional", "EXP-": "Expert", "CLD-": "Cloud"}
# Staff credentials older than this many days before as_of are not reported.
STAFF_LOOKBACK_DAYS = 730
# Courses shown as columns of the wide accreditation table, in order.
WIDE_COURSES = ("ACE-100", "ACE-200", "ARP-300", "EXP-400", "CLD-150")
# Reminder window around as_of for expiring credentials, in days.
REMIND_DAYS = 90


def exam_rows(exams: DataFrame) -> DataFrame:
    """Distinct attempts with ``person`` (normalised e-mail) and ``is_pass``."""
    return exams.distinct().select(
        "*",
        norm_email("person_email").alias("person"),
        (norm_label("grade") == "pass").alias("is_pass"),
    )


def passes(exams: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Passing attempts with a person, optionally dated on or before ``as_of``."""
    p = exam_rows(exams).filter(F.coalesce(F.col("is_pass"), F.lit(False)) & F.col("person").isNotNull())
    if as_of is not None:
        p = p.filter(F.col("exam_date") <= as_date(as_of))
    return p


def credential_of(code: Column, credentials: dict[str, str] = CREDENTIALS) -> Column:
    out = None
    for prefix, name in credentials.items():
        cond = code.startswith(prefix)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def roster_emails(roster: DataFrame) -> DataFrame:
    return roster.select("employee_id", norm_email("email").alias("person")).filter(F.col("person").isNotNull())


def cert_latest(
    exams: DataFrame, roster: DataFrame, as_of: _dt.date | str,
    credentials: dict[str, str] = CREDENTIALS, staff_lookback_days: int = STAFF_LOOKBACK_DAYS,
) -> DataFrame:
    """Newest passed credential per person; staff credentials only within the lookback."""
    p = passes(exams, as_of).withColumn("credential", credential_of(F.col("exam_code"), credentials))
    p = p.filter(F.col("credential").isNotNull())
    best = p.groupBy("person", "credential").agg(
        F.max(F.struct("exam_date", "event_id", "exam_code", "expires_on")).alias("b")
    )
    staff = roster_emails(roster).select(F.col("person").alias("_staff")).distinct()
    j = best.join(staff, best["person"] == staff["_staff"], "left")
    is_staff = F.col("_staff").isNotNull()
    recent = F.col("b.exam_date") >= F.date_sub(as_date(as_of), staff_lookback_days)
    return j.filter(~is_staff | recent).select(
        "person", "credential",
        F.col("b.exam_code").alias("exam_code"),
        F.col("b.exam_date").alias("exam_date"),
        F.col("b.expires_on").alias("expires_on"),
        is_staff.alias("is_staff"),
    )


def cert_sequence(exams: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Attempt numbering and first / latest dates per person, with an expiry flag.

    Per-person dates and first-in-category come from aggregates. The attempt
    number is the count of the person's attempts on earlier days plus the
    attempt's place within its day (by event id): the earlier-days count is
    a running sum over per-day totals, and the ordered window only spans one
    person's attempts of one day, so a person with a very long history is
    never sorted in a single task.
    """
    e = exam_rows(exams).filter(F.col("person").isNotNull()).withColumn(
        "category", prefix_before("exam_code", "-")
    )
    order = F.struct("exam_date", "event_id")
    first_cat = e.groupBy("person", "category").agg(F.min(order).alias("_first_cat"))
    days = e.groupBy("person", "exam_date").agg(F.count(F.lit(1)).alias("_n"))
    # First and latest dates come from the per-day totals, which are already
    # shuffled by person for the running offsets.
    per_person = days.groupBy("person").agg(
        F.min("exam_date").alias("first_date"), F.max("exam_date").alias("latest_date")
    )
    earlier = Window.partitionBy("person").orderBy("exam_date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("person", "exam_date", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    in_day = Window.partitionBy("person", "exam_date").orderBy("event_id")
    numbered = e.select("event_id", "person", "category", "exam_date", "expires_on", order.alias("_k"),
                        F.row_number().over(in_day).alias("_in_day"))
    j = numbered.join(offsets, ["person", "exam_date"]).join(per_person, "person").join(first_cat, ["person", "category"])
    attempt_no = (F.col("_before") + F.col("_in_day")).cast("int")
    return j.select(
        "event_id", "person",
        attempt_no.alias("attempt_no"),
        "first_date", "latest_date",
        (attempt_no == 1).cast("int").alias("first_ever"),
        (F.col("_k") == F.col("_first_cat")).cast("int").alias("first_in_category"),
        F.coalesce(F.col("expires_on") <= as_date(as_of), F.lit(False)).cast("int").alias("expired"),
    )


def cert_counts(exams: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct passed exam codes per roster employee and issuer prefix."""
    p = passes(exams).select("person", "exam_code", prefix_before("exam_code", "-").alias("issuer"))
    r = roster_emails(roster)
    return p.join(r, "person").groupBy("employee_id", "issuer").agg(
        F.count_distinct("exam_code").alias("cert_count")
    )


def latest_pass(exams: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Per (person, exam_code): the latest passing date (ties: highest event id) and its expiry."""
    return passes(exams, as_of).groupBy("person", "exam_code").agg(
        F.max(F.struct("exam_date", "event_id", "expires_on")).alias("b")
    ).select(
        "person", "exam_code",
        F.col("b.exam_date").alias("last_passed"),
        F.col("b.expires_on").alias("expires_on"),
    )


def accreditation_matrix(roster: DataFrame, exams: DataFrame, as_of: _dt.date | str, remind_days: int = REMIND_DAYS) -> DataFrame:
    """Every roster employee by every exam code, with latest completion and reminder.

    The full grid is what is asked for, so the roster is cross-joined with the
    distinct codes.
    """
    courses = exams.filter(F.col("exam_code").isNotNull()).select(F.col("exam_code").alias("course")).distinct()
    grid = roster.select("employee_id", norm_email("email").alias("person")).crossJoin(courses)
    lp = latest_pass(exams, as_of).withColumnRenamed("exam_code", "course")
    j = grid.join(lp, ["person", "course"], "left")
    d = as_date(as_of)
    remind = F.coalesce(F.abs(F.datediff(F.col("expires_on"), d)) <= remind_days, F.lit(False))
    return j.select(
        "employee_id", "course", F.col("last_passed").alias("last_completed"),
        F.col("last_passed").isNotNull().cast("int").alias("completed"),
        (remind & F.col("last_passed").isNotNull()).cast("int").alias("remind"),
    )


def accreditation_wide(exams: DataFrame, courses: tuple[str, ...] = WIDE_COURSES) -> DataFrame:
    """One row per person with a pass among ``courses``; one latest-date column per course."""
    p = passes(exams).filter(F.col("exam_code").isin(*courses))
    cols = [
        F.max(F.when(F.col("exam_code") == c, F.col("exam_date"))).alias(c.lower().replace("-", "_"))
        for c in courses
    ]
    return p.groupBy("person").agg(*cols)


# Training requirements: role (lower-cased) -> (course, grace days, valid years).
DEFAULT_REQUIREMENTS = (
    ("systems engineer", "ACE-100", 90, 2),
    ("systems engineer", "ARP-300", 180, 3),
)


def requirements_frame(spark, requirements=DEFAULT_REQUIREMENTS) -> DataFrame:
    return spark.createDataFrame(
        list(requirements), "role_key string, course string, grace_days int, valid_years int"
    )


def training_status(
    roster: DataFrame, exams: DataFrame, requirements: DataFrame, as_of: _dt.date | str
) -> DataFrame:
    """Per employee and required course: last pass, months since and status.

    Not taken: 'Onboarding' within the grace days after hire, else
    'Incompleted'. Taken m months ago with validity V years: 'Completed' when
    m < 12V - 3, 'Expire soon' when m <= 12V, else 'Expired'. With validity
    NULL a course never expires.
    """
    d = as_date(as_of)
    r = roster.select("employee_id", norm_email("email").alias("person"), norm_label("role").alias("role_key"), "hire_date")
    req = r.join(requirements, "role_key")
    lp = latest_pass(exams, as_of).select("person", F.col("exam_code").alias("course"), "last_passed")
    ever = passes(exams).select("person", F.col("exam_code").alias("course")).distinct().withColumn("_ever", F.lit(True))
    j = req.join(lp, ["person", "course"], "left").join(ever, ["person", "course"], "left")
    m = months_between_boundaries(F.col("last_passed"), d)
    valid_months = F.col("valid_years") * 12
    in_grace = F.coalesce(F.datediff(d, F.col("hire_date")) <= F.col("grace_days"), F.lit(False))
    status = (
        F.when(F.col("last_passed").isNull() & in_grace, F.lit("Onboarding"))
        .when(F.col("last_passed").isNull(), F.lit("Incompleted"))
        .when(valid_months.isNull() | (m < valid_months - 3), F.lit("Completed"))
        .when(m <= valid_months, F.lit("Expire soon"))
        .otherwise(F.lit("Expired"))
    )
    return j.select(
        "employee_id", "course", "last_passed", m.cast("int").alias("months_since"), status.alias("status"),
        F.coalesce(F.col("_ever"), F.lit(False)).alias("has_pass"),
    )


def training_required(status: DataFrame) -> DataFrame:
    """Per course: employees counted as required and as completed."""
    required = (F.col("status") != "Onboarding") | F.col("has_pass")
    completed = F.col("status").isin("Completed", "Expire soon")
    return status.groupBy("course").agg(
        F.count(F.when(required, F.lit(1))).alias("required_count"),
        F.count(F.when(completed, F.lit(1))).alias("completed_count"),
    )


# Attendance statuses that do not count as attending a campaign or event.
NOT_ATTENDED = ("cancelled", "no show", "didn't attend")


def training_log(
    exams: DataFrame,
    attendance: DataFrame | None = None,
    paths: DataFrame | None = None,
    courses: DataFrame | None = None,
) -> DataFrame:
    """One training log: exam attempts plus any other sources given.

    Columns: person, activity_type, activity, activity_date, outcome and
    source. Exams give 'Passed', 'Failed' or 'Unknown'. ``attendance``
    (person_email, campaign, attended_on, status) adds campaign attendance
    except cancellations and no-shows; ``paths`` (person_email, path,
    completed_on) and ``courses`` (person_email, course, completed_on) add
    completed learning paths and courses. E-mails are trimmed and
    lower-cased; identical entries are kept once.
    """
    grade = norm_label("grade")
    log = exam_rows(exams).filter(F.col("person").isNotNull()).select(
        "person",
        F.lit("Exam").alias("activity_type"),
        F.col("exam_code").alias("activity"),
        F.col("exam_date").alias("activity_date"),
        F.when(grade == "pass", F.lit("Passed")).when(grade == "fail", F.lit("Failed")).otherwise(F.lit("Unknown")).alias("outcome"),
        F.lit("exams").alias("source"),
    )
    if attendance is not None:
        log = log.unionByName(attendance.filter(
            ~F.coalesce(norm_label("status").isin(*NOT_ATTENDED), F.lit(False))
        ).select(
            norm_email("person_email").alias("person"), F.lit("Campaign").alias("activity_type"),
            F.col("campaign").alias("activity"), F.col("attended_on").alias("activity_date"),
            F.lit("Attended").alias("outcome"), F.lit("attendance").alias("source"),
        ))
    for frame, kind, name_col, source in ((paths, "Learning Path", "path", "paths"), (courses, "Course", "course", "courses")):
        if frame is not None:
            log = log.unionByName(frame.filter(F.col("completed_on").isNotNull()).select(
                norm_email("person_email").alias("person"), F.lit(kind).alias("activity_type"),
                F.col(name_col).alias("activity"), F.col("completed_on").alias("activity_date"),
                F.lit("Completed").alias("outcome"), F.lit(source).alias("source"),
            ))
    return log.filter(F.col("person").isNotNull()).distinct()


def contact_trainings(contacts: DataFrame) -> DataFrame:
    """Trainings of partner contacts in the columns of ``training_log``, from their nested lists.

    Campaigns count when they are trainings and the contact neither cancelled
    nor stayed away; without a status nobody knows. Paths and courses
    count when completed. All lists become one, so contacts are read once.
    """
    def entry(kind, activity, day, outcome, source):
        return F.struct(
            kind.alias("activity_type"), activity.alias("activity"), F.to_date(day).alias("activity_date"),
            F.lit(outcome).alias("outcome"), F.lit(source).alias("source"),
        )

    attended = F.filter("campaigns", lambda c: blank_to_null(c["training_track"]).isNotNull() & ~norm_label(c["status"]).isin(*NOT_ATTENDED))
    completed = F.filter("learning", lambda x: text_is_true(x["completed"]))
    kind = lambda x: F.when(x["kind"] == "Path", "Learning Path").otherwise(x["kind"])
    entries = F.concat(
        F.coalesce(F.transform(attended, lambda c: entry(F.lit("Campaign"), c["training_track"], c["responded_at"], "Attended", "attendance")), F.array()),
        F.coalesce(F.transform(completed, lambda x: entry(kind(x), x["title"], x["finished_on"], "Completed", "learning")), F.array()),
    )
    return contacts.select(norm_email("email").alias("person"), F.inline(entries)).filter("person is not null").distinct()


def program_progress(enrolments: DataFrame) -> DataFrame:
    """Per enrolment, the person's programme totals: assigned, completed, mean
    percent complete and an 'n of m' label.

    ``enrolments``: employee_id, program, status, percent_complete,
    start_date, completed_on. Totals are one aggregate per person joined back
    on the person, so a person with many enrolments combines map-side.
    """
    per = enrolments.groupBy("employee_id").agg(
        F.count("program").alias("assigned_programs"),
        F.count("completed_on").alias("completed_programs"),
        F.avg(F.col("percent_complete").cast("double")).alias("mean_percent_complete"),
    ).withColumn(
        "progress_label",
        F.concat_ws(" of ", F.col("completed_programs").cast("string"), F.col("assigned_programs").cast("string")),
    )
    return enrolments.join(per, "employee_id", "left")


def text_flag(value: Column | str) -> Column:
    """Yes, no and unknown in a text column as 1, 0 and -1."""
    return F.when(blank_to_null(value).isNull(), -1).otherwise(text_is_true(value).cast("int"))


def partner_enablement(
    contacts: DataFrame, accounts: DataFrame, exams: DataFrame, credentials: dict[str, str] = CREDENTIALS
) -> DataFrame:
    """Live partner contacts with their employer, skills, trainings and certificates.

    Skill flags are 1 (yes), 0 (no) and -1 (not known). Credentials count exams
    taken under the contact's e-mail: 1 passed, 0 tried, -1 never tried.
    """
    people = contacts.filter(not_true("deleted")).select(
        "contact_id", F.initcap(F.concat_ws(" ", F.trim("first_name"), F.trim("last_name"))).alias("name"),
        norm_email("email").alias("person"), "role_type", F.col("account_id").alias("partner_id"),
        text_flag("can_size").alias("can_size"), text_flag("can_demo").alias("can_demo"),
    )
    employers = accounts.select(F.col("account_id").alias("partner_id"), F.col("name").alias("partner_name"), "partner_tier")
    trainings = contact_trainings(contacts).groupBy("person").agg(
        F.count("*").alias("trainings"), F.count(F.when(F.col("activity_type") == "Course", 1)).alias("courses"),
        F.max("activity_date").alias("latest_training_date"),
    )
    attempts = exam_rows(exams).filter("person is not null").withColumn("credential", credential_of(F.col("exam_code"), credentials))
    passed = F.coalesce(F.col("is_pass"), F.lit(False))
    best = {
        f"{name.lower()}_credential": F.max(F.when(F.col("credential") == name, passed.cast("int"))) for name in credentials.values()
    }
    certificates = attempts.groupBy("person").agg(
        F.count("*").alias("attempts"), F.count_distinct(F.when(passed, F.col("exam_code"))).alias("passed_codes"),
        *[flag.alias(name) for name, flag in best.items()],
    )
    joined = people.join(employers, "partner_id", "left").join(trainings, "person", "left").join(certificates, "person", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return joined.select(
        "contact_id", "name", F.col("person").alias("email"), "role_type", "partner_id", "partner_name", "partner_tier",
        "can_size", "can_demo", count("trainings"), count("courses"), "latest_training_date", count("attempts"), count("passed_codes"),
        *[F.coalesce(name, F.lit(-1)).alias(name) for name in best],
    )
