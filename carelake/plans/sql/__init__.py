"""Reference SQL (DuckDB dialect) that states what some jobs return.

The test suite runs each statement over the same parquet tables, registered as
views under their table names, and compares the result with the Spark job.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def load_sql(name: str, **params: object) -> str:
    """Text of ``<name>.sql`` with ``{param}`` placeholders filled in."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    return text.format(**{k: str(v) for k, v in params.items()}) if params else text


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def default_params() -> dict[str, dict[str, object]]:
    """Placeholder values that match each job's default scheduled run."""
    import datetime as dt

    from carelake.functions.dates import add_months, next_month_start, period_of
    from carelake.plans.schedule import DEFAULT_AS_OF

    p = period_of(DEFAULT_AS_OF)
    prev = add_months(p, -1)
    nxt = next_month_start(p)
    m = p.replace(day=1)

    def back(days: int) -> dt.date:
        return m - dt.timedelta(days=days)

    control = load_sql("glycemic_control", period=p, start=back(365), end=nxt)
    months = dict(period=p, previous=prev, m=m, n=nxt, m211=back(211), m365=back(365), m152=back(152))
    registry = load_sql("diabetes_registry", control=control, **months)
    from carelake.plans.schedule import DEFAULT_RUN_DATE

    run = DEFAULT_RUN_DATE
    run_month = run - dt.timedelta(days=1)
    rp = period_of(run_month)
    month = dict(period=p, m=m, n=nxt)
    from carelake.functions.dates import last_week_sunday, week_monday
    from carelake.plans.loads import REPORT_UPSTREAMS, feed_cadences
    from carelake.plans.schedule import DEFAULT_WEEK_OF

    def values(pairs) -> str:
        return ", ".join(f"('{a}', '{b}')" for a, b in pairs)

    wk = DEFAULT_WEEK_OF
    mon, sun = week_monday(wk), last_week_sunday(wk)
    week = dict(monday=mon, monday_next=mon + dt.timedelta(days=7), sunday=sun, sunday_next=sun + dt.timedelta(days=7))
    return {
        "loads_due": dict(targets=values(sorted(set(feed_cadences()))), day=wk, day_next=wk + dt.timedelta(days=1),
                          month=wk.replace(day=1), month_next=next_month_start(wk), **week),
        "load_summary": {},
        "population_history": {},
        "encounter_rule_counts": {},
        "unparseable_payloads": {},
        "referral_totals": {},
        "dental_hours_utilisation": {},
        "lab_turnover_by_site": dict(priced=load_sql("lab_line_pricing")),
        "lab_billing_reconciliation": dict(priced=load_sql("lab_line_pricing")),
        "lab_weekly_price_export": dict(priced=load_sql("lab_line_pricing"), **week),
        "patient_event_history": {},
        "payment_invoice_reconciliation": {},
        "queue_waiting_times": {},
        "population_by_age": {},
        "department_feeds_load": {},
        "sick_leave_costs": {},
        "appointment_attendance": {},
        "care_gaps": dict(period=p, start=back(365), end=nxt),
        "hospital_readmissions": {},
        "upstream_ready": dict(pairs=values(REPORT_UPSTREAMS), day=run, day_next=run + dt.timedelta(days=1)),
        "lab_results_weekly_load": week,
        "staff_weekly_replace": week,
        "roster_monthly_load": dict(period=p, as_of=DEFAULT_AS_OF, month=m, month_next=nxt),
        "dental_visit_parse": {},
        "dental_activity": dict(period=p, m=m, n=nxt, year=p.year, month=p.month),
        "dental_controlled": dict(m=m, n=nxt, start=(m - dt.timedelta(days=60)).replace(day=1)),
        "encounter_validation": {},
        "roster_validation": {},
        "lab_line_validation": {},
        "lab_line_pricing": {},
        "lab_line_diagnosis": {},
        "lab_value_clean": {},
        "latest_lab_per_patient": {},
        "result_worklist": dict(day=dt.date(2023, 7, 3), run=dt.date(2023, 7, 4), run_next=dt.date(2023, 7, 5)),
        "clinician_status": dict(as_of=DEFAULT_AS_OF),
        "sheet_payload_flatten": {},
        "budget_rollup": {},
        "chart_audit_scores": {},
        "clinician_roles": {},
        "allergen_totals": month,
        "encounter_fact": dict(run=run, run_next=run + dt.timedelta(days=1), m=rp.replace(day=1),
                               n=next_month_start(rp), period=rp),
        "clinician_attendance": {},
        "diagnosis_fact": month,
        "visit_demographics": month,
        "prenatal_summary": {},
        "prenatal_indicator": dict(start=add_months(m, -8), end=nxt),
        "specialty_referrals": month,
        "active_patients_monthly": {},
        "encounter_high_water_mark": {},
        "glycemic_control": dict(period=p, start=back(365), end=nxt),
        "hba1c_first_last": {},
        "chronic_screening": dict(period=p, start=back(365), end=nxt),
        "chronic_screening_totals": dict(period=p, screening=load_sql(
            "chronic_screening", period=p, start=back(365), end=nxt)),
        "diabetes_registry": dict(control=control, **months),
        "diabetes_coverage_totals": dict(period=p, registry=registry),
        "hypertension_registry": months,
        "hypertension_coverage_totals": dict(period=p, registry=load_sql("hypertension_registry", **months)),
        "chronic_visit_frequency": {},
        "lost_to_follow_up": dict(control=control, **months),
        "population_pyramid": dict(period=p),
        "new_member_pyramid": dict(period=p, previous=prev),
        "dental_population": dict(first=period_of(dt.date(2024, 1, 1)), last=p),
        "site_sex_headcount": {},
        "roster_churn": {},
        "population_projection": dict(period=p),
        "population_with_fallback": dict(period=add_months(p, 1), previous=p),
        "patient_directory": {},
        "family_planning_cohort": dict(period=p, year_start=p - dt.timedelta(days=365), next_month=nxt),
    }


def reference_sql() -> dict[str, str]:
    """Every reference statement filled in for the default scheduled run."""
    return {name: load_sql(name, **params) for name, params in default_params().items()}
