"""Tests for medallion pipeline runs and failures, approximate counts and the no-show model. All data is synthetic."""

import pandas as pd
import pytest
from pyspark.sql import functions as F
from lakewright.plans.healthcare import finance_reports, queries, sql
from lakewright.plans.healthcare.appointments import APPOINTMENTS, SILVER_APPOINTMENTS
from lakewright.plans.healthcare.claims import CLAIMS
from lakewright.plans.healthcare.medallion import MedallionPipeline
from lakewright.plans.healthcare.no_show_model import NoShowModel
from lakewright.plans.healthcare.patients import PATIENTS
from lakewright.plans.healthcare.silver import audit_rejected_rows
from tests.support.frames import (
    records,
    run_duckdb_sql,
    create_input_df,
    to_sorted_tuples,
    values,
)

MODIFIED_AT = "2024-01-01 00:00:00"


@pytest.fixture
def raw(spark):
    """Return inputs where patient P2 has an invalid age, claim C1 an invalid correction, and claim C2 a duplicate."""
    patients = [
        {"patient_id": "P1", "age": "40", "insurance_payer": "Payer"},
        {"patient_id": "P2", "age": "121"},
    ]
    correction = {
        "claim_id": "C1",
        "approved_amount": "101",
        "last_modified_date": "2024-02-01 00:00:00",
    }
    claims = [
        {"claim_id": "C1", "denied_amount": "12.35"},
        correction,
        *[{"claim_id": "C2", "patient_id": "P2"}] * 2,
    ]
    defaults = {
        "patient_id": "P1",
        "provider_id": "D1",
        "facility_id": "F1",
        "last_modified_date": MODIFIED_AT,
    }
    appointment = {"appointment_id": "A1", "scheduled_date_time": "2024-01-03 00:30:00"}
    return (
        create_input_df(spark, PATIENTS, patients, last_modified_date=MODIFIED_AT),
        create_input_df(
            spark,
            CLAIMS,
            claims,
            billed_amount="100",
            service_date="2024-01-01",
            **defaults,
        ),
        create_input_df(
            spark, APPOINTMENTS, [appointment], appointment_status="NO SHOW", **defaults
        ),
    )


def test_layer_failure_skips_downstream_layers(warehouse):
    pipeline = MedallionPipeline(warehouse)
    with pytest.raises(ValueError):
        pipeline.run()
    assert to_sorted_tuples(pipeline.log.read(), "layer", "run_status") == [
        ("bronze", "Failed")
    ]


def test_rejected_rows_are_stored_with_failed_rule(warehouse, raw):
    audit_rejected_rows(*raw, warehouse)
    assert values(warehouse.table("rejects/patients").read(), "dropped_by") == [
        "invalid_age"
    ]
    assert values(warehouse.table("rejects/claims").read(), "dropped_by") == [
        "approved_over_billed",
        "duplicate",
    ]


def test_approx_patient_counts_are_within_tolerance_and_ignore_duplicates(
    spark, rough_dir
):
    claims_df = CLAIMS.read(spark, rough_dir)
    estimates = {
        row.pop("provider_id"): row
        for row in records(finance_reports.approx_patients_per_provider(claims_df))
    }
    exact_counts = run_duckdb_sql(
        sql.EXACT_PATIENTS_PER_PROVIDER, rough_dir
    ).to_pylist()
    assert len(estimates) == len(exact_counts)
    for row in exact_counts:
        estimate = estimates[row["provider_id"]]
        assert estimate["claim_rows"] == row["claim_rows"]
        assert estimate["approx_patients"] == pytest.approx(
            row["patients"], rel=0.05, abs=2
        )
    doubled_report_df = finance_reports.approx_patients_per_provider(
        claims_df.union(claims_df).repartition(5)
    )
    assert all(
        estimates[row["provider_id"]]["approx_patients"] == row["approx_patients"]
        for row in records(doubled_report_df)
    )


def test_high_cardinality_estimates_are_independent_of_order_and_partitioning(spark):
    claims_df = spark.range(60_000).selectExpr(
        "string(ceil(log2(id + 1))) AS provider_id", "string(id) AS patient_id"
    )
    input_dfs = [
        claims_df.coalesce(1),
        claims_df.orderBy(F.desc("patient_id")),
        claims_df.union(claims_df).repartition(50),
    ]
    baseline, *other_results = (
        to_sorted_tuples(finance_reports.approx_patients_per_provider(df))
        for df in input_dfs
    )
    assert all(
        estimate == pytest.approx(row_count, rel=0.05, abs=2)
        for _, row_count, estimate in baseline
    )
    assert all(
        [row[2] for row in result] == [row[2] for row in baseline]
        for result in other_results
    )
    assert to_sorted_tuples(
        finance_reports.approx_patients_per_provider(claims_df.limit(0))
    ) == [(None, 0, 0)]


def test_no_show_model_meets_auc_and_calibration_targets_on_holdout(spark, larger_dir):
    scored_pdf = pd.DataFrame(records(queries.no_show_risk_model(spark, larger_dir)))
    num_positives = scored_pdf["is_no_show"].sum()
    num_negatives = (~scored_pdf["is_no_show"]).sum()
    rank_sum = scored_pdf["no_show_risk"].rank()[scored_pdf["is_no_show"]].sum()
    roc_auc = (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )
    assert roc_auc >= 0.63
    assert scored_pdf["no_show_risk"].mean() == pytest.approx(
        scored_pdf["is_no_show"].mean(), abs=0.03
    )


def test_no_show_model_handles_empty_training_set_single_class_and_unseen_values(
    spark, warehouse
):
    def make_appointments(*rows):
        defaults = {"patient_id": "P1", "scheduled_date_time": MODIFIED_AT}
        return SILVER_APPOINTMENTS.refine(
            create_input_df(spark, APPOINTMENTS, rows, **defaults)
        )

    model = NoShowModel(warehouse)
    unseen_values = {"provider_id": "new", "patient_age": "999"}
    holdout_df = make_appointments(
        {"appointment_id": "1", **unseen_values},
        {"appointment_id": "2", "appointment_status": "No-show", **unseen_values},
    )
    model.train(make_appointments())
    assert values(model.score(holdout_df, "appointment_id"), "no_show_risk") == [
        0.5,
        0.5,
    ]
    model.train(make_appointments({"appointment_id": "0"}))
    first_score, second_score = values(
        model.score(holdout_df, "appointment_id"), "no_show_risk"
    )
    assert 0 <= first_score == second_score < 0.5
