"""Tests for PII protection, access control and erasure. All keys, people and numbers are synthetic."""

import hashlib
import re
from contextvars import Context
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakewright import Warehouse
from lakewright.loads.dimensions import Dimension
from lakewright.plans.healthcare.inputs import clean_claims
from lakewright.plans.privacy.access import FacilityAccess
from lakewright.plans.privacy.encryption import EncryptedTable
from lakewright.plans.privacy.erasure import (
    ErasureIncomplete,
    erase_patients,
    get_erasure_log,
)
from lakewright.plans.privacy.masking import mask_for_role
from lakewright.plans.privacy.pseudonyms import SaltVault
from lakewright.plans.privacy.queries import claims_pseudonymise
from lakewright.plans.privacy.scan import classify_columns
from lakewright.session import get_shared_folder, staged
from tests.support.frames import create_df, get_physical_plan, to_sorted_tuples, values

ENCRYPTION_KEY = bytes(range(32))


@pytest.fixture
def patients(spark):
    return lambda *ids: create_df(spark, "patient_id string", zip(ids))


def read_stored_patient_ids(warehouse):
    files = Path(warehouse.root).rglob("*.parquet")
    return {
        patient_id
        for path in files
        for patient_id in pq.ParquetFile(path).read()["patient_id"].to_pylist()
    }


def test_decryption_requires_authorised_reader_and_correct_key(spark, warehouse):
    table = EncryptedTable(
        warehouse, "protected", "id", {"ssn": "ssn_encrypted"}, readers={"auditor"}
    )
    rows = [("1", "000-12-3456"), ("2", "000-12-3456"), ("3", "名前"), ("4", None)]
    table.write(create_df(spark, "id string, ssn string", rows), ENCRYPTION_KEY)
    assert table.table.read().columns == ["id", "ssn_encrypted"]
    assert len(set(values(table.table.read(), "ssn_encrypted"))) == 4

    decrypted = table.read("auditor", ENCRYPTION_KEY)
    assert to_sorted_tuples(decrypted, "id", "ssn") == rows
    assert (
        ENCRYPTION_KEY.hex().upper() not in decrypted._jdf.queryExecution().toString()
    )
    with pytest.raises(PySparkException):
        table.read("auditor", bytes(32)).collect()
    with pytest.raises(PermissionError):
        table.read("intern", ENCRYPTION_KEY)
    with pytest.raises(ValueError):
        table.write(decrypted, ENCRYPTION_KEY[:16])
    audit = to_sorted_tuples(
        table.audit.read(), "reader", "columns", "granted", "row_count"
    )
    assert audit == [("auditor", ["ssn"], True, 4)] * 2 + [
        ("intern", ["ssn"], False, 0)
    ]


def test_masking_rejects_unknown_role(patients):
    with pytest.raises(PermissionError):
        mask_for_role(patients("P1"), "marketing")


def test_pseudonyms_are_stable_with_same_vault(spark, patients, tmp_path):
    vault = SaltVault(Warehouse(spark, str(tmp_path / "vault")))
    first = dict(to_sorted_tuples(vault.with_pseudonyms(patients("P1", "Pé"))))
    second = dict(to_sorted_tuples(vault.with_pseudonyms(patients("Pé", "P3"))))
    salts = dict(to_sorted_tuples(vault.salts.read()))
    assert (
        first["Pé"]
        == second["Pé"]
        == hashlib.sha256(salts["Pé"] + "Pé".encode()).hexdigest()
    )
    assert len(set(salts.values())) == 3 and all(
        len(salt) >= 16 for salt in salts.values()
    )


def test_exported_pseudonyms_map_one_to_one_to_patients(spark, rough_dir):
    joined = claims_pseudonymise(spark, rough_dir).join(
        clean_claims(spark, rough_dir), "claim_id"
    )
    patient_ids, pseudonyms = zip(
        *set(to_sorted_tuples(joined, "patient_id", "patient_pseudonym"))
    )
    assert len(patient_ids) == len(set(patient_ids)) == len(set(pseudonyms))
    assert all(re.fullmatch("[0-9a-f]{64}", pseudonym) for pseudonym in pseudonyms)
    assert set(pseudonyms).isdisjoint(
        hashlib.sha256(patient_id.encode()).hexdigest() for patient_id in patient_ids
    )


def test_pii_scan_selects_string_columns_from_schema(spark):
    notes = create_df(
        spark,
        "n int, note string, blank string",
        [(1, "x" * 9000 + " call (555) 010-0199", "")],
    )
    classifications = classify_columns({"notes": notes, "numbers": spark.range(3)})
    assert to_sorted_tuples(classifications) == [
        ("notes", "blank", 0, 0, 0, 0, False),
        ("notes", "note", 1, 0, 0, 1, True),
    ]


def test_erased_patients_are_absent_from_files_and_log(warehouse, patients):
    table = warehouse.table("visits")
    table.append(patients("P1", "P1", "P2", None))
    table.append(patients("P1", "p1"))
    assert to_sorted_tuples(
        erase_patients([table], patients("P1", "P1", "P9", None), warehouse)
    ) == [("visits", 6, 3, 1, 3, 0)]
    assert read_stored_patient_ids(warehouse) == {"P2", "p1", None}
    assert len(table.versions()) == 1 and "P1" not in str(
        get_erasure_log(warehouse).records()
    )
    assert to_sorted_tuples(erase_patients([table], patients("P1"), warehouse)) == [
        ("visits", 3, 0, 0, 3, 0)
    ]


def test_erasure_raises_when_files_from_other_runs_remain(warehouse, patients):
    warehouse.table("visits").append(patients("P1", "P2"))
    with pytest.raises(ErasureIncomplete) as exc_info:
        erase_patients([warehouse.table("visits")], patients("P1"), warehouse)
    assert values(warehouse.table("visits").read(), "patient_id") == ["P2"]
    assert [Path(folder).exists() for folder in exc_info.value.folders] == [True]


def test_dimension_loads_leave_no_residual_data_after_erasure(
    spark, warehouse, patients
):
    shared_dir = Path(get_shared_folder(spark))
    initial_paths = set(shared_dir.iterdir())
    dimension = Dimension.at(warehouse, "dim_patient", "patient_id", "patient_key")
    for load in (dimension.rebuild, dimension.rebuild, dimension.refresh):
        load(patients("P1", "P2").withColumn("city", F.lit(load.__name__)))
    erase_patients([dimension.table], patients("P1"), warehouse)
    rows_per_file = (
        pq.ParquetFile(file).read().to_pylist()
        for file in Path(warehouse.root).rglob("*.parquet")
    )
    assert {row.get("patient_id") for rows in rows_per_file for row in rows} == {
        "P2",
        None,
    }
    assert set(shared_dir.iterdir()) == initial_paths


def test_erasure_raises_when_another_job_has_staged_rows(warehouse, patients):
    table = warehouse.table("visits")
    table.append(patients("P1", "P2"))
    with warehouse.working():
        staged(table.read())
        with pytest.raises(ErasureIncomplete):
            Context().run(erase_patients, [table], patients("P1"), warehouse)
    assert values(erase_patients([table], patients("P1"), warehouse), "rows_after") == [
        1
    ]


def test_access_review_joins_on_facility_sets_to_avoid_row_explosion(spark, warehouse):
    """Joining these users directly to patients would produce ten billion rows."""
    ids = spark.range(100_000).selectExpr("string(id) AS id")
    claims = ids.selectExpr(
        "explode(array('a', 'b')) AS facility_id",
        "id AS patient_id",
        "1BD AS billed_amount",
    )
    access = FacilityAccess(warehouse)
    access.set_grants(
        ids.selectExpr("id AS user_id", "explode(array('a', 'b', id)) AS facility_id")
    )
    visibility_counts = (
        access.review(claims).groupBy("visible_claims", "visible_patients").count()
    )
    assert to_sorted_tuples(visibility_counts) == [(200_000, 100_000, 100_000)]


def test_access_enforces_facility_grants_and_counts_distinct_patients(spark, warehouse):
    patients_by_facility = {"big": "abcd", "mid": "cde", "small": "ef", None: "g"}
    rows = [
        (facility, patient_id, Decimal(1))
        for facility, patient_ids in patients_by_facility.items()
        for patient_id in patient_ids
    ]
    claims = create_df(
        spark,
        "facility_id string, patient_id string, billed_amount decimal(18,2)",
        rows,
    )
    grants_by_user = {
        "all": ["big", "mid", "small", "big"],
        "twin": ["small", "mid", "big"],
        "new": ["x", "y"],
        "none": [None],
    }
    access = FacilityAccess(warehouse)
    grant_rows = [
        (user, facility)
        for user, facilities in grants_by_user.items()
        for facility in facilities
    ]
    access.set_grants(
        create_df(spark, "user_id string, facility_id string", grant_rows)
    )

    assert [
        access.visible_claims(claims, user).count()
        for user in ("all", "none", "unknown")
    ] == [9, 0, 0]
    review = access.review(claims)
    assert to_sorted_tuples(review) == [
        ("all", 3, 9, 6, 9),
        ("new", 2, 0, 0, 0),
        ("none", 0, 0, 0, 0),
        ("twin", 3, 9, 6, 9),
    ]
    assert "NestedLoop" not in get_physical_plan(review)
