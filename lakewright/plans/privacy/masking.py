"""Role-based column masking that exposes only the patient data each role needs."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.masking import (
    domain_only,
    hidden,
    last_four,
    unmasked,
    year_only,
)

MaskingPolicy = Mapping[str, Mapping[str, Callable[[Column], Column]]]

# Masking function per column and role. Unlisted columns are dropped for all roles.
PATIENT_MASKING_POLICY: MaskingPolicy = {
    "patient_id": {"clinician": unmasked, "billing": unmasked, "analyst": unmasked},
    "last_name": {"clinician": unmasked, "billing": unmasked, "analyst": hidden},
    "date_of_birth": {"clinician": unmasked, "billing": unmasked, "analyst": year_only},
    "ssn": {"clinician": unmasked, "billing": last_four, "analyst": hidden},
    "phone_number": {"clinician": unmasked, "billing": last_four, "analyst": hidden},
    "email": {"clinician": unmasked, "billing": domain_only, "analyst": hidden},
    "state": {"clinician": unmasked, "billing": unmasked, "analyst": unmasked},
    "primary_diagnosis": {
        "clinician": unmasked,
        "billing": hidden,
        "analyst": unmasked,
    },
}


def list_roles(policy: MaskingPolicy) -> list[str]:
    """Return the distinct roles defined in the policy."""
    return list(dict.fromkeys(role for masks in policy.values() for role in masks))


def mask_for_role(
    df: DataFrame, role: str, policy: MaskingPolicy = PATIENT_MASKING_POLICY
) -> DataFrame:
    """Apply the masking policy for ``role``. Raise ``PermissionError`` if the role is unknown."""
    return df.select(*_build_masked_columns(role, policy))


def mask_for_roles(
    df: DataFrame, roles: Sequence[str], policy: MaskingPolicy = PATIENT_MASKING_POLICY
) -> DataFrame:
    """Return a masked copy of each row per role, tagged with ``reader_role``, in a single pass."""
    role_structs = (
        F.struct(F.lit(role).alias("reader_role"), *_build_masked_columns(role, policy))
        for role in roles
    )
    return df.select(F.inline(F.array(*role_structs)))


def _build_masked_columns(role: str, policy: MaskingPolicy) -> list[Column]:
    if role not in list_roles(policy):
        raise PermissionError(f"There is no masking policy for the role {role!r}")
    return [
        masks.get(role, hidden)(F.col(name)).alias(name)
        for name, masks in policy.items()
    ]
