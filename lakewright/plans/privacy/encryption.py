"""Column-level encryption on write, with an audit log of every decrypting read."""

from collections.abc import Collection, Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.sources.warehouse import Warehouse

KEY_BYTES = 32

# Maps each sensitive patient column to the name of its ciphertext column.
PROTECTED_PATIENT_COLUMNS = {
    "ssn": "ssn_encrypted",
    "insurance_member_id": "member_id_encrypted",
}

_AUDIT_TYPES = {
    "read_at": "timestamp",
    "reader": "string",
    "table_name": "string",
    "columns": "array<string>",
    "granted": "boolean",
    "row_count": "bigint",
}


class EncryptedTable:
    """A table with string columns encrypted using AES-256-GCM.

    Each value gets a random nonce, so equal plaintexts produce different ciphertexts. The column name and row ID
    are used as additional authenticated data (AAD), so a ciphertext cannot be moved to another column or row.
    Reading with the wrong key fails. The key is never stored, but it is a literal in the query plan;
    ``build_session`` configures Spark to redact it from plans and event logs.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        row_id: str,
        protected: Mapping[str, str],
        readers: Collection[str],
    ):
        self.table = warehouse.table(name)
        self.audit = warehouse.journal("decryption_audit", _AUDIT_TYPES)
        self.row_id = row_id
        self.protected = protected
        self.readers = readers

    def write(self, df: DataFrame, key: bytes) -> None:
        """Overwrite the table, storing the protected columns only as ciphertext."""
        ciphertexts = {
            encrypted_col: F.aes_encrypt(
                plain_col, _key_literal(key), F.lit("GCM"), aad=self._context(plain_col)
            )
            for plain_col, encrypted_col in self.protected.items()
        }
        self.table.replace(df.withColumns(ciphertexts).drop(*self.protected))

    def read(self, reader: str, key: bytes) -> DataFrame:
        """Return the table with decrypted columns added. Every attempt is audited first, even if access is denied."""
        version = self.table.current()
        is_authorised = reader in self.readers
        self.audit.append(
            {
                "read_at": datetime.now(UTC),
                "reader": reader,
                "table_name": self.table.name,
                "columns": list(self.protected),
                "granted": is_authorised,
                "row_count": self.table.count(version) if is_authorised else 0,
            }
        )
        if not is_authorised:
            raise PermissionError(f"{reader!r} may not decrypt {self.table.name}")
        plaintexts = {
            plain_col: F.aes_decrypt(
                encrypted_col,
                _key_literal(key),
                F.lit("GCM"),
                aad=self._context(plain_col),
            ).cast("string")
            for plain_col, encrypted_col in self.protected.items()
        }
        return self.table.read(version).withColumns(plaintexts)

    def _context(self, column: str) -> Column:
        return F.concat_ws("/", F.lit(column), self.row_id).cast("binary")


def _key_literal(key: bytes) -> Column:
    if len(key) != KEY_BYTES:
        raise ValueError(f"AES-256 needs a key of {KEY_BYTES} bytes, not {len(key)}")
    return F.lit(key)
