"""PII protection: pseudonymization and column-level encryption."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.labels import pseudonym
from clickmill.model import CLICKS, REGISTRATIONS
from clickmill.operators.joins import salted_lookup_join, union_all
from clickmill.session import run_in_parallel, create_local_dataframe
from clickmill.sources.dataset import Dataset, EventTables
from clickmill.sources.tables import PROCESSED, Table
from clickmill.sources.warehouse import Warehouse

PII_COLUMNS = {REGISTRATIONS: ["email", "ip_address"], CLICKS: ["ip_address"]}
ENCRYPTED_TABLES = {
    kind: Table(PROCESSED, f"{kind.table}_encrypted", kind.schema)
    for kind in PII_COLUMNS
}


def pseudonymize_users(registrations: DataFrame, digits: int = 8) -> DataFrame:
    """Return each registration's pseudonym, with ``collides`` set if a different email has the same one."""
    users = registrations.withColumn("pseudonym", pseudonym(F.col("email"), digits))
    conflicts = (
        users.groupBy("pseudonym")
        .agg(F.count_distinct("email").alias("emails"))
        .filter("emails > 1")
    )
    joined = salted_lookup_join(
        users.select("registration_id", "site_id", "pseudonym"),
        conflicts,
        "pseudonym",
        "left",
    )
    return joined.selectExpr(
        "registration_id", "site_id", "pseudonym", "emails IS NOT NULL AS collides"
    )


def run_pseudonymize_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic pseudonym per registration, flagging collisions between different emails."""
    return pseudonymize_users(Dataset(spark, data_dir).registrations)


def _encryption_key_subquery(spark: SparkSession, key: bytes) -> Column:
    """Wrap the key in a scalar subquery, since a literal would be exposed in query plans and event logs."""
    if len(key) not in (16, 24, 32):
        raise ValueError("an AES key has 16, 24 or 32 bytes")
    return create_local_dataframe(spark, [{"key": key}], "key binary").scalar()


def encrypt_columns(df: DataFrame, columns: Sequence[str], key: bytes) -> DataFrame:
    """Encrypt string columns with AES-GCM and Base64-encode the result. Each value uses a random nonce."""
    key_col = _encryption_key_subquery(df.sparkSession, key)
    # Strip the line breaks that Spark inserts into Base64 output every 76 characters.
    return df.withColumns(
        {
            column: F.replace(
                F.base64(F.aes_encrypt(F.col(column).cast("binary"), key_col)),
                F.lit("\r\n"),
            )
            for column in columns
        }
    )


def decrypt_columns(df: DataFrame, columns: Sequence[str], key: bytes) -> DataFrame:
    """Decrypt columns encrypted by :func:`encrypt_columns`. A wrong key or tampered ciphertext fails the query."""
    key_col = _encryption_key_subquery(df.sparkSession, key)
    return df.withColumns(
        {
            column: F.aes_decrypt(F.unbase64(column), key_col).cast("string")
            for column in columns
        }
    )


def store_encrypted_copies(
    tables: EventTables, warehouse: Warehouse, key: bytes
) -> None:
    """Write copies of the registration and click tables with emails and IP addresses encrypted."""
    run_in_parallel(
        warehouse.spark,
        [
            partial(
                warehouse.replace,
                ENCRYPTED_TABLES[kind],
                encrypt_columns(tables.events(kind), columns, key),
            )
            for kind, columns in PII_COLUMNS.items()
        ],
    )


def run_encrypt_personal_data(
    spark: SparkSession, data_dir: str, key: bytes | None = None
) -> DataFrame:
    """Write the encrypted tables and return each stored ciphertext with its decrypted value.

    If ``key`` is omitted, a random key is generated for this run and is not persisted.
    """
    key = secrets.token_bytes(32) if key is None else key
    warehouse = Warehouse.temporary(spark)
    store_encrypted_copies(Dataset(spark, data_dir, spread=True), warehouse, key)
    ciphertexts = union_all(
        warehouse.read(ENCRYPTED_TABLES[kind])
        .select(
            F.lit(kind.table).alias("table_name"),
            F.col(kind.id_column).alias("record_id"),
            *columns,
        )
        .unpivot(["table_name", "record_id"], columns, "column_name", "ciphertext")
        for kind, columns in PII_COLUMNS.items()
    )
    non_null_ciphertexts = ciphertexts.filter("ciphertext IS NOT NULL").withColumn(
        "recovered", F.col("ciphertext")
    )
    return decrypt_columns(non_null_ciphertexts, ["recovered"], key)
