import base64
import hashlib
from itertools import count

import pytest

from clickmill.model import REGISTRATIONS
from clickmill.plans import privacy
from clickmill.sources.dataset import Dataset
from tests.builders import frame, registration
from tests.support import get_physical_plan, rows_of, collect_sorted_tuples

# Dummy encryption key for tests only.
KEY = b"not-a-real-key-0123456789abcdefg"


def test_pseudonym_collisions_are_flagged_only_for_distinct_emails(spark):
    emails_by_hash = {}
    for i in count():
        email = f"person{i}@mail.example"
        if (
            colliding_email := emails_by_hash.setdefault(
                hashlib.md5(email.encode()).hexdigest()[:8], email
            )
        ) != email:
            break
    emails = [email, colliding_email, "same@mail.example", "same@mail.example"]
    signups = [
        registration(f"u{site}", email=address, site_id=site)
        for site, address in enumerate(emails)
    ]
    for digits, expected in {8: [(0,), (1,)], 16: []}.items():
        pseudonymized_df = privacy.pseudonymize_users(
            frame(spark, signups, REGISTRATIONS.schema), digits
        )
        assert (
            collect_sorted_tuples(pseudonymized_df.filter("collides").select("site_id"))
            == expected
        )


def test_all_pii_values_are_encrypted_and_round_trip(spark, awkward_dir):
    originals = {
        (kind.table, row[kind.id_column], column): row[column]
        for kind, columns in privacy.PII_COLUMNS.items()
        for row in rows_of(Dataset(spark, awkward_dir).events(kind))
        for column in columns
        if row[column] is not None
    }
    rows = collect_sorted_tuples(privacy.run_encrypt_personal_data(spark, awkward_dir))
    assert {row[:3]: row[4] for row in rows} == originals
    assert len({ciphertext for *_, ciphertext, _ in rows}) == len(rows)
    for *_, ciphertext, plaintext in rows:
        ciphertext_bytes = base64.b64decode(ciphertext, validate=True)
        assert ciphertext_bytes and (
            len(plaintext) < 8 or plaintext.encode() not in ciphertext_bytes
        )


def test_encrypted_copies_differ_only_in_pii_columns(spark, warehouse, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    privacy.store_encrypted_copies(dataset, warehouse, KEY)
    for kind, columns in privacy.PII_COLUMNS.items():
        encrypted_df = warehouse.read(privacy.ENCRYPTED_TABLES[kind])
        assert (
            privacy.decrypt_columns(encrypted_df, columns, KEY)
            .exceptAll(dataset.events(kind))
            .isEmpty()
        )
        assert encrypted_df.count() == dataset.events(kind).count()


def test_encryption_key_is_not_exposed_in_plan_and_invalid_keys_fail(spark):
    encrypted_df = privacy.encrypt_columns(
        spark.range(1, numPartitions=1).selectExpr("'secret' AS text"), ["text"], KEY
    )
    assert KEY.hex() not in get_physical_plan(
        encrypted_df
    ).lower() and KEY.decode() not in get_physical_plan(encrypted_df)
    with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
        privacy.decrypt_columns(encrypted_df, ["text"], KEY[::-1]).collect()
    with pytest.raises(ValueError):
        privacy.encrypt_columns(encrypted_df, ["text"], b"short")
