"""Column functions on small rows built here, including odd values."""

from __future__ import annotations

import base64
import hashlib
import hmac
import math
import os

from pyspark.sql import functions as F

from orderflow.functions import (
    decode_base64_text,
    lower_trimmed,
    mask_email,
    parse_date,
    parse_double,
    parse_int64,
    parse_integral,
    upper_trimmed,
)
from orderflow.operators.privacy import decrypt_emails, hmac_sha256_hex


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_trimming_removes_unicode_white_space(spark):
    got = one_column(spark, ["\tfr ", " de ", " ", None, "N/A"], upper_trimmed)
    assert got == ["FR", "DE", "", None, "N/A"]
    assert one_column(spark, [" Canceled ", "　PAID"], lower_trimmed) == ["canceled", "paid"]


def test_parse_int64(spark):
    values = [" 42 ", "+5", "-1", "1e3", "2.7", "3.0", "two", "99999999999999999999", "", None, "٣"]
    assert one_column(spark, values, parse_int64) == [42, 5, -1, None, None, None, None, None, None, None, None]


def test_parse_integral_accepts_zero_fraction(spark):
    values = ["3.0", " 3 ", "3.", "3.5", "1e3", "-7.00"]
    assert one_column(spark, values, parse_integral) == [3, 3, 3, None, None, -7]


def test_parse_double(spark):
    values = ["12.50", "12,50", "1e3", ".5", "5.", "-2.5E-1", "free", "0x1p3", "1.5d", "NaN", "-nan", "INF", "-Infinity", None]
    got = one_column(spark, values, parse_double)
    assert got[:6] == [12.5, None, 1000.0, 0.5, 5.0, -0.25]
    assert got[6:9] == [None, None, None]
    assert math.isnan(got[9]) and math.isnan(got[10])
    assert got[11] == float("inf") and got[12] == float("-inf") and got[13] is None


def test_parse_date(spark):
    values = ["2026-07-01", "2026-2-5", " 2026-03-05 ", "2026-02-30", "2026", "2026/03/05", "31/12/2026", "02026-01-01"]
    got = [str(d) if d else None for d in one_column(spark, values, parse_date)]
    assert got == ["2026-07-01", "2026-02-05", "2026-03-05", None, None, None, None, None]
    strict = [str(d) if d else None for d in one_column(spark, ["2026-2-5", "2026-02-05"], lambda c: parse_date(c, two_digit=True))]
    assert strict == [None, "2026-02-05"]


def test_mask_email(spark):
    values = ["customer.secret@example.com", "a@x.io", "@x.io", "abc@", "abc@d@e", " Bob@X.io", "nobody", "", None]
    assert one_column(spark, values, mask_email) == [
        "cu***@example.com",
        "a***@x.io",
        "***@x.io",
        "ab***@",
        "ab***@d@e",
        " B***@X.io",
        None,
        None,
        None,
    ]


def test_decode_base64_text(spark):
    good = base64.b64encode('{"a": "é"}'.encode()).decode()
    values = [good, good.rstrip("="), "e", "/w==", "ew==", "ey Jh", ""]
    got = one_column(spark, values, decode_base64_text)
    assert got[0] == '{"a": "é"}'
    assert got[1] is None  # unpadded
    assert got[2] is None  # not base64
    assert got[3] is None  # not UTF-8
    assert got[4] == "{"  # decodes; JSON validity is checked later
    assert got[5] is None and got[6] == ""


def test_hmac_matches_python(spark):
    emails = ["alice@example.com", "ünïcode@exämple.org", "", None]
    for secret in ["test-secret", "k" * 100]:
        got = one_column(spark, emails, lambda c: hmac_sha256_hex(c, secret))
        want = [
            hmac.new(secret.encode(), e.encode(), hashlib.sha256).hexdigest() if e is not None else None
            for e in emails
        ]
        assert got == want


def test_encrypt_round_trip(spark):
    from orderflow.operators.privacy import encrypt_customer_emails

    key = os.urandom(32)
    df = spark.createDataFrame(
        [(1, None, "a@b.c"), (2, None, None), (3, None, "ü@x.y")],
        "order_id bigint, order_date date, email string",
    )
    enc = encrypt_customer_emails(df, key)
    back = enc.select("order_id", decrypt_emails("email_cipher", key).alias("e")).orderBy("order_id")
    assert [r["e"] for r in back.collect()] == ["a@b.c", None, "ü@x.y"]
    assert enc.filter(F.col("email_cipher").isNotNull()).count() == 2


def test_token_table_keeps_issued_tokens(spark, scratch):
    from orderflow.plans.privacy import refresh_token_table, token_table
    from orderflow.plans.tables import ensure_namespace

    ensure_namespace(spark, "tok_test", os.path.join(scratch, "warehouse"))
    spec = token_table("tok_test")
    first = spark.createDataFrame([("a@x",), ("b@x",), ("a@x",), (None,)], "email string")
    before = {r.email: r.token for r in refresh_token_table(first, spec).collect()}
    assert set(before) == {"a@x", "b@x"} and len(set(before.values())) == 2
    more = spark.createDataFrame([("b@x",), ("c@x",)], "email string")
    after = {r.email: r.token for r in refresh_token_table(more, spec).collect()}
    assert set(after) == {"a@x", "b@x", "c@x"}
    assert all(after[e] == t for e, t in before.items())
    assert len(set(after.values())) == 3
