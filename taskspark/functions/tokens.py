"""Bearer-token checks as column expressions.

Tokens are HS256 JSON Web Tokens.  Spark has no HMAC function, so the RFC 2104
construction is written with two nested ``sha2`` calls over binary values:
``HMAC(k, m) = H((k ^ opad) || H((k ^ ipad) || m))``.  Everything stays in
JVM expressions, so a whole access log is checked in one codegen stage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import col

BEARER_PREFIX = "Bearer "
TOKEN_LIFETIME_SECONDS = 2 * 60 * 60
MAX_EPOCH_SECONDS = 60_000_000_000  # 1 BC to the year 3871
_BLOCK = 64  # SHA-256 block size in bytes


def _padded_keys(key: str) -> tuple[bytes, bytes]:
    k = key.encode("utf-8")
    if len(k) > _BLOCK:
        k = hashlib.sha256(k).digest()
    k = k.ljust(_BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in k), bytes(b ^ 0x5C for b in k)


def hmac_sha256(key: str, message: Column) -> Column:
    """HMAC-SHA256 of a binary column under ``key``, as binary."""
    inner_key, outer_key = _padded_keys(key)
    inner = F.unhex(F.sha2(F.concat(F.lit(bytearray(inner_key)), message), 256))
    return F.unhex(F.sha2(F.concat(F.lit(bytearray(outer_key)), inner), 256))


def base64url_decode(part: Column) -> Column:
    """Decode unpadded base64url text to binary, NULL when it is not base64."""
    std = F.replace(F.replace(part, F.lit("-"), F.lit("+")), F.lit("_"), F.lit("/"))
    pad = F.substring(F.lit("==="), F.lit(1), (F.lit(4) - F.length(part) % 4) % 4)
    return F.try_to_binary(F.concat(std, pad), F.lit("base64"))


def base64url_encode(data: Column) -> Column:
    std = F.replace(F.replace(F.base64(data), F.lit("+"), F.lit("-")), F.lit("/"), F.lit("_"))
    return F.rtrim(std, F.lit("="))


def bearer_token(header) -> Column:
    """The token after an exact ``Bearer `` prefix, up to any next space; NULL without it."""
    h = col(header)
    rest = F.substring(h, len(BEARER_PREFIX) + 1, 1 << 30)
    return F.when(h.startswith(BEARER_PREFIX), F.substring_index(rest, " ", 1))


def epoch_seconds_to_utc(seconds: Column) -> Column:
    """Seconds since the epoch as a UTC ``TIMESTAMP_NTZ``, whatever the session time zone.

    NULL outside the years that a timestamp can hold, since anyone can send such a claim.
    """
    usable = F.when(F.abs(seconds) <= MAX_EPOCH_SECONDS, seconds)
    return F.timestamp_add("MICROSECOND", (usable * F.lit(1_000_000)).cast("bigint"), _epoch())


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


TOKEN_FIELDS = ["code", "token", "signed", "id", "role", "name", "issued_at", "expires_at"]


def with_token_check(df: DataFrame, header: str, ts: str, key: str, into: str = "tok") -> DataFrame:
    """Add a struct column ``into`` with the token guard's verdict at time ``ts``.

    The struct is ``(code, token, signed, id, role, name, issued_at,
    expires_at)``: code 401 without an exact ``Bearer `` prefix, 403 for a
    token that is malformed, not HS256, wrongly signed or expired at ``ts``,
    else 200.  ``signed`` tells whether the signature is valid whatever the
    expiry.  Each step is its own projection, so the JSON parses and the two
    hashes run once per row even though several fields read them.
    """
    c = df.columns
    d = df.withColumn("_tk", bearer_token(header))
    d = d.withColumn("_tp", F.split(F.col("_tk"), r"\.", -1))
    d = d.withColumns({
        "_t3": F.size("_tp") == 3,
        "_p0": F.get("_tp", 0), "_p1": F.get("_tp", 1), "_p2": F.get("_tp", 2),
    })
    d = d.withColumns({
        "_hv": F.try_parse_json(base64url_decode(F.col("_p0")).cast("string")),
        "_bv": F.try_parse_json(base64url_decode(F.col("_p1")).cast("string")),
        "_mac": base64url_encode(hmac_sha256(key, F.encode(F.concat_ws(".", "_p0", "_p1"), "UTF-8"))),
    })
    d = d.withColumns({
        "_hobj": F.coalesce(F.schema_of_variant("_hv").startswith("OBJECT"), F.lit(False)),
        "_bobj": F.coalesce(F.schema_of_variant("_bv").startswith("OBJECT"), F.lit(False)),
        "_exp_type": F.schema_of_variant(F.try_variant_get("_bv", "$.exp", "variant")),
        "_exp": F.try_variant_get("_bv", "$.exp", "double"),
        "_iat": F.try_variant_get("_bv", "$.iat", "double"),
        "_alg": F.try_variant_get("_hv", "$.alg", "string"),
    })
    d = d.withColumn("_signed", F.coalesce(F.col("_t3") & F.col("_hobj") & (F.col("_alg") == "HS256")
                                           & F.col("_bobj") & (F.col("_mac") == F.col("_p2")), F.lit(False)))
    d = d.withColumn("_expires", epoch_seconds_to_utc(F.col("_exp")))
    exp_ok = F.col("_exp_type").isNull() | (F.col("_exp").isNotNull() & ~F.col("_exp_type").isin("STRING", "BOOLEAN"))
    live = F.col("_exp_type").isNull() | (
        F.timestamp_diff("MICROSECOND", _epoch(), col(ts)) / F.lit(1_000_000) < F.col("_exp"))
    valid = F.col("_signed") & exp_ok & F.coalesce(live, F.lit(False))
    code = F.when(F.col("_tk").isNull(), F.lit(401)).when(valid, F.lit(200)).otherwise(F.lit(403))
    out = F.struct(
        code.alias("code"), F.col("_tk").alias("token"), F.col("_signed").alias("signed"),
        F.when(F.col("_bobj"), F.try_variant_get("_bv", "$.id", "bigint")).alias("id"),
        F.when(F.col("_bobj"), F.try_variant_get("_bv", "$.role", "string")).alias("role"),
        F.when(F.col("_bobj"), F.try_variant_get("_bv", "$.name", "string")).alias("name"),
        epoch_seconds_to_utc(F.col("_iat")).alias("issued_at"),
        F.col("_expires").alias("expires_at"),
    )
    return d.select(*c, out.alias(into))
