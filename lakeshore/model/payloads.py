"""Validate remaining-life scoring payloads.

A payload is accepted when it is a JSON object holding all 27 model inputs
by exact name, each a JSON number or a string holding a decimal number.
Parsing uses a struct of 27 text fields, so unknown keys and key order do
not matter and number tokens keep their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import MODEL_FEATURES

PAYLOAD_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in MODEL_FEATURES])
# A plain decimal number, optionally signed and with an exponent.
DECIMAL_TEXT = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def validate_payloads(requests: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Every request with ``accepted`` and, for accepted rows, the 27 inputs as doubles in training order."""
    # Inside an array, text after the object or a second one shows as a fault or another element.
    listed = F.from_json(F.concat(F.lit("["), F.col(payload_col), F.lit("]")), T.ArrayType(PAYLOAD_SCHEMA), {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    parsed = requests.withColumn("__l", listed).withColumn("__p", F.when(F.size("__l") == 1, F.get("__l", F.lit(0)))).drop("__l")
    values = {}
    ok = F.col("__p").isNotNull()
    for name in MODEL_FEATURES:
        text = F.col(f"__p.{name}")
        good = text.isNotNull() & text.rlike(DECIMAL_TEXT)
        ok = ok & F.coalesce(good, F.lit(False))
        values[name] = F.when(good, F.trim(text).try_cast("double"))
    validated = parsed.withColumns(values).withColumn("accepted", ok)
    nulls = {name: F.when(F.col("accepted"), F.col(name)) for name in MODEL_FEATURES}
    return validated.withColumns(nulls).drop("__p")


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("accepted"))


def rejected(validated: DataFrame) -> DataFrame:
    return validated.where(~F.col("accepted"))
