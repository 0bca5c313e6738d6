"""Predict a claim's category from its supplier, amount and route.

The model is a table with one rule per feature seen in training: a tax id, a name, a name token,
an amount bucket, or whether there is a route. Each rule holds the feature's most frequent category and
its precision. Prediction is a weighted vote that strongly favors high-precision rules. Training takes two
aggregations and prediction one lookup join, regardless of the number of suppliers and categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.expenses import tax_id
from ledgerflow.functions.parsing import (
    empty_to_null,
    is_empty,
    parse_integer,
    parse_money,
)
from ledgerflow.operators.joins import lookup_join


def _extract_features(claims: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per claim and hashed feature (`clue`). The constant feature `any` captures the class prior."""
    name = F.upper(F.trim("txtfornecedor"))
    amount_bucket = F.floor(F.log2(F.abs(parse_money("vlrdocumento")) + 1))
    has_route = ~is_empty("txttrecho")
    scalar_features = {
        "any": F.lit(""),
        "tax": tax_id(),
        "name": empty_to_null(name),
        "trade": empty_to_null(F.substring_index(name, " ", 1)),
        "route": has_route,
        "size": F.concat(has_route.cast("string"), amount_bucket.cast("string")),
    }
    prefixed = F.array(
        *[
            F.concat(F.lit(f"{kind}:"), value.cast("string"))
            for kind, value in scalar_features.items()
        ]
    )
    tokens = F.regexp_extract_all(F.coalesce(name, F.lit("")), F.lit(r"\p{L}{3,}"), 0)
    features = claims.select(
        *passthrough_cols,
        F.explode(F.concat(prefixed, F.array_distinct(tokens))).alias("clue"),
    )
    return features.filter("clue IS NOT NULL").withColumn("clue", F.xxhash64("clue"))


def learn_rules(labelled: DataFrame) -> DataFrame:
    """Return the most frequent `category` (from `txtdescricao`) and its smoothed `precision` per feature (`clue`)."""
    counts = (
        _extract_features(labelled, "txtdescricao")
        .groupBy("clue", "txtdescricao")
        .agg(F.count("*").alias("n"))
    )
    return counts.groupBy("clue").agg(
        F.min(F.struct(-F.col("n"), "txtdescricao"))["txtdescricao"].alias("category"),
        (F.max("n") / (F.sum("n") + 1)).alias("precision"),
    )


def apply_rules(claims: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `row_no`, `predicted` and `confidence` (the top category's highest precision times its vote share)."""
    votes = lookup_join(_extract_features(claims, "row_no"), rules, ["clue"])
    odds = F.col("precision") / (1 - F.col("precision"))
    scores = votes.groupBy("row_no", "category").agg(
        F.sum(odds).alias("votes"), F.max("precision").alias("precision")
    )
    best = F.max(F.struct("votes", "category", "precision"))
    return scores.groupBy("row_no").agg(
        best["category"].alias("predicted"),
        (best["precision"] * (best["votes"] / F.sum("votes"))).alias("confidence"),
    )


def predict_categories(export: DataFrame, last_training_year: int = 2022) -> DataFrame:
    """Train on labelled claims through `last_training_year` and predict categories for all remaining claims."""
    is_training = ~is_empty("txtdescricao") & parse_integer("numano").between(
        1, last_training_year
    )
    to_predict = export.filter(~F.coalesce(is_training, F.lit(False)))
    predictions = apply_rules(to_predict, learn_rules(export.filter(is_training)))
    return to_predict.select(
        "row_no", empty_to_null("txtdescricao").alias("actual")
    ).join(predictions, "row_no", "left")
