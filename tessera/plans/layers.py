"""Models built in layers: each reads the ones before, is stored as a view or a table, and is tested as stored."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.claims import cents, standard_code
from tessera.operators.quality import orphans
from tessera.plans.claims import FACT_KEY, enrich_claim_lines, monthly_mart
from tessera.session import run_folder
from tessera.sources.tables import materialize, read_table

REPORT_SCHEMA = "model string, stored_as string, rows bigint, tests int, failed_tests array<string>"


@dataclass
class Model:
    """A named step: how it is made from the session's earlier models, how it is stored, and its tests.

    Tests are written ``not_null:column`` and ``relationships:column``; the
    latter takes every value of a column to occur in ``parent``, which is the
    model itself if none is named.
    """

    name: str
    build: Callable[[SparkSession], DataFrame]
    stored_as: str = "view"
    tests: list[str] = field(default_factory=list)
    parent: str | None = None


def failed_tests(spark: SparkSession, model: Model) -> list[str]:
    """Names of the model's tests that at least one of its stored rows breaks."""
    rows, failed = spark.table(model.name), []
    columns = [test.split(":", 1)[1] for test in model.tests if test.startswith("not_null:")]
    if columns:
        nulls = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
        failed += [f"not_null:{c}" for c in columns if nulls[c]]
    for test in model.tests:
        kind, column = test.split(":", 1)
        if kind == "relationships":
            if not orphans(rows, column, spark.table(model.parent or model.name), column).isEmpty():
                failed.append(test)
        elif kind != "not_null":
            raise ValueError(f"unknown test {test!r}")
    return sorted(failed)


def build_models(spark: SparkSession, models: list[Model], folder: str) -> DataFrame:
    """Build, store and test the models in order; one report row each.

    Afterwards each can be queried by its name.  Tables lie below ``folder``, and
    a further build replaces them.  A failed test is reported and removes nothing.
    """
    report = []
    for model in models:
        materialize(model.build(spark), model.name, model.stored_as, os.path.join(folder, model.name))
        report.append((model.name, model.stored_as, spark.table(model.name).count(), len(model.tests), failed_tests(spark, model)))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def claims_models(headers: DataFrame, members: DataFrame, providers: DataFrame, adjustments: DataFrame, lines: DataFrame,
                  stored: dict[str, str] | None = None) -> list[Model]:
    """Standardized lines, enriched lines and the monthly mart; ``stored`` maps a model to 'view' or 'table'."""
    stored = {"fct_claims_monthly": "table"} | (stored or {})
    codes = {c: standard_code(c) for c in ("icd_code", "cpt_code")}
    amounts = {c: cents(c) for c in ("billed_amount", "allowed_amount", "paid_amount")}
    models = [
        Model("stg_claims", lambda spark: lines.withColumns(codes | amounts), tests=["not_null:claim_number"]),
        Model("int_claims_enriched", lambda spark: enrich_claim_lines(
            headers, spark.table("stg_claims"), members, providers, adjustments)),
        Model("fct_claims_monthly", lambda spark: monthly_mart(spark.table("int_claims_enriched")),
              tests=[*[f"not_null:{key}" for key in FACT_KEY], "relationships:net_paid"])]
    for model in models:
        model.stored_as = stored.get(model.name, "view")
    return models


def claims_layered_build(spark: SparkSession, tables_dir: str, folder: str | None = None,
                         stored: dict[str, str] | None = None) -> DataFrame:
    headers, members, providers, adjustments, lines = (read_table(spark, tables_dir, name) for name in (
        "claim_headers", "members", "providers", "payment_adjustments", "claim_lines"))
    models = claims_models(headers, members, providers, adjustments, lines, stored)
    return build_models(spark, models, folder or run_folder(spark, "claims_models"))
