"""Review bundle: everything a reviewer needs next to one claim, for every claim at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .authority import latest_certificates


def context_bundle(claims: DataFrame, coils: DataFrame, certs: DataFrame, customers: DataFrame, risk: DataFrame) -> DataFrame:
    """Per claim: its coil, the latest certificate of the coil's heat, the customer and the
    customer-heat risk, with a neutral default (score 0, not high risk) when no risk row exists."""
    heat_cert = latest_certificates(certs, key="heat_no").select(
        F.col("heat_no").alias("__cert_heat"), F.col("cert.cert_id").alias("cert_id"), F.col("cert.tensile_mpa").alias("tensile_mpa")
    )
    c = claims.select("claim_id", "coil_id", "customer_id")
    j = c.join(coils.select("coil_id", "heat_no", "grade", "ship_date"), "coil_id", "left")
    j = j.join(heat_cert, F.col("heat_no") == F.col("__cert_heat"), "left")
    j = j.join(customers.select("customer_id", "customer_name"), "customer_id", "left")
    r = risk.select(F.col("customer_id").alias("__rc"), F.col("heat_no").alias("__rh"), "risk_score", "high_risk")
    j = j.join(r, (F.col("customer_id") == F.col("__rc")) & (F.col("heat_no") == F.col("__rh")), "left")
    return j.select(
        "claim_id", "coil_id", "heat_no", "grade", "ship_date", "cert_id", "tensile_mpa", "customer_name",
        F.col("__rc").isNotNull().alias("risk_found"),
        F.coalesce(F.col("risk_score"), F.lit(0.0)).alias("risk_score"),
        F.coalesce(F.col("high_risk"), F.lit(False)).alias("high_risk"),
    )
