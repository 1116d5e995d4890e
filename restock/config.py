"""Business constants and session helpers shared by every module."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Click-log action labels counted by the fact, compared exactly (no trimming or case folding).
VIEW_ACTION = "visite produit"
CART_ACTION = "ajout au panier"
# Labels that take a product out of the cart and that empty it.
REMOVE_ACTION = "retrait du panier"
PAY_ACTION = "paiement"

# Popularity given to fact rows whose category and day have no trend reading.
DEFAULT_POPULARITY = 50

# Forecast settings: horizon in days, safety-stock factor, fallback profile
# (views, cart adds, popularity) and the jitter band applied to scored features.
HORIZON_DAYS = 7
SAFETY_FACTOR = 1.5
FALLBACK_PROFILE = (20.0, 5.0, 50.0)
JITTER_LOW = 0.85
JITTER_HIGH = 1.15
FOREST_TREES = 100
FOREST_SEED = 42

# A user's session ends after more than this many seconds without an event.
SESSION_GAP_SECONDS = 30 * 60

# Feature columns of the demand model, in order, and its label.
FEATURES = ("views", "cart_adds", "popularity")
LABEL = "units"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and working tables.

    Jobs that must cut lineage or keep working tables put them here so that
    every executor can read them and they survive the loss of any machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/restock/{job}/{uuid.uuid4().hex}"
