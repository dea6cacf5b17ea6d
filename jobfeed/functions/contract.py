"""Contract-kind and job-kind normalisation as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobfeed.functions.text import col_of

# Contract keywords in priority order: the leftmost hit in the text wins, and
# at one position the earlier keyword wins.
CONTRACT_KEYWORDS = [
    "CDI", "CDD", "Interim", "Intérim", "Saisonnier", "Extra", "Stage", "VIE",
    "CDIC", "Intermittent", "Indépendant", "Alternance - Apprentissage",
    "Alternance", "Apprentissage", "Fonction publique",
]
DEFAULT_CONTRACT = "CDI"
APPRENTICESHIP = "Alternance - Apprentissage"
INTERIM = "Interim"

FULL_TIME = "Temps plein"
PART_TIME = "Temps partiel"

# (?i) in Java folds ASCII letters only, so "É" never matches "é".
_CONTRACT_PATTERN = "(?i)(" + "|".join(CONTRACT_KEYWORDS) + ")"


def normalize_contract(c) -> Column:
    """Map free contract text to a contract kind.

    Searches for the leftmost keyword ignoring ASCII case; the apprenticeship
    forms give ``Alternance - Apprentissage``, both interim spellings give
    ``Interim``, any other hit is returned as spelled in the text, and NULL,
    '' or no hit give ``CDI``.  Applying it twice changes nothing.
    """
    hit = F.regexp_extract(col_of(c), _CONTRACT_PATTERN, 1)
    return (
        F.when(F.coalesce(hit, F.lit("")) == "", F.lit(DEFAULT_CONTRACT))
        .when(hit.rlike("(?i)Alternance|Apprentissage"), F.lit(APPRENTICESHIP))
        .when(hit.rlike("(?i)Interim|Intérim"), F.lit(INTERIM))
        .otherwise(hit)
    )


def normalize_job_kind(c) -> Column:
    """``Temps partiel`` when ``partiel`` (any ASCII case) follows ASCII
    whitespace; ``Temps plein`` otherwise, NULL and '' included."""
    col = col_of(c)
    return F.when(F.coalesce(col.rlike(r"(?i)[ \t\n\x0B\f\r]partiel"), F.lit(False)),
                  F.lit(PART_TIME)).otherwise(F.lit(FULL_TIME))
