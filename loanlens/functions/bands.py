"""Policy bands applied to monitoring metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Population stability bands and their cut points.
PSI_STABLE = "Stable"
PSI_MINOR = "Minor Shift - Monitor Closely"
PSI_MAJOR = "Major Shift - Retrain Model"
PSI_MINOR_FROM = 0.10
PSI_MAJOR_FROM = 0.25

# AUC policy: the target and the alert level.
AUC_TARGET = 0.70
AUC_ALERT = 0.65

# Governance actions.
ACTION_RETRAIN = "retrain"
ACTION_REVIEW = "review"
ACTION_NONE = "no action"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def psi_status(psi) -> Column:
    """Stability band of a PSI value; NULL stays NULL."""
    p = _col(psi)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p < PSI_MINOR_FROM, F.lit(PSI_STABLE))
        .when(p < PSI_MAJOR_FROM, F.lit(PSI_MINOR))
        .otherwise(F.lit(PSI_MAJOR))
    )


def auc_band(auc) -> Column:
    """AUC against the alert and target levels; NULL stays NULL."""
    a = _col(auc)
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(a < AUC_ALERT, F.lit("below alert"))
        .when(a < AUC_TARGET, F.lit("below target"))
        .otherwise(F.lit("on target"))
    )


def governance_action(auc, psi) -> Column:
    """Retrain, review or no action; a NULL metric triggers nothing."""
    a, p = _col(auc), _col(psi)
    retrain = F.coalesce(a < AUC_ALERT, F.lit(False)) | F.coalesce(p >= PSI_MAJOR_FROM, F.lit(False))
    review = F.coalesce(a < AUC_TARGET, F.lit(False)) | F.coalesce(p >= PSI_MINOR_FROM, F.lit(False))
    return (
        F.when(retrain, F.lit(ACTION_RETRAIN))
        .when(review, F.lit(ACTION_REVIEW))
        .otherwise(F.lit(ACTION_NONE))
    )


def score_band(left_edge) -> Column:
    """Risk band of a score bin from its left edge."""
    e = _col(left_edge)
    return F.when(e < 0.3, F.lit("low")).when(e < 0.7, F.lit("medium")).otherwise(F.lit("high"))
