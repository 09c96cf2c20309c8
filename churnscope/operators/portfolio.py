"""Portfolio risk views over account health and stored churn predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from churnscope.functions.columns import clean_text, ts
from churnscope.operators.ranking import global_row_number
from churnscope.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

# Retention action per driver feature; anything not listed is reviewed by hand.
DRIVER_ACTIONS = {
    "events_30d": "reactivation",
    "dau_30d_distinct": "reactivation",
    "stickiness_30d": "reactivation",
    "invoices_paid_count": "billing_follow_up",
    "invoices_overdue_count": "billing_follow_up",
    "invoices_failed_count": "billing_follow_up",
    "mrr": "retention_offer",
    "current_seats": "retention_offer",
    "current_plan": "retention_offer",
    "tickets_90d": "support_escalation",
    "urgent_tickets_90d": "support_escalation",
}
DEFAULT_ACTION = "review"

# One playbook per risk tier, shown next to every account of the tier.
TIER_PLAYBOOKS = {
    "critical": "Executive call within 48 hours; tailored save offer; daily follow-up until resolved.",
    "high": "Account manager outreach this week; usage review and success plan.",
    "medium": "Targeted enablement campaign; check in at the next business review.",
    "low": "Standard lifecycle nurturing; monitor for changes.",
}

DRIVER_ITEM = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("shap", T.DoubleType()),
    T.StructField("direction", T.StringType()),
])
DRIVER_LIST = T.ArrayType(DRIVER_ITEM)


def parse_drivers(col: str = "top_drivers"):
    """Stored driver JSON as an array of structs; NULL for NULL, invalid JSON or a non-list.

    Parsed as the value of an object's only field: there a single driver does not
    pass for a list, and text after the list makes the whole invalid.
    """
    wrapped = F.concat(F.lit('{"drivers":'), F.col(col), F.lit("}"))
    parsed = F.from_json(wrapped, T.StructType([T.StructField("drivers", DRIVER_LIST)]), {"mode": "PERMISSIVE"})["drivers"]
    return F.when(F.size(F.json_object_keys(wrapped)) == 1, parsed)  # text after the list could add fields


def account_risk(health: DataFrame, predictions: DataFrame, now: str = "2026-06-01 00:00:00") -> DataFrame:
    """Active accounts with churn risk in 0-1 (health fallback when unscored), tier, inactivity."""
    active = health.where(~F.col("is_churned"))
    preds = predictions.select("account_id", "churn_risk_score", "churn_risk_tier", "top_drivers")
    joined = active.join(preds, "account_id", "left")
    scored = F.col("churn_risk_score").isNotNull()
    days_inactive = F.when(
        F.col("last_event_ts").isNull(), F.lit(60)
    ).otherwise((F.unix_micros(ts(now)) - F.unix_micros("last_event_ts")) / F.lit(86_400_000_000))
    return joined.select(
        "account_id",
        "company_name",
        "current_plan",
        "mrr",
        F.when(scored, F.col("churn_risk_score").cast("double") / 100)
        .otherwise(1 - F.col("rule_based_health_score").cast("double") / 100)
        .alias("churn_risk"),
        F.when(scored, F.col("churn_risk_tier")).otherwise(F.lit("low")).alias("risk_tier"),
        F.round(F.col("rule_based_health_score"), 0).cast("int").alias("health_score"),
        days_inactive.cast("int").alias("days_inactive"),
        F.col("invoices_overdue_count").alias("overdue_invoices"),
        "top_drivers",
    )


def primary_driver(risk: DataFrame) -> DataFrame:
    """First stored driver with a positive contribution, labelled by feature or one-hot prefix."""
    items = parse_drivers()
    first_pos = F.filter(items, lambda d: d["shap"] > 0)
    feature = F.try_element_at(first_pos, F.lit(1))["feature"]
    status = (
        F.when(items.isNull() | (F.size(items) <= 0), "no_drivers")
        .when(F.size(first_pos) == 0, "none_positive")
        .otherwise("found")
    )
    label = F.when(feature.isin(NUMERIC_FEATURES), feature)
    for prefix in CATEGORICAL_FEATURES:
        label = label.when(feature.startswith(prefix), F.lit(prefix))
    label = label.otherwise(feature)
    return risk.select(
        "account_id",
        status.alias("driver_status"),
        feature.alias("driver_feature"),
        label.alias("driver_label"),
    )


def account_drivers(predictions: DataFrame) -> DataFrame:
    """Every stored (feature, contribution) pair of each scored account, with its list position."""
    exploded = predictions.select("account_id", F.posexplode(parse_drivers()).alias("position", "d"))
    return exploded.select(
        "account_id",
        F.col("position").cast("int"),
        F.col("d.feature").alias("feature"),
        F.col("d.value").alias("value"),
        F.col("d.shap").alias("shap"),
        F.col("d.direction").alias("direction"),
    )


def _lookup(mapping: dict[str, str], key, default: str | None = None):
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    value = F.element_at(m, key) if default is None else F.coalesce(F.try_element_at(m, key), F.lit(default))
    return value


def recommended_action(risk: DataFrame) -> DataFrame:
    """Retention action from the primary driver's label, plus the tier's playbook."""
    drivers = primary_driver(risk)
    joined = drivers.join(risk.select("account_id", "risk_tier"), "account_id")
    label = F.col("driver_label")
    action = F.when(label.isNull(), F.lit(DEFAULT_ACTION)).otherwise(_lookup(DRIVER_ACTIONS, label, DEFAULT_ACTION))
    return joined.select(
        "account_id",
        "risk_tier",
        "driver_label",
        action.alias("action"),
        F.try_element_at(F.create_map(*[F.lit(x) for kv in TIER_PLAYBOOKS.items() for x in kv]), F.col("risk_tier")).alias(
            "playbook"
        ),
    )


def risk_exposure(risk: DataFrame) -> DataFrame:
    """Revenue at risk: high + critical exposure, critical alone, expected loss, overdue accounts."""
    mrr = F.col("mrr").cast("double")
    at_risk = F.col("risk_tier").isin("high", "critical")
    critical = F.col("risk_tier") == "critical"
    sums = risk.agg(
        F.coalesce(F.sum(mrr), F.lit(0.0)).alias("gross_mrr"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(at_risk).alias("at_risk_accounts"),
        F.coalesce(F.sum(F.when(at_risk, mrr)), F.lit(0.0)).alias("at_risk_mrr"),
        F.count_if(critical).alias("critical_accounts"),
        F.coalesce(F.sum(F.when(critical, mrr)), F.lit(0.0)).alias("critical_mrr"),
        F.coalesce(F.sum(F.col("churn_risk") * mrr), F.lit(0.0)).alias("expected_loss"),
        F.count_if(F.col("overdue_invoices") > 0).alias("overdue_accounts"),
    )

    def share(num: str, den: str):
        return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(F.lit(0.0))

    return sums.select(
        "gross_mrr",
        "at_risk_accounts",
        "at_risk_mrr",
        share("at_risk_accounts", "_n").alias("at_risk_account_share"),
        share("at_risk_mrr", "gross_mrr").alias("at_risk_mrr_share"),
        "critical_accounts",
        "critical_mrr",
        "expected_loss",
        share("expected_loss", "gross_mrr").alias("expected_loss_share"),
        "overdue_accounts",
    )


def tier_summary(risk: DataFrame) -> DataFrame:
    return risk.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("mrr").cast("decimal(22,2)").alias("mrr")
    )


def top_risk_accounts(risk: DataFrame, k: int = 5) -> DataFrame:
    """k highest churn risks overall (scope 'all') and within each tier (ties by account_id)."""
    cols = ["account_id", "company_name", "churn_risk", "mrr"]
    overall = risk.orderBy(F.col("churn_risk").desc(), F.col("account_id").asc()).limit(k).select(
        F.lit("all").alias("scope"), *cols
    )
    order = [F.col("churn_risk").desc(), F.col("account_id").asc()]
    overall = overall.withColumn("rank", F.row_number().over(Window.orderBy(*order)))  # k rows
    # per tier: a distributed take-ordered per tier name (each task keeps its best
    # k), so a tier holding most accounts never sorts in one task. Tier names are
    # a small category set, read once.
    tiers = sorted(r[0] for r in risk.select("risk_tier").distinct().collect() if r[0] is not None)
    per_tier = None
    for tier in tiers:
        top = (
            risk.where(F.col("risk_tier") == tier)
            .orderBy(*order)
            .limit(k)
            .select(F.lit(tier).alias("scope"), *cols)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        )
        per_tier = top if per_tier is None else per_tier.unionByName(top)
    if per_tier is None:
        per_tier = overall.limit(0)
    out = overall.unionByName(per_tier)
    return out.select("scope", F.col("rank").cast("int"), *cols)


def filter_portfolio(
    risk: DataFrame,
    tier: str | None = None,
    plan: str | None = "pro",
    mrr_range: tuple[float, float] | None = (100, 5000),
) -> DataFrame:
    """Portfolio totals after optional tier, plan (trimmed, lower case) and inclusive MRR filters."""
    cond = F.lit(True)
    if tier is not None:
        cond = cond & (F.col("risk_tier") == tier)
    if plan is not None:
        cond = cond & (clean_text("current_plan") == plan.strip().lower())
    if mrr_range is not None:
        cond = cond & F.col("mrr").between(mrr_range[0], mrr_range[1])
    return risk.where(cond).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("risk_tier") == "critical").alias("critical_accounts"),
        F.count_if(F.col("overdue_invoices") > 0).alias("overdue_accounts"),
        F.coalesce(F.sum("mrr"), F.lit(0)).cast("decimal(22,2)").alias("total_mrr"),
    )


def health_bands(health: DataFrame, bands: tuple[float, float, float] = (70, 50, 30)) -> DataFrame:
    """Accounts per health band; churned accounts are dormant."""
    score = F.col("rule_based_health_score")
    band = (
        F.when(F.col("is_churned"), "dormant")
        .when(score >= bands[0], "champion")
        .when(score >= bands[1], "healthy")
        .when(score >= bands[2], "at_risk")
        .otherwise("dormant")
    )
    return health.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("accounts"))


def latest_batch_stats(predictions: DataFrame) -> DataFrame:
    """Size and critical count of the newest scoring batch."""
    latest = predictions.agg(F.max("predicted_at")).scalar()
    batch = predictions.where(F.col("predicted_at") == latest)
    return batch.agg(
        F.max("predicted_at").alias("batch_at"),
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("churn_risk_tier") == "critical").alias("critical"),
    ).select(F.coalesce("batch_at", latest).alias("batch_at"), "scored", "critical")


def score_distribution(predictions: DataFrame, bins: int = 40) -> DataFrame:
    """Histogram of stored probabilities by tier in equal bins on [0, 1] (p = 1 in the last bin)."""
    p = F.col("churn_risk_score").cast("double") / 100
    b = F.least(F.floor(p * bins) + 1, F.lit(bins)).cast("int")
    counted = predictions.groupBy("churn_risk_tier", b.alias("bin")).agg(F.count(F.lit(1)).alias("accounts"))
    return counted.select(
        "churn_risk_tier",
        "bin",
        ((F.col("bin") - 1) / F.lit(float(bins))).alias("lower"),
        (F.col("bin") / F.lit(float(bins))).alias("upper"),
        "accounts",
    )


def tier_by_rank(df: DataFrame, prob: str = "p", key: str = "account_id") -> DataFrame:
    """Zero-based rank by descending probability (ties by key) scaled to [0, 1] and tiered.

    r < 0.05 critical, < 0.15 high, < 0.30 medium, else low. The rank is
    computed with the range-partitioned global numbering, not a one-task window.
    """
    ranked = global_row_number(df, [F.col(prob).desc(), F.col(key).asc()], "rank")
    n = df.agg(F.count(F.lit(1))).scalar()
    r = F.col("rank") / F.greatest(n - 1, F.lit(1))
    tier = F.when(r < 0.05, "critical").when(r < 0.15, "high").when(r < 0.30, "medium").otherwise("low")
    return ranked.withColumn("tier", tier)


