"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is one query over the raw tables registered as views under their
stored names (accounts, subscriptions, invoices, product_events, tickets,
churn_predictions, api_requests, flow_runs). The tests run them in DuckDB and
compare with the Spark job of the same name. Times are returned as UTC
wall-clock timestamps, counts as BIGINT.
"""

from __future__ import annotations

# ---- shared pieces -----------------------------------------------------------

_UTC = "timezone('UTC', {})"


def _u(col: str) -> str:
    return _UTC.format(col)


def _d(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


T = "TIMESTAMPTZ '2026-06-01 00:00:00+00'"

HISTORY_CTE = f"""
history AS (
  SELECT *, COALESCE(valid_to,
      LEAD(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from, subscription_id),
      TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to_eff
  FROM subscriptions)"""

MONTHLY_CTE = f"""{HISTORY_CTE},
spine AS (SELECT CAST(m AS DATE) AS month_start
          FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) t(m)),
monthly AS (
  SELECT s.month_start, h.account_id, h.subscription_id, h.plan, h.seats, h.mrr
  FROM history h JOIN spine s
    ON {_d('h.valid_from')} <= s.month_start AND s.month_start < {_d('h.valid_to_eff')})"""

MOVEMENTS_CTE = f"""{MONTHLY_CTE},
acct AS (SELECT month_start, account_id, SUM(COALESCE(mrr, 0)) AS mrr FROM monthly GROUP BY 1, 2),
joined AS (
  SELECT COALESCE(c.month_start, CAST(p.month_start + INTERVAL 1 MONTH AS DATE)) AS month_start,
         COALESCE(c.account_id, p.account_id) AS account_id,
         COALESCE(c.mrr, 0) AS mrr, COALESCE(p.mrr, 0) AS prev_mrr
  FROM acct c FULL JOIN acct p
    ON c.account_id = p.account_id AND c.month_start = CAST(p.month_start + INTERVAL 1 MONTH AS DATE)),
movements AS (
  SELECT month_start, account_id,
         CAST(mrr AS DECIMAL(22,2)) AS mrr, CAST(prev_mrr AS DECIMAL(22,2)) AS prev_mrr,
         CAST(mrr - prev_mrr AS DECIMAL(23,2)) AS delta_mrr,
         CASE WHEN prev_mrr = 0 AND mrr > 0 THEN 'new'
              WHEN prev_mrr > 0 AND mrr = 0 THEN 'churn'
              WHEN mrr > prev_mrr THEN 'expansion'
              WHEN mrr < prev_mrr THEN 'contraction'
              ELSE 'steady' END AS movement_type
  FROM joined WHERE month_start <= (SELECT MAX(month_start) FROM monthly))"""

WATERFALL_CTE = f"""{MOVEMENTS_CTE},
per_month AS (
  SELECT month_start,
         SUM(prev_mrr) AS starting_mrr,
         COALESCE(SUM(delta_mrr) FILTER (WHERE movement_type = 'new'), 0) AS new_mrr,
         COALESCE(SUM(delta_mrr) FILTER (WHERE movement_type = 'expansion'), 0) AS expansion_mrr,
         -COALESCE(SUM(delta_mrr) FILTER (WHERE movement_type = 'contraction'), 0) AS contraction_mrr,
         -COALESCE(SUM(delta_mrr) FILTER (WHERE movement_type = 'churn'), 0) AS churned_mrr,
         SUM(mrr) AS ending_mrr
  FROM movements GROUP BY 1),
waterfall AS (
  SELECT *, ending_mrr - starting_mrr AS net_new_mrr FROM per_month ORDER BY month_start DESC LIMIT 12)"""

ACCOUNT_IDS_CTE = "ids AS (SELECT DISTINCT account_id FROM accounts)"

ENGAGEMENT_CTE = f"""{ACCOUNT_IDS_CTE},
ev AS (SELECT DISTINCT event_id, account_id, user_id, event_ts FROM product_events
       WHERE {_d('event_ts')} BETWEEN DATE '2026-05-02' AND DATE '2026-06-01'),
eng AS (SELECT account_id, COUNT(*) AS n, COUNT(DISTINCT user_id) AS users,
               COUNT(DISTINCT {_d('event_ts')}) AS days, MAX(event_ts) AS last_ts
        FROM ev GROUP BY 1),
engagement AS (
  SELECT i.account_id, COALESCE(n, 0) AS events_30d, COALESCE(users, 0) AS dau_30d_distinct,
         COALESCE(days, 0) AS active_days_30d, {_u('last_ts')} AS last_event_ts,
         COALESCE(days, 0) / 30.0 AS stickiness_30d
  FROM ids i LEFT JOIN eng e USING (account_id))"""

BILLING_CTE = f"""
inv AS (SELECT DISTINCT invoice_id, account_id, amount, issued_ts, paid_ts, status FROM invoices
        WHERE issued_ts >= {T} - INTERVAL 90 DAY AND issued_ts < {T} + INTERVAL 1 DAY),
bill AS (
  SELECT account_id,
         COUNT(*) FILTER (WHERE lower(trim(status)) = 'paid') AS paid,
         COUNT(*) FILTER (WHERE lower(trim(status)) = 'overdue') AS overdue,
         COUNT(*) FILTER (WHERE lower(trim(status)) = 'failed') AS failed,
         AVG((epoch_us(paid_ts) - epoch_us(issued_ts)) / 86400000000.0)
             FILTER (WHERE lower(trim(status)) = 'paid' AND paid_ts IS NOT NULL) AS avg_days
  FROM inv GROUP BY 1)"""

TICKETS_MONTHLY_CTE = f"""
tk AS (SELECT DISTINCT ticket_id, account_id, category, opened_ts, closed_ts, priority, csat FROM tickets),
tickets_monthly AS (
  SELECT CAST(date_trunc('month', {_d('opened_ts')}) AS DATE) AS month_start, account_id,
         COUNT(*) AS tickets_opened,
         COUNT(*) FILTER (WHERE lower(trim(priority)) = 'urgent') AS urgent_tickets,
         COUNT(csat) AS rated_tickets,
         AVG(CAST(csat AS DOUBLE)) AS avg_csat,
         AVG((epoch_us(closed_ts) - epoch_us(opened_ts)) / 3600000000.0) AS avg_hours_to_close
  FROM tk GROUP BY 1, 2)"""

SUPPORT_CTE = f"""{TICKETS_MONTHLY_CTE},
support AS (
  SELECT account_id, SUM(tickets_opened) AS tickets_90d, SUM(urgent_tickets) AS urgent_90d,
         SUM(avg_csat * rated_tickets) FILTER (WHERE rated_tickets > 0)
           / SUM(rated_tickets) FILTER (WHERE rated_tickets > 0) AS avg_csat_90d
  FROM tickets_monthly WHERE month_start >= DATE '2026-03-03' GROUP BY 1)"""

HEALTH_CTE = f"""{ENGAGEMENT_CTE},{BILLING_CTE},{SUPPORT_CTE},{HISTORY_CTE},
as_of AS (
  SELECT account_id, arg_max(mrr, (valid_from, subscription_id)) AS mrr FROM history
  WHERE valid_from <= {T} AND {T} < valid_to_eff GROUP BY 1),
acc AS (SELECT DISTINCT * EXCLUDE (created_at) FROM accounts),
health AS (
  SELECT a.account_id, a.company_name, a.industry, a.country, a.plan AS current_plan, a.seats AS current_seats,
         a.acquisition_ch AS acquisition_channel, a.churned_ts IS NOT NULL AS is_churned,
         (epoch_us(COALESCE(a.churned_ts, {T})) - epoch_us(a.signup_ts)) / 1e6 / (30 * 86400.0) AS tenure_months,
         (epoch_us({T}) - epoch_us(a.signup_ts)) / 1e6 / 86400.0 AS days_since_signup,
         CAST(COALESCE(o.mrr, 0) AS DECIMAL(12,2)) AS mrr,
         e.events_30d, e.dau_30d_distinct, e.active_days_30d, e.stickiness_30d, e.last_event_ts,
         COALESCE(b.paid, 0) AS invoices_paid_count, COALESCE(b.overdue, 0) AS invoices_overdue_count,
         COALESCE(b.failed, 0) AS invoices_failed_count,
         COALESCE(s.tickets_90d, 0) AS tickets_90d, COALESCE(s.urgent_90d, 0) AS urgent_tickets_90d,
         s.avg_csat_90d
  FROM acc a LEFT JOIN as_of o USING (account_id) LEFT JOIN engagement e USING (account_id)
       LEFT JOIN bill b USING (account_id) LEFT JOIN support s USING (account_id)),
scored AS (
  SELECT *, CAST(round(least(greatest(50 + 20 * (stickiness_30d - 0.2) - 5 * invoices_overdue_count
             - 8 * invoices_failed_count - 3 * urgent_tickets_90d, 0), 100), 2) AS DECIMAL(5,2))
             AS rule_based_health_score
  FROM health)"""

RISK_CTE = f"""{HEALTH_CTE},
risk AS (
  SELECT s.account_id, s.company_name, s.current_plan, s.mrr,
         CASE WHEN p.churn_risk_score IS NOT NULL THEN CAST(p.churn_risk_score AS DOUBLE) / 100
              ELSE 1 - CAST(s.rule_based_health_score AS DOUBLE) / 100 END AS churn_risk,
         CASE WHEN p.churn_risk_score IS NOT NULL THEN p.churn_risk_tier ELSE 'low' END AS risk_tier,
         CAST(round(s.rule_based_health_score, 0) AS INTEGER) AS health_score,
         CASE WHEN s.last_event_ts IS NULL THEN 60
              ELSE CAST(trunc((epoch_us({T}) - epoch_us(CAST(s.last_event_ts AS TIMESTAMPTZ))) / 86400000000.0) AS INTEGER)
         END AS days_inactive,
         s.invoices_overdue_count AS overdue_invoices, p.top_drivers
  FROM scored s LEFT JOIN churn_predictions p USING (account_id)
  WHERE NOT s.is_churned)"""

# ---- queries -----------------------------------------------------------------

STAGE_SUBSCRIPTIONS_SQL = f"""
SELECT subscription_id, account_id, plan, seats, mrr, {_u('valid_from')} AS valid_from, {_u('valid_to')} AS valid_to,
       valid_to IS NULL AS is_active
FROM subscriptions"""

STAGE_INVOICES_SQL = f"""
SELECT DISTINCT invoice_id, account_id, amount, {_u('issued_ts')} AS issued_ts, {_u('paid_ts')} AS paid_ts, status,
       CASE WHEN lower(trim(status)) = 'paid' AND paid_ts IS NOT NULL
            THEN (epoch_us(paid_ts) - epoch_us(issued_ts)) / 86400000000.0 END AS days_to_pay
FROM invoices"""

STAGE_EVENTS_SQL = f"""
SELECT DISTINCT event_id, account_id, user_id, event_type, {_u('event_ts')} AS event_ts, {_d('event_ts')} AS event_date
FROM product_events"""

STAGE_TICKETS_SQL = f"""
SELECT DISTINCT ticket_id, account_id, category, {_u('opened_ts')} AS opened_ts, {_u('closed_ts')} AS closed_ts,
       priority, csat, (epoch_us(closed_ts) - epoch_us(opened_ts)) / 3600000000.0 AS hours_to_close
FROM tickets"""

DIM_ACCOUNT_SQL = f"""
SELECT DISTINCT account_id, company_name, industry, country, plan AS current_plan, seats AS current_seats,
       acquisition_ch AS acquisition_channel, {_u('signup_ts')} AS signup_ts, {_u('churned_ts')} AS churned_ts,
       churned_ts IS NOT NULL AS is_churned,
       (epoch_us(COALESCE(churned_ts, {T})) - epoch_us(signup_ts)) / 1e6 / (30 * 86400.0) AS tenure_months,
       (epoch_us({T}) - epoch_us(signup_ts)) / 1e6 / 86400.0 AS days_since_signup
FROM accounts"""

SUBSCRIPTION_AS_OF_SQL = f"""
WITH {HISTORY_CTE}
SELECT account_id, v.subscription_id, v.plan, v.seats, v.mrr, {_u('v.valid_from')} AS valid_from
FROM (SELECT account_id, arg_max(history, (valid_from, subscription_id)) AS v
      FROM history WHERE valid_from <= {T} AND {T} < valid_to_eff GROUP BY 1)"""

MRR_MONTHLY_SQL = f"""
WITH {MONTHLY_CTE}
SELECT * FROM monthly"""

MRR_MOVEMENTS_SQL = f"""
WITH {MOVEMENTS_CTE}
SELECT * FROM movements"""

MRR_WATERFALL_SQL = f"""
WITH {WATERFALL_CTE}
SELECT month_start, CAST(starting_mrr AS DECIMAL(32,2)) AS starting_mrr, CAST(new_mrr AS DECIMAL(33,2)) AS new_mrr,
       CAST(expansion_mrr AS DECIMAL(33,2)) AS expansion_mrr, CAST(contraction_mrr AS DECIMAL(33,2)) AS contraction_mrr,
       CAST(churned_mrr AS DECIMAL(33,2)) AS churned_mrr, CAST(ending_mrr AS DECIMAL(32,2)) AS ending_mrr,
       CAST(net_new_mrr AS DECIMAL(33,2)) AS net_new_mrr
FROM waterfall"""

REVENUE_KPIS_SQL = f"""
WITH {WATERFALL_CTE},
w AS (SELECT *, LAG(CAST(ending_mrr AS DOUBLE)) OVER (ORDER BY month_start) AS prev_end,
             ROW_NUMBER() OVER (ORDER BY month_start DESC) AS rn FROM waterfall)
SELECT month_start, CAST(ending_mrr AS DOUBLE) AS gross_mrr, CAST(net_new_mrr AS DOUBLE) AS net_new_mrr,
       CASE WHEN prev_end IS NULL THEN 0.0 ELSE (CAST(ending_mrr AS DOUBLE) - prev_end) / greatest(prev_end, 1.0) END
         AS mrr_growth,
       (CAST(new_mrr AS DOUBLE) + CAST(expansion_mrr AS DOUBLE))
         / greatest(CAST(churned_mrr AS DOUBLE) + CAST(contraction_mrr AS DOUBLE), 1.0) AS quick_ratio,
       (CAST(starting_mrr AS DOUBLE) + CAST(expansion_mrr AS DOUBLE) - CAST(contraction_mrr AS DOUBLE)
         - CAST(churned_mrr AS DOUBLE)) / greatest(CAST(starting_mrr AS DOUBLE), 1.0) AS nrr
FROM w WHERE rn = 1"""

TOP_MOVEMENTS_SQL = f"""
WITH {MOVEMENTS_CTE},
names AS (SELECT DISTINCT account_id, company_name FROM accounts),
top AS (SELECT * FROM movements
        WHERE month_start = (SELECT MAX(month_start) FROM movements) AND movement_type <> 'steady'
        ORDER BY abs(delta_mrr) DESC, account_id LIMIT 10)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY abs(delta_mrr) DESC, account_id) AS INTEGER) AS rank, month_start,
       t.account_id, COALESCE(n.company_name, t.account_id) AS company_name, movement_type, prev_mrr, mrr, delta_mrr
FROM top t LEFT JOIN names n USING (account_id)"""

MRR_TREND_SQL = f"""
WITH {MONTHLY_CTE}
SELECT month_start, CAST(SUM(mrr) AS DECIMAL(22,2)) AS total_mrr FROM monthly
WHERE month_start >= DATE '2025-06-01' GROUP BY 1"""

MOVEMENT_PIVOT_SQL = f"""
WITH {MOVEMENTS_CTE}
SELECT month_start,
       CAST(SUM(delta_mrr) FILTER (WHERE movement_type = 'new') AS DECIMAL(33,2)) AS "new",
       CAST(SUM(delta_mrr) FILTER (WHERE movement_type = 'expansion') AS DECIMAL(33,2)) AS expansion,
       CAST(SUM(delta_mrr) FILTER (WHERE movement_type = 'contraction') AS DECIMAL(33,2)) AS contraction,
       CAST(SUM(delta_mrr) FILTER (WHERE movement_type = 'churn') AS DECIMAL(33,2)) AS churn
FROM movements WHERE month_start >= DATE '2025-12-01' AND movement_type <> 'steady' GROUP BY 1"""

LOGO_CHURN_RATE_SQL = f"""
WITH {MOVEMENTS_CTE},
m AS (SELECT month_start,
             COUNT(DISTINCT account_id) FILTER (WHERE movement_type = 'churn') AS churned_accounts,
             COUNT(DISTINCT account_id) FILTER (WHERE movement_type <> 'churn') AS active_accounts
      FROM movements GROUP BY 1)
SELECT month_start, churned_accounts, active_accounts,
       CASE WHEN LAG(active_accounts) OVER (ORDER BY month_start) > 0
            THEN churned_accounts / LAG(active_accounts) OVER (ORDER BY month_start) END AS logo_churn_rate
FROM m"""

MRR_RECONCILIATION_CHECK_SQL = f"""
WITH {MOVEMENTS_CTE}
SELECT month_start, CAST(SUM(delta_mrr) AS DECIMAL(33,2)) AS sum_delta,
       CAST(SUM(mrr) - SUM(prev_mrr) AS DECIMAL(33,2)) AS sum_change
FROM movements GROUP BY 1 HAVING abs(SUM(delta_mrr) - (SUM(mrr) - SUM(prev_mrr))) > 0.01"""

ACCOUNT_ENGAGEMENT_SQL = f"""
WITH {ENGAGEMENT_CTE}
SELECT * FROM engagement"""

BILLING_HISTORY_SQL = f"""
WITH {ACCOUNT_IDS_CTE},{BILLING_CTE}
SELECT i.account_id, COALESCE(paid, 0) AS invoices_paid_count, COALESCE(overdue, 0) AS invoices_overdue_count,
       COALESCE(failed, 0) AS invoices_failed_count, avg_days AS avg_days_to_pay
FROM ids i LEFT JOIN bill b USING (account_id)"""

ENGAGEMENT_DAILY_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, account_id, user_id, event_ts FROM product_events)
SELECT {_d('event_ts')} AS event_date, account_id, COUNT(*) AS events, COUNT(DISTINCT user_id) AS dau
FROM ev GROUP BY 1, 2"""

TICKETS_MONTHLY_SQL = f"""
WITH {TICKETS_MONTHLY_CTE}
SELECT * FROM tickets_monthly"""

SUPPORT_ROLLUP_SQL = f"""
WITH {SUPPORT_CTE}
SELECT account_id, CAST(tickets_90d AS BIGINT) AS tickets_90d, CAST(urgent_90d AS BIGINT) AS urgent_tickets_90d,
       avg_csat_90d
FROM support"""

ACCOUNT_HEALTH_SQL = f"""
WITH {HEALTH_CTE}
SELECT account_id, company_name, industry, country, current_plan, current_seats, acquisition_channel, is_churned,
       tenure_months, days_since_signup, mrr, events_30d, dau_30d_distinct, active_days_30d, stickiness_30d,
       last_event_ts, invoices_paid_count, invoices_overdue_count, invoices_failed_count,
       CAST(tickets_90d AS BIGINT) AS tickets_90d, CAST(urgent_tickets_90d AS BIGINT) AS urgent_tickets_90d,
       avg_csat_90d, rule_based_health_score
FROM scored"""

CHURN_LABELS_SQL = f"""
WITH a AS (SELECT DISTINCT account_id, signup_ts, churned_ts FROM accounts),
c AS (SELECT {T} - INTERVAL 180 DAY AS cut)
SELECT account_id, COALESCE(churned_ts > cut AND churned_ts <= {T}, false) AS is_churned, {_d('cut')} AS as_of_date
FROM a, c
WHERE signup_ts IS NOT NULL AND signup_ts <= cut AND (churned_ts IS NULL OR churned_ts > cut)"""

TRAINING_SET_SQL = f"""
WITH c AS (SELECT {T} - INTERVAL 180 DAY AS cut),
labels AS ({CHURN_LABELS_SQL.strip()}),
attrs AS (SELECT DISTINCT account_id, industry, country, acquisition_ch, signup_ts FROM accounts),
ev AS (SELECT DISTINCT event_id, account_id, user_id, event_ts FROM product_events, c
       WHERE CAST(timezone('UTC', event_ts) AS DATE) BETWEEN CAST(timezone('UTC', cut) AS DATE) - 29 AND CAST(timezone('UTC', cut) AS DATE)),
eva AS (SELECT account_id, COUNT(*) AS n, COUNT(DISTINCT user_id) AS users,
               COUNT(DISTINCT {_d('event_ts')}) AS days FROM ev GROUP BY 1),
inv AS (SELECT DISTINCT invoice_id, account_id, amount, issued_ts, paid_ts, status FROM invoices, c
        WHERE issued_ts >= cut - INTERVAL 90 DAY AND issued_ts < cut + INTERVAL 1 DAY),
inva AS (SELECT account_id,
                COUNT(*) FILTER (WHERE lower(trim(status)) = 'paid') AS paid,
                COUNT(*) FILTER (WHERE lower(trim(status)) = 'overdue') AS overdue,
                COUNT(*) FILTER (WHERE lower(trim(status)) = 'failed') AS failed FROM inv GROUP BY 1),
tk AS (SELECT DISTINCT ticket_id, account_id, category, opened_ts, closed_ts, priority, csat FROM tickets, c
       WHERE opened_ts >= cut - INTERVAL 90 DAY AND opened_ts < cut + INTERVAL 1 DAY),
tka AS (SELECT account_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE lower(trim(priority)) = 'urgent') AS urgent
        FROM tk GROUP BY 1),
{HISTORY_CTE.strip()},
ver AS (SELECT account_id, arg_max(history, (valid_from, subscription_id)) AS v FROM history, c
        WHERE valid_from <= cut AND cut < valid_to_eff GROUP BY 1)
SELECT l.account_id, t.industry, t.country, t.acquisition_ch AS acquisition_channel,
       COALESCE(v.plan, 'starter') AS current_plan,
       COALESCE(v.seats, 1) AS current_seats,
       CAST(COALESCE(v.mrr, 0) AS DECIMAL(12,2)) AS mrr,
       (epoch_us(cut) - epoch_us(t.signup_ts)) / 1e6 / (30 * 86400.0) AS tenure_months,
       (epoch_us(cut) - epoch_us(t.signup_ts)) / 1e6 / 86400.0 AS days_since_signup,
       COALESCE(eva.n, 0) AS events_30d, COALESCE(eva.users, 0) AS dau_30d_distinct,
       COALESCE(eva.days, 0) AS active_days_30d, COALESCE(eva.days, 0) / 30.0 AS stickiness_30d,
       COALESCE(inva.paid, 0) AS invoices_paid_count, COALESCE(inva.overdue, 0) AS invoices_overdue_count,
       COALESCE(inva.failed, 0) AS invoices_failed_count, COALESCE(tka.n, 0) AS tickets_90d,
       COALESCE(tka.urgent, 0) AS urgent_tickets_90d, l.is_churned, l.as_of_date
FROM labels l CROSS JOIN c LEFT JOIN attrs t USING (account_id) LEFT JOIN ver USING (account_id)
     LEFT JOIN eva USING (account_id) LEFT JOIN inva USING (account_id) LEFT JOIN tka USING (account_id)"""

ACCOUNT_RISK_SQL = f"""
WITH {RISK_CTE}
SELECT * FROM risk"""

TIER_SUMMARY_SQL = f"""
WITH {RISK_CTE}
SELECT risk_tier, COUNT(*) AS accounts, CAST(SUM(mrr) AS DECIMAL(22,2)) AS mrr FROM risk GROUP BY 1"""

RISK_EXPOSURE_SQL = f"""
WITH {RISK_CTE},
s AS (SELECT COALESCE(SUM(CAST(mrr AS DOUBLE)), 0) AS gross_mrr, COUNT(*) AS n,
             COUNT(*) FILTER (WHERE risk_tier IN ('high', 'critical')) AS at_risk_accounts,
             COALESCE(SUM(CAST(mrr AS DOUBLE)) FILTER (WHERE risk_tier IN ('high', 'critical')), 0) AS at_risk_mrr,
             COUNT(*) FILTER (WHERE risk_tier = 'critical') AS critical_accounts,
             COALESCE(SUM(CAST(mrr AS DOUBLE)) FILTER (WHERE risk_tier = 'critical'), 0) AS critical_mrr,
             COALESCE(SUM(churn_risk * CAST(mrr AS DOUBLE)), 0) AS expected_loss,
             COUNT(*) FILTER (WHERE overdue_invoices > 0) AS overdue_accounts
      FROM risk)
SELECT gross_mrr, at_risk_accounts, at_risk_mrr,
       CASE WHEN n > 0 THEN at_risk_accounts / n ELSE 0.0 END AS at_risk_account_share,
       CASE WHEN gross_mrr > 0 THEN at_risk_mrr / gross_mrr ELSE 0.0 END AS at_risk_mrr_share,
       critical_accounts, critical_mrr, expected_loss,
       CASE WHEN gross_mrr > 0 THEN expected_loss / gross_mrr ELSE 0.0 END AS expected_loss_share,
       overdue_accounts
FROM s"""

FILTER_PORTFOLIO_SQL = f"""
WITH {RISK_CTE}
SELECT COUNT(*) AS accounts, COUNT(*) FILTER (WHERE risk_tier = 'critical') AS critical_accounts,
       COUNT(*) FILTER (WHERE overdue_invoices > 0) AS overdue_accounts,
       CAST(COALESCE(SUM(mrr), 0) AS DECIMAL(22,2)) AS total_mrr
FROM risk WHERE lower(trim(current_plan)) = 'pro' AND mrr BETWEEN 100 AND 5000"""

HEALTH_BANDS_SQL = f"""
WITH {HEALTH_CTE}
SELECT CASE WHEN is_churned THEN 'dormant' WHEN rule_based_health_score >= 70 THEN 'champion'
            WHEN rule_based_health_score >= 50 THEN 'healthy' WHEN rule_based_health_score >= 30 THEN 'at_risk'
            ELSE 'dormant' END AS band, COUNT(*) AS accounts
FROM scored GROUP BY 1"""

LATEST_BATCH_STATS_SQL = f"""
SELECT {_u('MAX(predicted_at)')} AS batch_at, COUNT(*) AS scored,
       COUNT(*) FILTER (WHERE churn_risk_tier = 'critical') AS critical
FROM churn_predictions WHERE predicted_at = (SELECT MAX(predicted_at) FROM churn_predictions)"""

SCORE_DISTRIBUTION_SQL = """
WITH b AS (SELECT churn_risk_tier, CAST(least(floor(CAST(churn_risk_score AS DOUBLE) / 100 * 40) + 1, 40) AS INTEGER) AS bin
           FROM churn_predictions)
SELECT churn_risk_tier, bin, (bin - 1) / 40.0 AS lower, bin / 40.0 AS upper, COUNT(*) AS accounts
FROM b GROUP BY 1, 2"""

TIER_BY_RANK_SQL = """
WITH r AS (SELECT account_id, ROW_NUMBER() OVER (ORDER BY CAST(churn_risk_score AS DOUBLE) / 100 DESC, account_id) - 1 AS rank,
                  COUNT(*) OVER () AS n FROM churn_predictions)
SELECT account_id, rank,
       CASE WHEN rank / greatest(n - 1, 1) < 0.05 THEN 'critical' WHEN rank / greatest(n - 1, 1) < 0.15 THEN 'high'
            WHEN rank / greatest(n - 1, 1) < 0.30 THEN 'medium' ELSE 'low' END AS tier
FROM r"""

SCORED_LABELS_CTE = f"""
c AS (SELECT {T} - INTERVAL 180 DAY AS cut),
labels AS (SELECT DISTINCT account_id, COALESCE(churned_ts > cut AND churned_ts <= {T}, false) AS is_churned
           FROM accounts, c
           WHERE signup_ts IS NOT NULL AND signup_ts <= cut AND (churned_ts IS NULL OR churned_ts > cut)),
scored AS (SELECT l.account_id AS id, CAST(l.is_churned AS INTEGER) AS label,
                  COALESCE(CAST(p.churn_risk_score AS DOUBLE) / 100, 0.0) AS score
           FROM labels l LEFT JOIN churn_predictions p USING (account_id))"""

CONFUSION_AT_K_SQL = f"""
WITH {SCORED_LABELS_CTE},
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY score DESC, id) <= 50 AS predicted FROM scored),
cells AS (SELECT COUNT(*) FILTER (WHERE predicted AND label = 1) AS tp,
                 COUNT(*) FILTER (WHERE predicted AND label = 0) AS fp,
                 COUNT(*) FILTER (WHERE NOT predicted AND label = 1) AS fn,
                 COUNT(*) FILTER (WHERE NOT predicted AND label = 0) AS tn FROM ranked),
pr AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
                 CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM cells)
SELECT tp, fp, fn, tn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
       CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) ELSE 0.0 END AS accuracy
FROM pr"""

MODEL_REPORT_SQL = f"""
WITH {SCORED_LABELS_CTE},
per AS (SELECT score, SUM(label) AS pos, SUM(1 - label) AS neg FROM scored GROUP BY 1),
cum AS (SELECT *, SUM(pos) OVER (ORDER BY score DESC) AS cum_pos, SUM(neg) OVER (ORDER BY score DESC) AS cum_neg,
               SUM(pos) OVER () AS P, SUM(neg) OVER () AS N FROM per),
curve AS (SELECT CASE WHEN MAX(P) > 0 AND MAX(N) > 0 THEN SUM(pos * (N - cum_neg + 0.5 * neg)) / (MAX(P) * MAX(N)) END AS roc_auc,
                 CASE WHEN MAX(P) > 0 AND MAX(N) > 0 THEN SUM(pos / P * cum_pos / (cum_pos + cum_neg)) END AS pr_auc,
                 COALESCE(MAX(abs(cum_pos / greatest(P, 1) - cum_neg / greatest(N, 1))), 0.0) AS ks FROM cum),
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY score DESC, id) AS rn FROM scored),
basics AS (SELECT AVG((score - label) * (score - label)) AS brier, AVG(CAST(label AS DOUBLE)) AS base_rate,
                  COUNT(*) AS n,
                  CASE WHEN COUNT(*) >= 50 THEN SUM(label) FILTER (WHERE rn <= 50) / 50.0 ELSE 0.0 END AS p50,
                  CASE WHEN COUNT(*) >= 100 THEN SUM(label) FILTER (WHERE rn <= 100) / 100.0 ELSE 0.0 END AS p100
           FROM ranked)
SELECT roc_auc, pr_auc, brier, ks, COALESCE(p50, 0.0) AS precision_at_50, COALESCE(p100, 0.0) AS precision_at_100,
       base_rate, n
FROM curve, basics"""

FUTURE_EVENTS_CHECK_SQL = f"""
SELECT DISTINCT event_id, {_u('event_ts')} AS event_ts FROM product_events WHERE event_ts > {T}"""

SUBSCRIPTION_OVERLAP_CHECK_SQL = f"""
WITH n AS (SELECT *, LEAD(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from, subscription_id) AS next_from
           FROM subscriptions)
SELECT account_id, subscription_id, {_u('valid_from')} AS valid_from, {_u('valid_to')} AS valid_to,
       {_u('next_from')} AS next_from
FROM n WHERE valid_to IS NOT NULL AND next_from IS NOT NULL AND valid_to > next_from"""

CHURNED_OPEN_SUBSCRIPTION_CHECK_SQL = f"""
WITH a AS (SELECT DISTINCT account_id, churned_ts FROM accounts WHERE churned_ts IS NOT NULL)
SELECT a.account_id, {_u('a.churned_ts')} AS churned_ts, s.subscription_id
FROM a JOIN subscriptions s ON s.account_id = a.account_id WHERE s.valid_to IS NULL"""

FRESHNESS_CHECK_SQL = """
WITH t AS (
  SELECT 'accounts' AS "table", MAX(created_at) AS newest FROM accounts UNION ALL
  SELECT 'subscriptions', MAX(created_at) FROM subscriptions UNION ALL
  SELECT 'invoices', MAX(created_at) FROM invoices UNION ALL
  SELECT 'product_events', MAX(created_at) FROM product_events UNION ALL
  SELECT 'tickets', MAX(created_at) FROM tickets),
a AS (SELECT "table", newest,
             (epoch_us(TIMESTAMPTZ '2026-06-01 06:00:00+00') - epoch_us(newest)) / 3600000000.0 AS age_hours FROM t)
SELECT "table", timezone('UTC', newest) AS newest, age_hours,
       CASE WHEN age_hours > 72 THEN 'error' WHEN age_hours > 25 THEN 'warn' ELSE 'pass' END AS status
FROM a"""

TABLE_VOLUMES_SQL = """
WITH t AS (
  SELECT 'accounts' AS "table", COUNT(*) AS rows FROM accounts UNION ALL
  SELECT 'subscriptions', COUNT(*) FROM subscriptions UNION ALL
  SELECT 'invoices', COUNT(*) FROM invoices UNION ALL
  SELECT 'product_events', COUNT(*) FROM product_events UNION ALL
  SELECT 'tickets', COUNT(*) FROM tickets)
SELECT "table", rows, CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, "table") AS INTEGER) AS rank FROM t
UNION ALL SELECT 'total', CAST(SUM(rows) AS BIGINT), 6 FROM t"""

INGESTION_ACTIVITY_SQL = """
WITH now AS (SELECT TIMESTAMPTZ '2026-06-01 06:00:00+00' AS t),
a AS (SELECT account_id, MAX(created_at) AS created_at FROM accounts GROUP BY 1),
la AS (SELECT COUNT(*) FILTER (WHERE created_at > t - INTERVAL 24 HOUR AND created_at <= t) AS loaded_24h,
              COUNT(*) FILTER (WHERE created_at > t - INTERVAL 48 HOUR AND created_at <= t - INTERVAL 24 HOUR)
                AS loaded_prev_24h,
              MAX(created_at) AS last_load FROM a, now),
lp AS (SELECT COUNT(*) FILTER (WHERE predicted_at > t - INTERVAL 24 HOUR AND predicted_at <= t) AS predictions_24h,
              MAX(predicted_at) AS last_pred FROM churn_predictions, now)
SELECT loaded_24h, loaded_prev_24h, predictions_24h,
       COALESCE(CAST(floor((epoch_us(t) - epoch_us(COALESCE(last_pred, last_load))) / 60000000.0) AS BIGINT), 9999)
         AS minutes_since_update
FROM la, lp, now"""

RUN_STATS_SQL = """
WITH r AS (SELECT * FROM flow_runs ORDER BY start_ts DESC, run_id DESC LIMIT 50)
SELECT COUNT(*) AS runs,
       round_even(100.0 * COUNT(*) FILTER (WHERE status = 'COMPLETED') / COUNT(*), 1) AS success_pct,
       round_even(AVG((epoch_us(end_ts) - epoch_us(start_ts)) / 60000000.0)
                  FILTER (WHERE status = 'COMPLETED' AND end_ts IS NOT NULL), 1) AS mean_minutes
FROM r"""

_REQ = "req AS (SELECT DISTINCT * FROM api_requests)"
_WIN = "timezone('UTC', time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00'))"

REQUEST_RATE_SQL = f"""
WITH {_REQ},
h AS (SELECT {_WIN} AS window_start, handler, COUNT(*) AS requests FROM req GROUP BY 1, 2)
SELECT window_start, handler, requests, requests / 300.0 AS rate FROM h
UNION ALL
SELECT window_start, 'all', CAST(SUM(requests) AS BIGINT), SUM(requests) / 300.0 FROM h GROUP BY 1"""

ERROR_RATE_SQL = f"""
WITH {_REQ},
w AS (SELECT {_WIN} AS window_start, COUNT(*) AS requests,
             COUNT(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors FROM req GROUP BY 1)
SELECT window_start, requests, errors, (errors / 300.0) / greatest(requests / 300.0, 0.001) AS error_rate FROM w"""

ERROR_BUDGET_SQL = f"""
WITH {_REQ},
c AS (SELECT COUNT(*) AS requests, COUNT(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors FROM req
      WHERE ts >= {T} - INTERVAL 30 DAY AND ts < {T})
SELECT requests, errors, errors / greatest(requests, 1) AS error_share,
       1 - (errors / greatest(requests, 1)) / (1 - 0.995) AS budget_left, 1 - errors / greatest(requests, 1) AS uptime
FROM c"""


_PAYING = f"""{MONTHLY_CTE},
paying AS (SELECT month_start, account_id, SUM(COALESCE(mrr, 0)) AS mrr FROM monthly GROUP BY 1, 2 HAVING SUM(COALESCE(mrr, 0)) > 0),
last AS (SELECT MAX(month_start) AS last_month FROM monthly)"""

COHORT_RETENTION_SQL = f"""
WITH {_PAYING},
starts AS (SELECT account_id, MIN(month_start) AS cohort_month, arg_min(mrr, month_start) AS m0 FROM paying GROUP BY 1),
grid AS (SELECT st.*, s.month_start, COALESCE(p.mrr, 0) AS mrr
         FROM starts st JOIN spine s ON s.month_start >= st.cohort_month AND s.month_start <= (SELECT last_month FROM last)
         LEFT JOIN paying p ON p.account_id = st.account_id AND p.month_start = s.month_start)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month_start) AS INTEGER) AS months_since, COUNT(*) AS accounts,
       COUNT(*) FILTER (WHERE mrr > 0) AS active_accounts, SUM(mrr) AS mrr,
       COUNT(*) FILTER (WHERE mrr > 0) / COUNT(*) AS logo_retention,
       CAST(SUM(mrr) AS DOUBLE) / CAST(SUM(m0) AS DOUBLE) AS net_retention,
       CAST(SUM(LEAST(mrr, m0)) AS DOUBLE) / CAST(SUM(m0) AS DOUBLE) AS gross_retention
FROM grid GROUP BY 1, 2"""

ANNUAL_RETENTION_SQL = f"""
WITH {_PAYING},
months AS (SELECT month_start FROM monthly
           UNION SELECT CAST(month_start + INTERVAL 1 MONTH AS DATE) FROM monthly WHERE month_start < (SELECT last_month FROM last)),
earlier AS (SELECT m.month_start, t.mrr AS was, COALESCE(n.mrr, 0) AS is_now
            FROM months m JOIN paying t ON t.month_start = m.month_start - INTERVAL 12 MONTH
            LEFT JOIN paying n ON n.month_start = m.month_start AND n.account_id = t.account_id)
SELECT month_start, 12 * COALESCE((SELECT SUM(mrr) FROM paying p WHERE p.month_start = m.month_start), 0) AS arr,
       COALESCE((SELECT SUM(was) FROM earlier e WHERE e.month_start = m.month_start), 0) AS starting_mrr,
       (SELECT CAST(SUM(is_now) AS DOUBLE) / CAST(SUM(was) AS DOUBLE) FROM earlier e WHERE e.month_start = m.month_start) AS nrr,
       (SELECT CAST(SUM(was) - SUM(GREATEST(was - is_now, 0)) AS DOUBLE) / CAST(SUM(was) AS DOUBLE)
        FROM earlier e WHERE e.month_start = m.month_start) AS grr
FROM months m"""

MONTHLY_ACTIVE_USERS_SQL = f"""
WITH e AS (SELECT {_d('event_ts')} AS day, CAST(date_trunc('month', {_d('event_ts')}) AS DATE) AS month_start, user_id, account_id
           FROM product_events WHERE event_ts < {T}),
daily AS (SELECT month_start, day, COUNT(DISTINCT user_id) AS dau FROM e GROUP BY 1, 2),
means AS (SELECT month_start, SUM(dau) / day(last_day(month_start)) AS avg_dau FROM daily GROUP BY 1),
months AS (SELECT month_start, COUNT(DISTINCT user_id) AS mau, COUNT(DISTINCT account_id) AS active_accounts FROM e GROUP BY 1)
SELECT month_start, mau, avg_dau, avg_dau / mau AS stickiness, active_accounts FROM months JOIN means USING (month_start)"""

FEATURE_USAGE_SQL = f"""
WITH e AS (SELECT *, CAST(date_trunc('month', {_d('event_ts')}) AS DATE) AS month_start FROM product_events WHERE event_ts < {T}),
valid AS (SELECT *, CASE WHEN json_valid(properties) THEN properties END AS object FROM e),
used AS (SELECT *, json_extract_string(object, '$.feature') AS feature FROM valid
         WHERE json_type(object) = 'OBJECT' AND json_type(object, '$.feature') = 'VARCHAR'),
active AS (SELECT month_start, COUNT(DISTINCT account_id) AS active FROM e GROUP BY 1)
SELECT month_start, feature, COUNT(DISTINCT event_id) AS uses, COUNT(DISTINCT user_id) AS users,
       COUNT(DISTINCT account_id) AS accounts, COUNT(DISTINCT account_id) / ANY_VALUE(active) AS adoption
FROM used JOIN active USING (month_start) GROUP BY 1, 2"""


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL, for every ``<NAME>_SQL`` constant above."""
    return {
        name[: -len("_SQL")].lower(): value.strip()
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }
